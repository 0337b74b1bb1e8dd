"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two neighbouring bytes that no vocabulary token holds side by side can never end up in one token,
so a text may be cut between them. The cuts used here are also boundaries of the pre-tokenizer
whatever follows them (a letter or digit before another kind of character, or a visible character
before a space). The short fragments between cuts are encoded independently, each different fragment
once, and their ids are concatenated. The result equals encoding the whole text at once.
"""

from __future__ import annotations

import heapq
import json
import os

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.fragments import FragmentTable, decode_column, encode_column

#: Pre-tokenizer pattern of byte-level BPE vocabularies.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Pieces of more bytes are merged one pair at a time, in time that hardly grows faster than their length.
LONG_PIECE = 500

_NO_MERGE = np.int64(1 << 40)

#: Next-to-last bytes of the multi-byte white-space characters (and of some others).
_SPACE_LIKE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))


def byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A byte-level BPE vocabulary with its merges, read from the text of a tokenizer's JSON file.

    Without ``with_specials``, the text of a special token is ordinary text.
    """

    def __init__(self, spec: str, with_specials: bool = True):
        content = json.loads(spec)
        model, byte_of = content["model"], byte_characters()
        vocabulary = model["vocab"]
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        specials = {t["content"].encode(): t["id"] for t in content.get("added_tokens", [])} if with_specials else {}
        self.special = regex.compile(b"|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        inside = np.zeros((256, 256), dtype=bool)
        for token in self.token_bytes.values():
            for pair in zip(token, token[1:], strict=False):
                inside[pair] = True
        self.token_bytes |= {i: text for text, i in specials.items()}
        self.cuts = ~inside & _safe_pairs()
        self.first_ids = np.zeros(256, dtype=np.int64)
        for character, b in byte_of.items():
            self.first_ids[b] = vocabulary[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(self.token_bytes) + 1
        self.pairs = PairTable(
            np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], dtype=np.int64),
            np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64),
        )
        self.table = FragmentTable(self.learn, specials)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges within every piece at once; ids and the number of ids of each piece."""
        ids = self.first_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        final_ids, final_owners = [], []
        while len(ids):
            same = owner[:-1] == owner[1:]
            rank = np.full(len(ids), _NO_MERGE)
            rank[:-1][same] = self.pairs.ranks_of((ids[:-1] * self.width + ids[1:])[same])
            begins = np.flatnonzero(np.r_[True, ~same])
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.r_[begins, len(ids)]))
            done = best == _NO_MERGE
            final_ids.append(ids[done])
            final_owners.append(owner[done])
            hit = np.flatnonzero((rank == best) & ~done)
            if len(hit):  # of overlapping equal pairs, as in "aaa", every other one merges
                run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hit) != 1], np.arange(len(hit)), 0))
                hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
                ids[hit] = self.pairs.merged[best[hit]]
                done[hit + 1] = True
            ids, owner = ids[~done], owner[~done]
        owners = np.concatenate(final_owners) if final_owners else np.zeros(0, dtype=np.int64)
        order = np.argsort(owners, kind="stable")
        all_ids = np.concatenate(final_ids)[order] if final_ids else np.zeros(0, dtype=np.int64)
        return all_ids.astype(np.int32), np.bincount(owners, minlength=len(pieces))

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The ids of one piece, whose pairs wait in a queue ordered by rank and place."""
        ids = self.first_ids[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self.pairs.ranks_of(ids[:-1] * self.width + ids[1:])
        at = np.flatnonzero(ranks != _NO_MERGE)
        queue = [(r, i, p) for r, i, p in zip(ranks[at].tolist(), at.tolist(), (ids[at] * self.width + ids[at + 1]).tolist(), strict=True)]
        heapq.heapify(queue)
        known, merged, width = self.pairs.rank_of, self.pairs.merged_ids, self.width
        ids, after, before = ids.tolist(), [*range(1, len(piece)), -1], [*range(-1, len(piece) - 1)]
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or ids[i] * width + ids[j] != pair:
                continue  # one of the two was merged with another neighbour
            ids[i], ids[j] = merged[rank], -width
            after[i], k = after[j], before[i]
            if after[i] >= 0:
                before[after[i]] = i
                pair = ids[i] * width + ids[after[i]]
                if pair in known:
                    heapq.heappush(queue, (known[pair], i, pair))
            if k >= 0:
                pair = ids[k] * width + ids[i]
                if pair in known:
                    heapq.heappush(queue, (known[pair], k, pair))
        return np.array([i for i in ids if i >= 0], dtype=np.int32)

    def learn(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all fragments in a row, and their number for each fragment."""
        pieces, pieces_of = [], []
        for fragment in fragments:
            text = fragment.decode()
            if text.isalpha() or text[0] == " " and text[1:].isalpha():
                pieces.append(fragment)
                pieces_of.append(1)
            else:
                found = [p.encode() for p in PIECE.findall(text)]
                pieces += found
                pieces_of.append(len(found))
        ids, lengths = self.merge([p if len(p) <= LONG_PIECE else b"" for p in pieces])
        long = [i for i, p in enumerate(pieces) if len(p) > LONG_PIECE]
        if long:
            merged = [self.merge_long(pieces[i]) for i in long]
            ids = np.insert(ids, np.repeat(np.cumsum(lengths)[long], [len(m) for m in merged]), np.concatenate(merged))
            lengths[long] = [len(m) for m in merged]
        return ids, np.add.reduceat(lengths, np.cumsum([0, *pieces_of[:-1]]))

    def forced_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Places where UTF-8 texts, which lie between the given offsets, can be cut."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = self.cuts[data[:-1], data[1:]]
        # A multi-byte white-space character ends in one of these pairs; no cut may follow it.
        doubtful = np.flatnonzero(cut[2:-1] & (data[1:-1] >= 0x80)) + 2
        cut[doubtful[_SPACE_LIKE[data[doubtful - 2]]]] = False
        cut[offsets] = True
        if self.special is not None and self.special.search(data):
            ends = offsets.tolist()
            for start, end in zip(ends, ends[1:], strict=False):
                for found in self.special.finditer(data, start, end):
                    cut[found.start() : found.end()] = False
                    cut[[found.start(), found.end()]] = True
        return np.flatnonzero(cut)

    def encode_run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The 32-bit ids of all texts in a row, and the place in them where each text begins or ends."""
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int32)
        cuts = self.forced_cuts(data, offsets)
        ids, places = self.table.ids(data, cuts)
        return ids, places[np.searchsorted(cuts, offsets)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian 32-bit integers."""
        ids, places = self.encode_run(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)]))
        raw, ends = ids.tobytes(), (places * 4).tolist()
        return [raw[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence; bytes that aren't valid UTF-8 become U+FFFD, unknown ids nothing."""
        return b"".join([self.token_bytes.get(i, b"") for i in ids.tolist()]).decode("utf-8", "replace")


class PairTable:
    """Ranks of the pairs that merge, in a table addressed by a multiplicative hash."""

    BITS = 19

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.merged = merged
        self.merged_ids = merged.tolist()
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs)), strict=True))
        self.keys = np.full(1 << self.BITS, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.BITS, _NO_MERGE)
        left, self.tries = np.arange(len(pairs)), 0
        while len(left):  # pairs whose slot is taken go to the next one
            slot = self._slots(pairs[left], self.tries)
            free = self.keys[slot] == -1
            self.keys[slot[free]] = pairs[left[free]]
            placed = self.keys[slot] == pairs[left]
            self.ranks[slot[placed]] = left[placed]
            left, self.tries = left[~placed], self.tries + 1

    def _slots(self, pairs: np.ndarray, shift: int) -> np.ndarray:
        mixed = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)
        return (mixed.astype(np.int64) + shift) & ((1 << self.BITS) - 1)

    def ranks_of(self, pairs: np.ndarray) -> np.ndarray:
        out, left = np.full(len(pairs), _NO_MERGE), np.arange(len(pairs))
        for shift in range(self.tries):
            slot = self._slots(pairs[left], shift)
            found = self.keys[slot]
            same = found == pairs[left]
            out[left[same]] = self.ranks[slot[same]]
            left = left[~same & (found != -1)]
            if not len(left):
                break
        return out


def _safe_pairs() -> np.ndarray:
    """Byte pairs between which the pre-tokenizer always has a boundary, whatever surrounds them."""
    kind = np.array([1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 0 for b in range(128)])
    safe = np.zeros((256, 256), dtype=bool)
    safe[:128, :128] = (kind[:, None] > 0) & (kind[:, None] != kind[None, :])
    safe[0x21:0x7F, 0x20] = True
    safe[0x80:, 0x20] = True
    return safe


def read_vocabulary(path: str | None = None) -> str:
    """The text of a byte-level BPE tokenizer file, by default the 50k one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, text: str = "text", ids: str = "token_ids", decoded: str | None = None, vocabulary: str | None = None) -> DataFrame:
    """Replace the text column by its token ids, as the tokenizer encodes it without added tokens.

    Other columns stay. Null and empty texts give an empty list. The text of a special token is
    that token's id. With ``decoded``, a column of that name gets the text that the ids decode to, in
    the same pass. Columns already named like the new ones are replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    return encode_column(docs, BytePairs, spec, text, ids, decoded)


def decode(tokens: DataFrame, ids: str = "token_ids", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Add the text of each list of token ids, special tokens included; null gives an empty text.

    A column already named ``text`` is replaced.
    """
    spec = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    return decode_column(tokens, BytePairs, spec, ids, text)


def token_digests(tokens: DataFrame, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """One row per document: number of ids, and digests of the ids and of the decoded text."""
    return tokens.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col(ids).cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(text, 256).alias("decoded_sha256"),
    )
