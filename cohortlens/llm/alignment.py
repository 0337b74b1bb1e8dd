"""Groups of tokens in which two tokenizers cover the same bytes, and how common their pairings are.

Both vocabularies encode every text, and the byte offsets where their tokens end are two sorted lists.
Merging the lists shows which tokens overlap: between two neighbouring ends lies exactly one pair of
tokens. The merge is cut into pieces of equal work, whatever the lengths of the texts: a binary search
along each diagonal tells how many ends of either list come before it. The pieces are merged
independently. An end that both lists have can be divided between two pieces, which are stitched
together there; such ends close the groups.

Alignments are stored in blocks of texts. The pairs of a block are counted once per block before they
are shuffled, and the counts return to the block, so a pair that every text holds is no larger a key
than the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.bpe import BytePairs, read_vocabulary
from cohortlens.llm.fragments import loaded, text_runs
from cohortlens.llm.pieces import Pieces, read_model
from cohortlens.llm.storage import stored

#: Ends merged in one piece.
PIECE = 512

#: Bytes of text aligned at once; temporary arrays take about fifty times as much.
RUN_BYTES = 500_000

#: Fragments that a Python worker remembers of either vocabulary; it holds both.
REMEMBERED = 150_000

#: Bytes of text whose alignments form a block; one longer text is a block of its own.
BLOCK_BYTES = 12_000_000

#: What ends at a step of an alignment: a token of the first vocabulary, of the second, or of both.
FIRST, SECOND, BOTH = 1, 2, 3

_BEYOND = np.int64(1) << 60


class PlainBytePairs(BytePairs):
    """A byte-level vocabulary to which the texts of special tokens are ordinary text."""

    def __init__(self, spec: str):
        super().__init__(spec, with_specials=False)


def diagonal_splits(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """How many elements of ``a`` are among the first 0, piece, 2 * piece ... elements of its merge with ``b``.

    Equal elements of ``a`` come before those of ``b``. All diagonals are searched at once.
    """
    diagonal = np.r_[np.arange(0, len(a) + len(b), piece), len(a) + len(b)]
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # The element of b that would be the last one before the diagonal if only ``middle`` elements of a were.
        other = b[np.clip(diagonal - middle - 1, 0, max(len(b) - 1, 0))] if len(b) else np.full(len(low), _BEYOND)
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= other)
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The different offsets in two strictly ascending lists, and what ends there: FIRST, SECOND or BOTH."""
    if not len(a) + len(b):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int8)
    from_a = diagonal_splits(a, b, piece)
    starts = np.arange(len(from_a) - 1) * piece
    # Every piece is a row: its part of a, its part of b, and a filling in the last row.
    place = np.arange(piece)[None, :]
    count_a = np.diff(from_a)[:, None]
    at_a = from_a[:-1, None] + place
    at_b = (starts - from_a[:-1])[:, None] + place - count_a
    keys = np.full(at_a.shape, _BEYOND)
    in_a, in_b = place < count_a, (place >= count_a) & (at_b < len(b))
    keys[in_a] = a[at_a[in_a]] * 2
    keys[in_b] = b[at_b[in_b]] * 2 + 1
    keys.sort(axis=1)
    merged = keys.ravel()[: len(a) + len(b)]
    ends, second = merged >> 1, (merged & 1).astype(bool)
    twin = ends[1:] == ends[:-1]  # also across the border of two pieces
    steps = np.where(second, SECOND, FIRST).astype(np.int8)
    steps[:-1][twin] = BOTH
    different = np.r_[True, ~twin]
    return ends[different], steps[different]


def links(first_ids: np.ndarray, second_ids: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """One overlapping pair of ids for each step, as first id * 2**32 + second id."""
    first, second = steps & FIRST, (steps & SECOND) >> 1
    a, b = np.cumsum(first, dtype=np.int64) - first, np.cumsum(second, dtype=np.int64) - second
    return (first_ids[a].astype(np.int64) << 32) | second_ids[b]


def align_run(pairs: BytePairs, pieces: Pieces, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids of both vocabularies and steps of all texts in a row, each followed by the places where texts end.

    A text has none if its tokens of one vocabulary don't add up to its bytes with a space before it.
    """
    filled = np.diff(offsets) > 0
    whole = np.insert(data, offsets[:-1][filled], 0x20)
    at = offsets + np.r_[0, np.cumsum(filled)]
    kept = filled.copy()
    coded = []
    for encoder, source, places in ((pairs, whole, at), (pieces, data, offsets)):
        ids, ends = encoder.encode_run(source, places)
        table = pa.array(_token_bytes(encoder), type=pa.binary()).take(pa.array(ids))
        _, starts, joined = table.buffers()
        token_ends = np.frombuffer(starts, dtype=np.int32)[: len(ids) + 1].astype(np.int64)
        joined = np.frombuffer(joined, dtype=np.uint8)[: token_ends[-1]] if len(ids) else np.zeros(0, dtype=np.uint8)
        text_ends = token_ends[ends]
        if not np.array_equal(text_ends, at) or not np.array_equal(joined, whole):
            for i in np.flatnonzero(filled):
                kept[i] &= np.array_equal(joined[text_ends[i] : text_ends[i + 1]], whole[at[i] : at[i + 1]])
        coded.append((ids, ends, token_ends[1:] + np.repeat(at[:-1] - text_ends[:-1], np.diff(ends))))
    out, merged = [], []
    for ids, ends, token_ends in coded:
        keep = np.repeat(kept, np.diff(ends))
        out += [ids[keep], np.r_[0, np.cumsum(np.diff(ends) * kept)]]
        merged.append(token_ends[keep])
    step_ends, steps = merge_ends(*merged)
    return *out, steps, np.searchsorted(step_ends, at, side="right")


def _token_bytes(encoder: BytePairs | Pieces) -> list[bytes]:
    found = encoder.token_bytes
    return found if isinstance(found, list) else [found.get(i, b"") for i in range(encoder.width)]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(values))


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(runs: pa.ChunkedArray | pa.Array) -> Iterator[pa.RecordBatch]:
    for run in runs:
        yield pa.ipc.open_stream(run.as_buffer()).read_next_batch()


def align(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Encode every text with both vocabularies and align the tokens, in runs of texts.

    The first vocabulary encodes a space and the text, so both cover the same bytes. Returns the number of the
    block to which each run belongs, and its ``alignments``: a compressed Arrow stream of the texts' ``key``,
    ``first_ids``, ``second_ids`` and ``steps``. The result is stored, so it is computed once.
    """
    context = docs.sparkSession.sparkContext
    first, second = context.broadcast(read_vocabulary(vocabulary)), context.broadcast(read_model(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pieces = loaded(PlainBytePairs, first.value), loaded(Pieces, second.value)
        pairs.table.remembered = pieces.table.remembered = REMEMBERED
        kind = np.uint16 if max(pairs.width, len(pieces.token_bytes)) <= 1 << 16 else np.uint32
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for start, data, offsets in text_runs(batch.column(text), RUN_BYTES):
                if filled and filled + len(data) > BLOCK_BYTES:
                    block, filled = block + 1, 0
                filled += len(data)
                a, a_ends, b, b_ends, steps, step_ends = align_run(pairs, pieces, data, offsets)
                found = [batch.column(key).slice(start, len(offsets) - 1), _lists(a.astype(kind), a_ends), _lists(b.astype(kind), b_ends), _lists(steps, step_ends)]
                packed = _packed(pa.RecordBatch.from_arrays(found, names=["key", "first_ids", "second_ids", "steps"]))
                yield pa.RecordBatch.from_pydict({"block": [block], "alignments": [packed]})

    return stored(docs.select(key, text).mapInArrow(run, "block long, alignments binary"), "alignment")


def _values(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column in a row, and the places where the lists begin or end."""
    lists = batch.column(column)
    return lists.values.to_numpy(), lists.offsets.to_numpy()


def _links_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    steps, ends = _values(batch, "steps")
    return links(_values(batch, "first_ids")[0], _values(batch, "second_ids")[0], steps), ends


def block_pairs(aligned: DataFrame) -> DataFrame:
    """The different pairs of overlapping tokens in each run, and the number of its texts that hold each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), _unpacked(batch.column("alignments")), strict=True):
                found, ends = _links_of(texts)
                different, place = np.unique(found, return_inverse=True)
                held = np.unique(place * len(texts) + np.repeat(np.arange(len(texts)), np.diff(ends))) // max(len(texts), 1)
                columns = [np.full(len(different), block), different >> 32, different & 0xFFFFFFFF, np.bincount(held, minlength=len(different))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "first_id", "second_id", "texts"])

    found = aligned.mapInArrow(run, "block long, first_id long, second_id long, texts long")
    return found.groupBy("block", "first_id", "second_id").agg(F.sum("texts").alias("texts"))


def token_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Align the tokens of every text, and tell how usual its pairs of overlapping tokens are.

    One row for each row of ``docs``: the key, ``n_first`` and ``n_second`` tokens, ``n_groups``,
    ``n_links`` (pairs of overlapping tokens), ``n_best`` (links whose pair as many texts hold as any other pair of
    the same first token), ``count_sum`` (the number of texts that hold the pair, over all links) and ``groups``,
    the ids of both vocabularies in each group, as in ``11,12|7;13|8,9``. Rows with equal keys count as
    different texts. A text that is null, empty, or not restored by both vocabularies has zeros and empty groups.
    """
    aligned = align(docs, key, text, vocabulary, model)
    held = stored(block_pairs(aligned), "token-pairs")
    pair = ["first_id", "second_id"]
    counts = held.groupBy(*pair).agg(F.sum("texts").alias("holders"))
    most = F.max("holders").over(Window.partitionBy("first_id"))  # at most one row per piece of the second vocabulary
    counts = counts.withColumn("best", F.col("holders") == most)
    looked_up = held.select("block", *pair).join(counts, pair)

    def run(runs: pa.Table, pairs: pa.Table) -> pa.Table:
        known = (pairs.column("first_id").to_numpy() << 32) | pairs.column("second_id").to_numpy()
        order = np.argsort(known)
        known, best, holders = known[order], pairs.column("best").to_numpy()[order], pairs.column("holders").to_numpy()[order]
        out = []
        for texts in _unpacked(runs.column("alignments")):
            found, ends = _links_of(texts)
            place = np.searchsorted(known, found)
            n_first, n_second = (np.diff(_values(texts, c)[1]) for c in ("first_ids", "second_ids"))
            both = _values(texts, "steps")[0] == BOTH
            counted = [n_first, n_second, _sums(both, ends), np.diff(ends), _sums(best[place], ends), _sums(holders[place], ends)]
            columns = [texts.column("key"), *(pa.array(c, type=pa.int64()) for c in counted), group_texts(texts)]
            out.append(pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema]))
        return pa.Table.from_batches(out)

    numbers = ["n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum"]
    schema = T.StructType([docs.schema[key], *(T.StructField(c, T.LongType()) for c in numbers), T.StructField("groups", T.StringType())])
    return aligned.groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(run, schema)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values between neighbouring ends."""
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][ends])


def group_texts(texts: pa.RecordBatch) -> pa.Array:
    """The groups of every text, written out: ids of both vocabularies, ``|`` between them, ``;`` between groups."""
    (a, a_ends), (b, b_ends), (steps, _) = (_values(texts, c) for c in ("first_ids", "second_ids", "steps"))
    a, b = a.astype(np.int32), b.astype(np.int32)
    if not len(a):
        return pa.array([""] * len(texts), type=pa.string())
    both = steps == BOTH
    last_a, last_b = both[(steps & FIRST) > 0], both[(steps & SECOND) > 0]  # whether a token is the last one of its group
    a_through, b_through = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    written = np.empty(len(a) + len(b), dtype=np.int32)
    written[np.arange(len(a)) + np.r_[0, b_through][group_a]] = a * 2 + last_a
    written[np.arange(len(b)) + a_through[group_b]] = (b + a.max() + 1) * 2 + last_b
    words = [f"{i}{end}" for i in range(a.max() + 1) for end in ",|"] + [f"{i}{end}" for i in range(b.max() + 1) for end in ",;"]
    _, places, raw = pa.array(words).take(pa.array(written)).buffers()
    places = np.frombuffer(places, dtype=np.int32)
    ends = places[a_ends + b_ends].tolist()
    raw = raw.to_pybytes()
    return pa.array([raw[x : max(x, y - 1)].decode() for x, y in zip(ends, ends[1:], strict=False)])
