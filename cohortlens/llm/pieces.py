"""SentencePiece encoding and decoding by a table of distinct marked words.

These vocabularies write a space as a marker, and no piece has a marker after another character. A text can
therefore be cut before every marker that follows another character. The marked words between the cuts
repeat often: each different one is segmented once, and the ids are joined back by position. The result
equals segmenting the whole text at once.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cohortlens.llm.fragments import FragmentTable, decode_column, encode_column

#: The character that stands for a space in the vocabulary.
MARKER = "▁"

_SPACE = 0x20


class Pieces:
    """A SentencePiece vocabulary that keeps all white space and puts one marker before every text."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(len(self.processor))]
        probe = f" a  b{MARKER} "
        if any(MARKER in p.lstrip(MARKER) for p in pieces) or self.processor.decode(self.processor.encode(probe)) != probe.replace(MARKER, " "):
            raise ValueError("the vocabulary joins words or changes white space, so texts can't be cut at spaces")
        self.special = np.array([self.processor.is_control(i) or self.processor.is_unknown(i) for i in range(len(pieces))])
        self.single_byte = np.array([self.processor.is_byte(i) for i in range(len(pieces))])
        #: The bytes that each piece stands for.
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self.single_byte[i] else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)]
        self._bytes = pa.array(self.token_bytes, type=pa.binary())
        self._marker = self.processor.piece_to_id(MARKER)
        self.table = FragmentTable(self.learn)

    def learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of marked words in a row, and their number for each word.

        The processor adds the first marker of every word itself. It gives nothing for an empty text,
        but a word that is only the marker has that piece.
        """
        ids = [i or [self._marker] for i in self.processor.encode([w[1:].decode() for w in words], num_threads=1)]
        return np.concatenate(ids).astype(np.int32), np.array([len(i) for i in ids])

    def encode_run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The 32-bit ids of all texts in a row, and the place in them where each text begins or ends."""
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int32)
        data, offsets = marked(data, offsets)
        cut = np.zeros(len(data) + 1, dtype=bool)
        space = data == _SPACE
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        ids, places = self.table.ids(data, cuts)
        return ids, places[np.searchsorted(cuts, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the marker that was put before it."""
        if len(ids) and not self.special[ids].any() and not self.single_byte[ids[0]]:
            found = self._bytes.take(pa.array(ids))
            _, ends, data = found.buffers()
            text = data[: np.frombuffer(ends, dtype=np.int32)[len(ids)]].to_pybytes()
            try:
                return text.removeprefix(b" ").decode()
            except UnicodeDecodeError:
                pass  # the processor knows how damaged characters are shown
        return self.processor.decode(ids.tolist())


def marked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a space before each one that isn't empty, and spaces in place of marker characters."""
    if MARKER.encode() in data.tobytes():
        raw = data.tobytes()
        texts = [raw[a:b].replace(MARKER.encode(), b" ") for a, b in zip(offsets, offsets[1:], strict=False)]
        data, offsets = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])
    filled = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][filled], _SPACE), offsets + np.r_[0, np.cumsum(filled)]


def read_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model file, by default the 32k one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, text: str = "text", ids: str = "piece_ids", decoded: str | None = None, model: str | None = None) -> DataFrame:
    """Replace the text column by its ids, without begin and end ids.

    Other columns stay. Null and empty texts give an empty list. With ``decoded``, a column of that name
    gets the text that the ids decode to, in the same pass. Columns already named like the new ones are
    replaced.
    """
    return encode_column(docs, Pieces, docs.sparkSession.sparkContext.broadcast(read_model(model)), text, ids, decoded)


def decode(tokens: DataFrame, ids: str = "piece_ids", text: str = "text", model: str | None = None) -> DataFrame:
    """Add the text of each list of ids; null gives an empty text. A column already named ``text`` is replaced."""
    return decode_column(tokens, Pieces, tokens.sparkSession.sparkContext.broadcast(read_model(model)), ids, text)
