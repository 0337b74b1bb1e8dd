"""Encoding text columns fragment by fragment: every different fragment once, joined back by position.

A vocabulary that can never put a token across certain places of a text lets the text be cut there. The
fragments between the cuts repeat very often, so a run of texts is turned into a table of its different
fragments, only these are encoded, and their ids are gathered in the order of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.words import chunks, text_buffer

#: A Python worker that remembers more encoded fragments than this starts afresh (about 40 bytes each).
REMEMBERED = 500_000

#: Bytes of text encoded at once; temporary arrays take about ten times as much.
RUN_BYTES = 3_000_000


class Encoder(Protocol):
    """A vocabulary that encodes runs of texts, given as bytes with offsets, and decodes lists of ids."""

    def encode_run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The 32-bit ids of all texts in a row, and the place in them where each text begins or ends."""

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids."""


class FragmentTable:
    """Ids of fragments, remembered over many runs of texts.

    ``learn`` gives the ids of a list of different fragments in a row, and their number for each fragment.
    ``fixed`` holds fragments whose single id is given beforehand.
    """

    def __init__(self, learn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], fixed: dict[bytes, int] | None = None, remembered: int = REMEMBERED):
        self.learn, self.fixed, self.remembered = learn, fixed or {}, remembered
        self._forget()

    def _forget(self) -> None:
        self.fragments = pa.array(list(self.fixed), type=pa.binary())
        self.values = np.array(list(self.fixed.values()), dtype=np.int32)
        self.ends = np.arange(len(self.fixed) + 1, dtype=np.int32)

    def ids(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the fragments between neighbouring cuts, and the number of ids before each cut."""
        if len(cuts) < 2:
            return np.zeros(0, dtype=np.int32), np.zeros(len(cuts), dtype=np.int32)
        if len(self.fragments) > self.remembered:
            self._forget()
        # Remembered fragments come first, so they keep their places in the dictionary and new ones follow.
        found = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
        coded = pa.concat_arrays([self.fragments, found]).dictionary_encode()
        new = coded.dictionary[len(self.fragments) :]
        if len(new):
            values, lengths = self.learn(new.to_pylist())
            self.values = np.concatenate([self.values, values])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths, dtype=np.int32)])
        places = coded.indices[len(self.fragments) :]
        self.fragments = coded.dictionary
        lists = pa.ListArray.from_arrays(pa.array(self.ends), pa.array(self.values)).take(places)
        return lists.values.to_numpy(), lists.offsets.to_numpy()


_LOADED: dict[str, Encoder] = {}


def loaded(kind: type[Encoder], spec: str | bytes) -> Encoder:
    """A vocabulary of a Python worker, built once and kept with the fragments it has encoded."""
    key = f"{kind.__name__}-{hashlib.sha256(spec.encode() if isinstance(spec, str) else spec).hexdigest()}"
    if key not in _LOADED:
        for other in [k for k in _LOADED if k.startswith(kind.__name__)]:
            del _LOADED[other]
        _LOADED[key] = kind(spec)
    return _LOADED[key]


def text_runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """UTF-8 texts in runs of about ``size`` bytes: first row, bytes and offsets; null counts as empty."""
    for start, stop in chunks(texts, size):
        yield start, *text_buffer(texts.slice(start, stop - start))


def replaced(schema: T.StructType, column: str, kind: T.DataType) -> T.StructType:
    """A schema without ``column``, followed by ``column`` of the given type."""
    return T.StructType([f for f in schema.fields if f.name != column] + [T.StructField(column, kind)])


def encode_column(docs: DataFrame, kind: type[Encoder], spec: Broadcast, text: str, ids: str, decoded: str | None) -> DataFrame:
    """Replace a text column by its ids and, with ``decoded``, add the text that the ids decode to."""
    docs = docs.drop(*({ids, decoded} - {text, None}))
    kept = [c for c in docs.columns if c != text]
    names = [*kept, ids, *([decoded] if decoded else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(kind, spec.value)
        for batch in batches:
            others = batch.select(kept)
            for start, data, offsets in text_runs(batch.column(text)):
                values, ends = encoder.encode_run(data, offsets)
                new = [pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(values))]
                if decoded:
                    places = ends.tolist()
                    new.append(pa.array([encoder.decode(values[a:b]) for a, b in zip(places, places[1:], strict=False)], type=pa.string()))
                yield pa.RecordBatch.from_arrays([*others.slice(start, len(offsets) - 1).columns, *new], names=names)

    schema = replaced(docs.schema, text, T.StringType())[:-1]
    schema = T.StructType([*schema, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(run, schema.add(decoded, T.StringType()) if decoded else schema)


def decode_column(tokens: DataFrame, kind: type[Encoder], spec: Broadcast, ids: str, text: str) -> DataFrame:
    """Add the text of each list of ids; null gives an empty text."""
    tokens = tokens.drop(text)
    names = tokens.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(kind, spec.value)
        for batch in batches:
            column = batch.column(ids)
            for start in range(0, len(batch), 500):
                part = column.slice(start, 500)
                texts = pa.array([encoder.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else "" for row in part], type=pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(start, 500).columns, texts], names=[*names, text])

    return tokens.mapInArrow(run, replaced(tokens.schema, text, T.StringType()))
