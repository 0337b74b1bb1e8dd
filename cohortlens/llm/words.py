"""Words and word windows of Arrow string columns as numpy arrays.

A batch of texts is one byte buffer with document offsets. Words, their 64-bit hashes and the
hashes of every window of consecutive words are computed for the whole batch at once, so the cost
per word is a few array operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; temporary arrays take about twenty times as much.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 ^ 0x2)  # odd and 3 modulo 4
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (a bijection)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1000, 1256, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def byte_table(is_word: str) -> np.ndarray:
    """Which of the 256 byte values belong to words.

    ``"spaced"``: everything except the six ASCII white-space characters.
    ``"alphanumeric"``: ASCII letters and digits, and every character beyond ASCII.
    """
    table = np.ones(256, dtype=bool)
    if is_word == "spaced":
        table[[0x20, *range(0x09, 0x0E)]] = False
    elif is_word == "alphanumeric":
        table[:0x80] = [chr(b).isalnum() for b in range(0x80)]
    else:
        raise ValueError(f"unknown kind of word: {is_word}")
    return table


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of several texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first`` has, for each text and one
    beyond the last, the index of its first word; ``hashes`` has one value per word.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its texts; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES, rows: int = 5000) -> Iterator[tuple[int, int]]:
    """Cut a string array into runs of at most ``size`` bytes and ``rows`` texts; a longer text is a run of its own."""
    _, offsets = text_buffer(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        stop = min(stop, start + rows)
        yield start, stop
        start = stop


def find_words(texts: pa.Array, table: np.ndarray, lower: bool) -> Words:
    """Split texts into words; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(last) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, starts, ends, first, np.zeros(0, dtype=np.uint64))
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
    weights = mix(np.arange(int(lengths.max()), dtype=np.uint64)) | np.uint64(1)
    values = _BYTE_VALUES[data[inside]] * weights[place]
    return Words(data, starts, ends, first, mix(np.add.reduceat(values, at)))


def prefix_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of every word longer than ``size`` bytes, and a hash of its first ``size`` bytes."""
    at = np.flatnonzero(words.ends - words.starts > size)
    weights = mix(np.arange(size, dtype=np.uint64)) | np.uint64(1)
    total = np.full(len(at), size, dtype=np.uint64)
    for i in range(size):
        total += _BYTE_VALUES[words.data[words.starts[at] + i]] * weights[i]
    return at, mix(total)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every window of ``size`` consecutive words within one text.

    Returns the index of each window's first word and the hashes. The rolling sum is taken modulo
    2**64 with an odd base, whose inverse exists, so any window is a difference of two prefix sums.
    """
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * _powers(_BASE, n), out=sums[1:])
    rolled = (sums[size:] - sums[:-size]) * _powers(_BASE_INVERSE, n - size + 1)
    text_end = np.repeat(words.first[1:], words.counts())[: n - size + 1]
    whole = np.flatnonzero(np.arange(n - size + 1) + size <= text_end)
    return whole, mix(rolled[whole])
