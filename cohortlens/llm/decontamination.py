"""Benchmark decontamination with suffix arrays of the training texts.

The words of a run of training documents (a shard) are put into a suffix array: the positions of the
shard ordered by the words that follow them. Each position of each benchmark item is then looked up
by binary search, which gives all places where the same words occur, and each match is followed to
its full length. Only words that some benchmark item holds can be part of a match, so other words
end a suffix and stretches too short for a match stay out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.words import byte_table, chunks, find_words

#: Consecutive words of an item that count as contamination; shorter items count as a whole.
WINDOW = 10
#: Words of benchmark items compared at once with every training text.
BLOCK_WORDS = 2_000_000

_ALPHANUMERIC = byte_table("alphanumeric")


@dataclass(frozen=True)
class Items:
    """Benchmark items as word numbers: ``numbers`` of all items in a row, 0 after each item."""

    vocabulary: np.ndarray  # sorted hashes; the number of a word is its place plus 1
    names: list[str]
    numbers: np.ndarray
    queries: np.ndarray  # positions in ``numbers`` at which a window starts
    lengths: np.ndarray  # words of each of those windows
    owners: np.ndarray  # item of each of those windows


def index_items(names: list[str], texts: list[str | None], window: int = WINDOW) -> Items:
    words = find_words(pa.array(texts, type=pa.string()), _ALPHANUMERIC, lower=True)
    vocabulary = np.unique(words.hashes)
    numbers, queries, lengths, owners, at = [], [], [], [], 0
    for item, (a, b) in enumerate(zip(words.first, words.first[1:], strict=False)):
        length = min(window, b - a)
        if length:
            count = b - a - length + 1
            queries.append(np.arange(at, at + count))
            lengths.append(np.full(count, length))
            owners.append(np.full(count, item))
        numbers += [np.searchsorted(vocabulary, words.hashes[a:b]) + 1, [0]]
        at += b - a + 1
    joined = [np.concatenate(x).astype(np.int64) if x else np.zeros(0, dtype=np.int64) for x in (numbers, queries, lengths, owners)]
    return Items(vocabulary, names, *joined)


def _keys(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray | None, window: int, fill: int) -> np.ndarray:
    """The words at ``starts`` as byte strings that sort like the word sequences."""
    padded = np.r_[numbers, np.zeros(window, dtype=np.int64)]
    words = padded[starts[:, None] + np.arange(window)]
    ended = np.cumsum(words == 0, axis=1) > 0 if lengths is None else np.arange(window) >= lengths[:, None]
    return np.where(ended, fill, words).astype(">u4").view(f"S{4 * window}").ravel()


@dataclass(frozen=True)
class Matches:
    """Places in a shard where windows of items occur; positions count the shard's words."""

    starts: np.ndarray
    lengths: np.ndarray  # words of the longest verbatim match from there
    windows: np.ndarray  # words of the window itself
    items: np.ndarray


def search(hashes: np.ndarray, text_of_word: np.ndarray, items: Items, window: int = WINDOW) -> Matches:
    """Find every window of the items in a shard's words."""
    none = np.zeros(0, dtype=np.int64)
    if not len(items.queries) or not len(hashes):
        return Matches(none, none, none, none)
    place = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
    numbers = np.where(items.vocabulary[place] == hashes, place + 1, 0)
    # Stretches of known words within one text; only those that can hold a window are kept.
    known = numbers > 0
    breaks = np.r_[True, (text_of_word[1:] != text_of_word[:-1]) | ~known[1:] | ~known[:-1]]
    begins = np.flatnonzero(breaks)
    sizes = np.diff(np.r_[begins, len(numbers)])
    kept = known[begins] & (sizes >= items.lengths.min())
    begins, sizes = begins[kept], sizes[kept]
    if not len(begins):
        return Matches(none, none, none, none)
    # The kept stretches in a row, a 0 after each; ``origin`` is the position in the shard.
    at = np.cumsum(sizes + 1) - sizes - 1
    origin = np.arange(int((sizes + 1).sum())) - np.repeat(at - begins, sizes + 1)
    shard = np.where(np.isin(np.arange(len(origin)), at + sizes), 0, numbers[np.minimum(origin, len(numbers) - 1)])
    suffixes = np.flatnonzero(shard)
    keys = _keys(shard, suffixes, None, window, 0)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    low = np.searchsorted(keys, _keys(items.numbers, items.queries, items.lengths, window, 0), side="left")
    high = np.searchsorted(keys, _keys(items.numbers, items.queries, items.lengths, window, 0xFFFFFFFF), side="right")
    found = np.maximum(high - low, 0)
    query = np.repeat(np.arange(len(found)), found)
    places = suffixes[np.arange(len(query)) - np.repeat(np.cumsum(found) - found, found) + low[query]]
    lengths, going = items.lengths[query].copy(), np.arange(len(query))
    while len(going):  # follow each match as long as both sides agree
        here, there = places[going] + lengths[going], items.queries[query[going]] + lengths[going]
        same = (shard[here] == items.numbers[there]) & (shard[here] > 0)
        going = going[same]
        lengths[going] += 1
    return Matches(origin[places], lengths, items.lengths[query], items.owners[query])


def _blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[list]:
    """The benchmark in parts of bounded size; one part for benchmarks of ordinary size."""
    size = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    count = 1 + size // (2 * block_words)
    for block in range(count):
        yield benchmark.where(F.pmod(F.xxhash64(item, text), F.lit(count)) == block).collect()


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to every row what the benchmark shares with its whole text.

    Words are ASCII letters and digits and all characters beyond ASCII, A-Z in lower case. New
    columns, which replace columns of their names: ``n_words``; ``n_hit``, the words inside any
    occurrence of a window; ``longest_match`` in words; ``hit_spans``, the word ranges [start, end)
    that were hit; and ``items``, the items concerned as sorted text. Null texts have no words, and
    null or wordless items match nothing.

    A benchmark larger than ``block_words`` is searched in parts, one after the other.
    """
    context = docs.sparkSession.sparkContext
    new = ("n_words", "n_hit", "longest_match", "hit_spans", "items")
    result = docs.drop(*(set(new) - {text}))
    wanted = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("words")).where("item is not null and words is not null")
    kept = result.columns
    schema = T.StructType(
        [
            *result.schema.fields,
            T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("longest_match", T.LongType()),
            T.StructField("n_words", T.LongType()),
        ]
    )
    for rows in _blocks(wanted, "item", "words", block_words):
        items = context.broadcast(index_items([r["item"] for r in rows], [r["words"] for r in rows], window))
        if "hit_spans" not in result.columns:
            result = result.select("*", F.array().cast("array<array<bigint>>").alias("hit_spans"), F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("longest_match"), F.lit(0).cast("long").alias("n_words"))
        result = result.mapInArrow(_marker(items, kept, text, window), schema)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return result.select(*kept, "n_words", hit.alias("n_hit"), "longest_match", "hit_spans", F.array_sort(F.array_distinct("items")).alias("items"))


def merge_spans(spans: list) -> list:
    """Unite spans that overlap or touch."""
    out: list = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _marker(items, kept: list[str], text: str, window: int):
    """Add one block of items to the spans and items that earlier blocks have found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(text)):
                part = batch.slice(start, stop - start)
                words = find_words(part.column(text), _ALPHANUMERIC, lower=True)
                texts = words.text_of_word()
                found = search(words.hashes, texts, items.value, window)
                spans, names, longest = (part.column(c).to_pylist() for c in ("hit_spans", "items", "longest_match"))
                owner = texts[found.starts]
                for row in np.unique(owner):
                    own = np.flatnonzero(owner == row)
                    starts = found.starts[own] - words.first[row]
                    spans[row] = merge_spans([*spans[row], *np.c_[starts, starts + found.windows[own]].tolist()])
                    names[row] = names[row] + [items.value.names[i] for i in np.unique(found.items[own])]
                    longest[row] = max(longest[row], int(found.lengths[own].max()))
                new = [pa.array(spans, type=pa.list_(pa.list_(pa.int64()))), pa.array(names, type=pa.list_(pa.string())), pa.array(longest, type=pa.int64()), pa.array(words.counts())]
                yield pa.RecordBatch.from_arrays([*part.select(kept).columns, *new], names=[*kept, "hit_spans", "items", "longest_match", "n_words"])

    return run
