"""Removal of passages that repeat across documents.

A Rabin-Karp hash of every window of ``WINDOW`` consecutive words is compared with those of all other
documents. A window that also stands in a document with a smaller id is a repeat, and repeats that
overlap merge into the longest possible stretches to remove.

Few windows repeat, so a first pass finds out which can. The smallest hash among the shorter word
groups of a window, its anchor, is the same wherever the window occurs, and neighbouring windows
mostly share it. Anchors are counted over all documents, and only windows whose anchor occurs in
different texts go on to be counted themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.storage import stored
from cohortlens.llm.words import Words, byte_table, chunks, find_words, window_hashes

WINDOW = 50
#: Words of the groups that anchors are chosen from, as a share of the window.
GROUP_SHARE = 0.5

#: Stands for a null id within joins.
NO_ID = -(1 << 63)

_SPACED = byte_table("spaced")


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


def anchors(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window that starts at one of the given words."""
    group = max(1, int(window * GROUP_SHARE))
    joined = Words(words.data, words.starts, words.ends, np.array([0, len(words.hashes)]), words.hashes)
    _, groups = window_hashes(joined, group)
    return sliding_minimum(groups, window - group + 1)[starts] if len(starts) else np.zeros(0, dtype=np.uint64)


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add join keys that are never null, so that no filter on them tells equal exchanges apart."""
    return docs.withColumns({"passage_key": F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)), "passage_text": F.xxhash64(text)})


def _texts_with_anchors(rows: DataFrame, text: str, window: int) -> DataFrame:
    """The different anchors of every text that has a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(text)):
                part = batch.slice(start, stop - start)
                words = find_words(part.column(text), _SPACED, lower=False)
                starts, _ = window_hashes(words, window)
                found, owner = anchors(words, starts, window), words.text_of_word()[starts]
                new = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])][: len(found)]
                ends = np.searchsorted(owner[new], np.arange(len(part) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[new].view(np.int64)))
                out = pa.RecordBatch.from_arrays([*part.select(["passage_key", "passage_text", "size"]).columns, lists], names=["passage_key", "passage_text", "size", "anchors"])
                yield out.filter(pa.array(np.diff(ends) > 0))

    schema = T.StructType([f for f in rows.schema.fields if f.name != text] + [T.StructField("anchors", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(run, schema)


def _windows(rows: DataFrame, text: str, window: int) -> DataFrame:
    """Hash and first word of every window whose anchor is listed beside the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(text)):
                part = batch.slice(start, stop - start)
                words = find_words(part.column(text), _SPACED, lower=False)
                starts, hashes = window_hashes(words, window)
                listed = part.column("anchors").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                kept = np.isin(anchors(words, starts, window), listed)
                owner = words.text_of_word()[starts[kept]]
                place = (starts[kept] - words.first[owner]).astype(np.int32)
                keys = [part.column(c).take(pa.array(owner)) for c in ("passage_key", "passage_text")]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(place), pa.array(hashes[kept].view(np.int64))], names=["passage_key", "passage_text", "place", "window"])

    fields = [rows.schema["passage_key"], rows.schema["passage_text"], T.StructField("place", T.IntegerType()), T.StructField("window", T.LongType())]
    return rows.select("passage_key", "passage_text", text, "anchors").mapInArrow(run, T.StructType(fields))


def stretches(places: np.ndarray, window: int) -> np.ndarray:
    """Unite windows that overlap or touch: rows of first word and word after the last."""
    places = np.unique(places)
    if not len(places):
        return np.zeros((0, 2), dtype=np.int64)
    new = np.flatnonzero(np.r_[True, np.diff(places) > window])
    return np.c_[places[new], places[np.r_[new[1:] - 1, len(places) - 1]] + window].astype(np.int64)


def _without_repeats(rows: DataFrame, text: str, window: int) -> DataFrame:
    kept = [c for c in rows.columns if c not in ("passage_places", "passage_copied")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(text)):
                part = batch.slice(start, stop - start)
                words = find_words(part.column(text), _SPACED, lower=False)
                data, counts = words.data, words.counts()
                texts, spans, removed = [], [], []
                places, copied = part.column("passage_places"), part.column("passage_copied").to_pylist()
                for row, (first, count) in enumerate(zip(words.first, counts, strict=False)):
                    found = places[row].values.to_numpy(zero_copy_only=False) if places[row].is_valid else np.zeros(0, dtype=np.int64)
                    cut = np.array([[0, count]]) if copied[row] and count >= window else stretches(found, window)
                    inside = np.ones(count, dtype=bool)
                    for a, b in cut:
                        inside[a:b] = False
                    at = np.flatnonzero(inside) + first
                    texts.append(b" ".join([data[a:b].tobytes() for a, b in zip(words.starts[at], words.ends[at], strict=True)]) if len(cut) else None)
                    spans.append(cut.tolist())
                    removed.append(int(count - len(at)))
                changed = pa.array(texts, type=pa.binary()).cast(pa.string())
                new = [pa.array(counts.astype(np.int64)), pa.array(removed, type=pa.int64()), pa.array(spans, type=pa.list_(pa.list_(pa.int64()))), changed]
                yield pa.RecordBatch.from_arrays([*part.select(kept).columns, *new], names=[*kept, "n_words", "n_removed", "removed_spans", "kept_text"])

    spans_type = T.ArrayType(T.ArrayType(T.LongType()))
    new = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("removed_spans", spans_type), T.StructField("kept_text", T.StringType())]
    return rows.mapInArrow(run, T.StructType([f for f in rows.schema.fields if f.name in kept] + new))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Find in every whole text the words that repeat a passage of a document with a smaller id.

    Words are separated by ASCII white space. Adds ``n_words``, ``n_removed``, ``removed_spans``
    (ranges [start, end) of words) and ``kept_text``, the other words joined by single spaces, or
    null where nothing is removed and the text stays as it is. The id must be a whole number. Windows are judged on the input, not
    on what is left of it. Null texts have no words; rows with a null id neither lose words nor
    cause a removal; rows that repeat an id don't count against each other. Columns already named
    like the new ones are replaced.

    Copies of a whole text are recognised by its hash: all but those with the smallest id lose every
    word and are left out of the counting, so a large group of copies costs one row each.
    """
    docs = docs.drop("n_words", "n_removed", "removed_spans", "kept_text")
    keys = ["passage_key", "passage_text"]
    # Used below both to find windows and to cut them out; Spark moves the texts only once.
    texts = _keyed(docs, key, text).drop(key).repartition(*keys)
    sizes = _keyed(docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()), key, text).select(*keys, F.length(text).alias("size"), text)
    known = stored(_texts_with_anchors(sizes, text, window), "anchors")
    firsts = known.groupBy("passage_text", "size").agg(F.min("passage_key").alias("first_key"), F.count(F.lit(1)).alias("copies"))
    copies = known.select(*keys, "size").join(firsts.where("copies > 1"), ["passage_text", "size"]).where("passage_key > first_key").select(*keys).distinct()
    single = known.select(*keys, F.explode("anchors").alias("anchor"))
    shared = single.groupBy("anchor").agg(F.min("passage_text").alias("a"), F.max("passage_text").alias("b")).where("a < b").select("anchor")
    suspects = single.join(shared, "anchor").groupBy(*keys).agg(F.collect_set("anchor").alias("anchors")).join(copies, keys, "left_anti")
    found = _windows(texts.select(*keys, text).join(suspects, keys), text, window)
    earliest = found.groupBy("window").agg(F.min("passage_key").alias("first_key"), F.max("passage_key").alias("last_key")).where("first_key < last_key")
    earliest = stored(earliest.select("window", "first_key"), "windows")  # so that Spark can split a frequent window in the join
    repeats = found.join(earliest, "window").where("passage_key > first_key").groupBy(*keys).agg(F.collect_set("place").alias("places"))
    whole = copies.select(*keys, F.array().cast("array<int>").alias("passage_places"), F.lit(True).alias("passage_copied"))
    cuts = repeats.select(*keys, F.col("places").alias("passage_places"), F.lit(False).alias("passage_copied")).unionByName(whole)
    marked = texts.join(cuts, keys, "left").withColumn("passage_copied", F.coalesce("passage_copied", F.lit(False)))
    marked = marked.withColumn(key, F.nullif("passage_key", F.lit(NO_ID)).cast(docs.schema[key].dataType)).select(*docs.columns, "passage_places", "passage_copied")
    return _without_repeats(marked, text, window)
