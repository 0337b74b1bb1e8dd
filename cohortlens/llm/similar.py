"""N-gram Jaccard join of whole texts.

Texts are sets of word n-grams, and two texts are linked if their sets are similar enough. The join
is a product of the document by n-gram incidence matrix with its transpose, in blocks:

1. Blocks of n-grams. Each document enters its smallest n-gram hashes, just so many that linked
   documents must share several of them, whatever their sizes. A block counts how many documents
   hold each n-gram.
2. Documents that share too few of their entries with anyone are left out, and so are the most
   frequent entries of the others: linked documents still meet in a rarer one. Documents that meet
   there and share enough other entries are put into one cluster. One passage in common is not enough,
   so clusters don't grow together as the corpus grows.
3. Blocks of documents. Within a cluster all overlaps are counted from the whole sets, and pairs
   below the bound that follows from their sizes are discarded. Large clusters are cut into several
   blocks, each pair of which is a task of its own.

No step loses a link, and none writes out the pairs of a group: of each block only the resulting
component of each document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored
from cohortlens.llm.words import byte_table, chunks, find_words, mix, window_hashes
from cohortlens.operators.graph import component_of_edges

WORDS = 5
#: Least similarity in percent. The entries of step 1 are derived for 75 and more.
PERCENT = 75
#: n-grams of the documents compared in one task, and overlap counts made at once.
BLOCK_ENTRIES, COUNTS_AT_ONCE = 3_000_000, 4_000_000
#: Up to this many documents that hold one n-gram are paired with each other.
FEW_HOLDERS = 32

_SPACED = byte_table("spaced")


def shingles(texts: pa.Array, words_each: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the different word n-grams of each text, in ascending order.

    A-Z count as a-z. A text with fewer words has its whole sequence as one n-gram, and a text
    without words has none.
    """
    words = find_words(texts, _SPACED, lower=True)
    starts, hashes = window_hashes(words, words_each)
    owner, counts = words.text_of_word()[starts], words.counts()
    for length in range(1, words_each):
        short = np.flatnonzero(counts == length)
        if len(short):
            at = words.first[short][:, None] + np.arange(length)
            weights = mix(np.arange(length, dtype=np.uint64)) | np.uint64(1)
            owner = np.r_[owner, short]
            hashes = np.r_[hashes, mix((words.hashes[at] * weights).sum(axis=1, dtype=np.uint64) + np.uint64(length))]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])][: len(owner)]
    return owner[new], hashes[new]


def shared_entries(size: np.ndarray) -> np.ndarray:
    """Entries that two linked documents share at least, if both have this many n-grams or more."""
    return np.minimum(size - size // 4, 8 + size // 16)


def _shared_entries(size: Column) -> Column:
    return F.least(size - F.floor(size / 4), 8 + F.floor(size / 16))


def _entries(docs: DataFrame, blocks: int, words_each: int) -> DataFrame:
    """Entries of step 1, packed by block: for a run of documents their ids, entry counts and hashes.

    ``sizes`` and ``digests``, about whole sets, are given once per document, in the block of its id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column("text"), 2 << 20):
                ids = batch.column("id").slice(start, stop - start).to_numpy()
                owner, hashes = shingles(batch.column("text").slice(start, stop - start), words_each)
                first = np.searchsorted(owner, np.arange(len(ids) + 1))
                sizes = np.diff(first)
                sums = np.r_[np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64)]
                digests = (sums[first[1:]] - sums[first[:-1]]).view(np.int64)
                entered = np.arange(len(owner)) - first[owner] < (sizes // 4 + shared_entries(sizes))[owner]
                owner, hashes = owner[entered], hashes[entered]
                block = (mix(hashes) % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                owner, hashes = owner[order], hashes[order]
                ends = np.searchsorted(block[order], np.arange(blocks + 1))
                home = ids % blocks
                out = []
                for b in range(blocks):
                    rows, counts = np.unique(owner[ends[b] : ends[b + 1]], return_counts=True)
                    own = np.flatnonzero(home == b)
                    if len(rows) or len(own):
                        parts = ids[rows], counts.astype(np.int32), hashes[ends[b] : ends[b + 1]], ids[own], sizes[own], digests[own]
                        out.append((b, *(x.tobytes() for x in parts)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["block", "ids", "counts", "hashes", "homes", "sizes", "digests"])

    return docs.mapInArrow(run, "block long, ids binary, counts binary, hashes binary, homes binary, sizes binary, digests binary")


def _count_block(table: pa.Table) -> pa.Table:
    """For each document its entries that others hold too, with the number of documents that do."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_py() for x in table[name]), dtype=kind)

    ids = np.repeat(joined("ids", np.int64), joined("counts", np.int32))
    hashes = joined("hashes", np.uint64)
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])][: len(ids)]
    ids, hashes = ids[new], hashes[new]
    begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(ids)])
    holders = np.diff(np.r_[begins, len(ids)])
    holders = np.repeat(holders, holders)
    kept = np.flatnonzero(holders > 1)
    kept = kept[np.argsort(ids[kept], kind="stable")]
    owners, first = np.unique(ids[kept], return_index=True)
    entries = pa.StructArray.from_arrays([pa.array(holders[kept].astype(np.int64)), pa.array(hashes[kept].view(np.int64))], names=["holders", "hash"])
    homes = joined("homes", np.int64)
    ends = np.r_[first, len(kept), np.full(len(homes), len(kept))].astype(np.int32)
    nothing = [None] * len(owners)
    return pa.table(
        {
            "id": np.r_[owners, homes],
            "size": pa.array([*nothing, *joined("sizes", np.int64).tolist()], type=pa.int64()),
            "digest": pa.array([*nothing, *joined("digests", np.int64).tolist()], type=pa.int64()),
            "entries": pa.ListArray.from_arrays(pa.array(ends), entries),
        }
    )


def _summaries(docs: DataFrame, words_each: int) -> DataFrame:
    """One row per document id: size and digest of its set, and its entries that others hold too."""
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = _entries(docs, blocks, words_each).groupBy("block").applyInArrow(_count_block, "id long, size long, digest long, entries array<struct<holders:long,hash:long>>")
    return counted.groupBy("id").agg(F.max("size").alias("size"), F.max("digest").alias("digest"), F.flatten(F.collect_list("entries")).alias("entries"))


def _meeting(representatives: DataFrame) -> DataFrame:
    """Pairs of documents that connect, directly or over others, all documents that may be linked.

    Where few documents hold an entry, these are all pairs of them that also share as many entries as
    linked ones must. A passage that two texts have in common doesn't suffice then, which would in time
    connect most of a large corpus. Where many hold it, each is paired with the first.
    """
    needed = _shared_entries(F.ceil(F.col("size") * 3 / 4))
    kept = F.slice(F.array_sort("entries"), F.lit(1), (F.size("entries") - needed + 1).cast("int"))
    entered = representatives.where(F.size("entries") >= needed)
    single = entered.select("id", "size", F.explode(kept).alias("e")).select("id", "size", F.col("e.hash").alias("hash"))
    holders = single.groupBy("hash").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    met = single.join(holders, "hash")
    many = met.where((F.col("holders") > FEW_HOLDERS) & (F.col("id") > F.col("first_id"))).select("id", "first_id").distinct()
    few = met.where(F.col("holders") <= FEW_HOLDERS).groupBy("hash").agg(F.collect_list(F.struct("id", "size")).alias("docs"))
    few = few.select(F.explode("docs").alias("a"), "docs")
    smaller = F.filter("docs", lambda b: (b["id"] < F.col("a.id")) & (4 * F.least(b["size"], "a.size") >= 3 * F.greatest(b["size"], "a.size")))
    pairs = few.select(F.col("a.id").alias("id"), F.explode(smaller).alias("b")).select("id", F.col("b.id").alias("first_id")).distinct()
    hashes = entered.select("id", "size", F.col("entries.hash").alias("hashes"))
    others = hashes.select(F.col("id").alias("first_id"), F.col("size").alias("first_size"), F.col("hashes").alias("first_hashes"))
    shared = F.size(F.array_intersect("hashes", "first_hashes"))
    enough = shared >= _shared_entries(F.least("size", "first_size"))
    return pairs.join(hashes, "id").join(others, "first_id").where(enough).select("id", "first_id").unionByName(many)


def overlaps(sets: list[np.ndarray], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of sets, by a sparse matrix product in blocks of rows."""
    sizes = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    begins = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    ends = np.repeat(np.r_[begins[1:], len(values)], np.diff(np.r_[begins, len(values)]))
    later = ends - np.arange(len(values)) - 1  # documents after this one that hold the same n-gram
    by_row = np.argsort(owner, kind="stable")
    by_row = by_row[later[by_row] > 0]
    work = np.cumsum(np.bincount(owner[by_row], weights=later[by_row], minlength=len(sets)))
    first_of_row = np.searchsorted(owner[by_row], np.arange(len(sets) + 1))
    left, right, row = [], [], 0
    while row < len(sets):
        done = work[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(work, done + COUNTS_AT_ONCE, side="right")))
        stop = min(stop, row + max(1, 8 * COUNTS_AT_ONCE // len(sets)))
        at = by_row[first_of_row[row] : first_of_row[stop]]
        repeats = later[at]
        step = np.arange(int(repeats.sum())) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        pairs = np.repeat((owner[at] - row) * len(sets), repeats) + owner[np.repeat(at, repeats) + 1 + step]
        if len(pairs):
            counts = np.bincount(pairs)
            found = np.flatnonzero(counts)
            a, b, both = found // len(sets) + row, found % len(sets), counts[found]
            linked = 100 * both >= percent * (sizes[a] + sizes[b] - both)
            left.append(a[linked])
            right.append(b[linked])
        row = stop
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def smallest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest id that each document reaches over the linked pairs."""
    labels = ids.copy()
    place = np.argsort(ids)
    while True:
        before = labels.copy()
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[place[np.searchsorted(ids, labels, sorter=place)]]
        if (labels == before).all():
            return labels


def _linked(clusters: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Compare whole sets within clusters: each document with the smallest one found to be linked."""
    amounts = clusters.groupBy("component").agg(F.sum("size").alias("amount"))
    parts = F.ceil(F.col("amount") / BLOCK_ENTRIES).cast("int")
    bins = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    placed = clusters.join(amounts, "component").select(
        F.col("node").alias("id"),
        F.when(parts > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(bins))).alias("bin"),
        F.when(parts > 1, parts).otherwise(1).alias("parts"),
    )

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                owner, hashes = shingles(part.column("text"), words_each)
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                raw = [hashes[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*part.select(["id", "bin", "parts"]).columns, pa.array(raw, type=pa.binary())], names=["id", "bin", "parts", "hashes"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table["hashes"]]
        labels = smallest_reachable(ids, *overlaps(sets, percent))
        return pa.table({"id": ids, "label": labels}).filter(pa.array(labels != ids))

    sets = docs.join(placed, "id").select("id", "bin", "parts", "text").mapInArrow(to_sets, "id long, bin long, parts int, hashes binary")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    pairs = F.explode(F.filter(others, lambda p: (F.col("parts") == 1) | (p["i"] < p["j"]))).alias("pair")
    return sets.select("id", "bin", "hashes", pairs).groupBy("bin", "pair").applyInArrow(compare, "id long, label long")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words_each: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Return id, n_shingles and component_id, the smallest id reachable by links, for every id.

    Two documents are linked if at least ``percent`` percent, 75 or more, of the different n-grams
    of either are in both. Documents without words are linked with nothing. The id must be a whole
    number. Rows that repeat an id are one document, which is linked if any of its texts is; rows
    with a null id are left out.
    """
    if percent < 75:
        raise ValueError("the entries of each document suffice for a similarity of 75 percent or more")
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    repeated = docs.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    if repeated.isEmpty():
        found = _text_groups(docs, words_each, percent)
    else:
        found = _merged_by_id(docs.join(repeated, "id", "left"), words_each, percent)
    return found.select(F.col("id").alias(key), "n_shingles", "component_id")


def _merged_by_id(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Groups of ids of which some have several texts: texts are grouped first, then the groups of one id."""
    number = F.when(F.col("rows").isNull(), F.col("id")).otherwise(F.xxhash64("id", "text"))
    texts = stored(docs.select("id", number.alias("number"), "text"), "texts")
    groups = _text_groups(texts.select(F.col("number").alias("id"), "text"), words_each, percent).withColumnRenamed("id", "number")
    found = stored(texts.select("id", "number").distinct().join(groups, "number"), "text-groups")
    firsts = found.groupBy("component_id").agg(F.min("id").alias("first_id"))
    merged = component_of_edges(found.join(firsts, "component_id").select("id", "first_id"), "id", "first_id")
    sizes = found.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes.join(merged, F.col("id") == F.col("node"), "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _text_groups(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Groups of documents, of which all rows with one id have the same text."""
    summaries = stored(_summaries(docs, words_each), "entries")
    firsts = summaries.where("size > 0").groupBy("size", "digest").agg(F.min("id").alias("copy_of"))
    copies = summaries.where("size > 0").select("id", "size", "digest").join(firsts, ["size", "digest"]).where("id > copy_of").select("id", "copy_of")
    single = summaries.join(copies, "id", "left_anti")
    clusters = component_of_edges(_meeting(single), "id", "first_id")
    clusters = clusters.join(summaries.select(F.col("id").alias("node"), "size"), "node")
    linked = component_of_edges(_linked(clusters, docs, words_each, percent), "id", "label")
    whole = summaries.join(copies, "id", "left").withColumn("node", F.coalesce("copy_of", "id")).join(linked, "node", "left")
    return whole.select("id", F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))


def representatives(docs: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the document with the smallest id of each group, and rows with a null id."""
    others = groups.where(F.col("component_id") != F.col(key)).select(key)
    return docs.join(others, key, "left_anti")
