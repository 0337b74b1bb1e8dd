"""Approximate nearest neighbours by multi-index hashing.

A learned rotation turns every vector into a binary code in which near vectors differ in few bits.
Codes are split into substrings of eight bits with an index each. If two codes differ in at most r
bits, some substring differs in at most r / 8 of them (pigeonhole), so looking up all values that
close to the query's substrings finds every code within the radius. Their vectors are then compared
exactly. The radius is learned too, from how far true neighbours lie apart in a sample. Queries that
lie so far from the other vectors that it holds fewer rows than asked for are compared with all vectors.

Every task indexes the vectors that it reads and answers a block of queries on them; the best of all
tasks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored

#: Vectors that rotation and radius are learned from, at most about this many.
SAMPLE = 8000
#: Share of a sample's true neighbours that must lie within the radius.
COVERED = 0.985
#: Queries sent to every task at once, and vectors indexed at once.
QUERY_BLOCK, INDEX_BLOCK = 8192, 20_000

_BITS_SET = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)
_VALUES_BY_DISTANCE = np.argsort(_BITS_SET, kind="stable").astype(np.uint8)


@dataclass(frozen=True)
class Codes:
    """How vectors become codes, and the radius searched around a query."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, units: np.ndarray) -> np.ndarray:
        return np.packbits((units - self.centre) @ self.rotation > 0, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return _BITS_SET[codes ^ code].sum(axis=1, dtype=np.int64)


def learn(vectors: np.ndarray, neighbours: int = 5, rounds: int = 40) -> Codes:
    """Fit the rotation by alternating between codes and the rotation that suits them best."""
    units = unit(vectors)
    size = units.shape[1]
    bits = -(-size // 8) * 8
    centre = units.mean(axis=0)
    moved = units - centre
    _, axes = np.linalg.eigh(moved.T @ moved)
    random = np.random.default_rng(11)
    turn = np.linalg.qr(random.normal(size=(bits, bits)))[0][:size]
    projected = moved @ axes
    for _ in range(rounds):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0), full_matrices=False)
        turn = left @ right
    codes = Codes(centre, axes @ turn, bits)
    packed, apart = codes.of(units), []
    for i in range(0, len(units), max(1, len(units) // 400)):
        near = units @ units[i]
        near[i] = -np.inf
        apart.append(distances(packed[np.argsort(-near)[: min(neighbours, len(units) - 1)]], packed[i]))
    known = np.concatenate(apart) if apart else np.zeros(0)
    radius = int(np.quantile(known, COVERED, method="higher")) if len(known) else bits
    return Codes(centre, axes @ turn, radius)


class SubstringIndex:
    """For each substring, the rows ordered by its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[rows], np.arange(257)) for column, rows in zip(codes.T, self.rows, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits, ascending."""
        parts = self.codes.shape[1]
        if radius >= 8 * parts:
            return np.arange(len(self.codes))
        least, more = divmod(radius, parts)
        found = np.zeros(len(self.codes), dtype=bool)
        for part in range(parts):
            # If the first ``more + 1`` substrings exceed ``least`` bits and the rest ``least - 1``, the sum exceeds the radius.
            allowed = least if part <= more else least - 1
            for value in _VALUES_BY_DISTANCE[: np.count_nonzero(_BITS_SET <= allowed)] ^ code[part]:
                found[self.rows[part][self.starts[part][value] : self.starts[part][int(value) + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[distances(self.codes[rows], code) <= radius]


def usable(vectors: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vectors, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows by cosine of every query row, its own id left out.

    Returns query_id, rank (from 1), the found id under ``key``, and score, the cosine in double
    precision; ties go to the smaller id. Vectors that are null, zero or hold a component that is
    null or not finite take no part, and all others must have one length. Rows that repeat an id
    count once, with the best score. A query has fewer than ``k`` rows only if there are fewer other ids.
    """
    asks = F.coalesce(is_query, F.lit(False)).alias("asks")
    rows = vectors.where(F.col(key).isNotNull() & usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), asks)
    count = rows.count()
    if not count:
        return rows.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    steps = 1 << 30
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(steps)) < int(steps * min(1.0, SAMPLE / count))).orderBy("id").toArrow()
    if not len(sample):
        sample = rows.limit(SAMPLE).toArrow()
    context = rows.sparkSession.sparkContext
    codes = learn(_matrix(sample["vector"].combine_chunks()), k)
    queries = rows.where("asks")
    near = _search(rows, queries, context.broadcast(codes), k)
    if near is None:
        return rows.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    near = stored(near, "neighbours")
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    everywhere = context.broadcast(replace(codes, radius=codes.rotation.shape[1]))
    far = _search(rows, queries.join(full, "id", "left_anti"), everywhere, k)
    if far is not None:
        near = near.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(far)
    return near.select("query_id", "rank", F.col("id").alias(key), "score")


def _search(rows: DataFrame, queries: DataFrame, codes, k: int) -> DataFrame | None:
    """The best ``k`` rows within the radius of each query, or nothing if there are no queries."""
    context = rows.sparkSession.sparkContext
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = []
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        if len(part):
            asked = context.broadcast((part["id"].to_numpy(), _matrix(part["vector"].combine_chunks())))
            found.append(rows.drop("asks").mapInArrow(_searcher(codes, asked, k), "query_id long, id long, score double"))
    if not found:
        return None
    best = reduce(DataFrame.unionAll, found).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _searcher(codes, asked, k: int):
    """Search one block of queries in the vectors of a task, ``INDEX_BLOCK`` of them at a time."""

    def search(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        queries, wanted = asked.value
        units, goals = unit(vectors), unit(wanted)
        index, query_codes = SubstringIndex(codes.value.of(units)), codes.value.of(goals)
        repeats = len(np.unique(ids)) < len(ids)
        out = []
        for query, goal, code in zip(queries, goals, query_codes, strict=True):
            rows = index.within(code, codes.value.radius)
            rows = rows[ids[rows] != query]
            scores = (units[rows] * goal).sum(axis=1)
            best = np.lexsort((ids[rows], -scores))
            if repeats:
                best = best[np.sort(np.unique(ids[rows][best], return_index=True)[1])]
            best = best[:k]
            out.append((np.full(len(best), query), ids[rows][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0
        for batch in batches:
            if len(batch):
                ids.append(batch.column("id").to_numpy())
                vectors.append(_matrix(batch.column("vector")))
                held += len(batch)
            if held >= INDEX_BLOCK:
                yield search(np.concatenate(ids), np.concatenate(vectors))
                ids, vectors, held = [], [], 0
        if held:
            yield search(np.concatenate(ids), np.concatenate(vectors))

    return run
