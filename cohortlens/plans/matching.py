"""Score gains compared between students who are alike.

Students who do an activity often differ from the others: stronger or busier ones do more. A logistic model
gives each student's chance of doing it, from their first exam score and the number of other activities they did.
Weighting both groups by the chance of being in the other one (overlap weights) makes them alike.

Students with the same score and number of activities have the same chance, so they are counted in one
cell. All models are fitted at once by Newton's method: each round sums slopes and curvatures over the cells on
Spark, and the driver holds a few numbers per activity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

#: Numbers held at once in one matrix of cells by activities.
_MATRIX = 500_000


def matched_activity_gain(pairs: DataFrame, did: DataFrame) -> DataFrame:
    """Per activity, the gain of those who did it beyond that of similar students who didn't.

    ``pairs`` has one row per student (student_id, score, gain), ``did`` one per student and activity. Activities that
    all students did have no one to compare with and are left out. ``score_gap_before`` and ``score_gap_after``
    tell how far the first scores of both groups lay apart, and how far they do with the weights.
    """
    spark = pairs.sparkSession
    did = cut_lineage(did.select("student_id", "activity_name"))
    everyone = pairs.agg(F.count(F.lit(1)), F.avg("score"), F.stddev_pop("score"), F.min("score") == F.max("score")).first()
    takers = did.groupBy("activity_name").count().where(F.col("count") < everyone[0]).orderBy("activity_name").collect()
    schema = "sequence_name string, gain_difference double, score_gap_before double, score_gap_after double"
    if not takers:
        return spark.createDataFrame([], schema)
    numbers = spark.createDataFrame([(r.activity_name, i) for i, r in enumerate(takers)], "activity_name string, activity int")
    counts = did.groupBy("student_id").agg(F.count(F.lit(1)).alias("done"))
    students = pairs.join(counts, "student_id", "left").select("student_id", "score", "gain", F.coalesce("done", F.lit(0)).alias("done"))
    cell = ["score", "done"]
    totals = students.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.sum("gain").alias("gain"))
    doers = students.join(did, "student_id").join(F.broadcast(numbers), "activity_name").groupBy(*cell, "activity").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gain").alias("gain"))
    lists = doers.groupBy(*cell).agg(F.collect_list(F.struct("activity", "n", "gain")).alias("doers"))
    cells = cut_lineage(totals.join(lists, cell, "left"))

    fit = Sums(cells, len(takers), everyone[1], 1.0 if everyone[3] else everyone[2])
    found = fit.differences(fit.best_chances())
    return spark.createDataFrame([(r.activity_name, *map(float, row)) for r, row in zip(takers, found, strict=True)], schema)


class Sums:
    """Sums over all students for every activity at once."""

    def __init__(self, cells: DataFrame, activities: int, mean: float, spread: float):
        self.cells, self.activities, self.mean, self.spread = cells, activities, mean, spread
        # The number of other activities is one less for those who did this one.
        n, total, squares = self.add(lambda c: [c.n_without + c.n_with, c.n_without * c.done + c.n_with * (c.done - 1),
                                                c.n_without * c.done**2 + c.n_with * (c.done - 1) ** 2])
        self.done_mean = total / n
        variance = squares / n - self.done_mean**2
        self.done_spread = np.where(variance > 1e-9, np.sqrt(np.maximum(variance, 1e-9)), np.inf)

    def add(self, terms: Callable[[Cells], list[np.ndarray]]) -> np.ndarray:
        """One row per term, one column per activity, summed over all cells."""
        activities = self.activities

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                step = max(1, _MATRIX // activities)
                for start in range(0, len(batch), step):
                    part = np.array([t.sum(axis=0) for t in terms(Cells(batch.slice(start, step), activities))])
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(part.size)), pa.array(part.ravel())], names=["at", "value"])

        sums = self.cells.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        return sums.sort_values("at")["value"].to_numpy().reshape(-1, activities)

    def factors(self) -> Callable[[Cells], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The scaled first score, and the scaled number of other activities without and with this one done."""
        mean, spread, done_mean, done_spread = self.mean, self.spread, self.done_mean, self.done_spread
        return lambda c: ((c.score - mean) / spread, (c.done - done_mean) / done_spread, (c.done - 1 - done_mean) / done_spread)

    def best_chances(self) -> np.ndarray:
        """Intercept and two coefficients per activity that fit best, with a penalty of half their squares."""
        factors, penalty = self.factors(), np.array([[0.0], [1.0], [1.0]])

        def at(b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            def terms(c: Cells) -> list[np.ndarray]:
                x, without, having = factors(c)
                p, q = _chance(b, x, without), _chance(b, x, having)
                miss, hit = -c.n_without * p, c.n_with * (1 - q)
                bend, bent = c.n_without * p * (1 - p), c.n_with * q * (1 - q)
                fit = c.n_without * np.log1p(-p) + c.n_with * np.log(q)
                return [fit, miss + hit, (miss + hit) * x, miss * without + hit * having,
                        bend + bent, (bend + bent) * x, bend * without + bent * having,
                        (bend + bent) * x * x, (bend * without + bent * having) * x, bend * without**2 + bent * having**2]

            s = self.add(terms)
            curvature = s[[4, 5, 6, 5, 7, 8, 6, 8, 9]].T.reshape(-1, 3, 3) + np.diag(penalty[:, 0])
            return s[0] - (penalty * b * b).sum(axis=0) / 2, s[1:4] - penalty * b, curvature

        b = np.zeros((3, self.activities))
        fit, slope, curvature = at(b)
        step = np.linalg.solve(curvature, slope.T[:, :, None])[:, :, 0].T
        while np.abs(step).max() > 1e-9:
            tried = at(b + step)
            worse = tried[0] < fit - 1e-9 * np.abs(fit)
            if worse.any():
                step = np.where(worse, step / 2, step)
                continue
            b, (fit, slope, curvature) = b + step, tried
            step = np.linalg.solve(curvature, slope.T[:, :, None])[:, :, 0].T
        return b

    def differences(self, b: np.ndarray) -> np.ndarray:
        """Per activity: weighted difference of gains, and of first scores without and with weights."""
        factors = self.factors()

        def terms(c: Cells) -> list[np.ndarray]:
            x, without, having = factors(c)
            p, rest = _chance(b, x, without), 1 - _chance(b, x, having)
            return [c.n_with * rest, c.gain_with * rest, c.n_with * rest * c.score, c.n_with, c.n_with * c.score,
                    c.n_without * p, c.gain_without * p, c.n_without * p * c.score, c.n_without, c.n_without * c.score]

        w, gain, score, n, total, w2, gain2, score2, n2, total2 = self.add(terms)
        return np.column_stack([gain / w - gain2 / w2, total / n - total2 / n2, score / w - score2 / w2])


class Cells:
    """Cells as columns, and the students in each who did and didn't do each activity as matrices."""

    def __init__(self, batch: pa.RecordBatch, activities: int):
        self.score, self.done, n, gain = (batch.column(c).to_numpy().astype(float)[:, None] for c in ("score", "done", "n", "gain"))
        doers = batch.column("doers")
        row = np.repeat(np.arange(len(batch)), doers.value_lengths().fill_null(0).to_numpy())
        activity, count, total = (doers.flatten().field(i).to_numpy() for i in range(3))
        self.n_with, self.gain_with = np.zeros((2, len(batch), activities))
        self.n_with[row, activity], self.gain_with[row, activity] = count, total
        self.n_without, self.gain_without = n - self.n_with, gain - self.gain_with


def _chance(b: np.ndarray, x: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.clip(1 / (1 + np.exp(-(b[0] + b[1] * x + b[2] * others))), 1e-15, 1 - 1e-15)
