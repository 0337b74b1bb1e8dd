"""What students do one after the other: orders that led to good scores, and what to do next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ordering import global_row_number
from cohortlens.session import cut_lineage

# PrefixSpan wants a limit on the length of patterns; no student does so many activities.
_ANY_LENGTH = 2**31 - 1


def common_study_paths(milestones: DataFrame, first: DataFrame, min_score: float = 155, min_share: float = 0.02) -> DataFrame:
    """Orders of two or more activities that students followed before a good final score.

    A student followed a path by completing its activities in that order, each strictly later than the one before;
    others may lie between. Only first completions before the final exam count. A path is listed if at least three students with
    ``min_score`` or more, and at least ``min_share`` of them, followed it. ``share`` is that share, ``other_share``
    the same among students with lower scores (NULL without such students).
    """
    exams = cut_lineage(milestones.where(F.col("final_score_value").isNotNull() & F.col("final_date_created").isNotNull()).select(
        "student_id", "final_date_created", (F.col("final_score_value") >= min_score).alias("good")))
    totals = exams.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("others")).first()
    done = first.join(exams, "student_id").where(F.col("date_completed") < F.col("final_date_created"))
    # Activities completed at the same moment have no order, so they form one step.
    steps = done.groupBy("student_id", "good", "date_completed").agg(F.collect_list("sequence_name").alias("names"))
    steps = steps.groupBy("student_id", "good").agg(F.array_sort(F.collect_list(F.struct("date_completed", "names"))).alias("steps"))
    students = cut_lineage(steps.select("good", F.transform("steps", lambda s: s["names"]).alias("sequence")))
    good = students.where("good")
    active = max(good.count(), 1)
    # Half a student less keeps rounding from losing a path; the exact limits follow.
    support = min(1.0, (max(3.0, min_share * totals.good) - 0.5) / active)
    found = PrefixSpan(minSupport=support, maxPatternLength=_ANY_LENGTH).findFrequentSequentialPatterns(good.select("sequence"))
    share = F.col("freq") / F.lit(float(totals.good))
    found = found.where((F.size("sequence") >= 2) & F.forall("sequence", lambda s: F.size(s) == 1)
                        & (F.col("freq") >= 3) & (share >= min_share))
    paths = cut_lineage(found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("students"), share.alias("share")))
    if not totals.others:
        return paths.withColumn("other_share", F.lit(None).cast("double"))
    tree = _path_tree(r.path for r in paths.select("path").toLocalIterator())
    followed = students.where(~F.col("good")).mapInArrow(_count_followers(tree), "path array<string>, followers long")
    followed = followed.groupBy("path").agg(F.sum("followers").alias("followers"))
    others = F.coalesce("followers", F.lit(0)) / F.lit(float(totals.others))
    return paths.join(followed, "path", "left").select(*paths.columns, others.alias("other_share"))


def _path_tree(paths) -> dict:
    """Paths as nested dictionaries, so that those with the same beginning are followed together."""
    tree: dict = {}
    for path in paths:
        node = tree
        for name in path:
            node = node.setdefault(name, {})
    return tree


def _count_followers(tree: dict):
    """For each path in the tree, how many students of a task followed it.

    Every beginning of a listed path is listed too, so each node but those of single activities is a path.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, ...], int] = {}
        for batch in batches:
            for steps in batch.column("sequence").to_pylist():
                place = {name: i for i, names in enumerate(steps) for name in names}
                open_paths = [((), tree, -1)]
                while open_paths:
                    path, node, at = open_paths.pop()
                    for name in node.keys() & place.keys():
                        if place[name] > at:
                            longer = (*path, name)
                            counts[longer] = counts.get(longer, 0) + 1
                            open_paths.append((longer, node[name], place[name]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(p) for p in counts], pa.list_(pa.string())), pa.array(list(counts.values()), pa.int64())],
            names=["path", "followers"])

    return run


def next_activities(first: DataFrame, count: int = 10) -> DataFrame:
    """For each student the ``count`` activities they are likeliest to do next, from what all students completed.

    Students and activities get vectors by factorizing who completed what. A student's recommendations are the
    activities not done yet whose vectors fit best (all of them, if fewer), ranked from 1; ties go to the smaller name.
    """
    spark = first.sparkSession
    done = first.select("student_id", "sequence_name")
    # The catalogue of activities is small; students stay distributed.
    names = sorted(r.sequence_name for r in done.select("sequence_name").distinct().collect())
    if not names:
        return spark.createDataFrame([], "student_id long, rank int, sequence_name string")
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(names)), "item int, sequence_name string"))
    students = done.join(numbers, "sequence_name").groupBy("student_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    students = cut_lineage(students)
    # ALS takes 32-bit ids only.
    users = cut_lineage(global_row_number(students, F.col("student_id").asc(), "user").withColumn("user", F.col("user").cast("int")))
    # Most students have done little, so their vectors need a strong penalty.
    model = ALS(rank=8, maxIter=10, regParam=1.0, alpha=1.0, implicitPrefs=True, seed=1, userCol="user", itemCol="item", ratingCol="done").fit(
        users.select("user", F.explode("items").alias("item"), F.lit(1.0).alias("done")))
    vectors = np.array([r.features for r in model.itemFactors.orderBy("id").collect()])
    fits = users.join(model.userFactors.withColumnRenamed("id", "user"), "user").select("student_id", "items", "features")
    return fits.mapInArrow(_best_fits(vectors, names, count), "student_id long, rank int, sequence_name string")


def _best_fits(vectors: np.ndarray, names: list[str], count: int):
    labels = np.array(names, dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, features = batch.column("items"), batch.column("features")
            fit = features.flatten().to_numpy().reshape(len(batch), -1) @ vectors.T
            fit[np.repeat(np.arange(len(batch)), items.value_lengths().to_numpy()), items.flatten().to_numpy()] = -np.inf
            best = np.argsort(-fit, axis=1, kind="stable")[:, :count]
            row, rank = np.nonzero(np.isfinite(np.take_along_axis(fit, best, axis=1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("student_id").take(pa.array(row)), pa.array(rank + 1, pa.int32()), pa.array(labels[best[row, rank]], pa.string())],
                names=["student_id", "rank", "sequence_name"])

    return run


def recommendation_quality(first: DataFrame, count: int = 10) -> DataFrame:
    """How often the activity a student did last is recommended to them when it is kept from learning.

    One row: ``students`` with two or more activities, the share of them whose last one is among their
    recommendations (``heldout_share``), and the share reached by always naming the most completed activities that a
    student hasn't done (``popular_share``).
    """
    last = F.max(F.struct("date_completed", "sequence_name"))
    held = cut_lineage(first.groupBy("student_id").agg(last.alias("last"), F.count(F.lit(1)).alias("n")).where("n >= 2").select(
        "student_id", F.col("last.sequence_name").alias("sequence_name")))
    rest = cut_lineage(first.select("student_id", "sequence_name").join(held, ["student_id", "sequence_name"], "left_anti"))
    hits = next_activities(rest, count).join(held, ["student_id", "sequence_name"]).agg(F.count(F.lit(1)).alias("hits"))
    # An activity is named if fewer than count more popular ones are left: its place less those the student has done.
    popular = rest.groupBy("sequence_name").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "sequence_name").collect()
    places = F.broadcast(rest.sparkSession.createDataFrame(
        [(r.sequence_name, i) for i, r in enumerate(popular)], "sequence_name string, place int"))
    wanted = held.join(places, "sequence_name").select("student_id", F.col("place").alias("wanted"))
    before = rest.join(places, "sequence_name").join(wanted, "student_id").groupBy("student_id", "wanted").agg(
        F.count_if(F.col("place") < F.col("wanted")).alias("done_before"))
    named = before.agg(F.count_if(F.col("wanted") - F.col("done_before") < count).alias("named"))
    total = held.agg(F.count(F.lit(1)).alias("students"))
    return total.join(hits).join(named).select(
        "students", F.try_divide("hits", "students").alias("heldout_share"), F.try_divide("named", "students").alias("popular_share"))
