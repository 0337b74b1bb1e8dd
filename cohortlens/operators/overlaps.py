"""Intervals of one key that are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlap_summary(rows: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per key whose intervals ever overlap: how many do, and the first moment with the most open.

    An interval is open from ``start`` up to, but not including, a later
    ``end``. Starts add one and ends take one away; the running sum is the
    number open. It is summed per (key, day) and carried over from day to day,
    so a key with very many intervals spreads over many tasks.
    Returns ``intervals``, ``overlapping``, ``peak_open`` and ``peak_at``.
    """
    events = rows.select(key, F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("change"), F.col(end).alias("until")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"), F.lit(None).cast(rows.schema[end].dataType).alias("until")),
    )).alias("e")).select(key, "e.*")
    moments = events.groupBy(key, "at").agg(
        F.sum("change").alias("change"), F.count("until").alias("starts"), F.max("until").alias("until"),
    ).withColumn("day", F.to_date("at"))

    days = Window.partitionBy(key).orderBy("day")
    carried = moments.groupBy(key, "day").agg(F.sum("change").alias("change"), F.min("at").alias("first_at")).select(
        key, "day",
        F.coalesce(F.sum("change").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("open_before"),
        F.lead("first_at").over(days).alias("next_day_at"),
    )
    within = Window.partitionBy(key, "day").orderBy("at")
    scanned = moments.join(carried, [key, "day"]).select(
        key, "at", "starts", "until",
        (F.col("open_before") + F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0))).alias("open"),
        F.coalesce(F.lead("at").over(within), F.col("next_day_at")).alias("next_at"),
    )
    # An interval that starts alone overlaps another only if something happens before it ends.
    overlapping = F.when((F.col("open") >= 2) | (F.col("next_at") < F.col("until")), F.col("starts")).otherwise(0)
    return scanned.groupBy(key).agg(
        F.sum("starts").alias("intervals"), F.sum(overlapping).alias("overlapping"),
        F.max("open").alias("peak_open"), F.min(F.struct((-F.col("open")).alias("o"), "at"))["at"].alias("peak_at"),
    ).where(F.col("peak_open") >= 2)
