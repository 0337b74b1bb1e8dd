"""Gap-based sessions per key, computed as a two-level scan so a busy key is not one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, start: str, end: str, gap_minutes: int,
               tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """Number each event's session under a quiet-gap rule.

    Events of a key are sorted by ``start``; an event opens a new session when
    its start is more than ``gap_minutes`` after the latest ``end`` of all
    earlier events of the key. (Because starts are sorted, that latest end can
    be taken over all earlier events, not only the current session, with the
    same result.) The running maximum and the running session count are
    computed per (key, day of start) and carried across days through a small
    per-day table, so one key with very many events spreads over many tasks.
    Adds ``session_no`` (1-based per key).
    """
    order = [F.col(start), F.col(end), *[F.col(c) for c in tiebreak]]
    e = events.withColumn("__day", F.to_date(F.col(start)))
    local_before = Window.partitionBy(key, "__day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local_upto = Window.partitionBy(key, "__day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)

    day_max = e.groupBy(key, "__day").agg(F.max(end).alias("__day_max"))
    carry = day_max.select(key, "__day", F.max("__day_max").over(days_before).alias("__carry"))
    with_carry = e.join(carry, [key, "__day"]).withColumn(
        "__prev", F.greatest(F.col("__carry"), F.max(end).over(local_before))
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    flagged = with_carry.withColumn(
        "__new", F.when(F.col("__prev").isNull() | (F.col(start) > F.col("__prev") + gap), 1).otherwise(0)
    )
    day_new = flagged.groupBy(key, "__day").agg(F.sum("__new").alias("__day_new"))
    offsets = day_new.select(
        key, "__day", F.coalesce(F.sum("__day_new").over(days_before), F.lit(0)).alias("__offset")
    )
    numbered = flagged.join(offsets, [key, "__day"]).withColumn(
        "session_no", (F.col("__offset") + F.sum("__new").over(local_upto)).cast("long")
    )
    return numbered.drop("__day", "__carry", "__prev", "__new", "__offset")


def session_summary(numbered: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """One row per (key, session): first start, latest end and event count."""
    return numbered.groupBy(key, "session_no").agg(
        F.min(start).alias("session_start"), F.max(end).alias("session_end"),
        F.count(F.lit(1)).alias("activities"),
    ).drop("session_no")


