"""As-of join: for each row of one table, the latest earlier row of another table with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.grouping import first_per_group
from cohortlens.session import cut_lineage


def latest_before(rows: DataFrame, marks: DataFrame, key: str, at: str, marked_at: str, values: Sequence[str],
                  ties: Sequence[Column] = ()) -> DataFrame:
    """Add ``values`` of the latest mark of the same key strictly before each row's ``at``.

    Both tables are merged in the order of time and the last mark is carried forward, so no row meets more
    than one mark. Of marks at the same moment the first under ``ties`` counts. Rows without an
    earlier mark get NULLs.

    The merge runs per key and day. What holds at the start of a day comes from a small table of each day's
    last mark, so a key with very many rows spreads over as many tasks as it has days.
    """
    kept = rows.columns
    marks = marks.where(F.col(key).isNotNull() & F.col(marked_at).isNotNull())
    marks = first_per_group(marks, [key, marked_at], ties) if ties else marks.dropDuplicates([key, marked_at])
    marks = cut_lineage(marks.select(
        key, F.col(marked_at).alias("__at"), F.to_date(marked_at).alias("__day"), F.struct(*values).alias("__mark")))
    rows = rows.withColumns({"__at": F.col(at), "__day": F.to_date(at), "__mark": F.lit(None).cast(marks.schema["__mark"].dataType)})
    # A row comes before a mark of the same moment, which is not earlier.
    merged = rows.withColumn("__is_mark", F.lit(False)).unionByName(marks.withColumn("__is_mark", F.lit(True)), allowMissingColumns=True)
    within_day = Window.partitionBy(key, "__day").orderBy("__at", "__is_mark").rowsBetween(Window.unboundedPreceding, 0)
    merged = merged.withColumn("__mark", F.last("__mark", ignorenulls=True).over(within_day)).where(~F.col("__is_mark"))
    lasts = marks.groupBy(key, "__day").agg(F.max_by("__mark", "__at").alias("__last"))
    days = rows.select(key, "__day").distinct().join(lasts, [key, "__day"], "full")
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "__day", F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))
    mark = F.coalesce("__mark", "__carried")
    found = merged.join(carried, [key, "__day"], "left")
    return found.select(*kept, *[mark[v].alias(v) for v in values])
