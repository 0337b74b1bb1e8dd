"""Global ordering without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage


def global_row_number(df: DataFrame, order: Column, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row under ``order`` across the whole table.

    A window with no partition key would move every row to one task. Here the
    rows are range-partitioned on ``order`` and sorted inside each partition;
    the position is the row's index within its partition plus the sizes of all
    earlier partitions. Only one row per partition reaches the small offset
    table, which is broadcast back. Ties are numbered in arbitrary order.

    Range bounds are sampled each time a plan runs, so the partitioned rows are
    stored once and both sizes and positions come from the stored copy. Pass
    only the columns that are needed and join the rest afterwards.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, order).sortWithinPartitions(order).select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    ))
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # At most one row per partition: a proven bound, so the offsets are broadcast.
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return ranged.join(F.broadcast(offsets), "__pid").select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("__off"), F.lit(0)) + local + 1).cast("long").alias(name),
    )


def with_rank(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: the position of each row by ``key`` descending; keys must be unique and not NULL."""
    ranks = global_row_number(df.select(key), F.col(key).desc(), name)
    return df.join(ranks, key)
