"""The activity table kept current from its change log.

The table is stored in parts by ranges of ``activity_id``. Attempts are numbered as they are made, so changes, which
are mostly about recent attempts, reach few parts, and the number of parts grows with the table. Only those parts are
read and rewritten.

Every row keeps the number of the change that counted last, and deleted attempts stay as hidden rows. A change that
arrives late, twice or after a restart therefore never undoes a newer one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators.grouping import repeats_together
from cohortlens.streaming.feeds import ACTIVITY_COLUMNS, run_stream
from cohortlens.streaming.tables import append_new_rows, overwrite_partitions, read_or_none

KEY = ["activity_id", "history_db_id"]
UPDATED = ("enrollment_id", "activity_name", "status", "date_created", "date_completed")
IDS_PER_PART = 4_000_000


def _part(ids_per_part: int) -> Column:
    return F.expr(f"activity_id div {ids_per_part}L").alias("part")


def start_activity_table(activities: DataFrame, target: str, ids_per_part: int = IDS_PER_PART) -> None:
    """Store the activities, reloaded copies removed, in the new folder ``target``, ready for changes."""
    unchanged = [F.lit(None).cast("struct<change_no: long, delivery_no: long>").alias("version"), F.lit(False).alias("deleted")]
    repeats_together(activities).distinct().select(*ACTIVITY_COLUMNS, *unchanged, _part(ids_per_part)).write.partitionBy("part").parquet(target)


def read_activity_table(spark: SparkSession, target: str) -> DataFrame:
    """The attempts that exist after all changes so far, with the columns of the activity table."""
    return spark.read.parquet(target).where(~F.col("deleted")).select(*ACTIVITY_COLUMNS)


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` rows after ``changes`` with known operations.

    Of an attempt's changes only the latest counts, and only if it is newer than what is stored. ``loaded_at`` becomes
    the time that change arrived; other columns that changes don't carry stay, or are NULL for an added attempt.
    """
    version = F.struct("change_no", "delivery_no")
    latest = changes.select(*KEY, F.struct(version.alias("version"), "operation", "arrived_at", *UPDATED).alias("change"))
    latest = latest.groupBy(*KEY).agg(F.max("change").alias("change"))
    newer = F.col("change").isNotNull() & (F.col("version").isNull() | (F.col("change.version") > F.col("version")))
    upserted = newer & (F.col("change.operation") == "upsert")

    def value(name: str) -> Column:
        if name in UPDATED:
            return F.when(upserted, F.col(f"change.{name}")).otherwise(F.col(name)).alias(name)
        if name == "loaded_at":
            return F.when(newer, F.col("change.arrived_at")).otherwise(F.col(name)).alias(name)
        return F.col(name)

    return stored.join(latest, KEY, "full").select(
        *map(value, ACTIVITY_COLUMNS), F.when(newer, F.col("change.version")).otherwise(F.col("version")).alias("version"),
        F.when(newer, F.col("change.operation") == "delete").otherwise(F.col("deleted")).alias("deleted"))


def change_handler(target: str, quarantine: str, merges: str, ids_per_part: int = IDS_PER_PART) -> Callable[[DataFrame, int], None]:
    """Batch handler applying changes to the table at ``target``.

    Changes with an unknown operation or without a key are set aside in ``quarantine``. The new parts are first stored
    whole and noted in ``merges``, then put in place. A run that stops while parts are being replaced does that again
    from the stored copy, so nothing is lost with the parts it had removed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        noted = f"{merges}/noted/{batch_id}"
        if read_or_none(spark, noted) is None:
            known = F.coalesce(F.col("operation").isin("upsert", "delete"), F.lit(False))
            known = known & F.col("activity_id").isNotNull() & F.col("history_db_id").isNotNull()
            append_new_rows(batch.where(~known).withColumn("arrival", F.to_date("arrived_at")), quarantine, batch.columns, "arrival")
            changes = batch.where(known)
            touched = [r.part for r in changes.select(_part(ids_per_part)).distinct().collect()]
            stored = spark.read.parquet(target).where(F.col("part").isin(touched)).drop("part")
            path = f"{merges}/parts-{uuid.uuid4().hex}"
            apply_changes(stored, changes).withColumn("part", _part(ids_per_part)).write.parquet(path)
            spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(noted)
        merged = read_or_none(spark, spark.read.parquet(noted).first().path)
        if merged is not None:
            overwrite_partitions(merged, target, "part")

    return handle


def merge_activity_changes(stream: DataFrame, target: str, quarantine: str, checkpoint: str, ids_per_part: int = IDS_PER_PART,
                           available_now: bool = True) -> StreamingQuery:
    """Apply a stream of changes to the table that ``start_activity_table`` stored at ``target``."""
    return run_stream(stream, change_handler(target, quarantine, f"{checkpoint}/merges", ids_per_part), checkpoint, available_now)
