"""Erasing persons who asked to be forgotten from everything that was stored about them.

Rows are erased from the outside in: first snapshots and reports, then scores,
activities and purchases, and the persons last. Whatever links a row to a
person is thus still there when a run that was stopped starts again, and the
second run erases what is left.

A stored table can't be replaced in one step. The rows to keep are first
written beside it, then a one-row mark that they are complete, then the table
itself. A run that finds such a mark replaces that table before anything else.
Nothing else may write to the tables until an erasure has finished.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.delivery import OUTPUTS, overwrite_partitioned, read_csv_output, read_if_present, write_csv_output
from cohortlens.session import cut_lineage
from cohortlens.sources.tables import table_path

ERASED_TABLES = ("persons", "purchases", "course_access", "purchase_transactions", "activities", "scores", "legacy_scores")


@dataclass(frozen=True)
class StoredTable:
    """A stored table, how it is laid out (plain, partitioned or csv) and where its replacement is prepared."""

    path: str
    draft: str
    layout: str = "plain"

    def read(self, spark: SparkSession) -> DataFrame | None:
        return read_csv_output(spark, self.path) if self.layout == "csv" else read_if_present(spark, self.path)

    def replace(self, spark: SparkSession, keep: DataFrame, destinations: list[str]) -> None:
        """Make ``keep`` the whole content; CSV destinations left without rows keep a header."""
        keep.write.mode("overwrite").parquet(f"{self.draft}/rows")
        self._mark(spark, [(destinations,)])
        self._publish(spark, destinations)

    def finish_replacing(self, spark: SparkSession) -> None:
        """Complete a replacement that an earlier run had prepared but not finished."""
        mark = read_if_present(spark, f"{self.draft}/ready")
        for row in mark.collect() if mark is not None else []:
            self._publish(spark, row.destinations)

    def _publish(self, spark: SparkSession, destinations: list[str]) -> None:
        rows = read_if_present(spark, f"{self.draft}/rows")
        if self.layout == "csv":
            write_csv_output(spark, rows, self.path, destinations)
        elif self.layout == "partitioned":
            overwrite_partitioned(rows, self.path)
        else:
            rows.write.mode("overwrite").parquet(self.path)
        self._mark(spark, [])
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{self.draft}/rows")

    def _mark(self, spark: SparkSession, rows: list) -> None:
        spark.createDataFrame(rows, "destinations array<string>").coalesce(1).write.mode("overwrite").parquet(
            f"{self.draft}/ready")


def _folders(spark: SparkSession, root: str, pattern: str) -> list[tuple[str, str]]:
    """The distinct pairs that ``pattern`` finds in the paths of the files below ``root``."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    found = files.select(F.regexp_extract("path", pattern, 1), F.regexp_extract("path", pattern, 2)).distinct()
    return [(first, second) for first, second in found.collect() if first]


def snapshot_outputs(spark: SparkSession, snapshots: str, drafts: str) -> dict[str, list[str]]:
    """The outputs in a snapshot folder, as ``run_stamp=.../report``, and the destinations of each.

    An output whose replacement was stopped may have no files left; it is found by its draft.
    """
    outputs: dict[str, list[str]] = {name: [] for name, _ in _folders(spark, drafts, "(run_stamp=[^/]+/[^/]+)/(ready)/")}
    for name, destination in _folders(spark, snapshots, "(run_stamp=[^/]+/[^/]+)/destination_id=([^/]+)/"):
        outputs.setdefault(name, []).append(unquote(destination))
    return outputs


def erase_rows(spark: SparkSession, table: StoredTable, keys: DataFrame, destinations: list[str]) -> tuple[int, int]:
    """Erase the rows whose values in the columns of ``keys`` are among them; NULL matches nothing.

    Returns how many rows were removed and how many are left.
    """
    rows = table.read(spark)
    if rows is None:
        return 0, 0
    total = rows.count()
    removed = rows.join(keys, keys.columns, "left_semi").count()
    if removed:
        table.replace(spark, rows.join(keys, keys.columns, "left_anti").select(*rows.columns), destinations)
    return removed, total - removed


def erase_persons(spark: SparkSession, tables_dir: str, person_ids: DataFrame,
                  delivery_dir: str | None = None) -> DataFrame:
    """Erase persons and everything linked to them; returns rows removed and left per table.

    ``tables_dir`` holds the stored tables as ``<table>.parquet`` and
    ``delivery_dir`` the delivered reports, details and snapshots.
    ``person_ids`` has one column, ``person_id``. A delivered row that merges
    several persons with one student number goes as a whole; the next delivery
    rebuilds it without the erased ones.
    """
    stored = {t: StoredTable(table_path(tables_dir, t), os.path.join(tables_dir, "replacing", t)) for t in ERASED_TABLES}
    delivered: dict[StoredTable, list[str]] = {}
    if delivery_dir:
        drafts = os.path.join(delivery_dir, "replacing")
        for output in OUTPUTS:
            delivered[StoredTable(os.path.join(delivery_dir, output), os.path.join(drafts, output), "partitioned")] = []
        snapshots = os.path.join(delivery_dir, "snapshots")
        for output, destinations in snapshot_outputs(spark, snapshots, drafts).items():
            table = StoredTable(os.path.join(snapshots, output), os.path.join(drafts, output), "csv")
            delivered[table] = destinations
    for table in (*stored.values(), *delivered):
        table.finish_replacing(spark)

    persons, purchases, activities = (stored[t].read(spark) for t in ("persons", "purchases", "activities"))
    # Stored once, so that they are not looked up again for each table, and a large table isn't shuffled for few keys.
    ids = cut_lineage(person_ids.select("person_id").where(F.col("person_id").isNotNull()).distinct())
    students = cut_lineage(persons.join(ids, "person_id", "left_semi").where(F.col("student_id").isNotNull()).select("student_id").distinct())
    enrollments = cut_lineage(purchases.join(ids, "person_id", "left_semi").select("enrollment_id").distinct())
    attempts = cut_lineage(activities.join(enrollments, "enrollment_id", "left_semi").select("activity_id", "history_db_id").distinct())

    for table, destinations in delivered.items():
        erase_rows(spark, table, students.select(F.col("student_id").cast("string")) if table.layout == "csv" else students,
                   destinations)
    steps = [("scores", attempts), ("legacy_scores", attempts), ("activities", enrollments),
             ("purchase_transactions", enrollments), ("course_access", enrollments), ("purchases", ids), ("persons", ids)]
    counts = [(name, *erase_rows(spark, stored[name], keys, [])) for name, keys in steps]
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_left bigint")
