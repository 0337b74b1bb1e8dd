"""Routing: which destination receives which report and detail rows.

A report row goes where its earliest primary product reports; a detail row goes
to every destination of any of the student's primary products. Both are
equi-joins against the (destination, code) pairs of the configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import route_pairs
from cohortlens.plans.report import activity_detail, primary_code_lists
from cohortlens.plans.settings import ResolvedConfig
from cohortlens.sources.tables import Inputs


def routed_student_report(summary_students: DataFrame, earliest: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per (destination_id, student_id) receiving the student's report row."""
    codes = earliest.select("student_id", F.col("routing_codes")[0].alias("routing_code"))
    students = summary_students.select("student_id").join(codes, "student_id")
    matched = students.join(F.broadcast(routes), students["routing_code"] == routes["product_code"])
    return matched.select("destination_id", "student_id", "routing_code").distinct()


def detail_destinations(enrollments: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct (student_id, destination_id) pairs for the detail.

    Every detail row of a student carries the same primary list, so routing is
    decided once per student, not once per row.
    """
    return route_pairs(primary_code_lists(enrollments), "student_id", "primary_codes", F.broadcast(routes))


def routed_detail_rows(enrollments: DataFrame, pairs: DataFrame, inputs: Inputs, rc: ResolvedConfig) -> DataFrame:
    """Detail rows with their destination; a row reaches each matching destination once."""
    rows = activity_detail(enrollments, inputs, rc, pairs)
    return rows.select("student_id", *[c for c in rows.columns if c != "student_id"])


DETAIL_ROUTE_COLUMNS = (
    "destination_id", "student_id", "enrollment_id", "sequence_id", "sequence_name",
    "date_completed", "category",
)


def routed_activity_detail(detail_rows: DataFrame) -> DataFrame:
    return detail_rows.select(*DETAIL_ROUTE_COLUMNS)


def destination_summary(destinations: DataFrame, report_routes: DataFrame, detail_routes: DataFrame) -> DataFrame:
    """Per destination, students and rows of both outputs; zero when nothing is routed."""
    rep = report_routes.groupBy("destination_id").agg(F.count(F.lit(1)).alias("report_students"))
    det = detail_routes.groupBy("destination_id").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.count_distinct("student_id").alias("detail_students"),
    )
    orphans = detail_without_report(report_routes, detail_routes).groupBy("destination_id").agg(
        F.count(F.lit(1)).alias("orphan_detail_students")
    )
    out = destinations.select("destination_id")
    for block in (rep, det, orphans):
        out = out.join(block, "destination_id", "left")
    return out.select(
        "destination_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("report_students", "detail_rows", "detail_students", "orphan_detail_students")],
    )


def detail_without_report(report_routes: DataFrame, detail_routes: DataFrame) -> DataFrame:
    """(destination, student) pairs receiving detail but not the report row, with detail row counts."""
    per = detail_routes.groupBy("destination_id", "student_id").agg(
        F.count(F.lit(1)).alias("detail_rows")
    )
    return per.join(
        report_routes.select("destination_id", "student_id"), ["destination_id", "student_id"], "left_anti"
    )
