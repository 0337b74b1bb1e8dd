"""Distinct students of any span of time, from stored summaries that combine.

Counts of days can't be added, because a student active on two days would count twice. Each day and product keeps a
sketch of its students instead. Sketches of any days and products merge into one of all their students, so the
activities are read once, whatever is asked later.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A sketch keeps up to 2**14 hashed students: up to there counts are exact, beyond it their standard error is 0.8 %.
# It takes 128 KB at most, however many students there are.
SIZE = 14


def active_student_summaries(eligible: DataFrame) -> DataFrame:
    """(day, product_code, students) for each day with completions; ``students`` is a sketch."""
    done = eligible.where(F.col("student_id").isNotNull() & F.col("date_completed").isNotNull())
    return done.groupBy(F.to_date("date_completed").alias("day"), "product_code").agg(
        F.theta_sketch_agg("student_id", SIZE).alias("students"))


def _merged() -> Column:
    return F.theta_union_agg("students", SIZE)


def students_in_span(summaries: DataFrame, first_day: dt.date, last_day: dt.date, product_codes: Sequence[str] | None = None) -> DataFrame:
    """One row with the number of different students active between two days, both included.

    ``product_codes`` limits it to students active in any of these products. Without any activity the number is 0.
    """
    rows = summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    if product_codes is not None:
        rows = rows.where(F.col("product_code").isin(list(product_codes)))
    return rows.agg(F.coalesce(F.theta_sketch_estimate(_merged()), F.lit(0)).cast("long").alias("students"))


def students_by_months(summaries: DataFrame) -> DataFrame:
    """Different students for every span of months, per product and (``product_code`` NULL) over all products.

    Spans start and end in months with data. Each first month is followed through time by one growing union, so a
    span costs one merge. The work depends on the number of months and products, not on that of students.
    """
    month = F.trunc("day", "month").alias("month")
    products = summaries.groupBy("product_code", month).agg(_merged().alias("students"))
    overall = summaries.groupBy(F.lit(None).cast("string").alias("product_code"), month).agg(_merged().alias("students"))
    months = products.unionByName(overall)
    so_far = Window.partitionBy("product_code").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = months.withColumn("first_months", F.collect_list("month").over(so_far)).withColumn("first_month", F.explode("first_months"))
    growing = Window.partitionBy("product_code", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("product_code", "first_month", F.col("month").alias("last_month"),
                        F.theta_sketch_estimate(_merged().over(growing)).cast("long").alias("students"))
