"""Enrollment cohorts: which enrollments the report considers at all.

The strict cohort feeds the activity side; it drops dropped, frozen and
cancelled enrollments and carries class data. The lenient cohort feeds the
score side and keeps them. Both keep one row per (purchase, access grant), so a
repeated grant repeats the enrollment, as downstream counts expect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import ReportConfig
from cohortlens.functions.predicates import in_codes, passes_email_rule
from cohortlens.operators.joins import exclude_not_in
from cohortlens.plans.settings import ResolvedConfig
from cohortlens.sources.tables import Inputs

STRICT_COLUMNS = (
    "first_name", "last_name", "email", "enrollment_id", "student_id", "enroll_start_date",
    "enroll_exp_date", "product_code", "class_code", "class_start_date",
)
LENIENT_COLUMNS = STRICT_COLUMNS[:8]


def _midnight(day: dt.date):
    return F.lit(day).cast("timestamp_ntz")


def in_window(col: Column, rc: ResolvedConfig) -> Column:
    """Whether a start date lies in the enrollment window, whose end counts up to its midnight."""
    return col.between(_midnight(rc.window_start), _midnight(rc.window_end))


def test_account_filter(inputs: Inputs, config: ReportConfig) -> DataFrame:
    """Per person, whether the e-mail rule keeps them in the cohorts."""
    return inputs["persons"].select(
        "person_id",
        F.coalesce(passes_email_rule(F.col("email"), config.test_email_domains, config.drop_any_test_domain),
                   F.lit(False)).alias("kept"),
    )


def cancel_transactions(inputs: Inputs, config: ReportConfig) -> DataFrame:
    """Billing transactions carrying the cancellation code, compared exactly."""
    return inputs["purchase_transactions"].where(F.col("code") == config.cancel_code)


def cancelled_enrollments(inputs: Inputs, config: ReportConfig) -> DataFrame:
    """Enrollments the cancellation rule removes, with their cancellation count.

    A cancellation with no enrollment id removes every enrollment, as the
    ``NOT IN`` rule does; those count zero unless also named directly.
    """
    cancels = cancel_transactions(inputs, config)
    named = cancels.where(F.col("enrollment_id").isNotNull()).groupBy("enrollment_id").agg(
        F.count(F.lit(1)).alias("cancel_count")
    )
    has_null = cancels.select(F.max(F.col("enrollment_id").isNull().cast("int"))).scalar()
    ids = inputs["purchases"].select("enrollment_id").distinct()
    joined = ids.join(named, "enrollment_id", "left")
    return joined.where(
        F.col("cancel_count").isNotNull() | (F.coalesce(has_null, F.lit(0)) == 1)
    ).select("enrollment_id", F.coalesce("cancel_count", F.lit(0)).cast("long").alias("cancel_count"))


def enrollment_cohort(inputs: Inputs, rc: ResolvedConfig, strict: bool) -> DataFrame:
    """Enrollments in scope, one row per (purchase, access grant).

    Filters run before the joins that multiply rows: the window and status on
    purchases (pushed to the scan), the product lists on the product catalogue
    and the e-mail rule on persons, whose join is inner because a missing
    person fails the rule.
    """
    s = rc.settings
    purchases = inputs["purchases"].where(in_window(F.col("start_date"), rc))
    if strict:
        purchases = purchases.where(
            F.col("status").isNotNull() & ~F.col("status").isin(list(s.excluded_statuses))
        )
        purchases = exclude_not_in(purchases, "enrollment_id", cancel_transactions(inputs, s), "enrollment_id")
    products = inputs["products"].where(in_codes(F.col("product_code"), rc.all_codes)).select(
        "product_id", "product_code"
    )
    persons = inputs["persons"].where(
        passes_email_rule(F.col("email"), s.test_email_domains, s.drop_any_test_domain)
    ).select("person_id", "student_id", "first_name", "last_name", "email")
    rows = purchases.join(products, "product_id").join(persons, "person_id")
    if strict:
        classes = inputs["course_classes"].select("class_id", "class_code", "class_start_date")
        rows = rows.join(classes, "class_id", "left")
    rows = rows.join(inputs["course_access"].select("enrollment_id"), "enrollment_id")
    cols = [
        "first_name", "last_name", "email", "enrollment_id", "student_id",
        F.col("created_on").alias("enroll_start_date"),
        F.col("expiration_date").alias("enroll_exp_date"), "product_code",
    ]
    if strict:
        cols += ["class_code", "class_start_date"]
    return rows.select(*cols)


def enrollment_cohort_strict(inputs: Inputs, rc: ResolvedConfig) -> DataFrame:
    return enrollment_cohort(inputs, rc, strict=True)


def enrollment_cohort_lenient(inputs: Inputs, rc: ResolvedConfig) -> DataFrame:
    return enrollment_cohort(inputs, rc, strict=False)


def enrollments_without_access(inputs: Inputs, rc: ResolvedConfig) -> DataFrame:
    """In-scope purchases with no access grant, which never reach the report."""
    products = inputs["products"].where(in_codes(F.col("product_code"), rc.all_codes)).select(
        "product_id", "product_code"
    )
    rows = inputs["purchases"].join(products, "product_id")
    rows = rows.join(inputs["course_access"].select("enrollment_id"), "enrollment_id", "left_anti")
    return rows.select("enrollment_id", "person_id", "product_code", "status", "created_on")
