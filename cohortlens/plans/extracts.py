"""The two extracts the report is built from: completed activities and scaled scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import parse_decimal
from cohortlens.plans.cohorts import enrollment_cohort_lenient, enrollment_cohort_strict
from cohortlens.plans.settings import ResolvedConfig
from cohortlens.sources.tables import Inputs

ACTIVITY_EXTRACT_COLUMNS = (
    "first_name", "last_name", "email", "enrollment_id", "student_id", "product_code",
    "class_code", "class_start_date", "enroll_start_date", "enroll_exp_date", "date_created",
    "date_completed", "status", "sequence_name", "sequence_title", "activity_type",
    "activity_subtype", "total_items", "total_scored_items", "total_scored_items_answered",
    "total_scored_items_answered_correct", "sequence_id", "total_scored_items_time_elapsed",
)

SCORE_EXTRACT_COLUMNS = (
    "enrollment_id", "student_id", "enroll_start_date", "activity_id", "history_db_id",
    "source_system", "template_id", "activity_name", "activity_title", "activity_type",
    "template_name", "date_created", "date_completed", "status", "potential_test_user",
    "total_items", "total_scored_items", "total_scored_items_time_elapsed",
    "total_scored_items_answered", "total_scored_items_answered_correct", "score_name",
    "score_value",
)


def completed_activities(inputs: Inputs, rc: ResolvedConfig) -> DataFrame:
    """Activity rows whose status is exactly the completed status (pushed to the scan)."""
    return inputs["activities"].where(F.col("status") == rc.settings.completed_status)


def activity_extract(inputs: Inputs, rc: ResolvedConfig, cohort: DataFrame | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Strict cohort rows with each completed activity; a row with none is kept once, NULL-padded.

    The left outer join is split in two so a hot enrollment cannot pin one task:
    an inner join, whose activity side adaptive execution may split when
    skewed, and an anti join against the distinct enrolment ids with a
    completion, which collapse map-side before they are shuffled. The cohort is
    the hashed side of the inner join, so the activities of a hot enrollment
    stream past it and are never sorted in memory. ``keep`` names further
    cohort columns to carry along.
    """
    cohort = cohort if cohort is not None else enrollment_cohort_strict(inputs, rc)
    acts = completed_activities(inputs, rc).select(
        "enrollment_id", "date_created", "date_completed", "status",
        F.col("activity_name").alias("sequence_name"),
        F.col("activity_title").alias("sequence_title"),
        "activity_type", "activity_subtype", "total_items", "total_scored_items",
        "total_scored_items_answered", "total_scored_items_answered_correct",
        F.col("activity_id").alias("sequence_id"), "total_scored_items_time_elapsed",
    )
    matched = cohort.hint("shuffle_hash").join(acts, "enrollment_id", "inner")
    with_completion = acts.select("enrollment_id").where(F.col("enrollment_id").isNotNull()).distinct()
    padded = cohort.join(with_completion, "enrollment_id", "left_anti")
    for f in acts.schema.fields:
        if f.name != "enrollment_id":
            padded = padded.withColumn(f.name, F.lit(None).cast(f.dataType))
    cols = [*ACTIVITY_EXTRACT_COLUMNS, *keep]
    return matched.select(*cols).unionByName(padded.select(*cols))


def unified_scores(inputs: Inputs) -> DataFrame:
    """Both score stores at attempt and score-name grain; legacy text read as decimals."""
    current = inputs["scores"].select(
        F.lit("current").alias("store"), "activity_id", "history_db_id", "score_name", "score_value"
    )
    legacy = inputs["legacy_scores"].select(
        F.lit("legacy").alias("store"), "activity_id", "history_db_id", "score_name",
        parse_decimal(F.col("score_value")).alias("score_value"),
    )
    return current.unionByName(legacy)


def _score_activity_columns(acts: DataFrame) -> DataFrame:
    return acts.select(
        "enrollment_id", "activity_id", "history_db_id", "source_system", "template_id",
        "activity_name", "activity_title", "activity_type", "template_name", "date_created",
        "date_completed", "status", "potential_test_user", "total_items", "total_scored_items",
        "total_scored_items_time_elapsed", "total_scored_items_answered",
        "total_scored_items_answered_correct",
    )


def scored_attempts(inputs: Inputs, rc: ResolvedConfig) -> DataFrame:
    """Completed attempts joined to their scaled scores from both stores, all matches kept."""
    s = rc.settings
    acts = _score_activity_columns(completed_activities(inputs, rc))
    legacy_scores = inputs["legacy_scores"].where(
        (F.col("history_db_id") == s.legacy_store_id) & F.col("score_name").isin(list(s.legacy_score_names))
    ).select("activity_id", "history_db_id", "score_name",
             parse_decimal(F.col("score_value")).alias("score_value"))
    legacy = acts.where(F.col("history_db_id") == s.legacy_store_id).join(
        legacy_scores, ["activity_id", "history_db_id"]
    )
    current_scores = inputs["scores"].where(
        (F.col("source_system") == s.current_platform) & F.col("score_name").isin(list(s.current_score_names))
    ).select("activity_id", "history_db_id", "score_name", "score_value")
    current = acts.where(F.col("source_system") == s.current_platform).join(
        current_scores, ["activity_id", "history_db_id"]
    )
    return legacy.unionByName(current)


def score_extract(inputs: Inputs, rc: ResolvedConfig, cohort: DataFrame | None = None) -> DataFrame:
    """Lenient cohort enrollments with the scaled scores of their completed attempts."""
    cohort = cohort if cohort is not None else enrollment_cohort_lenient(inputs, rc)
    people = cohort.select("enrollment_id", "student_id", "enroll_start_date")
    return scored_attempts(inputs, rc).join(people, "enrollment_id").select(*SCORE_EXTRACT_COLUMNS)
