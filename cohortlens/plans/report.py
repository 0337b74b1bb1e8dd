"""The student progress report and its activity detail.

Every block is keyed by ``student_id`` and built by one aggregation or one
first-row-per-group step; the report is a left fold of the blocks onto the
profile spine. Nothing here collects data to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.predicates import in_codes, is_practice_test
from cohortlens.operators.grouping import (
    first_per_group,
    label_counts,
    order_key,
    ordered_distinct,
    pick_by_label,
)
from cohortlens.operators.joins import attach_blocks
from cohortlens.operators.ordering import global_row_number
from cohortlens.plans.cohorts import enrollment_cohort_strict
from cohortlens.plans.extracts import ACTIVITY_EXTRACT_COLUMNS, activity_extract, score_extract
from cohortlens.plans.settings import ResolvedConfig, category_lookup, checklist_items
from cohortlens.session import cut_lineage
from cohortlens.sources.tables import Inputs

PROFILE_COLUMNS = (
    "student_id", "first_name", "last_name", "email", "enrollment_ids", "product_codes",
    "class_codes", "class_start_date", "enrollment_count", "product_count", "enroll_start_date",
    "enroll_exp_date",
)


def eligible_enrollments(cohort: DataFrame, rc: ResolvedConfig) -> DataFrame:
    """Cohort rows that count for the report, with their ``cohort_rank``.

    Primary product rows have rank 0; companion rows have rank 1 and count
    only for students who also hold a primary row. A code on both lists gives
    both ranks. Eligibility needs no activities, so it is decided here, before
    the much larger activity table is joined.
    """
    is_primary = in_codes(F.col("product_code"), rc.primary_codes)
    is_companion = in_codes(F.col("product_code"), rc.companion_codes)
    holders = cohort.where(is_primary & F.col("student_id").isNotNull()).select("student_id").distinct().withColumn(
        "__holder", F.lit(True)
    )
    rows = cohort.where(is_primary | is_companion).join(holders, "student_id", "left")
    ranks = F.filter(
        F.array(F.when(is_primary, F.lit(0)),
                F.when(is_companion & F.coalesce(F.col("__holder"), F.lit(False)), F.lit(1))),
        lambda r: r.isNotNull(),
    )
    return rows.select(*cohort.columns, F.explode(ranks).alias("cohort_rank"))


def student_profile(enrollments: DataFrame) -> DataFrame:
    """Identity, ordered enrollment lists and date range per student.

    Repeated access grants are first reduced to one row per (student,
    enrollment, rank). Row order is enrollment start (NULL last), then rank,
    then enrollment id; it travels inside a struct.
    """
    per_enrollment = enrollments.where(F.col("student_id").isNotNull()).groupBy(
        "student_id", "enrollment_id", "cohort_rank"
    ).agg(
        F.first("enroll_start_date").alias("enroll_start_date"),
        F.first("enroll_exp_date").alias("enroll_exp_date"),
        F.first("product_code").alias("product_code"),
        F.first("class_code").alias("class_code"),
        F.min("class_start_date").alias("class_start_date"),
        F.first(F.struct("first_name", "last_name", "email")).alias("who"),
    ).withColumn("ord", order_key(F.col("enroll_start_date"), F.col("cohort_rank"), F.col("enrollment_id")))
    agg = per_enrollment.groupBy("student_id").agg(
        F.min_by("who", "ord").alias("who"),
        ordered_distinct(F.col("ord"), F.col("enrollment_id")).alias("enrollment_ids"),
        ordered_distinct(F.col("ord"), F.col("product_code")).alias("product_codes"),
        ordered_distinct(F.col("ord"), F.col("class_code"), skip_nulls=True).alias("class_codes"),
        F.min("class_start_date").alias("class_start_date"),
        F.min("enroll_start_date").alias("enroll_start_date"),
        F.max("enroll_exp_date").alias("enroll_exp_date"),
    )
    return agg.select(
        "student_id", "who.first_name", "who.last_name", "who.email", "enrollment_ids",
        "product_codes", "class_codes", "class_start_date",
        F.size("enrollment_ids").cast("long").alias("enrollment_count"),
        F.size("product_codes").cast("long").alias("product_count"),
        "enroll_start_date", "enroll_exp_date",
    )


def with_category(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Every row joined to each lookup row naming its activity; no match keeps it with NULLs.

    The lookup is a fixed configuration table, broadcast explicitly.
    """
    lookup = F.broadcast(category_lookup(inputs).select(
        "assignment_name", "category", F.col("row_no").alias("lookup_row_no")
    ))
    return rows.join(lookup, rows["sequence_name"] == lookup["assignment_name"], "left")


def first_completions(eligible: DataFrame, inputs: Inputs) -> DataFrame:
    """Each student's earliest completion of each activity at or after its enrollment start."""
    rows = with_category(eligible, inputs).where(
        F.col("date_completed") >= F.col("enroll_start_date")
    )
    first = first_per_group(
        rows, ["student_id", "sequence_name"],
        [F.col("date_completed").asc(), F.col("lookup_row_no").asc_nulls_last(),
         F.col("sequence_id").asc_nulls_last()],
    )
    return first.select("student_id", "sequence_name", "date_completed", "category")


def activity_category_counts(first: DataFrame, rc: ResolvedConfig) -> DataFrame:
    """One count column per configured category; zero is NULL."""
    return label_counts(first, "student_id", "category", rc.categories)


def activity_summary(profile: DataFrame, counts: DataFrame, rc: ResolvedConfig) -> DataFrame:
    """Profile plus category counts, ranked by student id descending."""
    joined = profile.join(counts, "student_id", "left").select(*PROFILE_COLUMNS, *rc.category_columns)
    ranks = global_row_number(profile.select("student_id"), F.col("student_id").desc(), "report_rank")
    return joined.join(ranks, "student_id").select(*joined.columns, "report_rank")


def primary_code_lists(enrollments: DataFrame) -> DataFrame:
    """Sorted distinct primary codes and enrollment ids of each student."""
    return enrollments.where((F.col("cohort_rank") == 0) & F.col("student_id").isNotNull()).groupBy(
        "student_id"
    ).agg(
        F.sort_array(F.collect_set("product_code")).alias("primary_codes"),
        F.sort_array(F.collect_set("enrollment_id")).alias("primary_enrollment_ids"),
    )


def report_students(enrollments: DataFrame) -> DataFrame:
    """The students with a report row, who are also all the students of the activity detail."""
    return enrollments.where(F.col("student_id").isNotNull()).select("student_id").distinct()


def activity_detail(enrollments: DataFrame, inputs: Inputs, rc: ResolvedConfig,
                    destinations: DataFrame | None = None) -> DataFrame:
    """Every eligible row with its category and the student's primary lists; nothing deduplicated.

    With ``destinations``, (student_id, destination_id) pairs, each row is given
    once for every destination of its student. Whatever depends on the student
    is joined to the enrollments, before the activities. Joining it to the
    activities would bring all rows of a busy student to one task.
    """
    rows = enrollments.join(primary_code_lists(enrollments), "student_id")
    keep = ["primary_codes", "primary_enrollment_ids"]
    if destinations is not None:
        rows = rows.join(destinations, "student_id")
        keep.append("destination_id")
    tagged = with_category(activity_extract(inputs, rc, rows, keep), inputs)
    return tagged.select(*ACTIVITY_EXTRACT_COLUMNS, "category", "assignment_name", *keep)


def companion_class_date(eligible: DataFrame, rc: ResolvedConfig) -> DataFrame:
    """Earliest (or, if configured, latest) completion on a companion product per student."""
    rows = eligible.where(
        F.col("student_id").isNotNull() & in_codes(F.col("product_code"), rc.companion_codes)
        & (F.col("status") == rc.settings.completed_status)
    )
    pick = F.max if rc.settings.companion_date_latest else F.min
    return rows.groupBy("student_id").agg(pick("date_completed").alias("class_date"))


def checklist_coverage(eligible: DataFrame, students: DataFrame, inputs: Inputs, rc: ResolvedConfig) -> DataFrame:
    """Distinct items of each checklist found among a student's activities; zero is NULL.

    Distinct (student, checklist, item) triples are formed first and then
    counted per checklist in one aggregation, avoiding a multi-distinct expand.
    """
    items = F.broadcast(checklist_items(inputs, rc.settings))
    names = eligible.select("student_id", "sequence_name").distinct()
    done = names.join(items, names["sequence_name"] == items["item_name"]).select(
        "student_id", "checklist", "item_name"
    ).distinct()
    counts = label_counts(done, "student_id", "checklist",
                          [(c, f"{c}_done") for c in rc.settings.checklists])
    return students.join(counts, "student_id", "left")


def first_exam_attempts(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Each report student's first completed scored attempt at each exam."""
    rows = scores.join(students, "student_id", "left_semi")
    first = first_per_group(
        rows, ["student_id", "activity_name"],
        [F.col("date_completed").asc_nulls_last(), F.col("activity_id").asc_nulls_last(),
         F.col("score_name").desc_nulls_last(), F.col("score_value").desc_nulls_last()],
    )
    return first.select(
        "student_id", "activity_name", "activity_id", "date_created", "date_completed",
        "total_items", "total_scored_items", "total_scored_items_answered",
        "total_scored_items_answered_correct", "score_name", "score_value",
    )


def practice_test_count(attempts: DataFrame, students: DataFrame, rc: ResolvedConfig) -> DataFrame:
    """Distinct numbered practice tests with a first attempt, per report student; zero is NULL."""
    tests = attempts.where(is_practice_test(F.col("activity_name"), rc.settings.practice_test_pattern))
    counts = tests.select("student_id", "activity_name").distinct().groupBy("student_id").agg(
        F.count(F.lit(1)).alias("pt_count")
    )
    return students.join(counts, "student_id", "left")


def milestone_scores(attempts: DataFrame, students: DataFrame, rc: ResolvedConfig) -> DataFrame:
    """Seven measures of the first attempt at each milestone exam, one row per report student."""
    s = rc.settings
    labels = [(exam, label) for label, exam in s.milestones]
    rows = attempts.where(F.col("activity_name").isin([exam for exam, _ in labels]))
    wide = pick_by_label(rows, "student_id", "activity_name", labels, s.score_measures)
    return students.join(wide, "student_id", "left")


def _measure_block(attempts: DataFrame, prefix: str, order, rc: ResolvedConfig) -> DataFrame:
    first = first_per_group(attempts, ["student_id"], order)
    return first.select(
        "student_id", *[F.col(m).alias(f"{prefix}_{m}") for m in rc.settings.score_measures]
    )


def first_score(attempts: DataFrame, rc: ResolvedConfig) -> DataFrame:
    """The earliest-created first attempt of each student; ties to the smallest exam name."""
    return _measure_block(
        attempts, "first",
        [F.col("date_created").asc_nulls_last(), F.col("activity_name").asc()], rc,
    )


def best_score(attempts: DataFrame, rc: ResolvedConfig) -> DataFrame:
    """The highest-scoring first attempt of each student; ties to the smallest exam name."""
    return _measure_block(
        attempts, "max",
        [F.col("score_value").desc_nulls_last(), F.col("activity_name").asc()], rc,
    )


def earliest_primary_enrollment(enrollments: DataFrame) -> DataFrame:
    """Each student's earliest primary enrollment as one-element routing lists."""
    rows = enrollments.where(F.col("cohort_rank") == 0)
    first = first_per_group(
        rows, ["student_id"],
        [F.col("enroll_start_date").asc_nulls_last(), F.col("enrollment_id").asc_nulls_last()],
    )
    return first.select(
        "student_id", F.array("product_code").alias("routing_codes"),
        F.array("enrollment_id").alias("routing_enrollment_ids"),
    )


class ReportParts:
    """The shared intermediate results of one report build, each built on first use.

    The eligible enrollments feed every block, so they are always stored once;
    they are small beside the activities. Jobs that assemble many blocks also
    store the eligible activity rows and the first exam attempts, in the shared
    checkpoint folder when the session names one.
    """

    def __init__(self, inputs: Inputs, rc: ResolvedConfig, materialize: bool = True):
        self.inputs = inputs
        self.rc = rc
        self._materialize = materialize

    def _cut(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self._materialize else df

    @cached_property
    def extract(self) -> DataFrame:
        return activity_extract(self.inputs, self.rc)

    @cached_property
    def enrollments(self) -> DataFrame:
        return cut_lineage(eligible_enrollments(enrollment_cohort_strict(self.inputs, self.rc), self.rc))

    @cached_property
    def students(self) -> DataFrame:
        return report_students(self.enrollments)

    @cached_property
    def eligible(self) -> DataFrame:
        return self._cut(activity_extract(self.inputs, self.rc, self.enrollments, keep=("cohort_rank",)))

    @cached_property
    def detail(self) -> DataFrame:
        return activity_detail(self.enrollments, self.inputs, self.rc)

    @cached_property
    def scores(self) -> DataFrame:
        return score_extract(self.inputs, self.rc)

    @cached_property
    def attempts(self) -> DataFrame:
        return self._cut(first_exam_attempts(self.scores, self.students))


def build_parts(inputs: Inputs, rc: ResolvedConfig, materialize: bool = True) -> ReportParts:
    return ReportParts(inputs, rc, materialize)


def report_columns(rc: ResolvedConfig) -> list[str]:
    s = rc.settings
    return [
        *PROFILE_COLUMNS, *rc.category_columns, "class_date", "pt_count",
        *[f"{label}_{m}" for label in s.milestone_labels for m in s.score_measures],
        *[f"first_{m}" for m in s.score_measures], *[f"max_{m}" for m in s.score_measures],
        *[f"{c}_done" for c in s.checklists], "routing_codes", "routing_enrollment_ids",
        "report_rank",
    ]


def student_report(parts: ReportParts, inputs: Inputs) -> DataFrame:
    """The one-row-per-student report: profile spine plus every block, ranked by student id descending."""
    rc = parts.rc
    profile = student_profile(parts.enrollments)
    counts = activity_category_counts(first_completions(parts.eligible, inputs), rc)
    blocks = [
        counts,
        companion_class_date(parts.eligible, rc),
        practice_test_count(parts.attempts, parts.students, rc),
        milestone_scores(parts.attempts, parts.students, rc),
        first_score(parts.attempts, rc),
        best_score(parts.attempts, rc),
        checklist_coverage(parts.eligible, parts.students, inputs, rc),
        earliest_primary_enrollment(parts.enrollments),
    ]
    report = attach_blocks(profile, blocks, "student_id")
    ranks = global_row_number(profile.select("student_id"), F.col("student_id").desc(), "report_rank")
    report = report.join(ranks, "student_id")
    return report.select(*report_columns(rc))
