"""How students progress over time, and which activities go with better scores.

Most of these tables need only who completed what and when, so they join the
eligible enrollments straight to a few columns of the activities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import ReportConfig
from cohortlens.functions.dates import wall_clock, whole_days_between
from cohortlens.functions.predicates import is_practice_test
from cohortlens.operators.asof import latest_before
from cohortlens.plans.extracts import completed_activities
from cohortlens.plans.settings import ResolvedConfig, category_lookup
from cohortlens.sources.tables import Inputs


def eligible_completions(inputs: Inputs, rc: ResolvedConfig, enrollments: DataFrame) -> DataFrame:
    """Completed activities of report students, once per enrollment they belong to."""
    owners = enrollments.where(F.col("student_id").isNotNull()).select(
        "enrollment_id", "student_id", "enroll_start_date").distinct()
    done = completed_activities(inputs, rc).where(F.col("date_completed").isNotNull()).select(
        "enrollment_id", "activity_name", "date_completed", "loaded_at")
    return done.join(owners, "enrollment_id").drop("enrollment_id")


def progress_history(inputs: Inputs, rc: ResolvedConfig, enrollments: DataFrame) -> DataFrame:
    """The category counts of each student as they stood after every day of loads that changed them.

    An activity counts from the day on which its first completion after
    enrolling was loaded; its category is that of the first lookup row naming
    it. So one row per (student, activity) holds the whole history, and the
    counts of a day are running sums.
    """
    counted = eligible_completions(inputs, rc, enrollments).where(
        F.col("activity_name").isNotNull() & (F.col("date_completed") >= F.col("enroll_start_date"))
    ).groupBy("student_id", "activity_name").agg(F.min(F.to_date("loaded_at")).alias("valid_from"))
    lookup = category_lookup(inputs).groupBy(F.col("assignment_name").alias("activity_name")).agg(
        F.min_by("category", "row_no").alias("category"))
    days = counted.join(F.broadcast(lookup), "activity_name", "left").groupBy("student_id", "valid_from").agg(
        F.count("category").alias("changes"),
        *[F.count(F.when(F.col("category") == value, 1)).alias(name) for value, name in rc.categories])
    by_day = Window.partitionBy("student_id").orderBy("valid_from")
    totals = days.select(
        "student_id", "valid_from", "changes", F.row_number().over(by_day).alias("place"),
        *[F.nullif(F.sum(name).over(by_day), F.lit(0)).alias(name) for name in rc.category_columns])
    return totals.where((F.col("place") == 1) | (F.col("changes") > 0)).select(
        "student_id", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), *rc.category_columns)


def enrollment_retention(inputs: Inputs, rc: ResolvedConfig, enrollments: DataFrame,
                         run_time: dt.datetime | None = None) -> DataFrame:
    """Per start month and week since enrolling, the share of students who completed something.

    A student counts in the weeks that had ended by ``run_time`` (default: the latest load).
    """
    now = wall_clock(run_time) if run_time else inputs["activities"].select(F.max("loaded_at")).scalar()
    students = enrollments.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.min("enroll_start_date").alias("start")
    ).select(
        "student_id", "start", F.trunc(F.col("start").cast("date"), "month").alias("start_month"),
        F.floor(whole_days_between(now, F.col("start")) / 7).cast("int").alias("weeks"),
    ).where(F.col("weeks") >= 1)
    observed = students.groupBy("start_month", "weeks").agg(F.count(F.lit(1)).alias("n")).select(
        "start_month", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week_no"), "n"
    ).groupBy("start_month", "week_no").agg(F.sum("n").alias("students"))
    active = eligible_completions(inputs, rc, enrollments).select("student_id", "date_completed").join(
        students, "student_id"
    ).withColumn(
        "week_no", F.floor(whole_days_between(F.col("date_completed"), F.col("start")) / 7).cast("int")
    ).where((F.col("week_no") >= 0) & (F.col("week_no") < F.col("weeks"))).select(
        "start_month", "week_no", "student_id"
    ).distinct().groupBy("start_month", "week_no").agg(F.count(F.lit(1)).alias("active"))
    rows = observed.join(active, ["start_month", "week_no"], "left").withColumn(
        "active_students", F.coalesce("active", F.lit(0)).cast("long"))
    return rows.select("start_month", "week_no", "students", "active_students",
                       (F.col("active_students") / F.col("students")).alias("rate"))


def score_as_of_activity(eligible: DataFrame, scores: DataFrame) -> DataFrame:
    """Every activity of a student with the exam score they had last reached when starting it.

    Retakes count like first attempts; a score completed at that very moment doesn't count yet.
    """
    started = eligible.where(F.col("student_id").isNotNull() & F.col("date_created").isNotNull()).select(
        "student_id", "sequence_id", "sequence_name", "date_created").distinct()
    reached = scores.where(F.col("score_value").isNotNull()).select(
        "student_id", "activity_id", "score_name", F.col("activity_name").alias("exam_name"), "score_value",
        F.col("date_completed").alias("scored_at"))
    ties = [F.asc_nulls_last("activity_id"), F.desc("score_name"), F.desc("score_value"), F.asc_nulls_last("exam_name")]
    return latest_before(started, reached, "student_id", "date_created", "scored_at", ["exam_name", "score_value", "scored_at"], ties)


def time_to_first_practice_test(inputs: Inputs, rc: ResolvedConfig, enrollments: DataFrame, profile: DataFrame,
                                run_time: dt.datetime | None = None) -> DataFrame:
    """Per week since enrolling, the share of students still without a numbered practice test.

    This is the Kaplan-Meier estimate: a student whose access ended, or who is still studying at ``run_time``
    (default: the latest load), counts among those at risk until then and not as someone who never takes one.
    """
    now = wall_clock(run_time) if run_time else inputs["activities"].select(F.max("loaded_at")).scalar()
    students = profile.where(F.col("student_id").isNotNull()).select(
        "student_id", F.col("enroll_start_date").alias("start"), F.least("enroll_exp_date", now).alias("end")
    ).where(F.col("start") <= F.col("end"))
    tests = eligible_completions(inputs, rc, enrollments).where(
        is_practice_test(F.col("activity_name"), rc.settings.practice_test_pattern)
    ).join(students, "student_id").where(F.col("date_completed").between(F.col("start"), F.col("end")))
    first = tests.groupBy("student_id").agg(F.min("date_completed").alias("first_test"))
    weeks = students.join(first, "student_id", "left").groupBy(
        F.floor(whole_days_between(F.coalesce("first_test", "end"), F.col("start")) / 7).alias("week_no")
    ).agg(F.count(F.lit(1)).alias("stopped"), F.count("first_test").alias("first_tests"))
    # From here on there is one row per week.
    every = weeks.agg(F.max("week_no").alias("last")).select(F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("week_no"))
    filled = every.join(weeks, "week_no", "left").na.fill(0)
    onwards = Window.orderBy("week_no").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("week_no").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = filled.withColumn("at_risk", F.sum("stopped").over(onwards))
    return at_risk.select("week_no", "at_risk", "first_tests", F.product(1 - F.col("first_tests") / F.col("at_risk")).over(so_far).alias("share_without"))


def exam_pairs(milestones: DataFrame) -> DataFrame:
    """Students with scores at the diagnostic and a later final exam: score, gain, and the time in between."""
    taken, final = F.col("diagnostics_date_created"), F.col("final_date_created")
    return milestones.where(final > taken).select(
        "student_id", taken.alias("since"), final.alias("before"), F.col("diagnostics_score_value").alias("score"),
        (F.col("final_score_value") - F.col("diagnostics_score_value")).alias("gain"),
    ).where(F.col("gain").isNotNull())


def done_between_exams(inputs: Inputs, rc: ResolvedConfig, enrollments: DataFrame, pairs: DataFrame,
                       config: ReportConfig) -> DataFrame:
    """The different activities that each of these students did between the two exams, with their gain."""
    exams = dict(config.milestones)
    return eligible_completions(inputs, rc, enrollments).where(
        ~F.col("activity_name").isin(exams["diagnostics"], exams["final"])
    ).join(pairs, "student_id").where(
        (F.col("date_completed") >= F.col("since")) & (F.col("date_completed") < F.col("before"))
    ).select("activity_name", "student_id", "gain").distinct()


def activity_score_gain(inputs: Inputs, rc: ResolvedConfig, enrollments: DataFrame, milestones: DataFrame,
                        config: ReportConfig) -> DataFrame:
    """Mean gain from diagnostic to final exam of students who did each activity in between, and of the others."""
    gains = exam_pairs(milestones)
    everyone = gains.select(F.struct(F.count(F.lit(1)).alias("n"), F.sum("gain").alias("gain"))).scalar()
    did = done_between_exams(inputs, rc, enrollments, gains, config)
    per = did.groupBy(F.col("activity_name").alias("sequence_name")).agg(
        F.count(F.lit(1)).alias("students_with"), F.sum("gain").alias("gain_with")
    ).withColumn("students_without", everyone["n"] - F.col("students_with"))
    return per.select(
        "sequence_name", "students_with", (F.col("gain_with") / F.col("students_with")).alias("mean_gain_with"),
        "students_without",
        F.try_divide(everyone["gain"] - F.col("gain_with"), F.col("students_without")).alias("mean_gain_without"))
