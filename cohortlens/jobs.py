"""Runnable jobs: one function per report table, each taking (spark, source_dir).

``source_dir`` is the folder holding one ``<table>.parquet`` per input. Every
job reads the inputs with their declared schemas, resolves the configuration
tables once and returns a lazy DataFrame; jobs that store tables also write
them and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.plans import cohorts, delivery, extracts, report, routing, settings
from cohortlens.plans.report import ReportParts
from cohortlens.session import cut_lineage, output_root
from cohortlens.sources.tables import Inputs, table_path


class Run:
    """One report run over a source folder: inputs, resolved configuration, shared parts."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 config: ReportConfig = DEFAULT_CONFIG, inputs: Inputs | None = None,
                 materialize: bool = False):
        self.spark = spark
        self.inputs = inputs or Inputs(spark, source_dir)
        self.config = config
        # Jobs assembling many blocks materialise the shared parts once; single-block jobs run as one plan.
        self.materialize = materialize
        self._rc = None
        self._parts = None
        self._cache: dict[str, DataFrame] = {}

    @property
    def rc(self) -> settings.ResolvedConfig:
        if self._rc is None:
            self._rc = settings.resolve(self.inputs, self.config)
        return self._rc

    @property
    def parts(self) -> ReportParts:
        if self._parts is None:
            self._parts = report.build_parts(self.inputs, self.rc, self.materialize)
        return self._parts

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def profile(self) -> DataFrame:
        return self._memo("profile", lambda: report.student_profile(self.parts.enrollments))

    def first_completions(self) -> DataFrame:
        return self._memo("first", lambda: report.first_completions(self.parts.eligible, self.inputs))

    def category_counts(self) -> DataFrame:
        return self._memo("counts", lambda: report.activity_category_counts(self.first_completions(), self.rc))

    def summary(self) -> DataFrame:
        return self._memo("summary", lambda: report.activity_summary(self.profile(), self.category_counts(), self.rc))

    def milestones(self) -> DataFrame:
        return self._memo("milestones", lambda: report.milestone_scores(
            self.parts.attempts, self.parts.students, self.rc))

    def earliest(self) -> DataFrame:
        return self._memo("earliest", lambda: report.earliest_primary_enrollment(self.parts.enrollments))

    def student_report(self) -> DataFrame:
        return self._memo("report", lambda: report.student_report(self.parts, self.inputs))

    def route_codes(self) -> DataFrame:
        return self._memo("route_codes", lambda: settings.route_codes(self.inputs))

    def routed_report(self) -> DataFrame:
        return self._memo("routed_report", lambda: routing.routed_student_report(
            self.summary(), self.earliest(), self.route_codes()))

    def detail_pairs(self) -> DataFrame:
        return self._memo("pairs", lambda: routing.detail_destinations(self.parts.enrollments, self.route_codes()))

    def routed_detail_rows(self) -> DataFrame:
        return self._memo("routed_detail_rows", lambda: routing.routed_detail_rows(
            self.parts.enrollments, self.detail_pairs(), self.inputs, self.rc))

    def routed_detail(self) -> DataFrame:
        return self._memo("routed_detail", lambda: routing.routed_activity_detail(self.routed_detail_rows()))


# Configuration

def resolve_date_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrollment window bounds from the first row of the window table."""
    return settings.resolve_date_window(Inputs(spark, source_dir))


def active_product_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active primary and companion codes that scope every report."""
    return settings.active_product_codes(Inputs(spark, source_dir))


def destination_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active primary codes grouped by the destination that receives their students."""
    return settings.destination_routes(Inputs(spark, source_dir))


def checklist_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three checklists as distinct (checklist, item_name) pairs."""
    return settings.checklist_items(Inputs(spark, source_dir))


# Cohorts and extracts

def test_account_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person, whether the test-account e-mail rule keeps them."""
    return cohorts.test_account_filter(Inputs(spark, source_dir), DEFAULT_CONFIG)


def cancelled_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollments removed from the strict cohort by a cancellation transaction."""
    return cohorts.cancelled_enrollments(Inputs(spark, source_dir), DEFAULT_CONFIG)


def enrollment_cohort_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity-side cohort: in-scope enrollments without dropped, frozen or cancelled ones."""
    r = Run(spark, source_dir)
    return cohorts.enrollment_cohort_strict(r.inputs, r.rc)


def enrollment_cohort_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score-side cohort: in-scope enrollments with no status or cancellation test."""
    r = Run(spark, source_dir)
    return cohorts.enrollment_cohort_lenient(r.inputs, r.rc)


def enrollments_without_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-scope purchases with no access grant."""
    r = Run(spark, source_dir)
    return cohorts.enrollments_without_access(r.inputs, r.rc)


def activity_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict cohort rows with each completed activity."""
    return Run(spark, source_dir).parts.extract


def score_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled scores of completed attempts for the lenient cohort, both stores."""
    return Run(spark, source_dir).parts.scores


def unified_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both score stores as one typed table."""
    return extracts.unified_scores(Inputs(spark, source_dir))


# Report blocks

def eligible_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary rows plus companion rows of students who hold a primary product."""
    return Run(spark, source_dir).parts.eligible


def student_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One identity and enrollment summary row per eligible student."""
    return Run(spark, source_dir).profile()


def first_completions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest post-enrollment completion of each activity per student, with category."""
    return Run(spark, source_dir).first_completions()


def activity_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct activities completed since enrolling, per category and student."""
    return Run(spark, source_dir).category_counts()


def activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile plus category counts: the activity half of the report."""
    return Run(spark, source_dir).summary()


def primary_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """All primary codes and enrollment ids per student."""
    return report.primary_code_lists(Run(spark, source_dir).parts.enrollments)


def activity_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every eligible row with category and the student's primary lists."""
    return Run(spark, source_dir).parts.detail


def companion_class_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest completion on a companion class product per student."""
    r = Run(spark, source_dir)
    return report.companion_class_date(r.parts.eligible, r.rc)


def checklist_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct checklist items found in each student's detail."""
    r = Run(spark, source_dir)
    return report.checklist_coverage(r.parts.eligible, r.parts.students, r.inputs, r.rc)


def first_exam_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """First completed scored attempt at each exam per eligible student."""
    return Run(spark, source_dir).parts.attempts


def practice_test_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different numbered practice tests with a first attempt, per detail student."""
    r = Run(spark, source_dir)
    return report.practice_test_count(r.parts.attempts, r.parts.students, r.rc)


def milestone_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-attempt measures of the four milestone exams per detail student."""
    return Run(spark, source_dir).milestones()


def first_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest-created first attempt per student."""
    r = Run(spark, source_dir)
    return report.first_score(r.parts.attempts, r.rc)


def best_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest-scoring first attempt per student."""
    r = Run(spark, source_dir)
    return report.best_score(r.parts.attempts, r.rc)


def earliest_primary_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest primary enrollment per student, as routing lists."""
    return Run(spark, source_dir).earliest()


def student_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship one-row-per-student progress report."""
    return Run(spark, source_dir, materialize=True).student_report()


# Routing and delivery

def routed_student_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destinations receiving each student's report row."""
    return Run(spark, source_dir).routed_report()


def routed_activity_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destinations receiving each detail row."""
    return Run(spark, source_dir).routed_detail()


def detail_without_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destinations getting detail for students whose report row they do not get."""
    r = Run(spark, source_dir, materialize=True)
    return routing.detail_without_report(r.routed_report(), r.routed_detail())


def destination_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students and rows per destination and output."""
    r = Run(spark, source_dir, materialize=True)
    return routing.destination_summary(
        settings.destination_routes(r.inputs), r.routed_report(), r.routed_detail()
    )


def deliver(run: Run, target: str, run_time: dt.datetime) -> DataFrame:
    """Build the report and detail once, store both per destination and snapshot them as CSV.

    Returns one row per (destination, output) with the rows now stored.
    """
    spark = run.spark
    rc = run.rc
    destinations = settings.destination_routes(run.inputs).select("destination_id")
    full_report = cut_lineage(run.student_report())
    report_rows = full_report.join(run.routed_report().select("destination_id", "student_id"), "student_id")
    delivery.write_destination_tables(report_rows, run.routed_detail_rows(), target)
    stored = {o: delivery.read_if_present(spark, os.path.join(target, o)) for o in delivery.OUTPUTS}
    stamp = delivery.run_stamp(run_time, rc.settings.run_stamp_shift_hours, rc.settings.run_stamp_format)
    delivery.write_csv_snapshot(spark, target, stamp, {o: df for o, df in stored.items() if df is not None}, destinations,
                                settings.export_headers(run.inputs, run.config))
    counts = {o: delivery.stored_counts(spark, os.path.join(target, o)) for o in delivery.OUTPUTS}
    return delivery.counts_per_destination(destinations, counts)


def progress_report_delivery(spark: SparkSession, source_dir: str, target: str | None = None,
                             run_time: dt.datetime | None = None) -> DataFrame:
    """The whole job: extract, build, store per destination and snapshot.

    ``target`` defaults to a folder under the session's output root and
    ``run_time`` to now.
    """
    target = target or os.path.join(output_root(spark), "delivery")
    run_time = run_time or dt.datetime.now().replace(second=0, microsecond=0)
    return deliver(Run(spark, source_dir, materialize=True), target, run_time)


def report_csv_snapshot(spark: SparkSession, source_dir: str, target: str | None = None,
                        run_time: dt.datetime | None = None) -> DataFrame:
    """Write a per-run CSV copy of every destination's report and detail."""
    target = target or os.path.join(output_root(spark), "snapshot")
    run_time = run_time or dt.datetime.now().replace(second=0, microsecond=0)
    run = Run(spark, source_dir, materialize=True)
    rc = run.rc
    report_rows = run.student_report().join(
        run.routed_report().select("destination_id", "student_id"), "student_id")
    stamp = delivery.run_stamp(run_time, rc.settings.run_stamp_shift_hours, rc.settings.run_stamp_format)
    return delivery.write_csv_snapshot(spark, target, stamp, {"report": report_rows, "detail": run.routed_detail_rows()},
                                       settings.destination_routes(run.inputs).select("destination_id"),
                                       settings.export_headers(run.inputs, run.config))


def report_export_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The student report as text cells: blanks for missing values, lists joined."""
    return delivery.as_text(Run(spark, source_dir, materialize=True).student_report())


def changed_report_rows(spark: SparkSession, source_dir: str, last_run: dt.datetime = dt.datetime(2026, 10, 1),
                        last_digests: str | None = None, target: str | None = None) -> DataFrame:
    """The report rows that differ from the last delivery, which are all that destinations need.

    ``last_digests`` is the ``digests`` folder left by the last run. Without one, the last delivery is rebuilt from the
    rows that the tables held at ``last_run``. New and changed rows are stored in full in ``target``, a new folder.
    """
    from cohortlens.plans import changes

    def delivered(inputs: Inputs) -> DataFrame:
        r = Run(spark, inputs=inputs, materialize=True)
        return changes.delivered_rows(r.student_report(), r.routed_report())

    inputs = Inputs(spark, source_dir)
    if last_digests:
        last = spark.read.parquet(last_digests)
    else:
        then = inputs
        for table, arrival in (("activities", "loaded_at"), ("purchases", "created_on")):
            known = F.col(arrival).isNull() | (F.col(arrival) <= F.lit(last_run))
            then = then.with_table(table, inputs[table].where(known))
        last = changes.row_digests(delivered(then))
    target = target or os.path.join(output_root(spark), f"changed_report_rows-{uuid.uuid4().hex}")
    return changes.write_changes(cut_lineage(delivered(inputs)), last, target)


# Data quality

def input_load_validation(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Schema-checked load of every raw input with accepted, quarantined and repeated row counts.

    Quarantined rows are written aside under ``quarantine_dir`` (default: the
    session's output root).
    """
    from cohortlens.plans import quality

    quarantine_dir = quarantine_dir or os.path.join(output_root(spark), "quarantine")
    return quality.input_load_validation(Inputs(spark, source_dir), quarantine_dir)


def config_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems in the hand-kept configuration tables."""
    from cohortlens.plans import quality

    return quality.config_validation(Inputs(spark, source_dir))


def activity_dedup(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the activity table without reload copies and return it as stored."""
    from cohortlens.plans import quality

    target = target or os.path.join(output_root(spark), "activities_dedup")
    quality.activity_dedup(Inputs(spark, source_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def orphan_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activities whose enrollment is missing or unknown."""
    from cohortlens.plans import quality

    return quality.orphan_activities(Inputs(spark, source_dir))


def late_loaded_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity rows loaded more than two days after they happened."""
    from cohortlens.plans import quality

    return quality.late_loaded_activities(Inputs(spark, source_dir))


def score_store_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled scores carried by both stores, compared."""
    from cohortlens.plans import quality

    return quality.score_store_reconciliation(Inputs(spark, source_dir))


def rescored_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts carrying one score name more than once in the current store."""
    from cohortlens.plans import quality

    return quality.rescored_attempts(Inputs(spark, source_dir))


def shared_student_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Student numbers held by more than one person profile."""
    from cohortlens.plans import quality

    return quality.shared_student_ids(Inputs(spark, source_dir))


def activities_without_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict-cohort enrollments with no completed activity."""
    from cohortlens.plans import quality

    r = Run(spark, source_dir)
    return quality.activities_without_completion(
        cohorts.enrollment_cohort_strict(r.inputs, r.rc), r.inputs, r.rc.settings.completed_status)


def unmapped_activity_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity names in eligible rows that no lookup row maps to a category."""
    from cohortlens.plans import quality

    r = Run(spark, source_dir)
    return quality.unmapped_activity_names(r.parts.eligible, r.inputs)


def activity_name_suggestions(spark: SparkSession, source_dir: str, max_distance: int = 2) -> DataFrame:
    """For each activity name without a category, the lookup names it was probably meant to be."""
    from cohortlens.plans import quality

    return quality.activity_name_suggestions(unmapped_activity_names(spark, source_dir), Inputs(spark, source_dir), max_distance)


def load_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which unusually few or many activity rows reached the warehouse."""
    from cohortlens.plans import quality

    return quality.load_anomalies(Inputs(spark, source_dir)["activities"])


def score_store_migration(spark: SparkSession, source_dir: str, target: str | None = None,
                          run_time: dt.datetime | None = None) -> DataFrame:
    """Every legacy score with its right value and what its migrated copy needed.

    The finished copies, and legacy rows that can't be read, are stored in ``target``, a new folder.
    """
    from cohortlens.plans import migration

    inputs = Inputs(spark, source_dir)
    target = target or os.path.join(output_root(spark), f"migrated_scores-{uuid.uuid4().hex}")
    return migration.migrate_scores(inputs["legacy_scores"], inputs["migrated_scores"], run_time or dt.datetime.now(), target)


def activity_change_merge(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The activity table after all changes of its change log, read as a stream.

    Deliveries may come as files of their own: all whose names begin with ``activity_changes`` are read. ``target`` is a
    new folder for the merged table, the changes set aside and the stream's progress.
    """
    from cohortlens.streaming import feeds, merges

    target = target or os.path.join(output_root(spark), f"current_activities-{uuid.uuid4().hex}")
    merges.start_activity_table(Inputs(spark, source_dir)["activities"], f"{target}/activities")
    changes = feeds.read_feed(spark, table_path(source_dir, "activity_changes*"), "activity_changes")
    merges.merge_activity_changes(changes, f"{target}/activities", f"{target}/set_aside", f"{target}/progress").awaitTermination()
    return merges.read_activity_table(spark, f"{target}/activities").select(
        "activity_id", "history_db_id", "enrollment_id", "activity_name", "activity_type", "status", "date_created", "date_completed")


def pre_enrollment_completions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completions dated before their enrollment, per student."""
    from cohortlens.plans import quality

    return quality.pre_enrollment_completions(Run(spark, source_dir).parts.eligible)


def class_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per class code, strict-cohort students and eligible students."""
    from cohortlens.plans import quality

    r = Run(spark, source_dir)
    return quality.class_rosters(cohorts.enrollment_cohort_strict(r.inputs, r.rc), r.parts.students)


def test_user_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student, scored attempts flagged as possible test users."""
    from cohortlens.plans import quality

    return quality.test_user_scores(Run(spark, source_dir).parts.scores)


def report_inclusion_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every enrollment in a listed product, with the rules that keep it out of the student report."""
    from cohortlens.plans import quality

    r = Run(spark, source_dir)
    return quality.report_inclusion_audit(r.inputs, r.rc, r.parts.enrollments)


def shared_account_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollments that several people use at once."""
    from cohortlens.plans import quality

    return quality.shared_account_detection(Inputs(spark, source_dir))


# Analyses

def milestone_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per routing product, report students reaching each milestone exam."""
    from cohortlens.plans import insights

    r = Run(spark, source_dir)
    return insights.milestone_funnel(r.summary(), r.earliest(), r.milestones(), r.rc.settings)


def score_improvement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnostic-to-final score gain per student with both."""
    from cohortlens.plans import insights

    return insights.score_improvement(Run(spark, source_dir).milestones())


def retake_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retake frequency and best-retake gain per exam."""
    from cohortlens.plans import insights

    r = Run(spark, source_dir, materialize=True)
    return insights.retake_analysis(r.parts.scores, r.parts.attempts, r.parts.students)


def checklist_completion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of detail students who have done each checklist item."""
    from cohortlens.plans import insights

    r = Run(spark, source_dir)
    return insights.checklist_completion_rates(r.parts.eligible, r.parts.students, settings.checklist_items(r.inputs))


def weekly_active_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct students completing something in each calendar week."""
    from cohortlens.plans import insights

    return insights.weekly_active_students(Run(spark, source_dir).parts.eligible)


def student_engagement_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report student: start speed, last activity and active days."""
    from cohortlens.plans import insights

    r = Run(spark, source_dir)
    return insights.student_engagement_timeline(r.profile(), r.parts.eligible)


def inactive_students(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None,
                      days: int = 14) -> DataFrame:
    """Report students without a completion in the last ``days`` before ``run_time`` (default now)."""
    from cohortlens.plans import insights

    r = Run(spark, source_dir)
    run_time = run_time or dt.datetime.now()
    timeline = insights.student_engagement_timeline(r.profile(), r.parts.eligible)
    return insights.inactive_students(r.profile(), timeline, run_time, days)


def exam_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of first-attempt scores on each milestone exam."""
    from cohortlens.plans import insights

    r = Run(spark, source_dir)
    return insights.exam_score_distribution(spark, r.milestones(), r.rc.settings)


def product_enrollment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly enrollments, buyers, cancellations and net billing per product."""
    from cohortlens.plans import insights

    inputs = Inputs(spark, source_dir)
    return insights.product_enrollment_summary(
        inputs["purchases"], inputs["products"], inputs["purchase_transactions"], DEFAULT_CONFIG.cancel_code)


def activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study sessions per student, split by thirty quiet minutes."""
    from cohortlens.plans import insights

    return insights.activity_sessions(Run(spark, source_dir).parts.eligible)


def person_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person profiles grouped by shared student number or e-mail."""
    from cohortlens.plans import insights

    return insights.person_identity_clusters(Inputs(spark, source_dir)["persons"])


def approx_students_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct students per product, exact for small ones."""
    from cohortlens.plans import insights

    return insights.approx_students_per_product(Run(spark, source_dir).parts.enrollments)


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of first-attempt scores per exam."""
    from cohortlens.plans import insights

    return insights.approx_score_quantiles(Run(spark, source_dir).parts.attempts)


def final_score_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of the final milestone score on the diagnostic one."""
    from cohortlens.plans import insights

    return insights.final_score_prediction(Run(spark, source_dir).milestones())


def progress_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's category counts after every day of loads that changed them."""
    from cohortlens.plans import progress

    r = Run(spark, source_dir)
    return progress.progress_history(r.inputs, r.rc, r.parts.enrollments)


def enrollment_retention(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Share of each start month's students still studying, week by week after they enrolled."""
    from cohortlens.plans import progress

    r = Run(spark, source_dir)
    return progress.enrollment_retention(r.inputs, r.rc, r.parts.enrollments, run_time)


def activity_score_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score gains of students who did an activity between the two exams, beside those of the others."""
    from cohortlens.plans import progress

    r = Run(spark, source_dir)
    milestones = cut_lineage(r.milestones())
    return progress.activity_score_gain(r.inputs, r.rc, r.parts.enrollments, milestones, r.config)


def matched_activity_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score gains of students who did an activity, beside those of similar students who didn't."""
    from cohortlens.plans import matching, progress

    r = Run(spark, source_dir)
    pairs = cut_lineage(progress.exam_pairs(r.milestones()))
    return matching.matched_activity_gain(pairs, progress.done_between_exams(r.inputs, r.rc, r.parts.enrollments, pairs, r.config))


def score_as_of_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every activity with the exam score its student had last reached when starting it."""
    from cohortlens.plans import progress

    parts = Run(spark, source_dir).parts
    return progress.score_as_of_activity(parts.eligible, parts.scores)


def time_to_first_practice_test(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Share of students still without a practice test, week by week after they enrolled."""
    from cohortlens.plans import progress

    r = Run(spark, source_dir)
    return progress.time_to_first_practice_test(r.inputs, r.rc, r.parts.enrollments, r.profile(), run_time)


def students_by_any_period(spark: SparkSession, source_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Different students active in every span of months, per product and overall.

    The summaries of days that answer any other span too are stored in ``summaries_path``, a new folder.
    """
    from cohortlens.plans import periods

    summaries_path = summaries_path or os.path.join(output_root(spark), f"active_students-{uuid.uuid4().hex}")
    periods.active_student_summaries(Run(spark, source_dir).parts.eligible).write.parquet(summaries_path)
    return periods.students_by_months(spark.read.parquet(summaries_path))


def common_study_paths(spark: SparkSession, source_dir: str, min_score: float = 155, min_share: float = 0.02) -> DataFrame:
    """Orders of activities that many students followed before a good final score."""
    from cohortlens.plans import paths

    r = Run(spark, source_dir)
    return paths.common_study_paths(r.milestones(), r.first_completions(), min_score, min_share)


# Models

def next_activity_recommendations(spark: SparkSession, source_dir: str, quality_path: str | None = None) -> DataFrame:
    """The ten activities each student is likeliest to do next.

    How often held-out activities are found is stored in ``quality_path``, a new folder.
    """
    from cohortlens.plans import paths

    first = cut_lineage(Run(spark, source_dir).first_completions())
    quality_path = quality_path or os.path.join(output_root(spark), f"recommendation_quality-{uuid.uuid4().hex}")
    paths.recommendation_quality(first).write.parquet(quality_path)
    return paths.next_activities(first)


def exam_difficulty_estimates(spark: SparkSession, source_dir: str, abilities_path: str | None = None) -> DataFrame:
    """Exam difficulties from first-attempt correct counts; student abilities written aside."""
    from cohortlens.plans import models

    difficulty, ability = models.exam_difficulty(Run(spark, source_dir).parts.attempts)
    abilities_path = abilities_path or os.path.join(output_root(spark), "student_abilities")
    ability.write.mode("overwrite").parquet(abilities_path)
    return difficulty


def drop_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop risk of every open enrollment, learned from past enrollments' statuses.

    Every row carries ``heldout_auc``, how well the model ranked past enrollments kept from training.
    """
    from cohortlens.plans import models

    inputs = Inputs(spark, source_dir)
    scored, evaluation = models.drop_risk(inputs["purchases"], inputs["activities"])
    return scored.withColumn("heldout_auc", F.lit(evaluation.first()["heldout_auc"]))


def student_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement segments of report students."""
    from cohortlens.plans import models

    run = Run(spark, source_dir, materialize=True)
    return models.student_segments(run.student_report(), list(run.rc.category_columns))
