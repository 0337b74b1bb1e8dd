"""Progress, retention, score gains, inclusion and shared accounts, against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.jobs import Run
from cohortlens.operators.overlaps import overlap_summary
from cohortlens.sources.tables import Inputs
from tests.test_report_rules import D, tiny_inputs

WEEK = dt.timedelta(days=7)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def eligible(spark, sf001):
    return [r for r in jobs.eligible_rows(spark, sf001).collect() if r.student_id is not None]


def test_history_agrees_with_the_counts_of_each_day(spark, sf001):
    history = jobs.progress_history(spark, sf001).persist()
    counts = [c for c in history.columns if c.endswith("_count")]
    assert rows(history.where(F.col("valid_to").isNull()).select("student_id", *counts)) == rows(
        jobs.activity_category_counts(spark, sf001).select("student_id", *counts))
    inputs = Inputs(spark, sf001)
    for day in (dt.date(2023, 9, 1), dt.date(2025, 2, 1)):
        loaded = inputs["activities"].where(F.to_date("loaded_at") <= F.lit(day))
        then = Run(spark, inputs=inputs.with_table("activities", loaded)).category_counts()
        valid = history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        assert then.count() > 0
        assert rows(valid.select("student_id", *counts)) == rows(then.select("student_id", *counts))


def test_retention_counts_observed_weeks(spark, sf001, eligible):
    now = Inputs(spark, sf001)["activities"].agg(F.max("loaded_at")).first()[0]
    starts, done = {}, defaultdict(set)
    for r in eligible:
        if r.enroll_start_date is not None:
            starts[r.student_id] = min(r.enroll_start_date, starts.get(r.student_id, r.enroll_start_date))
    for r in eligible:
        if r.date_completed is not None and r.student_id in starts:
            done[r.student_id].add((r.date_completed - starts[r.student_id]) // WEEK)
    students, active = defaultdict(int), defaultdict(int)
    for s, start in starts.items():
        for week in range((now - start) // WEEK):
            key = (start.date().replace(day=1), week)
            students[key] += 1
            active[key] += week in done[s]
    want = sorted(((*k, n, active[k], active[k] / n) for k, n in students.items()), key=repr)
    assert want and rows(jobs.enrollment_retention(spark, sf001)) == want


def test_score_gain_compares_those_who_did_an_activity_with_the_others(spark, sf001, eligible):
    gains = {
        r.student_id: (r.diagnostics_date_created, r.final_date_created, r.final_score_value - r.diagnostics_score_value)
        for r in jobs.milestone_scores(spark, sf001).collect()
        if None not in (r.diagnostics_score_value, r.final_score_value) and r.final_date_created > r.diagnostics_date_created
    }
    did = defaultdict(set)
    for r in eligible:
        if r.student_id in gains and None not in (r.sequence_name, r.date_completed):
            since, before, _ = gains[r.student_id]
            if since <= r.date_completed < before and r.sequence_name not in ("exam24pt153", "exam24pt155"):
                did[r.sequence_name].add(r.student_id)
    got = {r.sequence_name: r for r in jobs.activity_score_gain(spark, sf001).collect()}
    assert got and set(got) == set(did)
    for name, r in got.items():
        having = [gains[s][2] for s in did[name]]
        others = [g for s, (_, _, g) in gains.items() if s not in did[name]]
        assert (r.students_with, r.students_without) == (len(having), len(others))
        assert r.mean_gain_with == pytest.approx(sum(having) / len(having))
        assert r.mean_gain_without == (pytest.approx(sum(others) / len(others)) if others else None)


def test_inclusion_audit_agrees_with_the_report(spark, sf001):
    audit = jobs.report_inclusion_audit(spark, sf001).collect()
    reported = {e for r in jobs.student_profile(spark, sf001).collect() for e in r.enrollment_ids}
    assert {r.enrollment_id for r in audit if r.in_report} == reported
    assert all(r.in_report == (r.reasons == []) for r in audit)


def test_inclusion_audit_names_every_rule(spark):
    inputs = tiny_inputs(spark, purchases=[
        (1001, 1, 10, None, "Active", D(2024, 1, 2), D(2024, 1, 2), None, 1.0),
        (1002, 2, 20, 7, "Active", D(2024, 1, 1), D(2024, 1, 1), None, 1.0),
        (1003, 3, 20, None, "Drop", D(2024, 1, 3), D(2023, 1, 3), None, 1.0),
        (1004, 9, 20, None, None, D(2024, 1, 3), None, None, 1.0),
        (1005, 1, 99, None, "Active", D(2024, 1, 2), D(2024, 1, 2), None, 1.0),
    ], course_access=[(1, 1001, D(2024, 1, 2)), (2, 1001, D(2024, 1, 3)), (3, 1002, D(2024, 1, 1))],
        purchase_transactions=[(1, 1003, "476", -1.0, D(2024, 2, 1))])
    from cohortlens.plans import quality

    run = Run(spark, inputs=inputs)
    got = {r.enrollment_id: r.reasons for r in quality.report_inclusion_audit(inputs, run.rc, run.parts.enrollments).collect()}
    assert got == {
        1001: [], 1002: [],
        1003: ["cancelled", "email", "no_access", "no_primary", "outside_window", "status"],
        1004: ["email", "no_access", "no_primary", "no_student", "outside_window", "status"],
    }


def brute_overlaps(intervals):
    """Per key: intervals, those that overlap another, the most open at once and the first moment of that."""
    out = set()
    for key, spans in intervals.items():
        opened = {s: sum(a <= s < b for a, b in spans) for s, _ in spans}
        peak = max(opened.values())
        if peak >= 2:
            shared = sum(any(i != j and a < d and c < b for j, (c, d) in enumerate(spans)) for i, (a, b) in enumerate(spans))
            out.add((key, len(spans), shared, peak, min(s for s, n in opened.items() if n == peak)))
    return out


def test_overlaps_of_hand_worked_intervals(spark):
    def at(hour, day=1):
        return D(2024, 5, day, hour)

    spans = {
        "touching": [(at(1), at(2)), (at(2), at(3))],
        "equal": [(at(1), at(2)), (at(1), at(2)), (at(5), at(6))],
        "over midnight": [(at(20), at(4, 3)), (at(1, 3), at(2, 3)), (at(6, 3), at(7, 3))],
        "nested": [(at(1), at(9)), (at(2), at(3)), (at(4), at(8)), (at(5), at(6)), (at(9), at(10))],
    }
    df = spark.createDataFrame([(k, s, e) for k, v in spans.items() for s, e in v], "k string, s timestamp_ntz, e timestamp_ntz")
    got = {tuple(r) for r in overlap_summary(df, "k", "s", "e").collect()}
    assert got == brute_overlaps(spans) and len(got) == 3


def test_shared_accounts_on_the_test_tables(spark, sf001):
    spans = defaultdict(list)
    seen = Inputs(spark, sf001)["activities"].select(
        "enrollment_id", "activity_id", "history_db_id", "date_created", "date_completed").distinct().collect()
    for r in seen:
        if None not in (r.enrollment_id, r.date_created, r.date_completed) and r.date_completed > r.date_created:
            spans[r.enrollment_id].append((r.date_created, r.date_completed))
    got = {tuple(r) for r in jobs.shared_account_detection(spark, sf001).collect()}
    assert got and got == brute_overlaps(spans)
