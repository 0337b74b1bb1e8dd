"""Report rules on tiny hand-built tables, and laws over the test tables."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.jobs import Run
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Inputs

D = dt.datetime


def tiny_inputs(spark, **overrides):
    # Made-up people, products and activities for the test.
    rows = {
        "persons": [(1, 100, "Ana", "Lee", "ana@example.org"), (2, 100, "Bo", "Kim", "bo@example.org"),
                    (3, 300, "Cy", "Test", "c@qa-one.test+qa-two.test")],
        "products": [(10, "P1", "primary one"), (20, "C1", "companion one")],
        "course_classes": [(7, "CL-7", dt.date(2024, 1, 5))],
        "purchases": [
            (1001, 1, 10, None, "Active", D(2024, 1, 2), D(2024, 1, 2), D(2025, 1, 2), 10.0),
            (1002, 2, 20, 7, "Active", D(2024, 1, 1), D(2024, 1, 1), D(2025, 6, 1), 5.0),
            (1003, 3, 10, None, "Active", D(2024, 1, 3), D(2024, 1, 3), None, 1.0),
            (1004, 1, 10, None, "Drop", D(2024, 2, 1), D(2024, 2, 1), None, 1.0),
        ],
        "course_access": [(1, 1001, D(2024, 1, 2)), (2, 1001, D(2024, 1, 3)), (3, 1002, D(2024, 1, 1)),
                          (4, 1003, D(2024, 1, 3)), (5, 1004, D(2024, 2, 1))],
        "purchase_transactions": [(1, 1001, "100", 10.0, D(2024, 1, 2)), (2, 1002, "0476", -5.0, D(2024, 1, 9))],
        "activities": [
            (1, 1001, "21", "current", 1, "t", "video_a", "Video A", "lesson", None, "completed",
             D(2024, 1, 3), D(2024, 1, 3, 1), False, None, None, None, None, None, D(2024, 1, 3)),
            (2, 1001, "21", "current", 1, "t", "video_a", "Video A", "lesson", None, "completed",
             D(2024, 1, 1), D(2024, 1, 1, 1), False, None, None, None, None, None, D(2024, 1, 3)),
            (3, 1002, "21", "current", 2, "t", "video_b", "Video B", "lesson", None, "completed",
             D(2024, 1, 4), D(2024, 1, 4, 2), False, None, None, None, None, None, D(2024, 1, 4)),
            (4, 1001, "21", "current", 3, "t", "exam24pt153", "Diag", "test", None, "completed",
             D(2024, 1, 5), D(2024, 1, 5, 3), False, 100, 80, 80, 40, 3600, D(2024, 1, 5)),
            (5, 1001, "21", "current", 3, "t", "exam24pt153", "Diag", "test", None, "completed",
             D(2024, 1, 9), D(2024, 1, 9, 3), False, 100, 80, 80, 70, 3600, D(2024, 1, 9)),
        ],
        "scores": [(1, 4, "21", "current", "scaledScore", 140.0), (2, 5, "21", "current", "scaledScore", 170.0)],
        "legacy_scores": [],
        "product_lists": [(1, "primary", "P1", 1, "dest_a"), (2, "companion", "C1", 1, None)],
        "assignment_lookup": [(1, "video_a", "Video", "video_a", None, None),
                              (2, "video_b", "Video", "video_b", None, None),
                              (3, "video_a", "Quiz", None, None, None)],
        "date_window": [(1, "1/1/2024", "")],
    }
    rows.update(overrides)
    frames = {t: spark.createDataFrame(v, SCHEMAS[t]) for t, v in rows.items()}
    return Inputs(spark, frames=frames)


def test_hand_worked_report(spark):
    run = Run(spark, inputs=tiny_inputs(spark))
    rep = {r.student_id: r for r in run.student_report().collect()}
    # Student 100 holds two persons; the test account (student 300) is removed.
    assert set(rep) == {100}
    r = rep[100]
    # The companion enrollment starts earlier, so it leads the lists; the dropped one is absent.
    assert r.enrollment_ids == [1002, 1001]
    assert r.product_codes == ["C1", "P1"]
    assert (r.first_name, r.email) == ("Bo", "bo@example.org")
    assert r.class_codes == ["CL-7"]
    # video_a before enrollment does not count; the later completion does, with the first lookup row.
    assert r.video_count == 2 and r.quiz_count is None
    # Retakes never replace the first attempt.
    assert r.diagnostics_score_value == 140.0 and r.max_score_value == 140.0
    assert r.class_date == D(2024, 1, 4, 2)
    assert r.routing_codes == ["P1"] and r.routing_enrollment_ids == [1001]
    assert r.videos_done == 2 and r.report_rank == 1
    # Two access grants double the detail rows and a name on two lookup rows doubles its rows:
    # (2 video_a attempts x 2 lookup rows + 2 exam attempts) x 2 grants.
    detail = run.parts.detail
    assert detail.where(F.col("enrollment_id") == 1001).count() == (2 * 2 + 2) * 2


def test_a_cancellation_without_enrollment_empties_the_strict_cohort(spark):
    inputs = tiny_inputs(spark, purchase_transactions=[(9, None, "476", -1.0, D(2024, 1, 2))])
    run = Run(spark, inputs=inputs)
    assert run.parts.extract.count() == 0
    assert run.parts.scores.count() > 0


def test_report_laws_on_test_tables(spark, sf001):
    rep = jobs.student_report(spark, sf001)
    assert rep.count() == rep.select("student_id").distinct().count()
    assert rep.where(F.col("max_score_value") < F.col("first_score_value")).count() == 0
    assert rep.where(F.col("report_rank").isNull()).count() == 0


def test_shuffled_input_gives_the_same_profile(spark, sf001):
    inputs = Inputs(spark, sf001)
    shuffled = inputs.with_table("activities", inputs["activities"].repartition(7, "activity_id"))
    a = sorted(tuple(r) for r in Run(spark, inputs=inputs).profile().collect())
    b = sorted(tuple(r) for r in Run(spark, inputs=shuffled).profile().collect())
    assert a == b


def test_approximations_stay_within_bounds(spark, sf001):
    run = Run(spark, sf001)
    exact = {r.product_code: r.n for r in run.parts.eligible.where(
        F.col("product_code").isNotNull() & F.col("student_id").isNotNull()
    ).groupBy("product_code").agg(F.count_distinct("student_id").alias("n")).collect()}
    got = {r.product_code: r.students for r in jobs.approx_students_per_product(spark, sf001).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert got[code] == n if n < 100 else abs(got[code] - n) <= 0.05 * n
    values = {}
    for r in run.parts.attempts.where(F.col("score_value").isNotNull()).collect():
        values.setdefault(r.activity_name, []).append(r.score_value)
    for r in jobs.approx_score_quantiles(spark, sf001).collect():
        v = sorted(values[r.activity_name])
        assert r.n == len(v)
        for q, got_value in ((0.5, r.median), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(v) if x == got_value]
            assert ranks and min(abs(i - q * len(v)) for i in ranks) <= max(1, 0.01 * len(v)) + 1


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for df in (jobs.student_report(spark, sf001), jobs.routed_activity_detail(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_window_start_must_parse_and_blank_end_adds_five_years(spark):
    import pytest

    from cohortlens.plans import settings

    leap = tiny_inputs(spark, date_window=[(2, "2024-02-29", None), (5, "garbage", "1/1/2020")])
    rc = settings.resolve(leap)
    assert (rc.window_start, rc.window_end) == (dt.date(2024, 2, 29), dt.date(2029, 2, 28))
    bad = tiny_inputs(spark, date_window=[(1, "  not a date ", "")])
    with pytest.raises(Exception, match="does not parse"):
        settings.resolve(bad)


def test_unreadable_window_end_is_an_error(spark):
    import pytest

    from cohortlens.plans import settings

    with pytest.raises(Exception, match="end does not parse"):
        settings.resolve(tiny_inputs(spark, date_window=[(1, "1/1/2024", "31/12/2024")]))


def test_hand_worked_cohorts_and_extracts(spark):
    run = Run(spark, inputs=tiny_inputs(
        spark,
        legacy_scores=[(6, "17", "scaledScore", "\t151.0 "), (6, "17", "rawScore", "9")],
        activities=[
            (4, 1001, "21", "current", 3, "t", "exam", "Exam", "test", None, "completed",
             D(2024, 1, 5), D(2024, 1, 5, 3), False, 100, 80, 80, 40, 3600, D(2024, 1, 5)),
            (6, 1004, "17", "legacy", 3, "t", "exam", "Exam", "test", None, "completed",
             D(2024, 3, 5), D(2024, 3, 5, 3), False, 100, 80, 80, 40, 3600, D(2024, 3, 5)),
            (7, 1002, "21", "current", 3, "t", "exam", "Exam", "test", None, "started",
             D(2024, 1, 5), None, False, None, None, None, None, None, D(2024, 1, 5)),
        ],
    ))
    # 1001 has two access grants, 1003 is a test account and 1004 was dropped; 1002's code 0476 is no cancellation.
    extract = sorted((r.enrollment_id, r.product_code, r.class_code, r.sequence_id) for r in run.parts.extract.collect())
    assert extract == [(1001, "P1", None, 4), (1001, "P1", None, 4), (1002, "C1", "CL-7", None)]
    # Scores keep the dropped enrollment and read legacy text; other score names stay out.
    scores = sorted((r.enrollment_id, r.activity_id, r.score_name, r.score_value) for r in run.parts.scores.collect())
    assert scores == [(1001, 4, "scaledScore", 140.0), (1001, 4, "scaledScore", 140.0), (1004, 6, "scaledScore", 151.0)]
