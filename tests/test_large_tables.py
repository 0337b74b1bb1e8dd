"""Steps over the activity table keep their memory small when the table is large or one student is very busy."""

import pytest

from cohortlens.jobs import Run
from cohortlens.plans import quality
from cohortlens.sources.tables import Inputs


@pytest.fixture
def no_broadcast(spark):
    """Plan small tables as large ones are planned."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_activities_of_a_busy_enrollment_are_not_sorted(spark, sf001, no_broadcast):
    assert "ShuffledHashJoin [enrollment_id" in plan_of(Run(spark, sf001).parts.eligible)


def test_activities_are_not_gathered_by_student_for_the_detail(spark, sf001, no_broadcast):
    run = Run(spark, sf001)
    for detail in (run.parts.detail, run.routed_detail()):
        plan = plan_of(detail)
        assert "Union" in plan
        assert "hashpartitioning(student_id" not in plan[:plan.index("Union")]


def test_equal_rows_meet_before_they_are_combined(spark, sf001):
    activities = Inputs(spark, sf001)["activities"]
    for df in (quality.activity_dedup(Inputs(spark, sf001)), quality.load_counts(activities, "activities")):
        plan = plan_of(df)
        assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning(activity_id")


def test_repeats_are_counted_whatever_form_fractions_have(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, "a", None), (1, "a", None), (2, "a", 0.0)]
    df = spark.createDataFrame(rows, "score_id long, score_name string, score_value double").selectExpr(
        "score_id", "1L AS activity_id", "'x' AS history_db_id", "score_name", "score_value")
    counted = quality.load_counts(df, "scores").first()
    assert (counted.rows_read, counted.rows_repeated) == (5, 2)
