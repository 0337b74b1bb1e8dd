"""Delivery round trips: stored tables, reruns, emptied destinations and CSV snapshots."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cohortlens import jobs


def _state(spark, target):
    out = {}
    for o in ("report", "detail"):
        df = spark.read.parquet(os.path.join(target, o))
        out[o] = sorted((r.destination_id, r.student_id) for r in df.select("destination_id", "student_id").collect())
    return out


def test_delivery_stores_routed_rows_and_reruns_to_the_same_state(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "delivery")
    run_time = dt.datetime(2026, 3, 2, 4, 30)
    first = sorted(tuple(r) for r in jobs.progress_report_delivery(spark, sf001, target, run_time).collect())
    state = _state(spark, target)
    again = sorted(tuple(r) for r in jobs.progress_report_delivery(spark, sf001, target, run_time).collect())
    assert first == again
    assert state == _state(spark, target)
    routed = jobs.routed_student_report(spark, sf001)
    want = {}
    for r in routed.groupBy("destination_id").count().collect():
        want[(r.destination_id, "report")] = r["count"]
    for r in jobs.routed_activity_detail(spark, sf001).groupBy("destination_id").count().collect():
        want[(r.destination_id, "detail")] = r["count"]
    for dest, output, n in first:
        assert n == want.get((dest, output), 0)
    assert {d for d, _, _ in first} == {r.destination_id for r in jobs.destination_routes(spark, sf001).collect()}
    snap = os.path.join(target, "snapshots", "run_stamp=20260301_2330")
    assert os.path.isdir(os.path.join(snap, "report")) and os.path.isdir(os.path.join(snap, "detail"))
    back = spark.read.option("header", True).csv(os.path.join(snap, "report"))
    items = jobs.checklist_items(spark, sf001).where("checklist = 'videos'").count()
    assert {"student_id", "First Name", "# Enrollments", f"# of Videos out of {items}"} <= set(back.columns)
    assert not {"first_name", "enrollment_count", "videos_done"} & set(back.columns)
    assert back.count() == sum(n for _, o, n in first if o == "report")


def test_a_destination_without_rows_is_emptied(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "delivery")
    stale = spark.createDataFrame([("dest_gone", 1)], "destination_id string, student_id long")
    stale.write.partitionBy("destination_id").parquet(os.path.join(target, "report"))
    jobs.progress_report_delivery(spark, sf001, target, dt.datetime(2026, 1, 1))
    stored = spark.read.parquet(os.path.join(target, "report"))
    assert stored.where(F.col("destination_id") == "dest_gone").count() == 0


def test_export_text_has_no_nulls_and_joined_lists(spark, sf001):
    text = jobs.report_export_text(spark, sf001)
    assert all(f.dataType.simpleString() == "string" for f in text.schema.fields)
    nulls = text.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in text.columns]).first()
    assert all(v == 0 for v in nulls)
    sample = text.where(F.col("enrollment_count") == "2").select("enrollment_ids").first()
    assert sample is None or ", " in sample.enrollment_ids
