"""Changed report rows, against plain comparison of two deliveries."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.jobs import Run
from cohortlens.sources.tables import Inputs

D = dt.datetime


def _delivered(spark, inputs):
    run = Run(spark, inputs=inputs, materialize=True)
    rows = {r.student_id: r.asDict() for r in run.student_report().drop("report_rank").collect()}
    return {(r.destination_id, r.student_id): rows[r.student_id] for r in run.routed_report().collect()}


def test_changes_turn_the_last_delivery_into_the_present_one(spark, sf001, scratch_dir):
    day = D(2025, 3, 1)
    got = {(r.destination_id, r.student_id): r.change for r in jobs.changed_report_rows(
        spark, sf001, last_run=day, target=f"{scratch_dir}/first").collect()}
    inputs = Inputs(spark, sf001)
    activities = inputs["activities"].where(F.col("loaded_at").isNull() | (F.col("loaded_at") <= F.lit(day)))
    purchases = inputs["purchases"].where(F.col("created_on").isNull() | (F.col("created_on") <= F.lit(day)))
    last = _delivered(spark, inputs.with_table("activities", activities).with_table("purchases", purchases))
    present = _delivered(spark, inputs)
    want = {k: "new" if k not in last else "removed" if k not in present else "changed"
            for k in last.keys() | present.keys() if last.get(k) != present.get(k)}
    assert got == want and {"new", "changed"} <= set(want.values())
    sent = {(r.destination_id, r.student_id): r for r in spark.read.parquet(f"{scratch_dir}/first/rows").collect()}
    assert sent.keys() == {k for k, change in want.items() if change != "removed"}
    assert all(r.email == present[k]["email"] and r.enrollment_ids == present[k]["enrollment_ids"] for k, r in sent.items())
    # The digests it left behind are the base of the next run, which finds nothing new.
    again = jobs.changed_report_rows(spark, sf001, last_digests=f"{scratch_dir}/first/digests", target=f"{scratch_dir}/second")
    assert again.count() == 0 and not glob.glob(f"{scratch_dir}/second/rows/destination_id=*")
