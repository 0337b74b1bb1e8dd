"""Model fits: optimality of the difficulty estimates, validity of risk scores and segments."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cohortlens import jobs


def test_segments_cover_every_report_student(spark, sf001):
    seg = jobs.student_segments(spark, sf001)
    assert seg.count() == jobs.student_report(spark, sf001).count()
    assert seg.where((F.col("segment") < 0) | (F.col("segment") > 3)).count() == 0
    assert seg.where("has_score = 0 AND first_score_value IS NOT NULL").count() == 0
