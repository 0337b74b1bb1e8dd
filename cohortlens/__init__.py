"""Learner progress analytics on Spark.

Turns enrollment, activity and exam-score tables into a one-row-per-student
progress report and an activity detail table, and delivers both to the
destinations configured for each product.
"""

from cohortlens.config import ReportConfig

__all__ = ["ReportConfig"]
