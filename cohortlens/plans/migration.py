"""Legacy scores moved into the current store's form, so that one store is left to read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import parse_decimal
from cohortlens.operators.ordering import global_row_number
from cohortlens.session import cut_lineage

SCORE = ["activity_id", "history_db_id", "score_name"]


def unreadable_scores(legacy: DataFrame) -> DataFrame:
    """Legacy rows whose value is no number, once each."""
    return legacy.where(parse_decimal(F.col("score_value")).isNull()).distinct()


def compare_with_copies(legacy: DataFrame, copies: DataFrame) -> DataFrame:
    """Every score with its right value and what its copy needs.

    ``action`` is ``added`` (no copy yet), ``kept``, ``corrected`` (the copy differs or is NULL) or ``unverified`` (no
    readable original, so the copy's value stands). Of several copies the latest counts. ``score_id`` and
    ``migrated_at`` are the copy's.
    """
    originals = legacy.select(*SCORE, parse_decimal(F.col("score_value")).alias("original")).where(F.col("original").isNotNull())
    # Repeated rows are equal, so any of them will do.
    originals = originals.groupBy(*SCORE).agg(F.max("original").alias("original"))
    copies = copies.groupBy(*SCORE).agg(F.max(F.struct("migrated_at", "score_id", "score_value")).alias("copy"))
    action = F.when(F.col("copy").isNull(), "added").when(F.col("original").isNull(), "unverified").when(
        F.col("copy.score_value") == F.col("original"), "kept").otherwise("corrected")
    return originals.join(copies, SCORE, "full").select(
        *SCORE, F.coalesce("original", "copy.score_value").alias("score_value"), action.alias("action"),
        F.col("copy.score_id").alias("score_id"), F.col("copy.migrated_at").alias("migrated_at"))


def migrate_scores(legacy: DataFrame, copies: DataFrame, run_time: dt.datetime, target: str) -> DataFrame:
    """Store all migrated scores in the new folder ``target``; returns each score with its value and action.

    - ``scores``: one row per score with the columns of ``copies``; added scores get ids above all others;
    - ``unreadable``: legacy rows whose value can't be read.
    """
    scores = cut_lineage(compare_with_copies(legacy, copies))
    highest = copies.agg(F.coalesce(F.max("score_id"), F.lit(0))).first()[0]
    added = global_row_number(scores.where(F.col("action") == "added").select(*SCORE, "score_value"), F.struct(*SCORE), "number")
    added = added.select(*SCORE, "score_value", (F.col("number") + highest).alias("score_id"), F.lit(run_time).alias("migrated_at"))
    moved = F.when(F.col("action") == "corrected", F.lit(run_time)).otherwise(F.col("migrated_at"))
    present = scores.where(F.col("action") != "added").withColumn("migrated_at", moved).drop("action")
    present.unionByName(added).select(*copies.columns).write.parquet(f"{target}/scores")
    unreadable_scores(legacy).write.parquet(f"{target}/unreadable")
    return scores.select(*SCORE, "score_value", "action")
