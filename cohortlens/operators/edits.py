"""Join of similar texts: pairs that a few typing errors apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_space


def close_texts(left: DataFrame, right: DataFrame, a: str, b: str, most: int) -> DataFrame:
    """Pairs of texts with at most ``most`` characters to insert, delete or replace between them.

    Case and surrounding white space don't count. Each right text is cut into ``most`` + 1 parts of about equal
    length. So few errors leave one part whole, at a place that they shift by at most ``most``, so
    only texts that share a part there are compared. Returns both columns and ``distance``.
    """
    left = left.select(F.col(a), F.lower(strip_space(F.col(a))).alias("__x")).where(F.col(a).isNotNull()).distinct()
    right = right.select(F.col(b), F.lower(strip_space(F.col(b))).alias("__y")).where(F.col(b).isNotNull()).distinct()

    def start(length: Column, part: Column) -> Column:
        return F.floor(length * part / (most + 1)).cast("int")

    parts = F.sequence(F.lit(0), F.lit(most))
    cut = right.withColumn("__length", F.length("__y")).withColumn("__part", F.explode(parts))
    cut = cut.withColumn("__start", start(F.col("__length"), F.col("__part"))).withColumn(
        "__text", F.col("__y").substr(F.col("__start") + 1, start(F.col("__length"), F.col("__part") + 1) - F.col("__start")))
    # The same places in texts of every length that the other one can have.
    places = left.withColumn("__length", F.explode(F.sequence(F.greatest(F.length("__x") - most, F.lit(0)), F.length("__x") + most)))
    places = places.withColumn("__part", F.explode(parts)).withColumn("__from", start(F.col("__length"), F.col("__part")))
    size = start(F.col("__length"), F.col("__part") + 1) - F.col("__from")
    places = places.withColumn("__size", size).withColumn(
        "__at", F.explode(F.sequence(F.greatest(F.col("__from") - most, F.lit(0)), F.col("__from") + most)))
    places = places.withColumn("__text", F.col("__x").substr(F.col("__at") + 1, F.col("__size"))).where(F.length("__text") == F.col("__size"))
    key = ["__length", "__part", "__text"]
    pairs = places.select(a, "__x", *key).distinct().join(cut.select(b, "__y", *key), key).select(a, b, "__x", "__y").distinct()
    return pairs.select(a, b, F.levenshtein("__x", "__y").alias("distance")).where(F.col("distance") <= most)
