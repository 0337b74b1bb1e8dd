"""Join shapes the report needs beyond a plain equi-join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_not_in(df: DataFrame, col: str, excluded: DataFrame, excluded_col: str) -> DataFrame:
    """Keep rows whose ``col`` is NOT IN the ``excluded_col`` values, with SQL NULL rules.

    A NULL among the excluded values makes ``NOT IN`` unknown for every row, so
    nothing passes; a NULL ``col`` never passes. Instead of Spark's null-aware
    anti join, which needs the excluded side broadcast and otherwise falls back
    to a nested loop, this is an ordinary anti join on the non-NULL values plus
    a scalar subquery that flags a NULL on the excluded side. Both scale with
    the data: the anti join shuffles or broadcasts by measured size.
    """
    values = excluded.select(F.col(excluded_col).alias("__x"))
    has_null = values.select(F.max(F.col("__x").isNull().cast("int"))).scalar()
    kept = df.where(F.col(col).isNotNull() & (F.coalesce(has_null, F.lit(0)) == 0))
    return kept.join(
        values.where(F.col("__x").isNotNull()), F.col(col) == F.col("__x"), "left_anti"
    )


def attach_blocks(spine: DataFrame, blocks: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join per-key blocks onto a spine of one row per key; absent blocks stay NULL."""
    return reduce(lambda acc, b: acc.join(b, key, "left"), blocks, spine)


def route_pairs(rows: DataFrame, key: str, codes_col: str, routes: DataFrame) -> DataFrame:
    """Distinct (key, destination_id) pairs whose code list shares a code with a route.

    ``routes`` has one row per (destination_id, product_code). Matching explodes
    the codes and equi-joins them, instead of testing list overlap, which would
    plan a nested loop over all pairs.
    """
    exploded = rows.select(key, F.explode(F.col(codes_col)).alias("__code")).distinct()
    pairs = exploded.join(routes, exploded["__code"] == routes["product_code"], "inner")
    return pairs.select(key, "destination_id").distinct()
