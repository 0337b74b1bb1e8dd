"""Per-group reductions: first row of a group, ordered distinct lists, label counts.

All of them run as ordinary Spark aggregations or windows. ``first_per_group``
filters ``row_number() == 1``, which Spark plans as a partial group limit before
the shuffle and a final one after it, so a hot group is cut to one row per map
task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    drop_null_keys: bool = True) -> DataFrame:
    """The first row of each group under a total ``order``.

    ``order`` holds sort expressions such as ``F.col('d').asc_nulls_last()``;
    list enough tie-breakers to make the choice deterministic. Groups with a
    NULL key are dropped unless ``drop_null_keys`` is false.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    rank = "__first_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def repeats_together(df: DataFrame) -> DataFrame:
    """Shuffle ``df`` so that equal rows meet, before they are grouped by all columns.

    Where few rows repeat, combining them before the shuffle removes next to none,
    and each task would hold its whole part of the table in memory for that.
    Decimal fractions are left out, as equal ones may be stored in different ways.
    """
    exact = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.FractionalType)]
    return df.repartition(*exact) if exact else df


def order_key(*terms: Column) -> Column:
    """A sortable struct that puts NULL terms last, as in an ascending NULLS LAST sort."""
    fields = []
    for i, t in enumerate(terms):
        fields.append(t.isNull().alias(f"n{i}"))
        fields.append(t.alias(f"v{i}"))
    return F.struct(*fields)


def ordered_distinct(order: Column, value: Column, skip_nulls: bool = False) -> Column:
    """Aggregate: distinct ``value`` in order of first appearance under ``order``.

    The order travels with each value, so the result does not depend on how
    rows were shuffled.
    """
    pairs = F.array_sort(F.collect_list(F.struct(order.alias("o"), value.alias("v"))))
    values = F.transform(pairs, lambda p: p["v"])
    if skip_nulls:
        values = F.filter(values, lambda x: x.isNotNull())
    return F.array_distinct(values)


def count_matching(cond: Column) -> Column:
    """Aggregate: rows meeting ``cond``; NULL instead of zero."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(None))).cast("long")


def label_counts(df: DataFrame, key: str, label: str, labels: Sequence[tuple[str, str]]) -> DataFrame:
    """One count column per configured label value, in configured order.

    ``labels`` pairs each label value with its output column. Every configured
    label gets a column even when no row carries it; a zero count is NULL.
    This is one hash aggregation with map-side combine, not a filter per label.
    """
    aggs = [count_matching(F.col(label) == F.lit(value)).alias(name) for value, name in labels]
    if not aggs:
        return df.select(key).distinct()
    return df.groupBy(key).agg(*aggs)


def pick_by_label(df: DataFrame, key: str, label: str, labels: Sequence[tuple[str, str]],
                  measures: Sequence[str]) -> DataFrame:
    """Spread the measures of the single row per (key, label) into ``<name>_<measure>`` columns.

    Callers guarantee at most one row per (key, label), so taking the maximum of
    the row struct picks exactly that row.
    """
    picked = [
        F.max(F.when(F.col(label) == F.lit(value), F.struct(*[F.col(m) for m in measures]))).alias(name)
        for value, name in labels
    ]
    wide = df.groupBy(key).agg(*picked)
    return wide.select(
        key, *[F.col(f"{name}.{m}").alias(f"{name}_{m}") for _, name in labels for m in measures]
    )
