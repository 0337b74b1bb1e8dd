"""Configuration resolved once per run: window, product lists, routes, categories.

The configuration tables are small and hand-kept; only they are brought to the
driver, each behind a row-count check, and bound into the plans as literals so
Spark can fold them and push them down to the scans.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.functions.dates import add_years, parse_free_date
from cohortlens.functions.text import blank_to_null, snake_case, unused_name
from cohortlens.sources.tables import Inputs


#: Report columns that a category's count column could be mistaken for.
FIXED_COUNT_COLUMNS = ("enrollment_count", "product_count", "pt_count")


class ConfigError(ValueError):
    """The configuration tables cannot drive a run."""


def bounded_collect(df: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a configuration result, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ConfigError(f"{what} has more than {limit} rows; it is not a configuration table")
    return rows


def resolve_date_window(inputs: Inputs, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The enrollment window as two dates, from the first row of the window table.

    A blank end means the start plus the configured number of calendar years.
    An unparseable start or end fails the job when the row is computed.
    """
    first = inputs["date_window"].orderBy("row_no").limit(1)
    start = parse_free_date(F.col("window_start"), config.window_date_formats)
    end = parse_free_date(F.col("window_end"), config.window_date_formats)
    checked_start = F.when(start.isNull(), F.raise_error(F.concat(
        F.lit("date window start does not parse: "), F.coalesce(F.col("window_start"), F.lit("NULL"))
    )).cast("date")).otherwise(start)
    unreadable_end = F.raise_error(F.concat(F.lit("date window end does not parse: "), F.col("window_end"))).cast("date")
    checked_end = (F.when(end.isNotNull(), end)
                   .when(blank_to_null(F.col("window_end")).isNotNull(), unreadable_end)
                   .otherwise(add_years(start, config.default_window_years)))
    return first.select(checked_start.alias("window_start"), checked_end.alias("window_end"))


def active_product_codes(inputs: Inputs) -> DataFrame:
    """Active, non-NULL product codes of both lists, exactly as typed, one row per config row."""
    return inputs["product_lists"].where(
        (F.col("active") == 1) & F.col("product_code").isNotNull()
    ).select("list_name", "row_no", "product_code")


def destination_routes(inputs: Inputs) -> DataFrame:
    """Active primary codes grouped by destination, in row order, repeats kept."""
    rows = inputs["product_lists"].where(
        (F.col("list_name") == "primary")
        & (F.col("active") == 1)
        & F.col("product_code").isNotNull()
        & blank_to_null(F.col("destination_id")).isNotNull()
    )
    ordered = F.array_sort(F.collect_list(F.struct("row_no", "product_code")))
    return rows.groupBy("destination_id").agg(
        F.transform(ordered, lambda r: r["product_code"]).alias("product_codes")
    )


def route_codes(inputs: Inputs) -> DataFrame:
    """One row per distinct (destination_id, product_code) of the routes."""
    return destination_routes(inputs).select(
        "destination_id", F.explode("product_codes").alias("product_code")
    ).distinct()


def checklist_items(inputs: Inputs, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The side-by-side checklist columns as distinct (checklist, item_name) pairs."""
    lookup = inputs["assignment_lookup"]
    stacked = lookup.select(
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("checklist"), F.col(name).alias("item_name"))
            for name in config.checklists
        ])).alias("entry")
    ).select("entry.checklist", "entry.item_name")
    return stacked.where(F.col("item_name").isNotNull()).distinct()


def category_lookup(inputs: Inputs) -> DataFrame:
    """Lookup rows as (assignment_name, category, row_no) with blank categories as NULL."""
    return inputs["assignment_lookup"].select(
        "assignment_name", blank_to_null(F.col("category")).alias("category"), "row_no"
    )


@dataclass(frozen=True)
class ResolvedConfig:
    """Configuration values bound into the plans of one run."""

    window_start: dt.date
    window_end: dt.date
    primary_codes: tuple[str, ...]
    companion_codes: tuple[str, ...]
    categories: tuple[tuple[str, str], ...]
    settings: ReportConfig

    @property
    def all_codes(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.primary_codes + self.companion_codes))

    @property
    def category_columns(self) -> tuple[str, ...]:
        return tuple(name for _, name in self.categories)


def _distinct_in_order(values) -> tuple[str, ...]:
    return tuple(dict.fromkeys(values))


def resolve(inputs: Inputs, config: ReportConfig = DEFAULT_CONFIG) -> ResolvedConfig:
    """Read the configuration tables once and bind their values for the run.

    The window, the active codes and the categories come back in one small
    job. The lookup and product list tables, which are broadcast into the
    report and routing joins, are first checked to be within the
    configuration bound.
    """
    sizes = [
        inputs[t].agg(F.count(F.lit(1)).cast("int").alias("pos")).select(
            F.lit("size").alias("kind"), "pos", F.lit(t).alias("a"), F.lit(None).cast("string").alias("b"))
        for t in ("assignment_lookup", "product_lists")
    ]
    window = resolve_date_window(inputs, config).select(
        F.lit("window").alias("kind"), F.lit(None).cast("int").alias("pos"),
        F.col("window_start").cast("string").alias("a"), F.col("window_end").cast("string").alias("b"),
    )
    codes = active_product_codes(inputs).select(
        F.lit("code").alias("kind"), F.col("row_no").alias("pos"), F.col("list_name").alias("a"),
        F.col("product_code").alias("b"),
    )
    cats = category_lookup(inputs).where(F.col("category").isNotNull()).groupBy("category").agg(
        F.min("row_no").alias("pos")
    ).select(F.lit("category").alias("kind"), "pos", F.col("category").alias("a"), F.lit(None).cast("string").alias("b"))
    parts = [window, codes, cats, *sizes]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = bounded_collect(union, 3 * config.max_config_rows + len(sizes), "configuration")
    for r in rows:
        if r.kind == "size" and r.pos > config.max_config_rows:
            raise ConfigError(f"{r.a} has more than {config.max_config_rows} rows; it is not a configuration table")
    windows = [r for r in rows if r.kind == "window"]
    if not windows:
        raise ConfigError("date_window has no rows")
    code_rows = sorted((r for r in rows if r.kind == "code"), key=lambda r: r.pos)
    primary = _distinct_in_order(r.b for r in code_rows if r.a == "primary")
    companion = _distinct_in_order(r.b for r in code_rows if r.a == "companion")
    categories = []
    used = set(FIXED_COUNT_COLUMNS)
    for r in sorted((r for r in rows if r.kind == "category"), key=lambda r: r.pos):
        name = unused_name(snake_case(r.a) + "_count", used)
        used.add(name)
        categories.append((r.a, name))
    return ResolvedConfig(
        window_start=dt.date.fromisoformat(windows[0].a),
        window_end=dt.date.fromisoformat(windows[0].b),
        primary_codes=primary,
        companion_codes=companion,
        categories=tuple(categories),
        settings=config,
    )


def export_headers(inputs: Inputs, config: ReportConfig = DEFAULT_CONFIG) -> dict[str, str]:
    """Column name to header for exported reports, with the present lengths of the checklists."""
    counts = checklist_items(inputs, config).groupBy("checklist").agg(F.count(F.lit(1)).alias("items")).collect()
    lengths = defaultdict(int, {r["checklist"]: r["items"] for r in counts})
    return {column: header.format_map(lengths) for column, header in config.export_headers}
