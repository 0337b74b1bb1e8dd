"""Configuration tables kept by report owners, read from CSV exports.

Owners keep the product lists, the assignment lookup and the date window in
spreadsheets. Exported as CSV with a header row, their columns are found by
name in any order; blank cells become NULL and ``row_no`` carries the row order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.schemas import CONFIG_TABLES, SCHEMAS
from cohortlens.sources.tables import Inputs, SchemaMismatchError


def read_config_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a configuration table ``name`` from a header CSV at ``path``.

    A missing column, or text where a number belongs, raises an error. Other columns are ignored.
    """
    cells = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in cells.columns]
    if missing:
        raise SchemaMismatchError(f"table {name}: missing column {', '.join(missing)}")
    return cells.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def inputs_with_csv_config(spark: SparkSession, source_dir: str, config_dir: str) -> Inputs:
    """Inputs of a run whose configuration tables are ``<config_dir>/<table>.csv``."""
    inputs = Inputs(spark, source_dir)
    for name in CONFIG_TABLES:
        inputs = inputs.with_table(name, read_config_csv(spark, os.path.join(config_dir, f"{name}.csv"), name))
    return inputs
