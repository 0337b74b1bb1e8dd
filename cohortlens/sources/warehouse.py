"""Copy source tables from a SQL warehouse into columnar storage before a run.

Each table is read over JDBC in parallel slices: the range of its first
column is split into ``num_partitions`` stripes, each read by its own task.
Rows whose key is NULL fall outside every stripe, so they are read by one
extra query and appended, keeping the copy complete. The copy replaces any
earlier one and is checked against the declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.schemas import RAW_TABLES, SCHEMAS
from cohortlens.sources.tables import conform


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def read_warehouse_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                         num_partitions: int = 64, source_name: str | None = None) -> DataFrame:
    """One warehouse table read in parallel stripes of its first (integer) column."""
    source = source_name or table
    key = SCHEMAS[table].fields[0].name
    bounds_sql = f"(SELECT MIN({_quoted(key)}) AS lo, MAX({_quoted(key)}) AS hi FROM {source}) b"
    bounds = spark.read.jdbc(url, bounds_sql, properties=properties).first()
    if bounds is None or bounds.lo is None:
        striped = spark.read.jdbc(url, source, properties=properties)
    else:
        striped = spark.read.jdbc(url, source, column=key, lowerBound=int(bounds.lo),
                                  upperBound=int(bounds.hi) + 1, numPartitions=num_partitions,
                                  properties=properties)
        striped = striped.where(F.col(key).isNotNull())
    null_keys = spark.read.jdbc(url, f"(SELECT * FROM {source} WHERE {_quoted(key)} IS NULL) n",
                                properties=properties)
    return conform(striped.unionByName(null_keys), table)


def warehouse_table_copy(spark: SparkSession, url: str, target: str, properties: dict[str, str] | None = None,
                         tables: tuple[str, ...] = RAW_TABLES, num_partitions: int = 64,
                         source_names: dict[str, str] | None = None) -> DataFrame:
    """Copy every source table to ``<target>/<table>.parquet``; return rows copied per table."""
    properties = properties or {}
    counts = []
    for t in tables:
        df = read_warehouse_table(spark, url, t, properties, num_partitions,
                                  (source_names or {}).get(t))
        path = os.path.join(target, f"{t}.parquet")
        df.write.mode("overwrite").parquet(path)
        counts.append((t, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows_copied long")
