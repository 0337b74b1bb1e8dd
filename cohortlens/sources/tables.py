"""Schema-checked loading of the input tables.

Each table is read from columnar files, its footer schema is compared with the
declared one before any data is touched, and the declared columns are selected
with their declared types. Column pruning and filter pushdown still reach the
scan because the projection is a plain ``select`` of casts that are no-ops when
the stored type already matches.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or holds it with an incompatible type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.LongType) and isinstance(stored, _INTEGRAL):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(stored, (T.ByteType, T.ShortType, T.IntegerType)):
        return True
    if isinstance(declared, T.DoubleType) and isinstance(stored, (T.FloatType, *_INTEGRAL)):
        return True
    if isinstance(declared, _TIMESTAMPS) and isinstance(stored, _TIMESTAMPS):
        return True
    if isinstance(declared, T.DateType) and isinstance(stored, T.DateType):
        return True
    return False


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatchError unless every declared column is present and compatible."""
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in fields:
            problems.append(f"missing column {f.name}")
        elif not _compatible(fields[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {fields[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"table {name}: " + "; ".join(problems))


def conform(df: DataFrame, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Validate ``df`` against the declared schema of ``name`` and select the declared columns."""
    declared = declared or SCHEMAS[name]
    check_schema(name, df.schema, declared)
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in declared.fields:
        c = F.col(f.name)
        if stored[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table from ``source_dir`` and conform it to its declared schema."""
    return conform(spark.read.parquet(table_path(source_dir, name)), name)


class Inputs(Mapping):
    """The input tables of one run, loaded on first use and then reused.

    Reusing one DataFrame object per table keeps every branch of a report on
    the same scan, so Spark can reuse exchanges across branches.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name) if name in SCHEMAS else df

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source_dir is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def with_table(self, name: str, df: DataFrame) -> "Inputs":
        """A copy of these inputs with one table replaced."""
        out = Inputs(self.spark, self.source_dir)
        out._frames = dict(self._frames)
        out._frames[name] = conform(df, name) if name in SCHEMAS else df
        return out
