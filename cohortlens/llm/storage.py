"""The shared folder for files that outlive one Spark stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import checkpoint_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name below ``spark.checkpoint.dir``, as a URI that every executor can open."""
    root = checkpoint_dir(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = root if "://" in root else "file://" + root.removeprefix("file:")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table as Parquet to the shared folder and read it back, which cuts its lineage."""
    folder = shared_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
