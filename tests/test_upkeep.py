"""Stored tables kept current by key, and configuration read from CSV files."""

import datetime as dt
import os

import pytest

from cohortlens.jobs import Run
from cohortlens.plans import settings
from cohortlens.sources.config_tables import inputs_with_csv_config, read_config_csv
from cohortlens.sources.schemas import CONFIG_TABLES, SCHEMAS
from cohortlens.sources.tables import Inputs, SchemaMismatchError


def write_csv(df, path, columns):
    df.select(*columns).coalesce(1).write.option("header", True).option("escape", '"').csv(path)


def test_configuration_comes_from_csv_by_column_name(spark, sf001, scratch_dir):
    inputs = Inputs(spark, sf001)
    for name in CONFIG_TABLES:
        write_csv(inputs[name], os.path.join(scratch_dir, f"{name}.csv"), reversed(SCHEMAS[name].names))
    from_csv = inputs_with_csv_config(spark, sf001, scratch_dir)
    assert settings.resolve(from_csv) == settings.resolve(inputs)
    got = Run(spark, inputs=from_csv).category_counts()
    assert sorted(map(str, got.collect())) == sorted(map(str, Run(spark, sf001).category_counts().collect()))
    write_csv(inputs["date_window"], os.path.join(scratch_dir, "short.csv"), ["row_no", "window_end"])
    with pytest.raises(SchemaMismatchError):
        read_config_csv(spark, os.path.join(scratch_dir, "short.csv"), "date_window")


def test_every_category_name_gets_its_own_column(spark, sf001):
    names = ["Product", "product", "Видео", "!!", "Practice Test"]
    rows = [(i, f"a{i}", name, None, None, None) for i, name in enumerate(names)]
    lookup = spark.createDataFrame(rows, SCHEMAS["assignment_lookup"])
    found = settings.resolve(Inputs(spark, sf001).with_table("assignment_lookup", lookup)).categories
    assert found == (("Product", "product_count_2"), ("product", "product_count_3"), ("Видео", "видео_count"),
                     ("!!", "label_count"), ("Practice Test", "practice_test_count"))
