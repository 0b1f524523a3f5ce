"""Input validation: declared schemas are enforced file by file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adyield.sources import schemas
from adyield.sources.readers import SchemaMismatch, read_raw_transactions, read_validated, table_path
from folders import data_dir


def test_given_tables_pass_validation(spark):
    raw = read_raw_transactions(spark, table_path(data_dir("odd"), "raw_transactions"), validate=True)
    assert raw.schema == schemas.RAW_TRANSACTIONS


def test_table_of_several_files_passes_validation(spark, scratch_dir):
    for name, declared in schemas.INPUT_SCHEMAS.items():
        table = spark.read.parquet(table_path(data_dir("odd"), name))
        folder = os.path.join(scratch_dir, name)
        table.repartition(3).write.parquet(folder)
        read = read_validated(spark, folder, declared, name)
        assert len(read.inputFiles()) == 3 and read.count() == table.count()


def test_mistyped_column_fails(spark, scratch_dir):
    raw = spark.read.parquet(table_path(data_dir("sf0.001"), "raw_transactions"))
    # A copy with price stored as a double, made up for the test.
    bad = os.path.join(scratch_dir, "bad_type")
    raw.withColumn("price", F.col("price").cast("double")).write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="price"):
        read_validated(spark, bad, schemas.RAW_TRANSACTIONS, "raw_transactions")


def test_column_missing_from_one_file_fails(spark, scratch_dir):
    raw = spark.read.parquet(table_path(data_dir("sf0.001"), "raw_transactions"))
    folder = os.path.join(scratch_dir, "one_short")
    raw.limit(10).coalesce(1).write.parquet(folder)
    # A second file without loaded_at, made up for the test.
    raw.limit(10).drop("loaded_at").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="loaded_at"):
        read_validated(spark, folder, schemas.RAW_TRANSACTIONS, "raw_transactions")


def test_extra_columns_are_ignored(spark, scratch_dir):
    raw = spark.read.parquet(table_path(data_dir("sf0.001"), "raw_transactions"))
    folder = os.path.join(scratch_dir, "extra")
    raw.withColumn("note", F.lit("x")).write.parquet(folder)
    read = read_validated(spark, folder, schemas.RAW_TRANSACTIONS, "raw_transactions")
    assert read.columns == [f.name for f in schemas.RAW_TRANSACTIONS.fields]
    assert read.count() == raw.count()
