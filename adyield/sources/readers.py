"""Validated readers for the three inputs.

Each reader checks the files against the declared schema before any job
touches the data, then reads with that schema, so a column missing from the
footer of one file or stored under another type fails the load instead of
turning into NULLs or silently widened values downstream.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adyield.sources import schemas


class SchemaMismatch(ValueError):
    """An input file lacks a declared column or stores it under another type."""


UNOPENED = "could not be opened"


def _simple(dtype: T.DataType) -> str:
    return dtype.simpleString()


def check_schema(actual: T.StructType, declared: T.StructType, where: str) -> None:
    """Fail on a declared column that is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _simple(found[field.name]) != _simple(field.dataType):
            problems.append(
                f"column {field.name} is {_simple(found[field.name])}, "
                f"declared {_simple(field.dataType)}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def _footer_problems(batches):
    """Read each listed file's footer inside a task; yield (path, problem)."""
    import pandas as pd
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs
    from pyspark.sql.pandas.types import from_arrow_type

    for pdf in batches:
        rows = []
        for path, declared in zip(pdf["path"], pdf["wanted"]):
            wanted = json.loads(declared)
            try:
                filesystem, inner = pafs.FileSystem.from_uri(path)
                with filesystem.open_input_file(inner) as handle:
                    footer = pq.read_metadata(handle).schema
            except (OSError, ValueError):
                rows.append((path, UNOPENED))
                continue
            # As Spark reads them, times without a zone are timestamp_ntz, but those stored as INT96 are moments.
            moments = {c.name for c in map(footer.column, range(len(footer))) if c.physical_type == "INT96"}
            found = {
                f.name: from_arrow_type(f.type, prefer_timestamp_ntz=f.name not in moments).simpleString()
                for f in footer.to_arrow_schema() if f.name in wanted
            }
            wrong = [f"{name} is {found.get(name, 'missing')}" for name, kind in wanted.items() if found.get(name) != kind]
            rows.append((path, "; ".join(wrong) or None))
        yield pd.DataFrame(rows, columns=["path", "problem"])


def _check_each_file(spark: SparkSession, df: DataFrame, declared: T.StructType, name: str) -> None:
    """Check that every file of ``df`` carries every declared column under its declared type.

    Footers are read by executors, a slice of the file list per task, so the
    check grows with the number of files without loading the driver. Files in
    a store that only Spark opens are read by Spark, one schema each.
    """
    files = df.inputFiles()
    if len(files) <= 1:
        return
    wanted = json.dumps({f.name: _simple(f.dataType) for f in declared.fields})
    listing = spark.createDataFrame([(f, wanted) for f in files], "path string, wanted string")
    slices = max(1, min(len(files) // 64 + 1, spark.sparkContext.defaultParallelism))
    report = listing.repartition(slices).mapInPandas(_footer_problems, "path string, problem string")
    report = report.where("problem IS NOT NULL").persist()
    for row in report.where(report.problem == UNOPENED).toLocalIterator():
        check_schema(spark.read.parquet(row.path).schema, declared, row.path)
    bad = report.where(report.problem != UNOPENED).limit(5).collect()
    if bad:
        raise SchemaMismatch(f"{name}: " + "; ".join(f"{r.path}: {r.problem}" for r in bad))


def check_files(spark: SparkSession, files: list[str], declared: T.StructType, name: str) -> None:
    """Check a list of Parquet files against ``declared`` (merged types, then each footer)."""
    if not files:
        return
    merged = spark.read.option("mergeSchema", "true").parquet(*files)
    check_schema(merged.schema, declared, name)
    _check_each_file(spark, merged, declared, name)


def read_validated(
    spark: SparkSession, path: str, declared: T.StructType, name: str, per_file: bool = True
) -> DataFrame:
    """Read a Parquet file or folder after checking it against ``declared``.

    The merged footer schema of all files must contain every declared column
    with the declared type; extra columns are ignored. The data is then read
    with the declared schema, so column order and types are fixed.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    check_schema(merged.schema, declared, name)
    if per_file:
        _check_each_file(spark, merged, declared, name)
    return spark.read.schema(declared).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of input ``name`` inside ``folder`` (``name.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_transactions(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    if validate:
        return read_validated(spark, path, schemas.RAW_TRANSACTIONS, "raw_transactions")
    return spark.read.schema(schemas.RAW_TRANSACTIONS).parquet(path)


def read_campaigns(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    if validate:
        return read_validated(spark, path, schemas.CAMPAIGNS, "campaigns")
    return spark.read.schema(schemas.CAMPAIGNS).parquet(path)


def read_daily_rates(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    if validate:
        return read_validated(spark, path, schemas.DAILY_RATES, "daily_rates")
    return spark.read.schema(schemas.DAILY_RATES).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """The three inputs of a build, as lazy DataFrames."""

    raw: DataFrame
    campaigns: DataFrame
    rates: DataFrame


def read_inputs(spark: SparkSession, folder: str, validate: bool = False) -> Inputs:
    """Read ``raw_transactions``, ``campaigns`` and ``daily_rates`` from ``folder``.

    Reads always apply the declared schemas; ``validate`` adds the footer
    checks that the loading and build jobs run before writing anything.
    """
    return Inputs(
        raw=read_raw_transactions(spark, table_path(folder, "raw_transactions"), validate),
        campaigns=read_campaigns(spark, table_path(folder, "campaigns"), validate),
        rates=read_daily_rates(spark, table_path(folder, "daily_rates"), validate),
    )
