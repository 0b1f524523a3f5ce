"""Jobs that check their inputs first also take tables of several files."""

from __future__ import annotations

import os
import tempfile

import pytest

from adyield.plans import jobs
from adyield.sources import schemas
from adyield.sources.readers import table_path
from folders import data_dir

JOBS = [
    "health_checks",
    "raw_transactions_load",
    "sales_fact_by_month",
    "warehouse_build_restart",
    "warehouse_full_build",
    "warehouse_views_published",
    "warehouse_incremental_refresh",
]


@pytest.fixture(scope="module")
def split_tables(spark):
    folder = tempfile.mkdtemp(prefix="adyield-split-")
    for name in schemas.INPUT_SCHEMAS:
        spark.read.parquet(table_path(data_dir("odd"), name)).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_several_files(spark, split_tables, name):
    assert getattr(jobs, name)(spark, split_tables).count() > 0
