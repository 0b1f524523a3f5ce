"""Streaming jobs end with exactly the batch results, restarts included."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from adyield.operators import attribution
from adyield.plans.model import CampaignModel
from adyield.sources import schemas
from adyield.sources.readers import read_inputs, table_path
from adyield.streaming import jobs as streams
from compare import diff, rows_of_spark
from folders import data_dir

SLICES = 4


def feed(spark, folder: str, table: str, order_col: str, target: str) -> None:
    """Append ``table`` to ``target`` in arrival order, one file per slice."""
    rows = spark.read.schema(schemas.INPUT_SCHEMAS[table]).parquet(table_path(folder, table))
    micros = F.unix_micros(order_col)
    lo, hi = rows.agg(F.min(micros), F.max(micros)).first()
    width = (hi - lo) // SLICES + 1
    for s in range(SLICES):
        rows.where(F.floor((micros - lo) / width) == s).coalesce(1).write.mode("append").parquet(target)
        time.sleep(0.05)


def batch_daily_sales(raw):
    return raw.where("invoicedate IS NOT NULL").groupBy(F.to_date("invoicedate").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        F.sum((F.col("quantity") * F.col("price")).cast("decimal(20,4)")).cast("decimal(30,4)").alias("gross_revenue"),
    )


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landing"))
    feed(spark, data_dir("odd"), "raw_transactions", "loaded_at", f"{base}/raw")
    feed(spark, data_dir("odd"), "daily_rates", "reported_at", f"{base}/rates")
    return base


def test_raw_landing_lands_each_line_once(spark, landing, tmp_path):
    streams.land_raw(spark, f"{landing}/raw", f"{tmp_path}/out", f"{tmp_path}/cp").awaitTermination()
    # Running again over the same checkpoint adds nothing.
    streams.land_raw(spark, f"{landing}/raw", f"{tmp_path}/out", f"{tmp_path}/cp").awaitTermination()
    raw = read_inputs(spark, data_dir("odd")).raw
    assert not diff(rows_of_spark(streams.landed_raw(spark, f"{tmp_path}/out")), rows_of_spark(raw))


def test_daily_sales_survive_restarts(spark, landing, tmp_path):
    out, cp = f"{tmp_path}/out", f"{tmp_path}/cp"
    for stop_after in (0, 2):
        query = streams.run_daily_sales(spark, f"{landing}/raw", out, cp)
        deadline = time.time() + 120
        while query.isActive and time.time() < deadline:
            progress = query.lastProgress
            if progress and progress.get("batchId", -1) >= stop_after:
                break
            time.sleep(0.02)
        query.stop()
    streams.run_daily_sales(spark, f"{landing}/raw", out, cp).awaitTermination()
    expected = batch_daily_sales(read_inputs(spark, data_dir("odd")).raw)
    assert not diff(rows_of_spark(streams.daily_sales_result(spark, out)), rows_of_spark(expected))


def test_campaign_performance_matches_batch_build(spark, landing, tmp_path):
    inputs = read_inputs(spark, data_dir("odd"))
    streams.run_campaign_performance(
        spark, f"{landing}/raw", inputs.campaigns, inputs.rates, f"{tmp_path}/out", f"{tmp_path}/cp"
    ).awaitTermination()
    expected = CampaignModel(spark, inputs).perf
    got = streams.campaign_performance_result(spark, f"{tmp_path}/out")
    assert not diff(rows_of_spark(got), rows_of_spark(expected))


def test_rates_upsert_matches_merge(spark, landing, tmp_path):
    streams.run_rates_upsert(spark, f"{landing}/rates", f"{tmp_path}/out", f"{tmp_path}/cp").awaitTermination()
    rates = read_inputs(spark, data_dir("odd")).rates
    got = streams.current_rates_result(spark, f"{tmp_path}/out")
    assert not diff(rows_of_spark(got), rows_of_spark(attribution.merge_daily_rates(rates)))


def test_event_time_windows_only_drop_late_lines(spark, landing, tmp_path):
    streams.run_event_time_windows(spark, f"{landing}/raw", f"{tmp_path}/out", f"{tmp_path}/cp").awaitTermination()
    windows = {r.sale_date: r for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    exact = {r.sale_date: r for r in batch_daily_sales(read_inputs(spark, data_dir("odd")).raw).collect()}
    assert windows
    for day, row in windows.items():
        assert row.lines <= exact[day].lines
    assert sum(r.lines for r in windows.values()) <= sum(r.lines for r in exact.values())


def test_schema_mismatch_fails_the_batch(spark, tmp_path):
    source = os.path.join(tmp_path, "bad")
    # A landed file without the loaded_at column, made up for the test.
    spark.createDataFrame([("I1", 1)], "invoice string, quantity bigint").write.parquet(source)
    query = streams.land_raw(spark, source, f"{tmp_path}/out", f"{tmp_path}/cp")
    with pytest.raises(Exception):
        query.awaitTermination()
