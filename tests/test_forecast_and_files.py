"""Forecasts reach past the last sale, and every input file is checked for types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adyield.operators.checks import line_fingerprint
from adyield.plans import jobs
from adyield.plans.model import CampaignModel
from adyield.sources import schemas
from adyield.sources.readers import SchemaMismatch, check_files
from folders import data_dir


def test_forecast_starts_after_the_last_sale_and_credits_running_campaigns(spark, scratch_dir):
    source = data_dir("sf0.001")
    raw = spark.read.parquet(f"{source}/raw_transactions.parquet")
    last = raw.where(F.col("quantity") * F.col("price") != 0).agg(F.max(F.to_date("invoicedate"))).first()[0]
    campaigns = spark.read.parquet(f"{source}/campaigns.parquet")
    running = campaigns.withColumn("end_date", F.when(F.col("campaign_key") == 1, F.date_add(F.lit(last), 60)).otherwise(F.col("end_date")))
    running.write.parquet(f"{scratch_dir}/campaigns.parquet")
    raw.write.parquet(f"{scratch_dir}/raw_transactions.parquet")
    spark.read.parquet(f"{source}/daily_rates.parquet").write.parquet(f"{scratch_dir}/daily_rates.parquet")
    rows = jobs.revenue_forecast(spark, scratch_dir).collect()
    assert min(r.forecast_date for r in rows) > last and sum(r.attributed_forecast for r in rows) > 0


def test_a_mistyped_second_file_fails(spark, scratch_dir):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_transactions.parquet").limit(5)
    raw.coalesce(1).write.parquet(f"{scratch_dir}/a")
    raw.withColumn("price", F.col("price").cast("decimal(10,4)")).coalesce(1).write.parquet(f"{scratch_dir}/b")
    files = [f for x in "ab" for f in spark.read.parquet(f"{scratch_dir}/{x}").inputFiles()]
    with pytest.raises(SchemaMismatch, match="price"):
        check_files(spark, files, schemas.RAW_TRANSACTIONS, "raw")


def test_fingerprints_tell_microseconds_apart(spark):
    times = spark.sql("SELECT explode(array(timestamp_ntz'2020-01-01 00:00:00.0001', timestamp_ntz'2020-01-01 00:00:00.0002')) AS t")
    assert times.select(line_fingerprint(["t"])).distinct().count() == 2


def test_forecast_level_continues_the_trend(spark):
    model = CampaignModel.from_folder(spark, data_dir("sf0.001"), days=2000)
    sold = model.fact_sales.where("line_revenue <> 0")
    last = sold.agg(F.max("date_key")).first()[0]
    recent = sold.where(F.col("date_key") > last - 56).agg(F.sum("line_revenue")).first()[0]
    forecast = jobs.revenue_forecast(spark, data_dir("sf0.001")).agg(F.avg("gross_forecast")).first()[0]
    assert forecast == pytest.approx(float(recent) / 56)
