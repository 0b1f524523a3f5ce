"""Validation checks catch each kind of defect, and a fixed schedule gives fixed days and spend."""

from __future__ import annotations

from pyspark.sql import functions as F

from adyield.operators import checks
from adyield.plans.model import CampaignModel
from adyield.sources import schemas
from adyield.sources.readers import Inputs

# Twelve campaigns without overlaps: key, first day, days, budget, and the sum of the daily spends, each rounded to cents.
SCHEDULE = [
    (1, "2010-11-15", 40, "8500", "8500.00"),
    (2, "2010-03-01", 46, "12000", "12000.02"),
    (3, "2010-04-20", 20, "6500", "6500.00"),
    (4, "2010-06-01", 61, "9800", "9800.26"),
    (5, "2010-08-15", 32, "7200", "7200.00"),
    (6, "2010-10-01", 31, "5400", "5399.89"),
    (7, "2011-01-01", 15, "4800", "4800.00"),
    (8, "2011-01-25", 21, "6000", "5999.91"),
    (9, "2011-04-01", 24, "5200", "5200.08"),
    (10, "2011-06-15", 47, "14500", "14499.97"),
    (11, "2011-08-15", 32, "8000", "8000.00"),
    (12, "2011-11-01", 39, "11000", "10999.95"),
]


def test_schedule_fixes_days_and_spend_without_any_sales(spark):
    campaigns = spark.createDataFrame([r[:4] for r in SCHEDULE], "k long, first string, days int, budget string").select(
        F.col("k").alias("campaign_key"), F.concat(F.lit("Campaign "), "k").alias("campaign_name"), F.lit("Email").alias("channel"),
        F.to_date("first").alias("start_date"), F.expr("date_add(to_date(first), days - 1)").alias("end_date"),
        F.col("budget").cast("decimal(18,2)").alias("spend_usd"),
    )
    no_sales = spark.createDataFrame([], schemas.RAW_TRANSACTIONS)
    no_rates = spark.createDataFrame([], schemas.DAILY_RATES)
    perf = CampaignModel(spark, Inputs(no_sales, campaigns, no_rates)).perf
    found = perf.groupBy("campaign_key").agg(F.count("*").alias("days"), F.sum("spend").alias("spend")).orderBy("campaign_key")
    assert [(r.campaign_key, r.days, str(r.spend)) for r in found.collect()] == [(k, d, s) for k, _, d, _, s in SCHEDULE]
    assert perf.count() == 408 and str(perf.agg(F.sum("spend")).first()[0]) == "98900.08"


def _observed(spark, good: bool) -> dict:
    """All checks over small tables, made up for the test, with no defect or one of each kind."""
    sql = spark.sql
    day, ratio = ("DATE'2011-01-01'", "CAST({} AS decimal(18,4))") if good else ("CAST(NULL AS date)", "CAST(-{} AS decimal(18,4))")
    middle = [(low + high) / 2 for low, high in (checks.config.ROAS_RANGE, checks.config.CTR_RANGE, checks.config.CPC_RANGE)]
    by_campaign = ", ".join(f"{ratio.format(v)} AS {c}" for v, c in zip(middle, ("roas", "ctr", "cpc")))
    found = checks.health_checks(
        sql(f"SELECT 'dim_date' AS table_name, {int(good)}L AS row_count"), sql(f"SELECT {day} AS date_day"),
        sql(f"SELECT {good} AS within_tolerance"), sql(f"SELECT {by_campaign}"),
        spark.range(3), spark.range(3 if good else 2),
        sql("SELECT 1L AS campaign_key"), sql(f"SELECT {1 if good else 2}L AS campaign_key"), sql(f"SELECT {good} AS accepted"),
    )
    return {r.check: (r.observed, r.passed) for r in found.collect()}


def test_each_health_check_passes_and_fails(spark):
    passing, failing = _observed(spark, True), _observed(spark, False)
    assert len(passing) == 9 and set(passing) == set(failing)
    assert set(passing.values()) == {(0, True)}
    assert set(failing.values()) == {(1, False)}
