"""Refreshed warehouses against full builds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adyield import config
from adyield.plans import jobs, refresh
from adyield.plans.model import CampaignModel
from adyield.sources.readers import Inputs, read_inputs
from adyield.sources.store import TableStore
from compare import diff, rows_of_spark
from folders import data_dir


def by_natural_keys(tables: dict) -> dict[str, list]:
    """Tables with customers and products named instead of numbered."""
    who = F.struct("customer_id", "customer_country").cast("string").alias("who")
    customers = tables["dim_customer"].select("customer_key", who)
    products = tables["dim_product"].select("product_key", F.coalesce("stock_code", F.lit("?")).alias("what"))
    named = {name: df for name, df in tables.items()}
    named["fact_sales"] = tables["fact_sales"].join(customers, "customer_key").join(products, "product_key").drop("customer_key", "product_key")
    named["dim_customer"], named["dim_product"] = tables["dim_customer"].drop("customer_key"), tables["dim_product"].drop("product_key")
    return {name: rows_of_spark(df) for name, df in named.items()}


def keys_of(store: TableStore) -> dict:
    customers = {(r.customer_id, r.customer_country): r.customer_key for r in store.read("dim_customer").collect()}
    return customers | {r.stock_code: r.product_key for r in store.read("dim_product").collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_refreshes_equal_a_full_build_and_keep_keys(spark, scratch_dir, folder):
    inputs = read_inputs(spark, data_dir(folder))
    store = TableStore(spark, os.path.join(scratch_dir, "w"))
    refresh.refresh_warehouse(store, inputs, dt.datetime(2011, 1, 1))
    older = Inputs(inputs.raw.where("loaded_at < '2011-01-01'"), inputs.campaigns, inputs.rates)
    first = CampaignModel(spark, older)
    assert not diff(rows_of_spark(store.read("dim_customer")), rows_of_spark(first.dim_customer))
    assert not diff(rows_of_spark(store.read("fact_sales")), rows_of_spark(first.fact_sales))
    before = keys_of(store)
    refresh.refresh_warehouse(store, inputs, dt.datetime(2012, 6, 1))
    refresh.refresh_warehouse(store, inputs)
    after = keys_of(store)
    assert before.items() <= after.items() and len(after) > len(before)
    for kind in (str, tuple):
        numbers = sorted(v for k, v in after.items() if isinstance(k, kind) and v > 0)
        assert numbers == list(range(1, len(numbers) + 1))
    full = CampaignModel(spark, inputs)
    wanted, found = by_natural_keys(full.warehouse_tables()), by_natural_keys({n: store.read(n) for n in config.WAREHOUSE_TABLES})
    for name in config.WAREHOUSE_TABLES:
        assert not diff(found[name], wanted[name]), name

    large = {n: store.folders(n) for n in ("fact_sales", "dim_customer", "dim_product", "daily_sales")}
    assert refresh.refresh_warehouse(store, inputs) == 0
    assert large == {n: store.folders(n) for n in large}
    assert not diff(rows_of_spark(store.read("fact_campaign_performance")), found["fact_campaign_performance"])


def test_a_known_customer_gains_a_country(spark, scratch_dir, monkeypatch):
    # Made up for the test: one customer, whose country changes between loads.
    inputs = read_inputs(spark, data_dir("sf0.001"))
    rows = [("1", "10000A", "a", 1, "2011-01-03", 5, "France", "2011-01-04"), ("2", "10000A", "b", 2, "2011-01-03", 5, "Spain", "2011-02-04"), ("3", "9", "c", 3, "2011-01-03", 5, "Italy", "2011-03-04")]
    raw = spark.createDataFrame(rows, "invoice string, stockcode string, description string, quantity long, day string, customer_id long, country string, at string")
    raw = raw.selectExpr("invoice", "stockcode", "description", "quantity", "CAST(day AS timestamp_ntz) invoicedate", "CAST(2 AS decimal(18,4)) price", "customer_id", "country", "CAST(at AS timestamp) loaded_at")
    made = Inputs(raw, inputs.campaigns, inputs.rates)
    store = TableStore(spark, os.path.join(scratch_dir, "g"))
    monkeypatch.setattr(refresh, "MOST_FOLDERS", 2)
    for month in (2, 3, 4):
        refresh.refresh_warehouse(store, made, dt.datetime(2011, month, 1))
    found = sorted((r.invoice_no, r.customer_key) for r in store.read("fact_sales").collect())
    assert found == [(i, k) for i in "123" for k in (1, 2, 3)]
    assert len(store.folders("fact_sales")) == 1
    assert [r.gross_orders for r in store.read("daily_sales").collect()] == [3]
    with pytest.raises(ValueError, match="last refresh"):
        refresh.refresh_warehouse(store, Inputs(raw.unionByName(raw.limit(1)), inputs.campaigns, inputs.rates))


def test_the_job_can_run_again(spark):
    first = jobs.warehouse_incremental_refresh(spark, data_dir("odd"))
    assert not diff(rows_of_spark(jobs.warehouse_incremental_refresh(spark, data_dir("odd"))), rows_of_spark(first))


def test_an_outdated_writer_cannot_publish(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "p"))
    store.publish({"a": "x"}, after=0)
    with pytest.raises(RuntimeError, match="meanwhile"):
        store.publish({"a": "y"}, after=0)
    assert store.folders("a") == ["x"]
