"""Warehouse builds: publication, resumption, repeatability, exports, upserts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adyield.plans import warehouse
from adyield.sources import schemas
from adyield.sources.readers import read_daily_rates, table_path
from adyield.sources.store import TableStore
from compare import diff, rows_of_spark
from folders import data_dir


def _tables(built):
    return {name: rows_of_spark(built.read(name)) for name in warehouse.BUILD_ORDER}


def test_resumed_build_equals_uninterrupted_build(spark, scratch_dir):
    folder = data_dir("odd")
    whole = warehouse.build_warehouse(spark, folder, os.path.join(scratch_dir, "a"))
    root = os.path.join(scratch_dir, "b")
    partial = warehouse.build_warehouse(spark, folder, root, max_tables=4)
    assert len(partial.folders) == 4
    assert TableStore(spark, root).current()["tables"] == {}
    resumed = warehouse.build_warehouse(spark, folder, root, resume=True)
    assert set(resumed.reused) == set(list(partial.folders))
    a, b = _tables(whole), _tables(resumed)
    for name in warehouse.BUILD_ORDER:
        assert not diff(a[name], b[name]), name
    published = TableStore(spark, root).current()
    assert published["build_id"] == resumed.build_id
    assert set(published["tables"]) == set(warehouse.BUILD_ORDER)


def test_half_written_table_is_rewritten(spark, scratch_dir):
    folder = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "w")
    first = warehouse.build_warehouse(spark, folder, root, max_tables=2)
    # A write that stopped before its commit leaves a folder without _SUCCESS.
    stray = f"{root}/dim_product/{first.build_id}-stopped"
    spark.range(3).write.parquet(stray)
    os.remove(os.path.join(stray, "_SUCCESS"))
    resumed = warehouse.build_warehouse(spark, folder, root, resume=True)
    assert resumed.folders["dim_product"] != stray
    assert "dim_product" not in resumed.reused


def test_two_builds_write_identical_tables(spark, scratch_dir):
    folder = data_dir("sf0.001")
    one = warehouse.build_warehouse(spark, folder, os.path.join(scratch_dir, "one"))
    two = warehouse.build_warehouse(spark, folder, os.path.join(scratch_dir, "two"))
    a, b = _tables(one), _tables(two)
    for name in warehouse.BUILD_ORDER:
        assert not diff(a[name], b[name]), name
    assert not diff(rows_of_spark(one.row_counts()), rows_of_spark(two.row_counts()))


def test_views_are_registered(spark, scratch_dir):
    warehouse.build_warehouse(spark, data_dir("sf0.001"), os.path.join(scratch_dir, "v"))
    for view in ("sales_with_campaign", "campaign_summary", "channel_summary"):
        assert spark.table(view).count() > 0


def test_export_round_trip(spark, scratch_dir):
    from adyield.plans.model import CampaignModel

    model = CampaignModel.from_folder(spark, data_dir("sf0.001"))
    store = TableStore(spark, os.path.join(scratch_dir, "x"))
    back = warehouse.export_by_date(store, model.perf)
    assert not diff(rows_of_spark(back), rows_of_spark(model.perf))
    folder = store.folder("performance_export")
    partitions = [d for d in os.listdir(folder) if d.startswith("date_key=")]
    assert len(partitions) == model.perf.count()


def test_rate_upsert_is_idempotent_and_applies_restatements(spark, scratch_dir):
    rates = read_daily_rates(spark, table_path(data_dir("odd"), "daily_rates"))
    store = TableStore(spark, os.path.join(scratch_dir, "r"))
    early = rates.where(F.col("reported_at") < F.lit("2011-01-01").cast("timestamp"))
    warehouse.upsert_rates(store, early, "rates")
    once = warehouse.upsert_rates(store, rates, "rates")
    twice = warehouse.upsert_rates(store, rates, "rates")
    from adyield.operators.attribution import merge_daily_rates

    direct = merge_daily_rates(rates)
    assert not diff(rows_of_spark(once), rows_of_spark(direct))
    assert not diff(rows_of_spark(twice), rows_of_spark(direct))
    assert once.columns == [f.name for f in schemas.DAILY_RATES.fields]


def test_rate_ties_split_over_deliveries_merge_as_at_once(spark, scratch_dir):
    # Made up for the test: two records of one delivery time, of which the winner's CTR is impossible.
    rates = spark.sql(
        "SELECT 1L campaign_key, DATE'2011-01-01' rate_date, CAST(1.5 AS decimal(8,2)) cpc, CAST(c AS decimal(8,4)) ctr,"
        " TIMESTAMP'2011-01-02 06:00:00' reported_at FROM VALUES (2.54), (0.03) t(c)"
    )
    store = TableStore(spark, os.path.join(scratch_dir, "ties"))
    for part in (F.col("ctr") > 1, F.col("ctr") < 1):
        stepwise = warehouse.upsert_rates(store, rates.where(part), "rates")
    assert [tuple(r)[3] for r in stepwise.collect()] == [None]
    # A replaced feed leaves nothing of the old one.
    other = rates.withColumn("campaign_key", F.lit(2).cast("long"))
    replaced = warehouse.upsert_rates(store, other, "rates", whole_feed=True)
    assert [r.campaign_key for r in replaced.collect()] == [2]


def test_performance_fact_agrees_with_the_written_sales_fact(spark, scratch_dir):
    built = warehouse.build_warehouse(spark, data_dir("odd"), os.path.join(scratch_dir, "p"))
    direct = warehouse.performance_from_fact(built)
    assert not diff(rows_of_spark(built.read("fact_campaign_performance")), rows_of_spark(direct))


def test_catalog_tables_read_the_published_build(spark, scratch_dir):
    built = warehouse.build_warehouse(spark, data_dir("sf0.001"), os.path.join(scratch_dir, "c"))
    location = os.path.join(scratch_dir, "catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS marketing_analytics LOCATION '{location}'")
    names = warehouse.register_catalog(built, "marketing_analytics")
    assert len(names) == 7
    for name in names:
        table = name.split(".")[1]
        assert not diff(rows_of_spark(spark.table(name)), rows_of_spark(built.read(table))), table
    # Registering again replaces the entries, not the data.
    warehouse.register_catalog(built, "marketing_analytics")
    assert spark.table("marketing_analytics.dim_date").count() == 1500


def test_catalog_never_replaces_a_managed_table(spark, scratch_dir):
    import uuid

    import pytest

    built = warehouse.build_warehouse(spark, data_dir("sf0.001"), os.path.join(scratch_dir, "m"))
    database = f"guarded_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{os.path.join(scratch_dir, database)}'")
    spark.range(3).write.saveAsTable(f"{database}.dim_date")
    with pytest.raises(ValueError, match="MANAGED"):
        warehouse.register_catalog(built, database)
    assert spark.table(f"{database}.dim_date").count() == 3
