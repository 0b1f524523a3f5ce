"""Catalog views read by sessions that did not make them."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from adyield.operators import metrics, sales
from adyield.plans import jobs, refresh, views, warehouse
from adyield.sources.readers import Inputs, read_inputs
from adyield.sources.store import TableStore
from compare import diff, rows_of_spark
from folders import data_dir


def test_views_show_the_latest_build_to_other_sessions(spark, scratch_dir):
    database = f"published_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{os.path.join(scratch_dir, database)}'")
    for folder in ("odd", "sf0.001"):
        built = warehouse.build_warehouse(spark, data_dir(folder), os.path.join(scratch_dir, folder))
        names = views.publish_views(spark, built.folders, database)
        other = spark.newSession()
        perf, campaigns = built.read("fact_campaign_performance"), built.read("dim_campaign")
        wanted = {
            "sales_with_campaign": sales.sales_with_campaign(built.read("fact_sales"), built.read("bridge_date_to_campaign")),
            "campaign_summary": metrics.campaign_summary(perf, campaigns),
            "channel_summary": metrics.channel_summary(perf, campaigns),
        }
        assert names == [f"{database}.{name}" for name in wanted]
        for name, rows in wanted.items():
            found = other.table(f"{database}.{name}")
            assert found.dtypes == rows.dtypes, name
            assert not diff(rows_of_spark(found), rows_of_spark(rows)), name


def test_views_cover_all_folders_of_a_refreshed_table(spark, scratch_dir):
    inputs = read_inputs(spark, data_dir("odd"))
    store = TableStore(spark, os.path.join(scratch_dir, "w"))
    refresh.refresh_warehouse(store, Inputs(inputs.raw.where("loaded_at < '2011-01-01'"), inputs.campaigns, inputs.rates))
    refresh.refresh_warehouse(store, inputs)
    statement = views.view_statements(store.current()["tables"])["sales_with_campaign"]
    assert len(store.folders("fact_sales")) == 2
    assert spark.sql(statement).count() == store.read("fact_sales").count()


def test_the_job_counts_what_other_sessions_read(spark):
    counts = {r.view_name: r.row_count for r in jobs.warehouse_views_published(spark, data_dir("odd")).collect()}
    assert counts == {name: getattr(jobs, name)(spark, data_dir("odd")).count() for name in views.VIEWS}
