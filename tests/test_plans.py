"""Physical plans: no Python in the hot path, pruned scans, no single-task line shuffles."""

from __future__ import annotations

import re

from adyield.plans import jobs
from adyield.plans.model import CampaignModel
from adyield.operators import sales
from folders import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_reports_run_without_python(spark):
    folder = data_dir("sf0.001")
    for name in ("channel_summary", "campaign_summary", "fact_sales", "raw_quality_profile",
                 "region_revenue_by_campaign", "approx_line_revenue_quantiles"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_daily_sales_scan_is_pruned_and_filtered(spark):
    model = CampaignModel.from_folder(spark, data_dir("sf0.001"))
    lines = sales.stage_transactions(sales.lines_in_calendar(model.raw, model.start, model.days))
    daily = sales.daily_gross_sales(lines, model.fanout, None, model.start, model.days, model.fanout_rows)
    text = _formatted(daily)
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "raw_transactions" in block]
    assert scans
    for block in scans:
        read_schema = re.search(r"ReadSchema: struct<(.*)>", block).group(1)
        assert "description" not in read_schema and "stockcode" not in read_schema
        if "invoicedate" in read_schema:
            assert "GreaterThanOrEqual(invoicedate" in block


def test_no_single_partition_exchange_of_lines(spark):
    model = CampaignModel.from_folder(spark, data_dir("sf0.001"))
    for df in (model.fact_sales, model.dim_customer, model.dim_product, model.daily_sales_all):
        plan = _plan(df)
        for match in re.finditer(r"Exchange SinglePartition[^\n]*\n((?:\s*[:+|-].*\n){0,6})", plan):
            assert "raw_transactions" not in match.group(1)
