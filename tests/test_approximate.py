"""Approximate reports stay within their stated error of brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adyield.plans import jobs
from adyield.plans.model import CampaignModel
from folders import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_customers_within_tolerance(spark, folder):
    model = CampaignModel.from_folder(spark, folder)
    exact = {
        r.campaign_key: r.n
        for r in model.sales_with_campaign.join(model.dim_customer, "customer_key")
        .groupBy("campaign_key")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    approx = {r.campaign_key: r.approx_customers for r in jobs.approx_distinct_customers_by_campaign(spark, folder).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, folder):
    model = CampaignModel.from_folder(spark, folder)
    rows = (
        model.sales_with_campaign.where("campaign_key != -1 AND line_revenue IS NOT NULL")
        .join(model.dim_campaign.select("campaign_key", "channel"), "campaign_key")
        .select("channel", F.col("line_revenue").cast("double").alias("v"))
    )
    values: dict = {}
    for r in rows.collect():
        values.setdefault(r.channel, []).append(r.v)
    got = {r.channel: r for r in jobs.approx_line_revenue_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for channel, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            estimate = getattr(got[channel], name)
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vs) if v == estimate]
            assert ranks, (channel, name, estimate)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_top_products_cover_every_frequent_code(spark, folder):
    raw = CampaignModel.from_folder(spark, folder).raw.where("stockcode IS NOT NULL")
    n = raw.count()
    exact = {r.stockcode: r.c for r in raw.groupBy("stockcode").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.stock_code: r for r in jobs.approx_top_products(spark, folder).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
    for code, r in got.items():
        assert exact[code] >= 0.009 * n
        assert abs(r.approx_lines - exact[code]) <= 0.001 * n
        assert r.share == pytest.approx(r.approx_lines / n)
