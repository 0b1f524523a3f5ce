"""A hand-computed 160-line warehouse covering every tricky rule.

The lines, campaigns and rates below are invented for the test. Calendar: 20
days from Sunday 2020-03-01, so a day's key equals its day of the month.
Constant rates: CPC 1.25, CTR 0.02.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from adyield.operators import analysis, checks, reports
from adyield.plans.model import CampaignModel
from adyield.sources import schemas
from adyield.sources.readers import Inputs

START = dt.date(2020, 3, 1)
LOADED = dt.datetime(2020, 4, 1, tzinfo=dt.timezone.utc)


def ts(day: int, hour: int = 12, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2020, 3, day, hour, minute, second)


def line(invoice, code, text, qty, when, price, customer, country):
    return (invoice, code, text, qty, when, None if price is None else D(str(price)), customer, country, LOADED)


RAW = [
    line("I1", "A", "apple", 10, ts(1, 9), 100, 1, "United Kingdom"),
    line("I1", "B", "bowl", 5, ts(1, 23, 59, 59), 200, 1, "United Kingdom"),
    line("I2", "A", "Apple XL", 10, ts(2), 50, 2, "France"),
    line("I3", "B", None, 20, ts(4), 500, 2, "Canada"),
    line("C4", "A", "apple", -1, ts(5), "16.50", 3, "Japan"),
    line(None, None, "fee", 1, ts(6), 100, None, "France"),
    line("I5", "C", None, None, ts(15), 5, 4, None),
    line("I6", "A", "apple", 1, ts(10), 70, 1, "United Kingdom"),
    line("I7", "A", "apple", 1, dt.datetime(2019, 12, 31, 12), 80, 1, "United Kingdom"),
    line("I8", "A", "apple", 1, None, 90, 1, "United Kingdom"),
] + [line(f"J{i}", "B", "bowl", 1, ts(7), 100, 1, "United Kingdom") for i in range(1, 151)]

CAMPAIGNS = [
    (1, "Alpha", "Email", dt.date(2020, 3, 1), dt.date(2020, 3, 4), D("100")),
    (2, "Beta", "Social", dt.date(2020, 3, 4), dt.date(2020, 3, 6), D("300")),
    (3, "Gamma", "Email", dt.date(2020, 3, 6), dt.date(2020, 3, 7), D("300")),
    (4, "Delta", "Display", dt.date(2020, 3, 5), dt.date(2020, 3, 5), D("50")),
    (5, "Zero", "Paid Search", dt.date(2020, 3, 15), dt.date(2020, 3, 16), D("0")),
]


@pytest.fixture(scope="module")
def model(spark):
    raw = spark.createDataFrame(RAW, schemas.RAW_TRANSACTIONS)
    campaigns = spark.createDataFrame(CAMPAIGNS, schemas.CAMPAIGNS)
    rates = spark.createDataFrame(
        [
            (key, start + dt.timedelta(days=i), D("1.25"), D("0.0200"), LOADED)
            for key, _, _, start, end, _ in CAMPAIGNS
            for i in range((end - start).days + 1)
        ],
        schemas.DAILY_RATES,
    )
    return CampaignModel(spark, Inputs(raw, campaigns, rates), start=START, days=20)


def test_row_counts(model):
    counts = {r.table_name: r.row_count for r in checks.table_row_counts(model.warehouse_tables()).collect()}
    assert counts == {
        "FACT_SALES": 162,
        "DIM_DATE": 20,
        "DIM_CUSTOMER": 6,
        "DIM_PRODUCT": 4,
        "DIM_CAMPAIGN": 6,
        "BRIDGE_DATE_TO_CAMPAIGN": 9,
        "FACT_CAMPAIGN_PERFORMANCE": 9,
    }
    assert model.matches.count() == 12


def test_dimensions(model):
    customers = sorted(tuple(r) for r in model.dim_customer.collect())
    assert customers == [
        (-1, None, "Unknown", "Unknown"),
        (1, 1, "United Kingdom", "UK"),
        (2, 2, "Canada", "North America"),
        (3, 2, "France", "Europe (non-UK)"),
        (4, 3, "Japan", "Other"),
        (5, 4, None, "Other"),
    ]
    products = sorted(tuple(r) for r in model.dim_product.collect())
    assert products == [(-1, None, "Unknown Product"), (1, "A", "apple"), (2, "B", "bowl"), (3, "C", None)]


def test_unknown_keys_in_fact(model):
    sales = model.sales_with_campaign
    assert sales.where("date_key = -1").count() == 2
    assert sales.where("customer_key = -1").count() == 1
    assert sales.where("product_key = -1").count() == 1
    assert sales.where("campaign_key = -1").count() == 3


def test_bridge_owners(model):
    owners = {r.date_key: r.campaign_key for r in model.bridge.collect()}
    assert owners == {1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 2, 7: 3, 15: 5, 16: 5}


EXPECTED_DAILY = {
    1: (1, D("2000"), 1, D("33.33"), D("60.00"), 0, 27, 1333, 60.0),
    2: (1, D("1000"), 1, D("33.33"), D("30.00"), 0, 27, 1333, 45.0),
    3: (1, None, 0, D("33.33"), D("0.00"), 0, 27, 1333, 30.0),
    4: (2, D("20000"), 1, D("100.00"), D("600.00"), 0, 80, 4000, 172.5),
    5: (2, D("-16.50"), 1, D("100.00"), D("-0.50"), 0, 80, 4000, 137.9),
    6: (2, D("100"), 0, D("100.00"), D("3.00"), 0, 80, 4000, 115.4167),
    7: (3, D("15000"), 150, D("300.00"), D("450.00"), 5, 240, 12000, 163.2143),
    15: (5, None, 1, D("0.00"), D("0.00"), 0, 0, 0, 154.6429),
    16: (5, None, 0, D("0.00"), D("0.00"), 0, 0, 0, 150.3571),
}


def test_daily_fact_and_moving_average(model):
    gross = {r.date_key: (r.gross_revenue, r.gross_orders) for r in model.campaign_daily_sales.collect()}
    perf = {r.date_key: r for r in model.perf.collect()}
    trend = {
        r.date_day.day: r.revenue_7d
        for r in reports.revenue_moving_average(reports.daily_totals(model.perf)).collect()
    }
    assert set(perf) == set(EXPECTED_DAILY)
    for key, (campaign, g_rev, g_orders, spend, revenue, conv, clicks, imps, avg7) in EXPECTED_DAILY.items():
        row = perf[key]
        assert row.campaign_key == campaign
        assert gross[key] == (g_rev, g_orders)
        assert (row.spend, row.revenue, row.conversions, row.clicks, row.impressions) == (
            spend, revenue, conv, clicks, imps
        )
        assert trend[key] == pytest.approx(avg7, abs=5e-5)


SUMMARY = {
    "Alpha": (D("99.99"), D("90.00"), 0, D("0.90"), D("0.0203"), D("1.23"), D("0.0000")),
    "Beta": (D("300.00"), D("602.50"), 0, D("2.01"), D("0.0200"), D("1.25"), D("0.0000")),
    "Gamma": (D("300.00"), D("450.00"), 5, D("1.50"), D("0.0200"), D("1.25"), D("0.0208")),
    "Zero": (D("0.00"), D("0.00"), 0, None, None, None, None),
}
CHANNELS = {
    "Social": (D("300.00"), D("602.50"), 0, D("2.01"), D("0.0200"), D("1.25"), D("0.0000")),
    "Email": (D("399.99"), D("540.00"), 5, D("1.35"), D("0.0201"), D("1.25"), D("0.0156")),
    "Paid Search": (D("0.00"), D("0.00"), 0, None, None, None, None),
}


def test_summaries(model):
    by_campaign = {
        r.campaign_name: (r.total_spend, r.total_revenue, r.total_conversions, r.roas, r.ctr, r.cpc, r.conversion_rate)
        for r in model.campaign_summary.collect()
    }
    assert by_campaign == SUMMARY
    by_channel = {
        r.channel: (r.total_spend, r.total_revenue, r.total_conversions, r.roas, r.ctr, r.cpc, r.conversion_rate)
        for r in model.channel_summary.collect()
    }
    assert by_channel == CHANNELS
    program = model.program_totals.first()
    assert (program.total_spend, program.total_revenue, program.total_conversions, program.roas) == (
        D("699.99"), D("1142.50"), 5, D("1.63")
    )


def test_rankings_funnel_break_even(model):
    channels = [r.channel for r in reports.channel_roas_ranking(model.channel_summary).orderBy("position").collect()]
    assert channels == ["Social", "Email", "Paid Search"]
    campaigns = [
        r.campaign_name for r in reports.campaign_roas_ranking(model.campaign_summary).orderBy("position").collect()
    ]
    assert campaigns == ["Alpha", "Gamma", "Beta", "Zero"]
    funnel = [(r.stage, r.total) for r in reports.conversion_funnel(model.perf).orderBy("stage_order").collect()]
    assert funnel == [("Impressions", 27999), ("Clicks", 561), ("Conversions", 5)]
    even = {r.campaign_key: r for r in reports.campaign_break_even(model.campaign_summary).collect()}
    assert {k for k, r in even.items() if r.above_break_even} == {2, 3}
    assert {k: r.weight for k, r in even.items()} == {1: 30.0, 2: 30.0, 3: 330.0, 5: 30.0}
    assert all(r.bound == pytest.approx(632.625) for r in even.values())


def test_fan_out_reconciliation(model):
    row = checks.fact_row_reconciliation(model.raw, model.fact_sales, model.dim_customer).first()
    assert (row.raw_rows, row.fact_rows, row.extra_rows, row.fanned_customers, row.fanned_lines) == (160, 162, 2, 1, 2)


def test_spend_drift_within_tolerance(model):
    drift = {r.campaign_key: r for r in checks.spend_drift_by_campaign(model.perf, model.accepted_campaigns).collect()}
    assert drift[1].drift == D("-0.01") and drift[1].within_tolerance
    assert all(r.within_tolerance for r in drift.values())


def test_schedule_coverage(model):
    rows = {r.campaign_key: tuple(r)[1:] for r in checks.campaign_schedule_coverage(
        model.accepted_campaigns, model.bridge, model.start, model.days).collect()}
    assert rows == {1: (4, 4, 3, 1), 2: (3, 3, 3, 0), 3: (2, 2, 1, 1), 4: (1, 1, 0, 1), 5: (2, 2, 2, 0)}


def test_top_products_rank_by_fact_revenue(model):
    top = {(r.campaign_key, r.product_rank): (r.stock_code, r.gross_revenue, r.lines) for r in
           analysis.campaign_top_products(model.staged, model.fanout, model.bridge, 10, model.start, model.days).collect()}
    assert top[(1, 1)] == ("A", D("2000.0000"), 3)
    assert top[(2, 1)] == ("B", D("20000.0000"), 2)
