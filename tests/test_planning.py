"""Planning reports: restatements against two explicit builds, and the invariants of
the reallocation, forecast, baseline and analysis-set reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adyield.plans import jobs, modeling
from adyield.plans.model import CampaignModel
from adyield.sources.readers import Inputs, read_inputs
from folders import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_restatements_match_two_explicit_builds(spark, folder):
    inputs = read_inputs(spark, folder)
    cutoff = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)
    early_raw = inputs.raw.where(F.col("loaded_at") < F.lit(cutoff))
    before = {r.date_key: r for r in CampaignModel(spark, Inputs(early_raw, inputs.campaigns, inputs.rates)).perf.collect()}
    after = {r.date_key: r for r in CampaignModel(spark, inputs).perf.collect()}
    expected = {
        k for k in set(before) | set(after)
        if (before.get(k) and (before[k].revenue, before[k].conversions)) != (after.get(k) and (after[k].revenue, after[k].conversions))
    }
    got = {r.date_key: r for r in jobs.late_row_restatements(spark, folder).collect()}
    assert set(got) == expected
    for key, row in got.items():
        assert row.revenue_after == after[key].revenue and row.revenue_before == before[key].revenue


def test_no_restatements_when_everything_arrived_before_the_cutoff(spark, folder):
    result = modeling.late_row_restatements(spark, read_inputs(spark, folder), cutoff="2100-01-01 00:00:00")
    assert result.count() == 0


def test_reallocation_keeps_total_spend(spark, folder):
    rows = jobs.budget_reallocation(spark, folder).collect()
    assert sum(r.recommended_spend for r in rows) == pytest.approx(sum(r.current_spend for r in rows))
    blend = sum(r.current_revenue for r in rows) / sum(r.current_spend for r in rows)
    for r in rows:
        if r.channel_roas is not None and r.channel_roas < blend:
            assert r.spend_change == pytest.approx(-0.2 * r.current_spend)
        else:
            assert r.spend_change >= 0


def test_forecast_covers_the_horizon(spark, folder):
    rows = sorted(jobs.revenue_forecast(spark, folder).collect(), key=lambda r: r.forecast_date)
    assert len(rows) == 28
    assert all((b.forecast_date - a.forecast_date).days == 1 for a, b in zip(rows, rows[1:]))
    for r in rows:
        if r.campaign_key == -1:
            assert r.attributed_forecast == 0.0
        else:
            assert r.attributed_forecast == pytest.approx(0.03 * r.gross_forecast)


def test_seasonal_baseline_accounts_for_every_owned_day(spark, folder):
    model = CampaignModel.from_folder(spark, folder)
    rows = jobs.seasonal_baseline_model(spark, folder).collect()
    assert sum(r.owned_days for r in rows) == model.bridge.count()
    assert all(r.expected_gross is not None for r in rows)


def test_analysis_set_has_every_section(spark, folder):
    report = jobs.campaign_analysis_report(spark, folder)
    sections = {r.section: r.n for r in report.groupBy("section").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(sections) == {"channel_ranking", "revenue_trend", "campaign_ranking", "funnel", "break_even"}
    channels = jobs.channel_summary(spark, folder).count()
    assert sections["channel_ranking"] == 3 * channels
    assert sections["funnel"] == 6


def test_the_real_schedule_as_a_plan_gives_the_real_sales(spark):
    m = CampaignModel.from_folder(spark, data_dir("sf0.001"))
    planned = modeling.schedule_performance(spark, m.raw, m.campaigns)
    same = ["campaign_key", "total_spend", "total_revenue", "total_conversions"]
    assert sorted(planned.select(same).collect()) == sorted(m.campaign_summary.select(same).collect())
    assert {r.campaign_key: r.owned_days for r in planned.collect()} == {r[0]: r[1] for r in m.active_days.collect()}
