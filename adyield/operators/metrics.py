"""Campaign, channel and programme rollups of the performance fact.

Ratios are always sum over sum, never a mean of daily ratios, rounded half
away from zero on the exact quotient; a zero or NULL divisor gives NULL.
The performance fact has at most one row per calendar day, so every frame
here is small and joins to it are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield import config
from adyield.functions.arith import round_div


def _campaign_labels(dim_campaign: DataFrame) -> DataFrame:
    return dim_campaign.select("campaign_key", "campaign_name", "channel")


def ratio_columns(spend: str, revenue: str, conversions: str, clicks: str, impressions: str) -> list[Column]:
    """ROAS and CPC to 2 places, CTR and conversion rate to 4."""
    return [
        round_div(revenue, spend, 2).alias("roas"),
        round_div(clicks, impressions, 4).alias("ctr"),
        round_div(spend, clicks, 2).alias("cpc"),
        round_div(conversions, clicks, 4).alias("conversion_rate"),
    ]


def _totals(*names: str) -> list[Column]:
    return [F.sum(n).alias(f"total_{n}") for n in names]


def campaign_summary(perf: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Five totals and four ratios per campaign owning at least one day."""
    per_campaign = perf.where(F.col("campaign_key") != config.UNKNOWN_KEY).groupBy("campaign_key").agg(
        *_totals("spend", "revenue", "conversions", "clicks", "impressions")
    )
    labelled = _campaign_labels(dim_campaign).join(F.broadcast(per_campaign), "campaign_key")
    return labelled.select(
        "campaign_key",
        "campaign_name",
        "channel",
        "total_spend",
        "total_revenue",
        "total_conversions",
        "total_clicks",
        "total_impressions",
        *ratio_columns("total_spend", "total_revenue", "total_conversions", "total_clicks", "total_impressions"),
    )


def with_campaign_labels(perf: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Performance rows joined to their campaign's name and channel."""
    return _campaign_labels(dim_campaign).join(F.broadcast(perf), "campaign_key")


def channel_summary(perf: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Campaign count, three totals and the four ratios per channel text."""
    labelled = with_campaign_labels(perf.where(F.col("campaign_key") != config.UNKNOWN_KEY), dim_campaign)
    per_channel = labelled.groupBy("channel").agg(
        F.count_distinct("campaign_key").alias("campaigns"),
        *_totals("spend", "revenue", "conversions", "clicks", "impressions"),
    )
    return per_channel.select(
        "channel",
        "campaigns",
        "total_spend",
        "total_revenue",
        "total_conversions",
        *ratio_columns("total_spend", "total_revenue", "total_conversions", "total_clicks", "total_impressions"),
    )


def program_totals(perf: DataFrame) -> DataFrame:
    """Programme-wide spend, revenue, conversions and blended ROAS."""
    totals = perf.agg(*_totals("spend", "revenue", "conversions"))
    return totals.select(
        "total_spend",
        "total_revenue",
        "total_conversions",
        round_div("total_revenue", "total_spend", 2).alias("roas"),
    )
