"""Reports read by the performance review.

Their inputs are the campaign and channel summaries and the performance
fact, all bounded by the calendar (at most one fact row per day), so the
un-partitioned windows below rank a few hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.arith import exact_mean, safe_ratio

def _whole() -> Window:
    return Window.partitionBy()


def daily_performance(perf: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Each campaign day's measures labelled with channel and campaign name."""
    labels = dim_campaign.select("campaign_key", "channel", "campaign_name")
    return labels.join(F.broadcast(perf), "campaign_key").select(
        "date_day", "spend", "revenue", "conversions", "clicks", "impressions", "channel", "campaign_name"
    )


def dataset_overview(perf: DataFrame, by_campaign: DataFrame, by_channel: DataFrame) -> DataFrame:
    """Row counts of the daily fact and both summaries, as one row."""
    tagged = (
        perf.select(F.lit("daily").alias("t"))
        .unionByName(by_campaign.select(F.lit("campaign").alias("t")))
        .unionByName(by_channel.select(F.lit("channel").alias("t")))
    )
    return tagged.agg(
        F.count_if(F.col("t") == "daily").alias("daily_rows"),
        F.count_if(F.col("t") == "campaign").alias("campaigns"),
        F.count_if(F.col("t") == "channel").alias("channels"),
    )


def campaign_preview(by_campaign: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` campaign summary rows in key order."""
    return by_campaign.orderBy("campaign_key").limit(n)


def channel_roas_ranking(by_channel: DataFrame) -> DataFrame:
    """Channels by ROAS, best first, NULL last, ties by channel."""
    order = Window.orderBy(F.desc_nulls_last("roas"), F.asc_nulls_last("channel"))
    return by_channel.select(
        F.row_number().over(order).cast("int").alias("position"),
        "channel",
        "total_spend",
        "total_revenue",
        "roas",
    )


def daily_totals(perf: DataFrame) -> DataFrame:
    """Spend and attributed revenue per day across campaigns."""
    return perf.groupBy("date_day").agg(F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"))


def revenue_moving_average(totals: DataFrame, rows: int = 7) -> DataFrame:
    """Trailing mean of revenue over the row and up to ``rows - 1`` earlier rows.

    Rows, not calendar days: only campaign days exist, so the window reaches
    across gaps into earlier campaigns.
    """
    trailing = Window.orderBy("date_day").rowsBetween(-(rows - 1), Window.currentRow)
    return totals.select(
        "date_day", "revenue", exact_mean("revenue", trailing).alias("revenue_7d")
    )


def campaign_roas_ranking(by_campaign: DataFrame) -> DataFrame:
    """Campaigns by ROAS, weakest first, NULL last, ties by key."""
    order = Window.orderBy(F.asc_nulls_last("roas"), F.asc("campaign_key"))
    return by_campaign.select(
        F.row_number().over(order).cast("int").alias("position"),
        "campaign_key",
        "campaign_name",
        "channel",
        "roas",
    )


def channel_index(by_campaign: DataFrame) -> DataFrame:
    """Each campaign's channel as a 1-based slot in the sorted list of channels.

    A NULL channel is not a channel: it gets no slot and is not counted.
    """
    named = F.col("channel").isNotNull()
    slot = F.when(named, F.dense_rank().over(Window.orderBy(F.asc_nulls_last("channel"))))
    return (
        by_campaign.select("campaign_key", "channel", slot.cast("int").alias("channel_slot"))
        .withColumn("channel_count", F.max("channel_slot").over(_whole()).cast("int"))
    )


def conversion_funnel(perf: DataFrame) -> DataFrame:
    """Impressions, clicks and conversions with each stage's share of the one before."""
    totals = perf.agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
    )
    stages = F.array(
        F.struct(F.lit(1).alias("stage_order"), F.lit("Impressions").alias("stage"),
                 F.col("impressions").alias("total"), F.lit(None).cast("double").alias("share_of_previous")),
        F.struct(F.lit(2).alias("stage_order"), F.lit("Clicks").alias("stage"),
                 F.col("clicks").alias("total"), safe_ratio("clicks", "impressions").alias("share_of_previous")),
        F.struct(F.lit(3).alias("stage_order"), F.lit("Conversions").alias("stage"),
                 F.col("conversions").alias("total"), safe_ratio("conversions", "clicks").alias("share_of_previous")),
    )
    return totals.select(F.inline(stages)).select(
        F.col("stage_order").cast("int"), "stage", F.col("total").cast("bigint"), "share_of_previous"
    )


def campaign_break_even(by_campaign: DataFrame) -> DataFrame:
    """Each campaign against revenue = spend, with a conversions weight and a shared bound."""
    most = F.max("total_conversions").over(_whole())
    largest = F.greatest(F.max("total_spend").over(_whole()), F.max("total_revenue").over(_whole()))
    weight = F.when(most != 0, F.col("total_conversions").cast("double") / most.cast("double") * 300 + 30)
    return by_campaign.select(
        "campaign_key",
        "channel",
        "total_spend",
        "total_revenue",
        (F.col("total_revenue") > F.col("total_spend")).alias("above_break_even"),
        weight.alias("weight"),
        (largest * 1.05).cast("double").alias("bound"),
    )


def channel_roas_spread(by_campaign: DataFrame) -> DataFrame:
    """Best and worst campaign by ROAS per channel; ties go to the smaller key."""
    rated = by_campaign.where(F.col("roas").isNotNull())
    best = F.max(F.struct("roas", (-F.col("campaign_key")).alias("k"), "campaign_key"))
    worst = F.min(F.struct("roas", "campaign_key"))
    return rated.groupBy("channel").agg(best.alias("b"), worst.alias("w")).select(
        "channel",
        F.col("b.campaign_key").alias("best_campaign_key"),
        F.col("b.roas").alias("best_roas"),
        F.col("w.campaign_key").alias("worst_campaign_key"),
        F.col("w.roas").alias("worst_roas"),
    )


def channel_spend_share(by_channel: DataFrame) -> DataFrame:
    """Each channel's share of programme spend and attributed revenue."""
    spend_total = F.sum("total_spend").over(_whole())
    revenue_total = F.sum("total_revenue").over(_whole())
    return by_channel.select(
        "channel",
        "total_spend",
        "total_revenue",
        safe_ratio("total_spend", spend_total).alias("spend_share"),
        safe_ratio("total_revenue", revenue_total).alias("revenue_share"),
    )
