"""Campaign-to-day attribution and the campaign-by-day performance fact.

Everything here after the daily sales aggregate is bounded by the calendar:
one bridge row per calendar day at most, so these frames stay small whatever
the number of transaction lines, and broadcasting them is safe.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield import config
from adyield.functions.arith import round_div, round_half_up
from adyield.functions.rates import hashed_cpc, hashed_ctr


def campaign_date_matches(
    campaigns: DataFrame,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
) -> DataFrame:
    """Every (calendar day, running campaign) pair with its priority rank.

    ``campaigns`` are accepted campaigns (no -1 row). Instead of a range join
    between calendar and campaigns, each window is clipped to the calendar
    and expanded into its days; a NULL or reversed window yields none. The
    rank orders a day's campaigns by total budget descending, then key.
    """
    first = F.lit(start)
    last = F.lit(config.calendar_end(start, days))
    lo = F.greatest(F.col("start_date"), first)
    hi = F.least(F.col("end_date"), last)
    running = (
        campaigns.where(F.col("campaign_key") != config.UNKNOWN_KEY)
        .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (lo <= hi))
        .select("campaign_key", "spend_usd", F.explode(F.sequence(lo, hi)).alias("date_day"))
    )
    per_day = Window.partitionBy("date_key").orderBy(F.desc("spend_usd"), F.asc("campaign_key"))
    return (
        running.withColumn("date_key", (F.datediff("date_day", first) + 1).cast("bigint"))
        .withColumn("priority_rank", F.row_number().over(per_day))
        .select("date_key", "date_day", "campaign_key", "spend_usd", "priority_rank")
    )


def bridge_date_to_campaign(matches: DataFrame) -> DataFrame:
    """The winning campaign of each calendar day that has one."""
    return matches.where(F.col("priority_rank") == 1).select("date_key", "date_day", "campaign_key")


def campaign_active_days(bridge: DataFrame) -> DataFrame:
    """Days each campaign owns (the bridge has one row per day)."""
    return bridge.groupBy("campaign_key").agg(F.count(F.lit(1)).alias("n_days"))


def _owned_days(bridge: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Bridge rows with the owner's budget and number of owned days.

    The bridge side is what gets broadcast: it is bounded by the calendar,
    while the campaign list is an input of any size.
    """
    owned = bridge.join(F.broadcast(campaign_active_days(bridge)), "campaign_key")
    budgets = campaigns.select("campaign_key", "spend_usd")
    return budgets.join(F.broadcast(owned), "campaign_key")


def allocate_budget(bridge: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each owned day's share of its campaign's whole budget (6 places)."""
    return _owned_days(bridge, campaigns).select(
        "campaign_key",
        "date_key",
        round_div("spend_usd", "n_days", 6, precision=38).alias("daily_spend"),
    )


def campaign_daily_sales(bridge: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Gross revenue and distinct invoices of each owned day; empty days stay."""
    return bridge.join(F.broadcast(daily_sales), "date_key", "left").select(
        "campaign_key",
        "date_key",
        "date_day",
        F.col("gross_revenue").cast("decimal(30,4)").alias("gross_revenue"),
        F.coalesce("gross_orders", F.lit(0)).cast("bigint").alias("gross_orders"),
    )


def attribute_sales(daily: DataFrame, rate: Decimal = config.ATTRIBUTION_RATE) -> DataFrame:
    """Credit ``rate`` of each day's gross revenue and orders to its campaign."""
    r = F.lit(Decimal(rate))
    return daily.select(
        "campaign_key",
        "date_key",
        (F.coalesce("gross_revenue", F.lit(Decimal(0))) * r).cast("decimal(38,6)").alias("attributed_revenue"),
        (F.col("gross_orders") * r).cast("decimal(38,2)").alias("attributed_orders"),
    )


def latest_rates(rates: DataFrame) -> DataFrame:
    """The winning record of each campaign day, as delivered.

    The latest delivery wins; among deliveries with the same time the
    greatest cpc, then ctr, with NULL lowest - exactly the maximum of the
    (reported_at, cpc, ctr) struct. Winners can be merged with further
    records later and give the same result as one merge of all records.
    """
    best = rates.groupBy("campaign_key", "rate_date").agg(
        F.max(F.struct("reported_at", "cpc", "ctr")).alias("w")
    )
    return best.select("campaign_key", "rate_date", "w.cpc", "w.ctr", "w.reported_at")


def usable_rates(latest: DataFrame) -> DataFrame:
    """Winning records with impossible values as NULL; these are not filled from older records."""
    return latest.select(
        "campaign_key",
        "rate_date",
        F.when(F.col("cpc") > 0, F.col("cpc")).cast("decimal(8,2)").alias("cpc"),
        F.when((F.col("ctr") > 0) & (F.col("ctr") <= 1), F.col("ctr")).cast("decimal(8,4)").alias("ctr"),
        "reported_at",
    )


def merge_daily_rates(rates: DataFrame) -> DataFrame:
    """One current (cpc, ctr) per campaign day from all delivered records."""
    return usable_rates(latest_rates(rates))


def default_traffic_rates(bridge: DataFrame, seed: str = config.DEFAULT_RATE_SEED) -> DataFrame:
    """Hashed stand-in CPC and CTR for each owned day."""
    key, day = F.col("campaign_key"), F.col("date_day")
    return bridge.select(
        "campaign_key", "date_key", hashed_cpc(seed, key, day).alias("cpc"), hashed_ctr(seed, key, day).alias("ctr")
    )


def _with_rates(owned: DataFrame, merged_rates: DataFrame) -> DataFrame:
    """Attach each owned day's (cpc, ctr); NULL when the feed has no record.

    The feed is first cut down to owned days with a broadcast semi-join, so
    both broadcasts carry calendar-bounded data.
    """
    rates = merged_rates.select("campaign_key", F.col("rate_date").alias("date_day"), "cpc", "ctr")
    keys = ["campaign_key", "date_day"]
    needed = rates.join(F.broadcast(owned.select(*keys)), keys, "left_semi")
    return owned.join(F.broadcast(needed), keys, "left")


def _traffic_columns() -> list:
    # clicks = spend / cpc and impressions = clicks / ctr, both from the
    # unrounded daily spend budget / n_days: divide the budget once.
    per_click = F.col("n_days") * F.col("cpc")
    return [
        round_div("spend_usd", per_click, 0).alias("clicks"),
        round_div("spend_usd", per_click * F.col("ctr"), 0).alias("impressions"),
    ]


def estimate_traffic(bridge: DataFrame, campaigns: DataFrame, merged_rates: DataFrame) -> DataFrame:
    """Estimated clicks and impressions of each owned day from its rates."""
    owned = _with_rates(_owned_days(bridge, campaigns), merged_rates)
    return owned.select("campaign_key", "date_key", *_traffic_columns())


def fact_campaign_performance(
    bridge: DataFrame,
    campaigns: DataFrame,
    daily_sales: DataFrame,
    merged_rates: DataFrame,
    rate: Decimal = config.ATTRIBUTION_RATE,
) -> DataFrame:
    """Spend, attributed revenue and conversions, clicks and impressions per owned day.

    Money is rounded to cents and counts to whole numbers per day, half away
    from zero on exact values, so a campaign's summed spend may miss its
    budget by a few cents.
    """
    r = F.lit(Decimal(rate))
    owned = _with_rates(_owned_days(bridge, campaigns), merged_rates).join(
        F.broadcast(daily_sales), "date_key", "left"
    )
    return owned.select(
        "campaign_key",
        "date_key",
        "date_day",
        round_div("spend_usd", "n_days", 2).alias("spend"),
        round_half_up(F.coalesce("gross_revenue", F.lit(Decimal(0))) * r, 2).alias("revenue"),
        round_half_up(F.coalesce("gross_orders", F.lit(0)) * r, 0).alias("conversions"),
        *_traffic_columns(),
    )
