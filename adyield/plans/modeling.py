"""Planning reports: restatements, seasonal baseline, forecast, budget moves.

All of them aggregate the calendar-bounded daily frames of the model (one
row per day), so their windows and joins stay small whatever the number of
transaction lines.
"""

from __future__ import annotations

import calendar as _calendar
import datetime as _dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adyield import config
from adyield.functions.arith import safe_ratio
from adyield.functions.calendar import day_of_week_num
from adyield.operators import attribution, metrics, reports
from adyield.operators.attribution import bridge_date_to_campaign, campaign_date_matches
from adyield.operators.sales import daily_gross_sales
from adyield.plans.model import CampaignModel
from adyield.session import checkpointed
from adyield.sources.readers import Inputs


def _utc_instant(text: str):
    """A timestamp literal for a UTC wall-clock time, whatever the session zone."""
    moment = _dt.datetime.fromisoformat(text)
    return F.timestamp_seconds(F.lit(_calendar.timegm(moment.timetuple())))


def late_row_restatements(
    spark: SparkSession,
    inputs: Inputs,
    cutoff: str = config.RESTATEMENT_CUTOFF,
    full: CampaignModel | None = None,
) -> DataFrame:
    """Campaign days whose revenue or conversions differ between a build on the
    lines loaded before ``cutoff`` (UTC) and a build on all lines.

    ``full`` is the model of all lines when the caller already has one (its
    cached performance fact is reused); the early build shares its campaign
    and rate frames, which do not depend on the lines.
    """
    full = full or CampaignModel(spark, inputs)
    early = Inputs(inputs.raw.where(F.col("loaded_at") < _utc_instant(cutoff)), inputs.campaigns, inputs.rates)
    before = CampaignModel(spark, early, start=full.start, days=full.days, rate=full.rate).perf.select(
        "date_key", F.col("revenue").alias("revenue_before"), F.col("conversions").alias("conversions_before")
    )
    after = full.perf.select(
        "date_key", "campaign_key", F.col("revenue").alias("revenue_after"),
        F.col("conversions").alias("conversions_after"),
    )
    joined = before.join(after, "date_key", "full")
    changed = ~(
        F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
        & F.col("conversions_before").eqNullSafe(F.col("conversions_after"))
    )
    return joined.where(changed).select(
        "date_key", "campaign_key", "revenue_before", "conversions_before", "revenue_after", "conversions_after"
    )


def _calendar_gross(model: CampaignModel) -> DataFrame:
    """Every calendar day with its fact-level gross revenue (0 when none) and owner."""
    gross = model.daily_sales_all.select("date_key", "gross_revenue")
    owners = model.bridge.select("date_key", "campaign_key")
    return (
        model.dim_date.select("date_key", "date_day", "month", "day_of_week_num")
        .join(F.broadcast(gross), "date_key", "left")
        .join(F.broadcast(owners), "date_key", "left")
        .select(
            "date_key", "date_day", "month", "day_of_week_num", "campaign_key",
            F.coalesce("gross_revenue", F.lit(Decimal(0))).cast("double").alias("gross"),
        )
    )


def _seasonal_factors(days: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Month and weekday factors of gross sales on campaign-free days.

    Expected gross of a day = overall mean x month factor x weekday factor,
    each factor being the mean of its group over the overall mean.
    """
    free = days.where(F.col("campaign_key").isNull())
    overall = free.agg(F.avg("gross").alias("overall"))
    month = free.groupBy("month").agg(F.avg("gross").alias("_m"))
    weekday = free.groupBy("day_of_week_num").agg(F.avg("gross").alias("_w"))
    return overall, month, weekday


def _expected(days: DataFrame) -> DataFrame:
    overall, month, weekday = _seasonal_factors(days)
    mean = overall.select("overall").scalar()
    return (
        days.join(F.broadcast(month), "month", "left")
        .join(F.broadcast(weekday), "day_of_week_num", "left")
        .withColumn(
            "expected_gross",
            F.when(mean != 0, F.coalesce("_m", mean) * F.coalesce("_w", mean) / mean),
        )
        .drop("_m", "_w")
    )


def seasonal_baseline(model: CampaignModel) -> DataFrame:
    """Each campaign's gross sales on owned days against a season-and-weekday baseline."""
    days = _expected(_calendar_gross(model))
    owned = days.where(F.col("campaign_key").isNotNull())
    return owned.groupBy("campaign_key").agg(
        F.count(F.lit(1)).alias("owned_days"),
        F.sum("gross").alias("actual_gross"),
        F.sum("expected_gross").alias("expected_gross"),
    ).select(
        "campaign_key",
        "owned_days",
        "actual_gross",
        "expected_gross",
        (F.col("actual_gross") - F.col("expected_gross")).alias("excess_gross"),
        safe_ratio("actual_gross", "expected_gross").alias("actual_to_expected"),
    )


def revenue_forecast(model: CampaignModel, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Daily gross and attributed revenue for the ``horizon_days`` after the history.

    Gross: the mean of the same weekday over the last ``history_weeks`` weeks
    of history (a seasonal-naive level). Attributed revenue: the attribution
    rate times that gross on days a campaign owns, 0 otherwise. The history
    ends with the last sale, within the warehouse calendar or after it, and
    counts sales as the revenue trend does, once for each country of a
    customer. Campaigns are matched to the forecast days themselves.
    """
    sold = model.staged.where(F.col("line_revenue") != 0).agg(F.min("transaction_date"), F.max("transaction_date")).first()
    last_day = sold[1] or model.start
    first_day = last_day - _dt.timedelta(days=7 * history_weeks - 1)
    gross = daily_gross_sales(model.staged, model.fanout, None, first_day, 7 * history_weeks, model.fanout_rows)
    days = gross.select(
        F.date_add(F.lit(first_day), F.col("date_key").cast("int") - 1).alias("transaction_date"), F.col("gross_revenue").cast("double").alias("gross")
    )
    last = F.lit(last_day)
    history = days.sparkSession.range(7 * history_weeks).select(F.date_sub(last, F.col("id").cast("int")).alias("transaction_date"))
    recent = history.join(F.broadcast(days), "transaction_date", "left").select(
        day_of_week_num("transaction_date").alias("day_of_week_num"), F.coalesce("gross", F.lit(0.0)).alias("gross")
    )
    level = recent.groupBy("day_of_week_num").agg(F.avg("gross").alias("gross_forecast"))
    future = (
        model.spark.range(1, horizon_days + 1)
        .select(F.date_add(last, F.col("id").cast("int")).alias("forecast_date"))
        .withColumn("day_of_week_num", day_of_week_num("forecast_date"))
    )
    matches = campaign_date_matches(model.accepted_campaigns, last_day + _dt.timedelta(days=1), horizon_days)
    owners = bridge_date_to_campaign(matches).select(F.col("date_day").alias("forecast_date"), "campaign_key")
    rate = float(model.rate)
    return (
        future.join(F.broadcast(level), "day_of_week_num", "left")
        .join(F.broadcast(owners), "forecast_date", "left")
        .select(
            "forecast_date",
            F.coalesce("campaign_key", F.lit(config.UNKNOWN_KEY)).cast("bigint").alias("campaign_key"),
            F.coalesce("gross_forecast", F.lit(0.0)).alias("gross_forecast"),
            F.when(F.col("campaign_key").isNotNull(), F.coalesce("gross_forecast", F.lit(0.0)) * rate)
            .otherwise(F.lit(0.0))
            .alias("attributed_forecast"),
        )
    )


def budget_reallocation(by_channel: DataFrame, shift_share: float = 0.2) -> DataFrame:
    """Move ``shift_share`` of the spend of channels below blended ROAS to those above.

    Freed spend is shared among the above-average channels in proportion to
    their ROAS excess over the blend; projected revenue assumes each channel
    keeps its average ROAS. Total spend is unchanged.
    """
    whole = Window.partitionBy()
    spend = F.col("total_spend").cast("double")
    revenue = F.col("total_revenue").cast("double")
    roas = F.when(spend != 0, revenue / spend)
    frame = by_channel.select("channel", spend.alias("current_spend"), revenue.alias("current_revenue"),
                              roas.alias("channel_roas"))
    blended = F.sum("current_revenue").over(whole) / F.sum("current_spend").over(whole)
    frame = frame.withColumn("_blend", blended)
    excess = F.greatest(F.col("channel_roas") - F.col("_blend"), F.lit(0.0))
    below = F.col("channel_roas") < F.col("_blend")
    frame = frame.withColumn("_freed", F.when(below, F.col("current_spend") * shift_share).otherwise(0.0)).withColumn(
        "_excess", F.coalesce(excess, F.lit(0.0))
    )
    pool = F.sum("_freed").over(whole)
    total_excess = F.sum("_excess").over(whole)
    gained = F.when(total_excess > 0, pool * F.col("_excess") / total_excess).otherwise(F.col("_freed"))
    change = gained - F.col("_freed")
    return frame.select(
        "channel",
        "current_spend",
        "current_revenue",
        "channel_roas",
        (F.col("current_spend") + change).alias("recommended_spend"),
        change.alias("spend_change"),
        ((F.col("current_spend") + change) * F.coalesce("channel_roas", F.lit(0.0))).alias("projected_revenue"),
    )


def analysis_report(model: CampaignModel) -> DataFrame:
    """Channel ranking, revenue trend, campaign ranking, funnel and break-even as
    one long table of (section, position, label, measure, value)."""
    channels = reports.channel_roas_ranking(model.channel_summary)
    trend = reports.revenue_moving_average(reports.daily_totals(model.perf))
    campaigns = reports.campaign_roas_ranking(model.campaign_summary)
    funnel = reports.conversion_funnel(model.perf)
    break_even = reports.campaign_break_even(model.campaign_summary)

    def rows(df: DataFrame, section: str, position, label, measures: dict) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(k).alias("measure"), v.cast("double").alias("value"))
                            for k, v in measures.items()])
        return df.select(
            F.lit(section).alias("section"), position.cast("int").alias("position"),
            label.cast("string").alias("label"), F.inline(entries),
        )

    order = Window.orderBy("date_day")
    parts = [
        rows(channels, "channel_ranking", F.col("position"), F.col("channel"),
             {"total_spend": F.col("total_spend"), "total_revenue": F.col("total_revenue"), "roas": F.col("roas")}),
        rows(trend, "revenue_trend", F.row_number().over(order), F.col("date_day"),
             {"revenue": F.col("revenue"), "revenue_7d": F.col("revenue_7d")}),
        rows(campaigns, "campaign_ranking", F.col("position"), F.col("campaign_key"), {"roas": F.col("roas")}),
        rows(funnel, "funnel", F.col("stage_order"), F.col("stage"),
             {"total": F.col("total"), "share_of_previous": F.col("share_of_previous")}),
        rows(break_even, "break_even", F.col("campaign_key"), F.col("channel"),
             {"total_spend": F.col("total_spend"), "total_revenue": F.col("total_revenue"),
              "above_break_even": F.col("above_break_even").cast("int"), "weight": F.col("weight"),
              "bound": F.col("bound")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def schedule_performance(spark: SparkSession, raw: DataFrame, schedule: DataFrame) -> DataFrame:
    """What another campaign schedule would have brought over the same sales lines.

    ``schedule`` has the columns of the campaign list. Clicks and impressions
    come from the stand-in rates, since a schedule that never ran has no rate
    feed. One row per campaign that owns a day, with its owned days, totals
    and ratios.
    """
    m = CampaignModel(spark, Inputs(raw, schedule, None))
    rates = attribution.default_traffic_rates(m.bridge).join(m.bridge, ["campaign_key", "date_key"])
    perf = attribution.fact_campaign_performance(
        m.bridge, m.accepted_campaigns, m.daily_sales_owned, rates.withColumnRenamed("date_day", "rate_date"), m.rate
    )
    days = m.active_days.toDF("campaign_key", "owned_days")
    summary = metrics.campaign_summary(perf, m.dim_campaign).join(days, "campaign_key")
    result = checkpointed(summary.select("campaign_key", "channel", "owned_days", *summary.columns[3:-1]))
    m.release()
    return result
