"""Analyses of sales on campaign-owned days.

The analyses that count fact rows (customer fan-out included) never build the
fact table. Lines are pre-aggregated on the keys the analysis needs plus the
customer id, which map-side combining makes cheap and which collapses even
the largest account to one row per key; only those partial sums meet the
customer-side lookup, and the fan-out multiplies them.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield import config
from adyield.functions.arith import exact_mean, round_div, safe_ratio
from adyield.functions.calendar import calendar_key
from adyield.operators.sales import DIMENSION_BROADCAST_ROWS, FANOUT_BROADCAST_ROWS


def _keyed_lines(staged: DataFrame, start: _dt.date, days: int) -> DataFrame:
    return staged.withColumn("date_key", calendar_key("transaction_date", start, days))


def _owner(bridge: DataFrame) -> DataFrame:
    return F.broadcast(bridge.select("date_key", F.col("campaign_key").alias("_owner")))


def _campaign_of(lines: DataFrame, bridge: DataFrame) -> DataFrame:
    """Attach the owning campaign (or -1) of each row's ``date_key``."""
    return lines.join(_owner(bridge), "date_key", "left").withColumn(
        "campaign_key", F.coalesce("_owner", F.lit(config.UNKNOWN_KEY)).cast("bigint")
    ).drop("_owner")


def _bounded(df: DataFrame, rows: int | None, limit: int) -> DataFrame:
    """Broadcast ``df`` only when its counted size is within ``limit`` rows."""
    return F.broadcast(df) if rows is not None and rows <= limit else df


def _weight(fanout: DataFrame, partial: DataFrame, fanout_rows: int | None = None) -> DataFrame:
    """Attach each row's fan-out (1 for single-country and unknown customers)."""
    fanout = _bounded(fanout, fanout_rows, FANOUT_BROADCAST_ROWS)
    return partial.join(fanout, "customer_id", "left").withColumn(
        "_k", F.coalesce(F.col("fanout"), F.lit(1)).cast("bigint")
    ).drop("fanout")


def attribution_coverage_by_month(daily_sales: DataFrame, dates: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per calendar month: gross revenue and the part on campaign-owned days."""
    owned = F.broadcast(bridge.select("date_key", F.lit(True).alias("_owned")))
    months = F.broadcast(dates.select("date_key", "year", "month"))
    rows = daily_sales.join(months, "date_key").join(owned, "date_key", "left")
    return rows.groupBy("year", "month").agg(
        F.sum("gross_revenue").cast("decimal(30,4)").alias("gross_revenue"),
        F.coalesce(F.sum(F.when(F.col("_owned"), F.col("gross_revenue"))), F.lit(Decimal(0)))
        .cast("decimal(30,4)")
        .alias("campaign_day_revenue"),
    ).select(
        "year", "month", "gross_revenue", "campaign_day_revenue",
        safe_ratio("campaign_day_revenue", "gross_revenue").alias("coverage"),
    )


def monthly_channel_performance(perf: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Channel spend, revenue, conversions and ROAS per calendar month."""
    labelled = dim_campaign.select("campaign_key", "channel").join(F.broadcast(perf), "campaign_key")
    return labelled.groupBy(
        F.year("date_day").alias("year"), F.month("date_day").alias("month"), "channel"
    ).agg(
        F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"), F.sum("conversions").alias("conversions")
    ).select("year", "month", "channel", "spend", "revenue", "conversions",
             round_div("revenue", "spend", 2).alias("roas"))


def weekday_weekend_performance(perf: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Channel spend, revenue and ROAS on weekend against weekday campaign days."""
    labelled = dim_campaign.select("campaign_key", "channel").join(F.broadcast(perf), "campaign_key")
    weekend = F.dayofweek("date_day").isin(1, 7)
    return labelled.groupBy("channel", weekend.alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue")
    ).select("channel", "is_weekend", "days", "spend", "revenue", round_div("revenue", "spend", 2).alias("roas"))


def customer_regions(customers: DataFrame) -> DataFrame:
    """(customer_id, region, rows): how many dimension rows of each id fall in a region."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "region")
        .agg(F.count(F.lit(1)).alias("_k"))
    )


def _with_region(partial: DataFrame, regions: DataFrame, region_rows: int | None = None) -> DataFrame:
    """Fan partial sums out to the customer's regions; unknown customers -> 'Unknown'.

    Guest lines (NULL customer id, a fifth of all lines or more) skip the
    lookup entirely instead of meeting in one shuffle partition.
    """
    guests = partial.where(F.col("customer_id").isNull()).withColumn(
        "region", F.lit(config.UNKNOWN_REGION)
    ).withColumn("_k", F.lit(1).cast("bigint"))
    regions = _bounded(regions, region_rows, DIMENSION_BROADCAST_ROWS)
    known = partial.where(F.col("customer_id").isNotNull()).join(regions, "customer_id")
    return guests.unionByName(known)


def region_revenue_by_campaign(
    staged: DataFrame,
    customers: DataFrame,
    bridge: DataFrame,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
    customer_rows: int | None = None,
) -> DataFrame:
    """Fact rows, gross revenue and invoices per (campaign or -1, customer region)."""
    lines = _campaign_of(_keyed_lines(staged, start, days), bridge)
    partial = lines.groupBy("campaign_key", "customer_id", "invoice_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("line_revenue").alias("_revenue")
    )
    fanned = _with_region(partial, customer_regions(customers), customer_rows)
    return fanned.groupBy("campaign_key", "region").agg(
        F.sum(F.col("_rows") * F.col("_k")).alias("lines"),
        F.sum(F.col("_revenue") * F.col("_k")).cast("decimal(30,4)").alias("gross_revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
    )


def customer_value_by_region(staged: DataFrame, customers: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """Customers, invoices, fact rows and gross revenue per customer region."""
    partial = staged.groupBy("customer_id", "invoice_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("line_revenue").alias("_revenue")
    )
    fanned = _with_region(partial, customer_regions(customers), customer_rows)
    return fanned.groupBy("region").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum(F.col("_rows") * F.col("_k")).alias("lines"),
        F.sum(F.col("_revenue") * F.col("_k")).cast("decimal(30,4)").alias("gross_revenue"),
    )


def campaign_top_products(
    staged: DataFrame,
    fanout: DataFrame,
    bridge: DataFrame,
    n: int = 10,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
    fanout_rows: int | None = None,
) -> DataFrame:
    """The ``n`` products with the highest gross revenue on each campaign's days."""
    lines = (
        _keyed_lines(staged, start, days)
        .where(F.col("stock_code").isNotNull())
        .join(_owner(bridge), "date_key", "left_semi")
    )
    partial = lines.groupBy("date_key", "customer_id", "stock_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("line_revenue").alias("_revenue")
    )
    weighted = _campaign_of(_weight(fanout, partial, fanout_rows), bridge)
    per_product = weighted.groupBy("campaign_key", "stock_code").agg(
        F.sum(F.col("_revenue") * F.col("_k")).cast("decimal(30,4)").alias("gross_revenue"),
        F.sum(F.col("_rows") * F.col("_k")).alias("lines"),
    )
    order = Window.partitionBy("campaign_key").orderBy(F.desc_nulls_last("gross_revenue"), F.asc("stock_code"))
    return (
        per_product.withColumn("product_rank", F.row_number().over(order).cast("int"))
        .where(F.col("product_rank") <= n)
        .select("campaign_key", "product_rank", "stock_code", "gross_revenue", "lines")
    )


def cancellation_share_by_campaign(
    staged: DataFrame,
    fanout: DataFrame,
    bridge: DataFrame,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
    fanout_rows: int | None = None,
) -> DataFrame:
    """Returned lines and value against gross sales per campaign (or -1)."""
    q, rev = F.col("quantity"), F.col("line_revenue")
    partial = _keyed_lines(staged, start, days).groupBy("date_key", "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(q < 0).alias("_returned_rows"),
        F.sum(F.when(q < 0, rev)).alias("_returned"),
        F.sum(F.when(q > 0, rev)).alias("_gross"),
    )
    weighted = _campaign_of(_weight(fanout, partial, fanout_rows), bridge)
    k = F.col("_k")
    per_campaign = weighted.groupBy("campaign_key").agg(
        F.sum(F.col("_rows") * k).alias("lines"),
        F.sum(F.col("_returned_rows") * k).alias("returned_lines"),
        F.coalesce(-F.sum(F.col("_returned") * k), F.lit(Decimal(0))).cast("decimal(30,4)").alias("returned_value"),
        F.coalesce(F.sum(F.col("_gross") * k), F.lit(Decimal(0))).cast("decimal(30,4)").alias("gross_revenue"),
    )
    return per_campaign.select(
        "campaign_key", "lines", "returned_lines", "returned_value", "gross_revenue",
        safe_ratio("returned_value", "gross_revenue").alias("return_share"),
    )


def campaign_revenue_lift(
    daily_sales: DataFrame, dates: DataFrame, bridge: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Mean daily gross on owned days against the campaign-free days just before."""
    calendar = dates.select("date_key").join(
        F.broadcast(daily_sales.select("date_key", "gross_revenue")), "date_key", "left"
    ).select("date_key", F.coalesce("gross_revenue", F.lit(Decimal(0))).alias("gross"))
    owned = bridge.select("date_key", "campaign_key")
    campaign_side = owned.join(calendar, "date_key").groupBy("campaign_key").agg(
        exact_mean("gross").alias("campaign_daily_gross"),
        F.min("date_key").alias("_first"),
    )
    before = campaign_side.select(
        "campaign_key",
        F.explode(F.sequence(F.col("_first") - lookback_days, F.col("_first") - 1)).alias("date_key"),
    )
    free_days = calendar.join(F.broadcast(owned.select("date_key")), "date_key", "left_anti")
    baseline = before.join(free_days, "date_key").groupBy("campaign_key").agg(
        exact_mean("gross").alias("baseline_daily_gross")
    )
    return campaign_side.join(baseline, "campaign_key", "left").select(
        "campaign_key",
        "campaign_daily_gross",
        "baseline_daily_gross",
        safe_ratio("campaign_daily_gross", "baseline_daily_gross").alias("lift"),
    )


def new_customers_by_campaign(
    raw: DataFrame,
    bridge: DataFrame,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
) -> DataFrame:
    """Customers whose first purchase day is owned by each campaign."""
    first_day = (
        raw.where(F.col("customer_id").isNotNull() & F.col("invoicedate").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.to_date("invoicedate")).alias("_first"))
    )
    keyed = first_day.select(calendar_key("_first", start, days).alias("date_key"))
    return (
        keyed.join(F.broadcast(bridge.select("date_key", "campaign_key")), "date_key")
        .groupBy("campaign_key")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def approx_distinct_customers_by_campaign(
    staged: DataFrame,
    bridge: DataFrame,
    rsd: float = 0.01,
    exact_below: int = 1000,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
) -> DataFrame:
    """Distinct buying customers per campaign (or -1) from a HyperLogLog++ sketch.

    Fan-out repeats rows but never adds customer ids, so the lines alone
    decide the set. Campaigns whose estimate is below ``exact_below`` are
    recounted exactly from their (bounded) distinct ids, so small counts carry
    no sketch error.
    """
    lines = _campaign_of(_keyed_lines(staged, start, days), bridge).select("campaign_key", "customer_id")
    sketch = lines.groupBy("campaign_key").agg(
        F.approx_count_distinct("customer_id", rsd).alias("_estimate")
    )
    small = sketch.where(F.col("_estimate") < exact_below).select("campaign_key")
    exact = (
        lines.join(F.broadcast(small), "campaign_key", "left_semi")
        .groupBy("campaign_key")
        .agg(F.count_distinct("customer_id").alias("_exact"))
    )
    return sketch.join(exact, "campaign_key", "left").select(
        "campaign_key", F.coalesce("_exact", "_estimate").cast("double").alias("approx_customers")
    )


def approx_line_revenue_quantiles(
    staged: DataFrame,
    fanout: DataFrame,
    bridge: DataFrame,
    dim_campaign: DataFrame,
    accuracy: int = 10000,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
    fanout_rows: int | None = None,
) -> DataFrame:
    """Approximate p50, p90 and p99 of fact-row line value per channel on campaign days.

    A multi-country customer's lines count once per dimension row, so they
    are repeated by their fan-out before entering the quantile sketch.
    """
    labels = bridge.join(dim_campaign.select("campaign_key", "channel"), "campaign_key").select(
        "date_key", "channel"
    )
    lines = (
        _keyed_lines(staged, start, days)
        .where(F.col("line_revenue").isNotNull())
        .join(F.broadcast(labels), "date_key")
    )
    repeated = _weight(fanout, lines, fanout_rows).select(
        "channel", "line_revenue", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_copy")
    )
    q = F.percentile_approx("line_revenue", [0.5, 0.9, 0.99], accuracy)
    return repeated.groupBy("channel").agg(q.alias("_q")).select(
        "channel",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_products(raw: DataFrame, min_share: float = 0.01, slack: float = 0.5) -> DataFrame:
    """Stock codes on at least ``min_share`` of lines with a stock code.

    A single-pass frequent-items sketch (each task keeps at most about
    1/support counters) proposes candidates with support ``slack * min_share``
    (at most about 2 / min_share codes; the margin covers counts lost when
    partition sketches merge); only those candidates are then counted
    exactly, so no full group-by over all codes is shuffled.
    """
    coded = raw.where(F.col("stockcode").isNotNull()).select(F.col("stockcode").alias("stock_code"))
    support = min_share * slack
    candidates = coded.stat.freqItems(["stock_code"], support).select(
        F.explode("stock_code_freqItems").alias("stock_code")
    )
    n = coded.select(F.count(F.lit(1))).scalar()
    counts = coded.join(F.broadcast(candidates), "stock_code", "left_semi").groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return counts.where(F.col("_lines") >= n * F.lit(Decimal(str(min_share)))).select(
        "stock_code",
        F.col("_lines").cast("double").alias("approx_lines"),
        safe_ratio("_lines", n).alias("share"),
    )


def customer_first_purchase_lag(
    raw: DataFrame,
    bridge: DataFrame,
    dim_campaign: DataFrame,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
) -> DataFrame:
    """How long customers buy before their first purchase on a campaign-owned day.

    For each identified customer: the first purchase day (any day) and the
    first purchase day owned by a campaign, whose channel the customer is
    counted under. Per channel: customers, the share whose first purchase
    already fell on a campaign day, and the mean and median lag in days.
    Lines are reduced to distinct (customer, day) pairs first, so even the
    largest account is at most one row per day.
    """
    days_bought = (
        raw.where(F.col("customer_id").isNotNull() & F.col("invoicedate").isNotNull())
        .select("customer_id", F.to_date("invoicedate").alias("day"))
        .distinct()
        .withColumn("date_key", calendar_key("day", start, days))
        .join(_owner(bridge), "date_key", "left")
    )
    per_customer = days_bought.groupBy("customer_id").agg(
        F.min("day").alias("first_day"),
        F.min(F.when(F.col("_owner").isNotNull(), F.struct("day", F.col("_owner").alias("campaign_key")))).alias("c"),
    ).where(F.col("c").isNotNull())
    labels = F.broadcast(bridge.select("campaign_key").distinct().join(
        dim_campaign.select("campaign_key", "channel"), "campaign_key"))
    lagged = per_customer.select(
        F.col("c.campaign_key").alias("campaign_key"),
        F.datediff(F.col("c.day"), F.col("first_day")).alias("lag"),
    ).join(labels, "campaign_key")
    return lagged.groupBy("channel").agg(
        F.count(F.lit(1)).alias("customers"),
        safe_ratio(F.count_if(F.col("lag") == 0), F.count(F.lit(1))).alias("same_day_share"),
        exact_mean("lag").alias("mean_lag_days"),
        F.percentile_approx("lag", 0.5, 10000).cast("int").alias("median_lag_days"),
    )
