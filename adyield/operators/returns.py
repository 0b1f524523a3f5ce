"""Returned goods, charged to the campaign that sold them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield import config
from adyield.functions.arith import safe_ratio


def returned_after_purchase(raw: DataFrame) -> DataFrame:
    """Value of returns per (day of the return, day of its purchase).

    A return's purchase is the customer's latest purchase of the same code up
    to the time of the return. Returns without one are not listed. Lines are
    summed per customer, code and minute first, so even a customer with a
    large share of all lines has at most one row a minute and code to match.
    """
    value = (F.col("quantity") * F.col("price")).cast("decimal(20,4)")
    keys = ["customer_id", "stockcode", "invoicedate"]
    moments = raw.dropna(subset=[*keys, "quantity"]).where("quantity <> 0").groupBy(*keys).agg(
        F.max(F.col("quantity") > 0).alias("bought"),
        F.sum(F.when(F.col("quantity") < 0, F.coalesce(-value, F.lit(Decimal(0))))).alias("returned"),
    )
    so_far = Window.partitionBy("customer_id", "stockcode").orderBy("invoicedate").rowsBetween(Window.unboundedPreceding, 0)
    purchase = F.last(F.when(F.col("bought"), F.col("invoicedate")), ignorenulls=True).over(so_far)
    matched = moments.withColumn("purchase", purchase).where("returned IS NOT NULL AND purchase IS NOT NULL")
    return matched.groupBy(F.to_date("invoicedate").alias("return_day"), F.to_date("purchase").alias("purchase_day")).agg(
        F.sum("returned").alias("returned")
    )


def return_adjusted_roas(
    raw: DataFrame, bridge: DataFrame, campaigns: DataFrame, rate: Decimal = config.ATTRIBUTION_RATE
) -> DataFrame:
    """Sales, returns and return on ad spend of every campaign owning a day, and of the rest as -1.

    A return counts against the campaign that owns the day of its purchase.
    Returns without a purchase, like all sales, belong to their own day's
    owner. Customers with several countries count once. The net values of all
    rows add up to the value of all lines.
    """
    value = F.coalesce((F.col("quantity") * F.col("price")).cast("decimal(20,4)"), F.lit(Decimal(0)))
    by_day = raw.groupBy(F.to_date("invoicedate").alias("date_day")).agg(
        F.sum(F.when(F.col("quantity") > 0, value)).alias("sold"), F.sum(F.when(F.col("quantity") < 0, -value)).alias("unmatched")
    )
    matched = returned_after_purchase(raw)
    nothing = F.lit(None).cast("decimal(30,4)")
    moves = by_day.select("date_day", "sold", nothing.alias("matched"), "unmatched")
    moves = moves.union(matched.select("purchase_day", nothing, "returned", nothing))
    moves = moves.union(matched.select("return_day", nothing, nothing, -F.col("returned")))
    owners = bridge.select("date_day", "campaign_key")
    totals = moves.join(F.broadcast(owners), "date_day", "left").groupBy(
        F.coalesce("campaign_key", F.lit(config.UNKNOWN_KEY)).cast("bigint").alias("campaign_key")
    ).agg(*[F.sum(c).alias(c) for c in ("sold", "matched", "unmatched")])
    listed = bridge.select("campaign_key").distinct().union(bridge.sparkSession.range(1).selectExpr(f"{config.UNKNOWN_KEY}L"))
    budgets = campaigns.select("campaign_key", "spend_usd")
    sold, back, other = (F.coalesce(c, F.lit(Decimal(0))).cast("decimal(30,4)") for c in ("sold", "matched", "unmatched"))
    rows = listed.join(totals, "campaign_key", "left").join(budgets, "campaign_key", "left").select(
        "campaign_key", sold.alias("sold_value"), back.alias("matched_returns"), other.alias("unmatched_returns"),
        (sold - back - other).cast("decimal(30,4)").alias("net_value"), "spend_usd",
    )
    return rows.withColumn("net_roas", safe_ratio(F.col("net_value") * F.lit(Decimal(rate)), F.col("spend_usd"))).drop("spend_usd")
