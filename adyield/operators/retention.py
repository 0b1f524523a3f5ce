"""How long customers keep buying, by the channel that won them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.arith import safe_ratio


def acquisition_channel_retention(raw: DataFrame, bridge: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Active share and revenue of each channel's customers, month by month after their first purchase.

    A customer belongs to the channel of the campaign owning the day of the
    first purchase, or to ``None``. A channel's customers count at an offset
    while that month is not after the last month with purchases, and months in
    which none of them buys have a row too. Everything after the sums per
    customer and month is as small as the calendar.
    """
    day = F.to_date("invoicedate")
    bought = raw.where("quantity > 0 AND customer_id IS NOT NULL AND invoicedate IS NOT NULL")
    monthly = bought.groupBy("customer_id", (F.year(day) * 12 + F.month(day)).alias("month")).agg(
        F.min(day).alias("date_day"), F.sum((F.col("quantity") * F.col("price")).cast("decimal(20,4)")).alias("revenue")
    )
    own = Window.partitionBy("customer_id")
    monthly = monthly.withColumns({"date_day": F.min("date_day").over(own), "month_offset": F.col("month") - F.min("month").over(own)})
    channels = bridge.join(campaigns.select("campaign_key", "channel"), "campaign_key").select("date_day", "channel", F.lit(True).alias("owned"))
    won = monthly.join(F.broadcast(channels), "date_day", "left").withColumn("channel", F.when(F.col("owned"), F.col("channel")).otherwise("None"))
    active = won.groupBy("channel", "month_offset", "month").agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    last = bought.agg(F.max(F.year(day) * 12 + F.month(day))).first()[0] or 0
    eligible = active.where("month_offset = 0").select(
        F.col("channel").alias("won_by"), F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("month"))).alias("later"), "customers"
    ).groupBy("won_by", "later").agg(F.sum("customers").alias("eligible_customers"))
    buyers = active.groupBy("channel", "month_offset").agg(F.sum("customers").alias("active"), F.sum("revenue").alias("revenue"))
    same = F.col("channel").eqNullSafe(F.col("won_by")) & (F.col("month_offset") == F.col("later"))
    count = F.coalesce("active", F.lit(0))
    return eligible.join(buyers, same, "left").select(
        F.col("won_by").alias("channel"), F.col("later").alias("month_offset"), "eligible_customers", count.alias("active_customers"),
        safe_ratio(count, F.col("eligible_customers")).alias("retention"),
        F.coalesce("revenue", F.lit(Decimal(0))).cast("decimal(30,4)").alias("gross_revenue"),
    )
