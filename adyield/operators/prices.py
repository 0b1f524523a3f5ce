"""What campaign buyers paid against the usual prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.arith import safe_ratio


def campaign_price_index(raw: DataFrame, bridge: DataFrame) -> DataFrame:
    """Paid value of each campaign's purchases over their value at usual prices; below 1 it sold cheaply.

    A product's usual price is its mean price per unit outside the campaign.
    Products sold in the campaign only are left out, and so are charges,
    whose codes don't start with five digits. Lines are summed per product and
    day before anything is joined; a product then has at most one row per
    campaign.
    """
    value = (F.col("quantity") * F.col("price")).cast("decimal(20,4)")
    bought = raw.where((F.col("quantity") > 0) & (F.col("price") > 0) & F.col("stockcode").rlike("^[0-9]{5}"))
    daily = bought.groupBy("stockcode", F.to_date("invoicedate").alias("date_day")).agg(
        F.sum("quantity").alias("units"), F.sum(value).alias("paid")
    )
    owners = F.broadcast(bridge.select("date_day", "campaign_key"))
    sold = daily.join(owners, "date_day", "left").groupBy("stockcode", "campaign_key").agg(
        F.sum("units").alias("units"), F.sum("paid").cast("decimal(30,4)").alias("paid")
    )
    product = Window.partitionBy("stockcode")
    other_units, other_paid = (F.sum(c).over(product) - F.col(c) for c in ("units", "paid"))
    usual = sold.withColumn("usual_price", safe_ratio(other_paid, other_units))
    return usual.where("campaign_key IS NOT NULL AND usual_price IS NOT NULL").groupBy("campaign_key").agg(
        F.sum("units").alias("units"),
        F.sum("paid").cast("decimal(30,4)").alias("paid_value"),
        F.sum(F.col("units") * F.col("usual_price")).alias("usual_value"),
    ).withColumn("price_index", safe_ratio("paid_value", "usual_value"))
