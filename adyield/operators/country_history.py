"""The country of each customer over time, so that a sale counts once, in the country valid on its day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.regions import region_of
from adyield.operators.sales import sized_broadcast


def customer_days(lines: DataFrame) -> DataFrame:
    """One row per customer and day with lines: the country valid then, since when, and the day's totals.

    ``uniform`` tells whether all lines of the day carry that country themselves.

    A day's country is that of its latest line that has one (ties: the lowest);
    a day without any keeps the one before. Days before a customer's first
    country are left out. ``lines`` have one spelling per country. They are
    summed by customer and day first, so the largest account has no more rows
    here than the calendar has days.
    """
    at = F.col("invoicedate")
    time_of_day = F.hour(at) * 3600 + F.minute(at) * 60 + F.extract(F.lit("SECOND"), at)
    value = (F.col("quantity") * F.col("price")).cast("decimal(20,4)")
    by_day = lines.where("customer_id IS NOT NULL AND invoicedate IS NOT NULL").groupBy("customer_id", F.to_date(at).alias("day")).agg(
        F.min(F.when(F.col("country").isNotNull(), F.struct((-time_of_day).alias("latest"), "country")))["country"].alias("seen"),
        F.count("*").alias("lines"),
        F.sum(value).alias("revenue"),
        F.min("country").alias("lowest"),
        F.max("country").alias("highest"),
        F.count("country").alias("placed"),
    )
    own = Window.partitionBy("customer_id").orderBy("day")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    changed = F.col("seen").isNotNull() & ~F.col("seen").eqNullSafe(F.last("seen", ignorenulls=True).over(before))
    return (
        by_day.withColumn("started", F.when(changed, F.col("day")))
        .select(
            "customer_id", "day", F.last("seen", ignorenulls=True).over(so_far).alias("customer_country"),
            F.last("started", ignorenulls=True).over(so_far).alias("valid_from"), "lines", "revenue",
            "lowest", "highest", "placed",
        )
        .where("valid_from IS NOT NULL")
        .withColumn("uniform", F.expr("placed = lines AND lowest = customer_country AND highest = customer_country").eqNullSafe(True))
        .drop("lowest", "highest", "placed")
    )


def country_periods(days: DataFrame) -> DataFrame:
    """Validity periods without gaps or overlaps from ``customer_days``; the last one of a customer is open."""
    periods = days.groupBy("customer_id", "valid_from").agg(
        F.first("customer_country").alias("customer_country"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return periods.select(
        "customer_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "customer_country",
        region_of("customer_country").alias("region"), "lines",
        F.coalesce("revenue", F.lit(Decimal(0))).cast("decimal(30,4)").alias("gross_revenue"),
    )


def lines_with_valid_country(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Every line once, with ``valid_country``: its customer's country on its day.

    Guest lines keep the country they were shipped to. NULL for lines without
    a day and for those before the customer's first country. Only days on which
    a line's own country may not be the valid one are looked up. They are few
    unless customers move all the time, so lines are rarely shuffled; if they
    are, it is by customer and day, which spreads even the largest account.
    """
    unclear = days.where("NOT uniform")
    valid = unclear.select(F.col("customer_id").alias("who"), F.col("day").alias("on_day"), F.col("customer_country").alias("known"))
    guest = F.col("customer_id").isNull()
    # Guests match nobody; a hash of the invoice keeps them from meeting in one task a day.
    who = F.coalesce(F.col("customer_id").cast("string"), F.concat(F.lit("guest "), F.xxhash64("invoice", "stockcode").cast("string")))
    joined = lines.join(sized_broadcast(valid, unclear.count()), (who == F.col("who").cast("string")) & (F.to_date("invoicedate") == F.col("on_day")), "left")
    return joined.select(*lines.columns, F.when(guest | F.col("invoicedate").isNotNull(), F.coalesce("known", "country")).alias("valid_country"))
