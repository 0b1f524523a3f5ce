"""How many different customers bought in a period, from small daily summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adyield import config
from adyield.operators.sales import lines_in_calendar

# 2^14 registers: at most 16 KB a day and a standard error under 1%.
REGISTERS_LOG2 = 14


def daily_buyers(raw: DataFrame, start: _dt.date = config.CALENDAR_START, days: int = config.CALENDAR_DAYS) -> DataFrame:
    """One mergeable sketch of the buying customers for each calendar day that has any."""
    bought = lines_in_calendar(raw, start, days).where("quantity > 0 AND customer_id IS NOT NULL")
    return bought.groupBy(F.to_date("invoicedate").alias("day")).agg(F.hll_sketch_agg("customer_id", REGISTERS_LOG2).alias("buyers"))


def reach_between(sketches: DataFrame, first: _dt.date, last: _dt.date) -> int:
    """About how many different customers bought from ``first`` to ``last``, both included."""
    merged = sketches.where(F.col("day").between(first, last)).agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("n"))
    return merged.first().n or 0


def reach_by_months(
    spark: SparkSession, sketches: DataFrame, start: _dt.date = config.CALENDAR_START, days: int = config.CALENDAR_DAYS
) -> DataFrame:
    """Different customers of every period of whole calendar months, also of those without buyers.

    Each month's sketch is merged once; a period adds one month to the period
    before it. All of it is as small as the calendar.
    """
    end = config.calendar_end(start, days)
    months = spark.range(1).select(F.explode(F.sequence(F.trunc(F.lit(start), "month"), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("last_month"))
    monthly = sketches.groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("buyers").alias("buyers"))
    known = months.join(monthly, F.col("last_month") == F.col("month"), "left").select("last_month", "buyers")
    firsts = F.sequence(F.trunc(F.lit(start), "month"), F.col("last_month"), F.expr("INTERVAL 1 MONTH"))
    grown = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    periods = known.select(F.explode(firsts).alias("first_month"), "last_month", "buyers")
    merged = periods.withColumn("buyers", F.hll_union_agg("buyers").over(grown))
    return merged.select("first_month", "last_month", F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).cast("bigint").alias("customers"))
