"""Staged transaction lines, the sales fact and daily sales aggregates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield import config
from adyield.functions.calendar import calendar_key


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Rename raw columns, cut the invoice time to a date, compute line revenue.

    Every line stays: repeats, returns, NULLs and out-of-calendar dates.
    ``invoicedate`` has no time zone, so the date never moves with the
    session zone.
    """
    return raw.select(
        F.col("invoice").alias("invoice_no"),
        F.col("stockcode").alias("stock_code"),
        "customer_id",
        F.to_date("invoicedate").alias("transaction_date"),
        "quantity",
        F.col("price").alias("unit_price"),
        (F.col("quantity") * F.col("price")).cast("decimal(20,4)").alias("line_revenue"),
    )


# Number of shuffle keys NULL lookup keys are spread over.
NULL_KEY_SPREAD = 4096


def _lookup_key(col: str, spread: int = NULL_KEY_SPREAD):
    """Join key that spreads NULL natural keys over ``spread`` non-matching values.

    A NULL never matches a dimension row, but in a shuffle join every NULL
    key would land in one partition (guest checkouts are a fifth of all lines
    or more). The key is (is_null, value): NULL rows get (true, a hash of the
    line) and dimension rows (false, value), so NULL rows spread out and still
    match nothing.
    """
    value = F.col(col).cast("string")
    spread_value = F.pmod(F.xxhash64(*[F.col(c) for c in ("invoice_no", "stock_code", "quantity", "unit_price")]),
                          F.lit(spread)).cast("string")
    return F.struct(F.col(col).isNull().alias("missing"), F.coalesce(value, spread_value).alias("value"))


def _dimension_key(col: str):
    return F.struct(F.lit(False).alias("missing"), F.col(col).cast("string").alias("value"))


# Largest dimension (rows) broadcast to the sales lines; beyond it the lines
# are shuffled to the dimension.
DIMENSION_BROADCAST_ROWS = 2_000_000


def sized_broadcast(dim: DataFrame, rows: int | None) -> DataFrame:
    """Broadcast a join side if its counted rows are few; else leave the join to Spark."""
    return F.broadcast(dim) if rows is not None and rows <= DIMENSION_BROADCAST_ROWS else dim


def _looked_up(lines: DataFrame, dimension: DataFrame, col: str, rows: int | None) -> DataFrame:
    """Lines with the dimension's other columns, matched on ``col``; lines without a match stay."""
    known = dimension.where(F.col(col).isNotNull())
    if rows is not None and rows <= DIMENSION_BROADCAST_ROWS:
        return lines.join(F.broadcast(known), col, "left")  # no shuffle, so NULLs need no spreading
    known = known.withColumn("_key", _dimension_key(col)).drop(col)
    return lines.withColumn("_key", _lookup_key(col)).join(known, "_key", "left").drop("_key")


def fact_sales(
    staged: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
    customer_rows: int | None = None,
    product_rows: int | None = None,
) -> DataFrame:
    """Resolve date, customer and product to surrogate keys; never drop a line.

    The calendar key is computed from the date. The customer lookup joins on
    the id alone, so a customer with k countries yields k fact rows per line.
    Customer and product dimensions grow with the data: each is broadcast
    only when its counted size (``customer_rows``, ``product_rows``) is at
    most ``DIMENSION_BROADCAST_ROWS``; otherwise the lines are shuffled to it
    and adaptive execution splits skewed partitions (a wholesale account)
    across tasks. NULL lookup keys are spread over many partitions.
    """
    lines = staged.withColumn("date_key", calendar_key("transaction_date", start, days))
    lines = _looked_up(lines, products.select("stock_code", "product_key"), "stock_code", product_rows)
    return (
        _looked_up(lines, customers.select("customer_id", "customer_key"), "customer_id", customer_rows)
        .select(
            "date_key",
            F.coalesce("customer_key", F.lit(config.UNKNOWN_KEY)).cast("bigint").alias("customer_key"),
            F.coalesce("product_key", F.lit(config.UNKNOWN_KEY)).cast("bigint").alias("product_key"),
            "invoice_no",
            "quantity",
            "unit_price",
            "line_revenue",
        )
    )


def sales_with_campaign(sales: DataFrame, bridge: DataFrame) -> DataFrame:
    """Tag each fact row with the campaign owning its date, or -1.

    The bridge holds at most one row per calendar day, so its size is bounded
    by the calendar and it is broadcast.
    """
    owners = bridge.select("date_key", F.col("campaign_key").alias("_owner"))
    return sales.join(F.broadcast(owners), "date_key", "left").select(
        "date_key",
        "customer_key",
        "product_key",
        F.coalesce("_owner", F.lit(config.UNKNOWN_KEY)).cast("bigint").alias("campaign_key"),
        "invoice_no",
        "quantity",
        "unit_price",
        "line_revenue",
    )


def customer_fanout(raw: DataFrame) -> DataFrame:
    """Customers with more than one customer-dimension row, with that count.

    The count is the number of distinct country values (NULL is one) of the
    id, i.e. how many fact rows each of its lines becomes.
    """
    return (
        raw.where(F.col("customer_id").isNotNull())
        .select("customer_id", "country")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("fanout"))
        .where(F.col("fanout") > 1)
    )


# Largest fan-out table (multi-country customers) that is broadcast to the
# lines; beyond it the lines are pre-aggregated per (day, customer) first.
FANOUT_BROADCAST_ROWS = 2_000_000


def daily_gross_sales(
    staged: DataFrame,
    fanout: DataFrame,
    days_wanted: DataFrame | None = None,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
    fanout_rows: int | None = None,
) -> DataFrame:
    """Per calendar day: fact-level gross revenue and distinct invoices.

    Equals aggregating the sales fact by ``date_key`` (customer fan-out
    included) without building the fact. Only multi-country customers change
    the revenue, by their fan-out factor. When that set is known to be small
    (``fanout_rows`` counted, at most ``FANOUT_BROADCAST_ROWS``) it is
    broadcast and the lines are aggregated in one pass. Otherwise lines are
    first summed per (day, customer), which map-side combining makes cheap
    and which turns even the largest account into at most one row per day,
    and only those sums meet the fan-out table.

    ``days_wanted`` (a ``date_key`` column bounded by the calendar) restricts
    the work to those days before any shuffle.
    """
    lo = F.lit(start)
    hi = F.lit(config.calendar_end(start, days))
    lines = (
        staged.where((F.col("transaction_date") >= lo) & (F.col("transaction_date") <= hi))
        .withColumn("date_key", calendar_key("transaction_date", start, days))
    )
    if days_wanted is not None:
        lines = lines.join(F.broadcast(days_wanted.select("date_key")), "date_key", "left_semi")
    weighted = F.col("line_revenue") * F.coalesce(F.col("fanout"), F.lit(1))
    if fanout_rows is not None and fanout_rows <= FANOUT_BROADCAST_ROWS:
        return (
            lines.join(F.broadcast(fanout), "customer_id", "left")
            .groupBy("date_key")
            .agg(
                F.sum(weighted).cast("decimal(30,4)").alias("gross_revenue"),
                F.count_distinct("invoice_no").alias("gross_orders"),
            )
        )
    per_customer = lines.groupBy("date_key", "customer_id").agg(
        F.sum("line_revenue").alias("line_revenue")
    )
    revenue = (
        per_customer.join(fanout, "customer_id", "left")
        .groupBy("date_key")
        .agg(F.sum(weighted).cast("decimal(30,4)").alias("gross_revenue"))
    )
    orders = lines.groupBy("date_key").agg(F.count_distinct("invoice_no").alias("gross_orders"))
    return revenue.join(orders, "date_key", "full").select(
        "date_key", "gross_revenue", F.coalesce("gross_orders", F.lit(0)).alias("gross_orders")
    )


def lines_in_calendar(
    raw: DataFrame,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
) -> DataFrame:
    """Raw lines whose invoice day lies in the calendar.

    The bounds are stated on ``invoicedate`` itself so the Parquet scan can
    skip row groups outside them.
    """
    first = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    after_last = F.lit(f"{(start + _dt.timedelta(days=days)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return raw.where((F.col("invoicedate") >= first) & (F.col("invoicedate") < after_last))
