"""Calendar, customer, product and campaign dimensions."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adyield import config
from adyield.functions.calendar import date_attributes
from adyield.functions.regions import region_of
from adyield.session import checkpointed

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's position inside its partition below it.
_ROW_BITS = 33


def dense_keys(df: DataFrame, order_by: list[Column], key_name: str) -> DataFrame:
    """Number the rows of ``df`` 1..n without gaps in ``order_by`` order.

    A global ``row_number()`` would pull every row into one task. Instead the
    rows are range-partitioned and sorted, each row gets its position inside
    its partition, and the per-partition row counts (one small row per
    partition) are turned into offsets that are broadcast back. The numbered
    rows are checkpointed to the shared folder first: range bounds are
    sampled, and the counts and the positions must come from the same
    partitioning even if an executor is lost in between.
    """
    numbered = checkpointed(df.orderBy(*order_by).withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(key_name, (F.col("_offset") + position + 1).cast("bigint"))
        .drop("_row_id", "_part", "_offset")
    )


def with_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Append the key -1 row that absorbs failed lookups."""
    row = tuple(values.get(f.name) for f in dim.schema.fields)
    unknown = dim.sparkSession.createDataFrame([row], dim.schema)
    return dim.unionByName(unknown)


def dim_date(
    spark: SparkSession,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
) -> DataFrame:
    """Consecutive days from ``start`` keyed 1..days, with eight attributes."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(
        (F.col("id") + 1).alias("date_key"), day.alias("date_day")
    ).select("date_key", "date_day", *date_attributes("date_day"))


def customer_region(raw: DataFrame) -> DataFrame:
    """Each distinct country value of the raw lines (NULL included) with its region."""
    return raw.select("country").distinct().select("country", region_of("country").alias("region"))


def dim_customer(raw: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, country) of identified customers.

    A customer seen with k countries gets k rows, so a sales lookup on the id
    alone repeats that customer's lines k times; ``dim_customer_single_country``
    is the opt-in form without that fan-out.
    """
    pairs = (
        raw.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.col("country").alias("customer_country"))
        .distinct()
    )
    keyed = dense_keys(
        pairs, [F.asc("customer_id"), F.asc_nulls_last("customer_country")], "customer_key"
    )
    dim = keyed.select(
        "customer_key", "customer_id", "customer_country", region_of("customer_country").alias("region")
    )
    return with_unknown_member(
        dim,
        {
            "customer_key": config.UNKNOWN_KEY,
            "customer_id": None,
            "customer_country": config.UNKNOWN_CUSTOMER_COUNTRY,
            "region": config.UNKNOWN_REGION,
        },
    )


def dim_customer_single_country(raw: DataFrame) -> DataFrame:
    """One row per customer id, keeping its greatest non-null country."""
    per_id = (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("country").alias("customer_country"))
    )
    keyed = dense_keys(per_id, [F.asc("customer_id")], "customer_key")
    dim = keyed.select(
        "customer_key", "customer_id", "customer_country", region_of("customer_country").alias("region")
    )
    return with_unknown_member(
        dim,
        {
            "customer_key": config.UNKNOWN_KEY,
            "customer_id": None,
            "customer_country": config.UNKNOWN_CUSTOMER_COUNTRY,
            "region": config.UNKNOWN_REGION,
        },
    )


def dim_product(raw: DataFrame) -> DataFrame:
    """One row per stock code with its greatest description in binary order."""
    # Distinct (code, description) pairs first: a hash aggregate with
    # map-side combining shrinks the lines to the few texts each code has,
    # and only those meet the string maximum (a sort-based aggregate).
    per_code = (
        raw.where(F.col("stockcode").isNotNull())
        .select(F.col("stockcode").alias("stock_code"), "description")
        .distinct()
        .groupBy("stock_code")
        .agg(F.max("description").alias("description"))
    )
    keyed = dense_keys(per_code, [F.asc("stock_code")], "product_key")
    dim = keyed.select("product_key", "stock_code", "description")
    return with_unknown_member(
        dim,
        {
            "product_key": config.UNKNOWN_KEY,
            "stock_code": None,
            "description": config.UNKNOWN_PRODUCT_DESCRIPTION,
        },
    )


def _continued(df: DataFrame, order_by: list[Column], key_name: str, known: DataFrame | None) -> DataFrame:
    """Number the rows of ``df`` in order, from the highest key of ``known`` on."""
    highest = max(0, known.agg(F.max(key_name)).first()[0] or 0) if known is not None else 0
    return dense_keys(df, order_by, key_name).withColumn(key_name, F.col(key_name) + highest)


def added_customers(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Dimension rows of the (customer, country) pairs that ``known`` lacks.

    Without ``known`` these are the whole dimension, its unknown member included.
    """
    pairs = lines.where("customer_id IS NOT NULL").select("customer_id", F.col("country").alias("customer_country")).distinct()
    if known is not None:
        held = known.select(F.col("customer_id").alias("_id"), F.col("customer_country").alias("_country"))
        same = (F.col("customer_id") == F.col("_id")) & F.col("customer_country").eqNullSafe(F.col("_country"))
        pairs = pairs.join(held, same, "left_anti")
    keyed = _continued(pairs, [F.asc("customer_id"), F.asc_nulls_last("customer_country")], "customer_key", known)
    rows = keyed.select("customer_key", "customer_id", "customer_country", region_of("customer_country").alias("region"))
    if known is not None:
        return rows
    unknown = {"customer_key": config.UNKNOWN_KEY, "customer_country": config.UNKNOWN_CUSTOMER_COUNTRY, "region": config.UNKNOWN_REGION}
    return with_unknown_member(rows, unknown)


def merged_products(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The product dimension after new lines: old keys stay, descriptions may rise, new codes follow."""
    if known is None:
        return dim_product(lines.select("stockcode", "description"))
    seen = (
        lines.where("stockcode IS NOT NULL").groupBy(F.col("stockcode").alias("stock_code")).agg(F.max("description").alias("seen"))
    )
    kept = known.join(seen, "stock_code", "left").select(
        "product_key", "stock_code", F.greatest("description", "seen").alias("description")
    )
    new = seen.join(known.select("stock_code"), "stock_code", "left_anti")
    keyed = _continued(new, [F.asc("stock_code")], "product_key", known)
    return kept.unionByName(keyed.select("product_key", "stock_code", F.col("seen").alias("description")))


def _rejection_reason():
    per_key = Window.partitionBy("campaign_key")
    return (
        F.when(F.col("campaign_key") == config.UNKNOWN_KEY, F.lit("reserved_key"))
        .when(F.count(F.lit(1)).over(per_key) > 1, F.lit("duplicate_key"))
        .when(F.col("spend_usd").isNull(), F.lit("null_budget"))
    )


def campaign_list_validation(campaigns: DataFrame) -> DataFrame:
    """Accept or reject each campaign row with the first reason that applies.

    Rejected: the reserved key -1, a key used by more than one row, a NULL
    budget. Names, channels and windows are not judged; a NULL or reversed
    window simply never matches a day.
    """
    return campaigns.select("campaign_key", _rejection_reason().alias("reason")).select(
        "campaign_key", F.col("reason").isNull().alias("accepted"), "reason"
    )


def rejected_campaigns(campaigns: DataFrame) -> DataFrame:
    """The rejected campaign rows, unchanged, with their reason (the side output)."""
    return campaigns.select("*", _rejection_reason().alias("reason")).where(F.col("reason").isNotNull())


def accepted_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaign rows that pass ``campaign_list_validation``, values unchanged."""
    per_key = Window.partitionBy("campaign_key")
    return (
        campaigns.withColumn("_copies", F.count(F.lit(1)).over(per_key))
        .where(
            (F.col("campaign_key") != config.UNKNOWN_KEY)
            & (F.col("_copies") == 1)
            & F.col("spend_usd").isNotNull()
        )
        .drop("_copies")
    )


UNKNOWN_CAMPAIGN = {
    "campaign_key": config.UNKNOWN_KEY,
    "campaign_name": config.UNKNOWN_CAMPAIGN_NAME,
    "channel": config.UNKNOWN_CAMPAIGN_CHANNEL,
    "start_date": None,
    "end_date": None,
    "spend_usd": Decimal("0.00"),
}


def dim_campaign(campaigns: DataFrame) -> DataFrame:
    """Accepted campaigns plus the unknown member."""
    accepted = accepted_campaigns(campaigns).select(
        "campaign_key", "campaign_name", "channel", "start_date", "end_date", "spend_usd"
    )
    return with_unknown_member(accepted, UNKNOWN_CAMPAIGN)
