"""Structured Streaming jobs over arriving raw lines and rate deliveries.

Sources are folders that receive Parquet files as data lands; files are
processed oldest first. Every sink is a ``foreachBatch`` over a
``BatchLedger`` so that a restarted query - stopped between batches or in
the middle of one - finishes with exactly the result of an uninterrupted run.

Sales state is kept incrementally and additively, so a batch costs work in
proportion to its own lines, not to the history:

* ``day_customer``: per (day, customer) line counts and revenue sums, one
  part per batch;
* ``day_invoices``: (day, invoice) pairs first seen in each batch, found by
  an anti-join against the pairs already committed;
* ``customer_countries``: (customer, country) pairs first seen in each batch,
  which change a customer's fan-out.

The published results (daily sales, the daily performance fact) are small
(one row per day) and are rewritten as a new version after every batch.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adyield import config
from adyield.functions.calendar import calendar_key, epoch_seconds_wall_clock
from adyield.operators import attribution
from adyield.plans.model import CampaignModel
from adyield.sources import schemas
from adyield.sources.readers import Inputs, check_files
from adyield.streaming.ledger import BatchLedger

DAY_CUSTOMER = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 4)),
        T.StructField("revenue_lines", T.LongType()),
    ]
)
DAY_INVOICES = T.StructType([T.StructField("sale_date", T.DateType()), T.StructField("invoice", T.StringType())])
# Stored form: partitioned by month, so a batch reads only the months it touches.
DAY_INVOICES_STORED = T.StructType(DAY_INVOICES.fields + [T.StructField("sale_month", T.StringType())])
CUSTOMER_COUNTRIES = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("country", T.StringType())]
)
DAILY_SALES = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("invoices", T.LongType()),
        T.StructField("gross_revenue", T.DecimalType(30, 4)),
        T.StructField("revenue_lines", T.LongType()),
    ]
)
WEIGHTED_DAILY = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("gross_revenue", T.DecimalType(38, 4)),
        T.StructField("revenue_rows", T.LongType()),
        T.StructField("gross_orders", T.LongType()),
    ]
)


def file_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """A stream of the Parquet files landing in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_files(batch: DataFrame) -> list[str]:
    """Files a micro-batch read (a handful: the trigger caps them)."""
    return [r.path for r in batch.select(F.input_file_name().alias("path")).distinct().collect()]


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


# -- raw landing -----------------------------------------------------------------


def land_raw(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving raw lines to the landed raw table, each line exactly once.

    Every batch's files are checked against the declared schema before
    anything is written; a missing or mistyped column fails the batch.
    """
    ledger = BatchLedger(spark, root)
    ledger.claim(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        check_files(spark, batch_files(batch), schemas.RAW_TRANSACTIONS, f"raw batch {batch_id}")
        ledger.commit(batch_id, {"raw": ledger.write(batch_id, "raw", batch)})

    stream = file_stream(spark, source_dir, schemas.RAW_TRANSACTIONS, max_files_per_trigger)
    return _run(stream, handle, checkpoint, available_now)


def landed_raw(spark: SparkSession, root: str) -> DataFrame:
    """The landed raw table: every committed batch."""
    return BatchLedger(spark, root).read_all("raw", schemas.RAW_TRANSACTIONS)


# -- incremental sales state -------------------------------------------------------


def _lines(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("invoicedate").isNotNull()).select(
        F.to_date("invoicedate").alias("sale_date"),
        "invoice",
        "customer_id",
        (F.col("quantity") * F.col("price")).cast("decimal(20,4)").alias("line_revenue"),
    )


def _new_pairs(batch_pairs: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of this batch not committed before (NULL equals NULL)."""
    condition = None
    for k in keys:
        c = batch_pairs[k].eqNullSafe(seen[k])
        condition = c if condition is None else condition & c
    return batch_pairs.join(seen, condition, "left_anti")


def _update_state(ledger: BatchLedger, batch: DataFrame, batch_id: int) -> dict:
    """Write this batch's additive state parts; return the frames for the results."""
    lines = _lines(batch)
    day_customer = lines.groupBy("sale_date", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_revenue").cast("decimal(38,4)").alias("revenue"),
        F.count("line_revenue").alias("revenue_lines"),
    )
    batch_invoices = lines.where(F.col("invoice").isNotNull()).select("sale_date", "invoice").distinct()
    month = F.date_format("sale_date", "yyyy-MM")
    # The months of one batch are bounded by the calendar span of the data.
    months = [r.m for r in batch_invoices.select(month.alias("m")).distinct().collect()]
    seen = (
        ledger.read_all("day_invoices", DAY_INVOICES_STORED, before=batch_id, partitioned=True)
        .where(F.col("sale_month").isin(months))
        .select("sale_date", "invoice")
    )
    new_invoices = _new_pairs(batch_invoices, seen, ["sale_date", "invoice"]).withColumn("sale_month", month)
    batch_countries = batch.where(F.col("customer_id").isNotNull()).select("customer_id", "country").distinct()
    new_countries = _new_pairs(
        batch_countries,
        ledger.read_all("customer_countries", CUSTOMER_COUNTRIES, before=batch_id),
        ["customer_id", "country"],
    )
    folders = {
        "day_customer": ledger.write(batch_id, "day_customer", day_customer),
        "day_invoices": ledger.write(batch_id, "day_invoices", new_invoices, partition_by=["sale_month"]),
        "customer_countries": ledger.write(batch_id, "customer_countries", new_countries),
    }
    spark = batch.sparkSession
    return {
        "folders": folders,
        "day_customer": spark.read.schema(DAY_CUSTOMER).parquet(folders["day_customer"]),
        "new_invoices": spark.read.schema(DAY_INVOICES_STORED).parquet(folders["day_invoices"]).select(
            "sale_date", "invoice"
        ),
        "new_countries": spark.read.schema(CUSTOMER_COUNTRIES).parquet(folders["customer_countries"]),
    }


def _add_decimal(a: str, b: str) -> Column:
    """NULL + NULL is NULL; otherwise NULL counts as 0."""
    return F.when(F.col(a).isNull() & F.col(b).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col(a), F.lit(Decimal(0))) + F.coalesce(F.col(b), F.lit(Decimal(0)))
    )


# -- daily sales ---------------------------------------------------------------------


def run_daily_sales(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-day lines, distinct invoices and gross revenue current as lines arrive.

    Late lines, however late, update their own day. Each batch merges its
    deltas into the previous version of the (one row per day) table.
    """
    ledger = BatchLedger(spark, root)
    ledger.claim(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        state = _update_state(ledger, batch, batch_id)
        delta = (
            state["day_customer"].groupBy("sale_date").agg(
                F.sum("lines").alias("d_lines"),
                F.sum("revenue").alias("d_revenue"),
                F.sum("revenue_lines").alias("d_revenue_lines"),
            )
        ).join(
            state["new_invoices"].groupBy("sale_date").agg(F.count(F.lit(1)).alias("d_invoices")),
            "sale_date",
            "full",
        )
        previous = ledger.read_latest("daily_sales", DAILY_SALES, before=batch_id)
        merged = previous.join(delta, "sale_date", "full").select(
            "sale_date",
            (F.coalesce("lines", F.lit(0)) + F.coalesce("d_lines", F.lit(0))).cast("bigint").alias("lines"),
            (F.coalesce("invoices", F.lit(0)) + F.coalesce("d_invoices", F.lit(0))).cast("bigint").alias("invoices"),
            _add_decimal("gross_revenue", "d_revenue").cast("decimal(30,4)").alias("gross_revenue"),
            (F.coalesce("revenue_lines", F.lit(0)) + F.coalesce("d_revenue_lines", F.lit(0)))
            .cast("bigint")
            .alias("revenue_lines"),
        )
        folders = dict(state["folders"])
        folders["daily_sales"] = ledger.write(batch_id, "daily_sales", merged.coalesce(1))
        ledger.commit(batch_id, folders)

    stream = file_stream(spark, source_dir, schemas.RAW_TRANSACTIONS, max_files_per_trigger)
    return _run(stream, handle, checkpoint, available_now)


def daily_sales_result(spark: SparkSession, root: str) -> DataFrame:
    """The current daily sales table of a ``run_daily_sales`` stream."""
    daily = BatchLedger(spark, root).read_latest("daily_sales", DAILY_SALES)
    return daily.select(
        "sale_date", "lines", "invoices", F.when(F.col("revenue_lines") > 0, F.col("gross_revenue")).alias("gross_revenue")
    )


# -- campaign performance ----------------------------------------------------------


def run_campaign_performance(
    spark: SparkSession,
    source_dir: str,
    campaigns: DataFrame,
    rates: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
) -> StreamingQuery:
    """Keep the campaign-by-day performance fact current as raw lines arrive.

    The fact-level daily gross (customer fan-out included) is maintained
    additively: a batch adds its own lines times their customer's current
    fan-out, and when a customer shows a new country its earlier revenue is
    re-weighted by the change. The performance rows of every owned day are
    then restated from that one-row-per-day aggregate.
    """
    ledger = BatchLedger(spark, root)
    ledger.claim(checkpoint)
    static = CampaignModel(spark, Inputs(spark.createDataFrame([], schemas.RAW_TRANSACTIONS), campaigns, rates),
                           start=start, days=days)
    bridge, accepted, merged_rates = static.bridge, static.accepted_campaigns, static.merged_rates

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        before_countries = ledger.read_all("customer_countries", CUSTOMER_COUNTRIES, before=batch_id)
        before_day_customer = ledger.read_all("day_customer", DAY_CUSTOMER, before=batch_id)
        state = _update_state(ledger, batch, batch_id)
        k_old = before_countries.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k_old"))
        k_gain = state["new_countries"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("k_gain"))
        k = k_old.join(k_gain, "customer_id", "full").select(
            "customer_id",
            F.coalesce("k_old", F.lit(0)).alias("k_old"),
            (F.coalesce("k_old", F.lit(0)) + F.coalesce("k_gain", F.lit(0))).alias("k_new"),
        )
        def keyed(df: DataFrame) -> DataFrame:
            return df.withColumn("date_key", calendar_key("sale_date", start, days)).where(
                F.col("date_key") != config.UNKNOWN_KEY
            )

        # This batch's lines at their customer's current fan-out (1 when unknown).
        current = keyed(state["day_customer"]).join(k, "customer_id", "left").select(
            "date_key",
            (F.col("revenue") * F.coalesce("k_new", F.lit(1))).alias("d_revenue"),
            (F.col("revenue_lines") * F.coalesce("k_new", F.lit(1))).alias("d_rows"),
        )
        # Earlier lines of customers whose fan-out just changed.
        changed = k.where((F.col("k_old") > 0) & (F.col("k_new") != F.col("k_old")))
        reweighted = keyed(before_day_customer).join(changed, "customer_id").select(
            "date_key",
            (F.col("revenue") * (F.col("k_new") - F.col("k_old"))).alias("d_revenue"),
            (F.col("revenue_lines") * (F.col("k_new") - F.col("k_old"))).alias("d_rows"),
        )
        invoices = keyed(state["new_invoices"]).groupBy("date_key").agg(F.count(F.lit(1)).alias("d_orders"))
        delta = (
            current.unionByName(reweighted)
            .groupBy("date_key")
            .agg(F.sum("d_revenue").alias("d_revenue"), F.sum("d_rows").alias("d_rows"))
            .join(invoices, "date_key", "full")
        )
        previous = ledger.read_latest("weighted_daily", WEIGHTED_DAILY, before=batch_id)
        daily = previous.join(delta, "date_key", "full").select(
            "date_key",
            _add_decimal("gross_revenue", "d_revenue").cast("decimal(38,4)").alias("gross_revenue"),
            (F.coalesce("revenue_rows", F.lit(0)) + F.coalesce("d_rows", F.lit(0))).cast("bigint").alias("revenue_rows"),
            (F.coalesce("gross_orders", F.lit(0)) + F.coalesce("d_orders", F.lit(0))).cast("bigint").alias("gross_orders"),
        )
        folders = dict(state["folders"])
        folders["weighted_daily"] = ledger.write(batch_id, "weighted_daily", daily.coalesce(1))
        daily_now = spark.read.schema(WEIGHTED_DAILY).parquet(folders["weighted_daily"]).select(
            "date_key",
            F.when(F.col("revenue_rows") > 0, F.col("gross_revenue")).cast("decimal(30,4)").alias("gross_revenue"),
            "gross_orders",
        )
        perf = attribution.fact_campaign_performance(bridge, accepted, daily_now, merged_rates)
        folders["performance"] = ledger.write(batch_id, "performance", perf.coalesce(1))
        ledger.commit(batch_id, folders)

    stream = file_stream(spark, source_dir, schemas.RAW_TRANSACTIONS, max_files_per_trigger)
    return _run(stream, handle, checkpoint, available_now)


def campaign_performance_result(spark: SparkSession, root: str) -> DataFrame:
    """The current performance fact of a ``run_campaign_performance`` stream."""
    folder = BatchLedger(spark, root).latest("performance")
    schema = T._parse_datatype_string(schemas.FACT_CAMPAIGN_PERFORMANCE)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


# -- rate feed ---------------------------------------------------------------------


def run_rates_upsert(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply rate deliveries as they arrive, keeping one current rate per campaign day."""
    ledger = BatchLedger(spark, root)
    ledger.claim(checkpoint)
    merged_schema = schemas.DAILY_RATES

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        current = ledger.read_latest("current_rates", merged_schema, before=batch_id)
        latest = attribution.latest_rates(batch.select(*merged_schema.fieldNames()).unionByName(current))
        ledger.commit(batch_id, {"current_rates": ledger.write(batch_id, "current_rates", latest)})

    stream = file_stream(spark, source_dir, schemas.DAILY_RATES, max_files_per_trigger)
    return _run(stream, handle, checkpoint, available_now)


def current_rates_result(spark: SparkSession, root: str) -> DataFrame:
    """The current rates of a ``run_rates_upsert`` stream; its state keeps the records as delivered."""
    return attribution.usable_rates(BatchLedger(spark, root).read_latest("current_rates", schemas.DAILY_RATES))


# -- event-time windows --------------------------------------------------------------


def run_event_time_windows(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint: str,
    lateness: str = "7 days",
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Daily sales per invoice day, emitted once the watermark passes the day.

    Event time is the invoice time read as UTC. Lines that arrive after the
    watermark (the latest invoice time seen minus ``lateness``) has passed
    their day are dropped by design: this is the low-latency view, and
    ``run_daily_sales`` is the exact one.
    """
    events = file_stream(spark, source_dir, schemas.RAW_TRANSACTIONS, max_files_per_trigger).where(
        F.col("invoicedate").isNotNull()
    ).select(
        F.timestamp_seconds(epoch_seconds_wall_clock("invoicedate")).alias("event_time"),
        "invoice",
        (F.col("quantity") * F.col("price")).cast("decimal(20,4)").alias("line_revenue"),
    )
    daily = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_revenue").cast("decimal(30,4)").alias("gross_revenue"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("sale_date"),
            "lines",
            "gross_revenue",
        )
    )
    return (
        daily.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
