"""The sales fact laid out by month, for reports on a period.

The store's manifest names one folder for each month. A reader opens the
folders of its period only, and a writer replaces the months whose rows
changed and publishes them in one step.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield import config
from adyield.sources import schemas
from adyield.sources.store import TableStore

TABLE = "fact_sales_by_month"
UNDATED = "undated"
STORED = f"{schemas.FACT_SALES}, sales_month date"


def with_month(fact: DataFrame, start: _dt.date = config.CALENDAR_START) -> DataFrame:
    """The fact with ``sales_month``, the first day of its day's month; NULL for lines outside the calendar."""
    day = F.date_add(F.lit(start), F.col("date_key").cast("int") - 1)
    return fact.withColumn("sales_month", F.when(F.col("date_key") != config.UNKNOWN_KEY, F.trunc(day, "month")))


def store_by_month(store: TableStore, fact: DataFrame, start: _dt.date = config.CALENDAR_START) -> list[str]:
    """Store the fact's rows under their months; returns the months that were written.

    A month is written again only if its rows changed, told by their number
    and the sum of their hashes. Surrogate keys are part of the rows, so give
    this the fact of a refreshed warehouse, where keys never change. The
    store holds nothing else.
    """
    version, current = store.latest_version(), store.current()
    rows = with_month(fact, start).withColumn("month", F.coalesce(F.date_format("sales_month", "yyyy-MM"), F.lit(UNDATED)))
    contents = F.concat_ws(" ", F.count("*"), F.sum(F.xxhash64(*fact.columns).cast("decimal(38,0)")))
    marks = {r.month: r.mark for r in rows.groupBy("month").agg(contents.alias("mark")).collect()}  # one row a month
    known = current.get("notes", {})
    changed = sorted(m for m, mark in marks.items() if known.get(m) != mark)
    if not changed and marks.keys() == known.keys():
        return []
    folders = {m: f for m, f in current["tables"].items() if m in marks}
    if changed:
        # Spark splits large months over several tasks and files.
        moved = rows.where(F.col("month").isin(changed)).hint("rebalance", F.col("month"))
        written = store.write(TABLE, moved, partition_by=["month"])
        folders |= {m: f"{written}/month={m}" for m in changed}
    store.publish(folders, replace_all=True, notes=marks, after=version)
    return changed


def read_months(store: TableStore, first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """Stored fact rows of the months from that of ``first`` to that of ``last``; all rows without them."""
    folders = store.current()["tables"]
    if first or last:
        low, high = (f"{d:%Y-%m}" if d else None for d in (first, last))
        folders = {m: f for m, f in folders.items() if m != UNDATED and (low or m) <= m <= (high or m)}
    if not folders:
        return store.spark.createDataFrame([], STORED)
    return store.spark.read.schema(STORED).parquet(*folders.values())


def month_totals(stored: DataFrame) -> DataFrame:
    """Rows, invoices and gross revenue of each stored month."""
    return stored.groupBy("sales_month").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.coalesce(F.sum("line_revenue"), F.lit(0)).cast("decimal(30,4)").alias("gross_revenue"),
    )


def campaign_sales(store: TableStore, campaign: int, bridge: DataFrame) -> DataFrame:
    """Fact rows on the days a campaign owns, read from the months of those days only."""
    owned = bridge.where(F.col("campaign_key") == campaign)
    span = owned.agg(F.min("date_day").alias("first"), F.max("date_day").alias("last")).first()
    stored = read_months(store, span.first, span.last) if span["first"] else read_months(store).limit(0)
    return stored.join(F.broadcast(owned.select("date_key")), "date_key", "left_semi")
