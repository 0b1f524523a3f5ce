"""Incremental refresh: newly loaded lines join a warehouse that keeps its surrogate keys.

A refresh reads only the lines loaded since the last one. It appends to the
large tables (sales fact, customers, invoices of each day), rewrites the small
ones and publishes all of them in one step together with the load time
reached. A stopped refresh therefore leaves the old warehouse in place, and
the next one starts from the same lines again.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield import config
from adyield.operators import attribution, dimensions, sales
from adyield.plans.model import CampaignModel
from adyield.sources.readers import Inputs
from adyield.sources.store import TableStore

# A table of more appended folders is written into one again.
MOST_FOLDERS = 50


def _microseconds(time: _dt.datetime) -> int:
    """An instant as microseconds since 1970; a time without a zone is UTC."""
    time = time if time.tzinfo else time.replace(tzinfo=_dt.timezone.utc)
    return (time - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)


def _loaded(raw: DataFrame, since: int | None, until: int | None) -> DataFrame:
    """Lines with ``since`` <= loaded_at < ``until`` in microseconds; the first refresh takes lines without a load time."""
    at = F.col("loaded_at")
    fine = F.lit(True) if until is None else at < F.timestamp_micros(F.lit(until))
    return raw.where(fine | at.isNull() if since is None else fine & (at >= F.timestamp_micros(F.lit(since))))


def _appended(store: TableStore, name: str, rows: DataFrame) -> tuple[list[str], DataFrame]:
    """Write ``rows`` as one more folder of a table; returns all its folders and the new rows."""
    new = store.write(name, rows, "refresh")
    folders = [*store.folders(name), new]
    if len(folders) > MOST_FOLDERS:
        folders = [store.write(name, store.spark.read.parquet(*folders), "merged")]
    return folders, store.spark.read.parquet(new)


def _refresh_lines(store: TableStore, lines: DataFrame, start: _dt.date, days: int) -> dict[str, list[str]]:
    """Bring the tables that depend on transaction lines up to date; returns their folders."""
    spark, known = store.spark, bool(store.folders("fact_sales"))

    def read(folders: list[str]) -> DataFrame:
        return spark.read.parquet(*folders)

    old_customers = store.read("dim_customer") if known else None
    old_products = store.read("dim_product") if known else None

    tables = {"dim_product": [store.write("dim_product", dimensions.merged_products(lines, old_products), "refresh")]}
    tables["dim_customer"], new_customers = _appended(store, "dim_customer", dimensions.added_customers(lines, old_customers))
    customers, products = read(tables["dim_customer"]), read(tables["dim_product"])

    staged = sales.stage_transactions(lines)
    added = sales.fact_sales(staged, customers, products, start, days, customers.count(), products.count())
    if known:
        # Lines of a customer stand once for each of its keys: earlier lines are copied to a new key.
        first_key = old_customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("customer_key").alias("customer_key"))
        gained = new_customers.select("customer_id", F.col("customer_key").alias("new_key"))
        copies = store.read("fact_sales").join(gained.join(first_key, "customer_id"), "customer_key")
        added = added.unionByName(copies.withColumn("customer_key", F.col("new_key")).select(*added.columns))
    tables["fact_sales"], added = _appended(store, "fact_sales", added)

    # Revenue of a day adds up over refreshes; its invoices are remembered so that each counts once.
    dated = added.where(F.col("date_key") != config.UNKNOWN_KEY)
    invoices = dated.where("invoice_no IS NOT NULL").select("date_key", "invoice_no").distinct()
    if known:
        invoices = invoices.join(store.read("day_invoices"), ["date_key", "invoice_no"], "left_anti")
    tables["day_invoices"], invoices = _appended(store, "day_invoices", invoices)
    revenue = dated.groupBy("date_key").agg(F.sum("line_revenue").cast("decimal(30,4)").alias("gross_revenue"))
    orders = invoices.groupBy("date_key").agg(F.count("*").alias("gross_orders"))
    daily = revenue.join(orders, "date_key", "left").select("date_key", "gross_revenue", F.coalesce("gross_orders", F.lit(0)).alias("gross_orders"))
    if known:
        daily = daily.unionByName(store.read("daily_sales"))
    daily = daily.groupBy("date_key").agg(F.sum("gross_revenue").cast("decimal(30,4)").alias("gross_revenue"), F.sum("gross_orders").alias("gross_orders"))
    tables["daily_sales"] = [store.write("daily_sales", daily, "refresh")]
    return tables


def refresh_warehouse(
    store: TableStore,
    inputs: Inputs,
    loaded_before: _dt.datetime | None = None,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
    rate: Decimal = config.ATTRIBUTION_RATE,
) -> int:
    """Add all lines loaded since the last refresh (and before ``loaded_before``); returns their number.

    Afterwards the seven warehouse tables equal a full build on all lines so
    far, except that customers and products keep the keys they have: new ones
    continue from the highest key, in the order a full build would give them.
    Days that receive late lines are restated, and so are all campaign days
    when the campaign list or the rates changed. In an empty ``store`` this is
    a full build. Without new lines no row changes.

    A load time counts as complete once it has been refreshed. Lines that turn
    up later under an earlier load time stop the refresh with an error, since
    they would be missed; so does another refresh that published meanwhile.
    """
    version, notes = store.latest_version(), store.current().get("notes", {})
    since = notes.get("loaded_before")
    until = None if loaded_before is None else _microseconds(loaded_before)
    if since is not None:
        earlier = _loaded(inputs.raw, None, since).count()
        if earlier != notes["lines"]:
            raise ValueError(f"{earlier} lines were loaded before the last refresh, which saw {notes['lines']}")
    lines = _loaded(inputs.raw, since, until)
    found = lines.agg(F.count("*").alias("lines"), F.max(F.unix_micros("loaded_at")).alias("last")).first()
    tables = {}
    if found.lines or since is None:
        tables = _refresh_lines(store, lines, start, days)
        reached = until if until is not None else (found.last or 0) + 1
        notes = {"loaded_before": reached, "lines": notes.get("lines", 0) + found.lines}

    model = CampaignModel(store.spark, inputs, start, days, rate)
    daily = store.spark.read.parquet(*(tables.get("daily_sales") or store.folders("daily_sales")))
    perf = attribution.fact_campaign_performance(model.bridge, model.accepted_campaigns, daily, model.merged_rates, rate)
    small = {"dim_date": model.dim_date, "dim_campaign": model.dim_campaign, "bridge_date_to_campaign": model.bridge, "fact_campaign_performance": perf}
    tables |= {name: [store.write(name, rows, "refresh")] for name, rows in small.items()}
    model.release()
    store.publish(tables, notes=notes, after=version)
    return found.lines
