"""Full and resumable builds of the campaign warehouse.

A build reads the three inputs, writes seven tables (plus the merged rate
feed and the rejected campaigns) and publishes them together. Every table is
written to a folder tagged with the build id, a fingerprint of the input
files and parameters. A resumed build of the same inputs reuses each table
whose folder was committed completely and rewrites the rest into new
folders, so a stop at any point, even in the middle of a write, leaves
nothing a reader can see: the manifest naming the new tables is created
only after all of them exist.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield import config
from adyield.operators import attribution, checks, metrics, sales
from adyield.plans.model import CampaignModel, model_for
from adyield.session import shared_dir
from adyield.sources import schemas
from adyield.sources.readers import read_inputs, table_path
from adyield.sources.store import TableStore

BUILD_ORDER = (
    "dim_date",
    "dim_customer",
    "dim_product",
    "fact_sales",
    "campaign_validation",
    "dim_campaign",
    "bridge_date_to_campaign",
    "daily_rates_merged",
    "fact_campaign_performance",
)


def default_root(spark: SparkSession) -> str:
    """Warehouse root inside the session's shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/adyield-warehouse"


def _fingerprint(store: TableStore, paths: list[str], params: dict) -> str:
    """Hash of the input files (name, size, modification time) and parameters."""
    body = json.dumps({"files": store.fingerprint(paths), "params": params}, sort_keys=True, default=str)
    return hashlib.sha256(body.encode("utf-8")).hexdigest()[:16]


@dataclass
class BuiltWarehouse:
    """Folders written by one build, and the model the build was derived from."""

    spark: SparkSession
    store: TableStore
    model: CampaignModel
    build_id: str
    folders: dict[str, str] = field(default_factory=dict)
    reused: list[str] = field(default_factory=list)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folders[name])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in config.WAREHOUSE_TABLES}

    def row_counts(self) -> DataFrame:
        return checks.table_row_counts(self.tables())

    def register_views(self) -> None:
        """Publish the three named views over the written tables."""
        dim_campaign = self.read("dim_campaign")
        perf = self.read("fact_campaign_performance")
        sales.sales_with_campaign(self.read("fact_sales"), self.read("bridge_date_to_campaign")).createOrReplaceTempView(
            "sales_with_campaign"
        )
        metrics.campaign_summary(perf, dim_campaign).createOrReplaceTempView("campaign_summary")
        metrics.channel_summary(perf, dim_campaign).createOrReplaceTempView("channel_summary")


def build_warehouse(
    spark: SparkSession,
    folder: str,
    root: str,
    resume: bool = False,
    max_tables: int | None = None,
    **params,
) -> BuiltWarehouse:
    """Build (or with ``resume`` finish) the warehouse of the inputs in ``folder``.

    ``max_tables`` stops after that many tables have been written in this
    run, without publishing - a staged build that a later ``resume`` run
    completes.
    """
    read_inputs(spark, folder, validate=True)
    model = model_for(spark, folder, **params)
    store = TableStore(spark, root)
    paths = [table_path(folder, n) for n in ("raw_transactions", "campaigns", "daily_rates")]
    build_id = _fingerprint(
        store, paths, {"start": model.start, "days": model.days, "rate": model.rate, "layout": 1}
    )
    built = BuiltWarehouse(spark, store, model, build_id)

    def produce(name: str) -> DataFrame:
        if name == "dim_date":
            return model.dim_date
        if name == "dim_customer":
            return model.dim_customer
        if name == "dim_product":
            return model.dim_product
        if name == "fact_sales":
            customers, products = built.read("dim_customer"), built.read("dim_product")
            return sales.fact_sales(
                model.staged, customers, products, model.start, model.days, customers.count(), products.count()
            )
        if name == "campaign_validation":
            return model.campaign_validation
        if name == "dim_campaign":
            return model.dim_campaign
        if name == "bridge_date_to_campaign":
            return model.bridge
        if name == "daily_rates_merged":
            return model.merged_rates
        if name == "fact_campaign_performance":
            return model.perf
        raise KeyError(name)

    written = 0
    for name in BUILD_ORDER:
        done = store.completed(name, build_id) if resume else None
        if done:
            built.folders[name] = done
            built.reused.append(name)
            continue
        if max_tables is not None and written >= max_tables:
            return built
        built.folders[name] = store.write(name, produce(name), build_id)
        written += 1
    store.publish(dict(built.folders), build_id=build_id)
    built.register_views()
    return built


def register_catalog(built: BuiltWarehouse, database: str) -> list[str]:
    """Name the build's tables in a catalog database, as external Parquet tables.

    Each table points at the folder the build published, so catalog users
    (SQL, BI tools) read exactly the published build; replacing an entry
    drops only its catalog metadata, never data. Returns the table names.
    """
    spark = built.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name in config.WAREHOUSE_TABLES:
        qualified = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            kind = spark.catalog.getTable(f"{database}.{name}").tableType
            if kind != "EXTERNAL":
                # Dropping a managed table would delete data this build did not write.
                raise ValueError(f"{database}.{name} exists as a {kind} table; not replacing it")
            spark.sql(f"DROP TABLE {qualified}")
        location = built.folders[name].replace("'", "\\'")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
        names.append(f"{database}.{name}")
    return names


def performance_from_fact(built: BuiltWarehouse) -> DataFrame:
    """The performance fact re-derived from the written sales fact, bridge and rates.

    The build writes the model's performance fact, which never materialises
    the sales fact; this is the direct derivation, used to reconcile the two.
    """
    fact = built.read("fact_sales")
    bridge = built.read("bridge_date_to_campaign")
    daily = (
        fact.join(F.broadcast(bridge.select("date_key")), "date_key", "left_semi")
        .groupBy("date_key")
        .agg(
            F.sum("line_revenue").cast("decimal(30,4)").alias("gross_revenue"),
            F.count_distinct("invoice_no").alias("gross_orders"),
        )
    )
    accepted = built.model.accepted_campaigns
    return attribution.fact_campaign_performance(
        bridge, accepted, daily, built.read("daily_rates_merged"), built.model.rate
    )


def health_report(built: BuiltWarehouse) -> DataFrame:
    """The validation checks over a finished build."""
    model = built.model
    tables = built.tables()
    perf = tables["fact_campaign_performance"]
    dim_campaign = tables["dim_campaign"]
    by_campaign = metrics.campaign_summary(perf, dim_campaign)
    drift = checks.spend_drift_by_campaign(perf, model.accepted_campaigns)
    return checks.health_checks(
        built.row_counts(),
        perf,
        drift,
        by_campaign,
        tables["fact_sales"],
        model.raw,
        model.accepted_campaigns,
        tables["bridge_date_to_campaign"],
        built.read("campaign_validation"),
    )


def rates_table_name(source: str) -> str:
    """Merged-rate table of one rate feed location."""
    return "daily_rates_current_" + hashlib.sha256(source.encode("utf-8")).hexdigest()[:12]


def upsert_rates(
    store: TableStore, deliveries: DataFrame, table: str = "daily_rates_current", whole_feed: bool = False
) -> DataFrame:
    """Merge new deliveries into the published current-rate table; return the current rates.

    The table keeps each day's winning record as delivered. It re-enters the
    merge, so a restatement (later ``reported_at``) replaces its day's row, a
    repeated record changes nothing, and deliveries give the same rates in
    one merge or in many. With ``whole_feed`` the deliveries are all there
    are: days that a replaced feed no longer holds leave the table.
    """
    records = deliveries.select(*[f.name for f in schemas.DAILY_RATES.fields])
    if not whole_feed and table in store.current().get("tables", {}):
        records = records.unionByName(store.read(table).select(*records.columns))
    return attribution.usable_rates(store.write_and_publish(table, attribution.latest_rates(records)))


def export_by_date(store: TableStore, perf: DataFrame, table: str = "performance_export") -> DataFrame:
    """Write ``perf`` with one folder partition per ``date_key``; return it read back."""
    folder = store.write(table, perf, partition_by=["date_key"])
    store.publish({table: folder})
    back = store.spark.read.option("basePath", folder).parquet(folder)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in perf.dtypes])
