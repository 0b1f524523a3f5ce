"""The campaign warehouse as one lazily composed set of DataFrames.

``CampaignModel`` wires the operators together once, with the build
parameters in one place. Each attribute is a lazy DataFrame built on first
access; nothing runs until an action. Reports read the same attributes, so a
report and the warehouse build always share one definition of every table.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from adyield import config
from adyield.operators import attribution, dimensions, metrics, sales
from adyield.sources.readers import Inputs, read_inputs, table_path
from adyield.sources.store import TableStore


def materialize(df: DataFrame) -> DataFrame:
    """Keep one of the small frames every report reuses.

    The campaign list, the bridge, the merged rates, the daily aggregates and
    the performance fact are bounded by the calendar or the campaign list,
    and many later plans read them; they are cached (memory, spilling to
    disk) on first use so those plans read the rows instead of re-deriving
    them. Their lineage is short and deterministic, so a lost cached block is
    simply recomputed.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


class CampaignModel:
    """All tables of the warehouse, derived from the three inputs."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        start: _dt.date = config.CALENDAR_START,
        days: int = config.CALENDAR_DAYS,
        rate: Decimal = config.ATTRIBUTION_RATE,
    ):
        self.spark = spark
        self.inputs = inputs
        self.start = start
        self.days = days
        self.rate = rate

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, validate: bool = False, **params) -> "CampaignModel":
        return cls(spark, read_inputs(spark, folder, validate=validate), **params)

    # -- inputs ----------------------------------------------------------
    @property
    def raw(self) -> DataFrame:
        return self.inputs.raw

    @property
    def campaigns(self) -> DataFrame:
        return self.inputs.campaigns

    @property
    def rates(self) -> DataFrame:
        return self.inputs.rates

    # -- dimensions --------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.start, self.days)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.raw)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.raw)

    @cached_property
    def dim_customer_rows(self) -> int:
        return self.dim_customer.count()

    @cached_property
    def dim_product_rows(self) -> int:
        return self.dim_product.count()

    @cached_property
    def campaign_validation(self) -> DataFrame:
        return dimensions.campaign_list_validation(self.campaigns)

    @cached_property
    def accepted_campaigns(self) -> DataFrame:
        return materialize(dimensions.accepted_campaigns(self.campaigns))

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return dimensions.with_unknown_member(
            self.accepted_campaigns.select(
                "campaign_key", "campaign_name", "channel", "start_date", "end_date", "spend_usd"
            ),
            dimensions.UNKNOWN_CAMPAIGN,
        )

    # -- sales -------------------------------------------------------------
    @cached_property
    def staged(self) -> DataFrame:
        return sales.stage_transactions(self.raw)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return sales.fact_sales(
            self.staged, self.dim_customer, self.dim_product, self.start, self.days,
            self.dim_customer_rows, self.dim_product_rows,
        )

    @cached_property
    def sales_with_campaign(self) -> DataFrame:
        return sales.sales_with_campaign(self.fact_sales, self.bridge)

    @cached_property
    def fanout(self) -> DataFrame:
        return materialize(sales.customer_fanout(self.raw))

    @cached_property
    def fanout_rows(self) -> int:
        return self.fanout.count()

    @cached_property
    def daily_sales_all(self) -> DataFrame:
        """Fact-level gross revenue and invoices of every calendar day with lines."""
        lines = sales.stage_transactions(sales.lines_in_calendar(self.raw, self.start, self.days))
        return materialize(
            sales.daily_gross_sales(lines, self.fanout, None, self.start, self.days, self.fanout_rows)
        )

    @cached_property
    def daily_sales_owned(self) -> DataFrame:
        """As ``daily_sales_all``, restricted to campaign-owned days before any shuffle."""
        lines = sales.stage_transactions(sales.lines_in_calendar(self.raw, self.start, self.days))
        return materialize(
            sales.daily_gross_sales(lines, self.fanout, self.bridge, self.start, self.days, self.fanout_rows)
        )

    # -- attribution -------------------------------------------------------
    @cached_property
    def matches(self) -> DataFrame:
        return attribution.campaign_date_matches(self.accepted_campaigns, self.start, self.days)

    @cached_property
    def bridge(self) -> DataFrame:
        return materialize(attribution.bridge_date_to_campaign(self.matches))

    @cached_property
    def active_days(self) -> DataFrame:
        return attribution.campaign_active_days(self.bridge)

    @cached_property
    def merged_rates(self) -> DataFrame:
        return materialize(attribution.merge_daily_rates(self.rates))

    @cached_property
    def campaign_daily_sales(self) -> DataFrame:
        return attribution.campaign_daily_sales(self.bridge, self.daily_sales_owned)

    @cached_property
    def perf(self) -> DataFrame:
        return materialize(
            attribution.fact_campaign_performance(
                self.bridge, self.accepted_campaigns, self.daily_sales_owned, self.merged_rates, self.rate
            )
        )

    # -- summaries ---------------------------------------------------------
    @cached_property
    def campaign_summary(self) -> DataFrame:
        return metrics.campaign_summary(self.perf, self.dim_campaign)

    @cached_property
    def channel_summary(self) -> DataFrame:
        return metrics.channel_summary(self.perf, self.dim_campaign)

    @cached_property
    def program_totals(self) -> DataFrame:
        return metrics.program_totals(self.perf)

    def release(self) -> None:
        """Drop the cached frames of this model."""
        for name in ("accepted_campaigns", "bridge", "merged_rates", "fanout", "daily_sales_all",
                     "daily_sales_owned", "perf"):
            frame = self.__dict__.get(name)
            if frame is not None:
                frame.unpersist()

    def warehouse_tables(self) -> dict[str, DataFrame]:
        """The seven stored tables, in reporting order."""
        return {
            "fact_sales": self.fact_sales,
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_campaign": self.dim_campaign,
            "bridge_date_to_campaign": self.bridge,
            "fact_campaign_performance": self.perf,
        }


_OPEN_MODELS: dict = {}
_MAX_OPEN_MODELS = 4


def model_for(spark: SparkSession, folder: str, **params) -> CampaignModel:
    """The model of the inputs in ``folder``, shared by the jobs of one session.

    Reports on the same inputs then share one set of DataFrames (and their
    cached frames) instead of re-deriving them. The key includes a
    fingerprint of the input files, so new or rewritten files get a fresh
    model; the least recently used models are released.
    """
    paths = [table_path(folder, n) for n in ("raw_transactions", "campaigns", "daily_rates")]
    files = TableStore(spark, folder).fingerprint(paths)
    key = (spark.sparkContext.applicationId, folder, tuple(files), tuple(sorted(params.items())))
    model = _OPEN_MODELS.pop(key, None)
    if model is None:
        model = CampaignModel.from_folder(spark, folder, **params)
    _OPEN_MODELS[key] = model
    while len(_OPEN_MODELS) > _MAX_OPEN_MODELS:
        _OPEN_MODELS.pop(next(iter(_OPEN_MODELS))).release()
    return model


def release_models() -> None:
    """Release the shared models and their cached frames; later jobs derive them anew."""
    while _OPEN_MODELS:
        _OPEN_MODELS.popitem()[1].release()
