"""Entry points: one job per report or table, each ``(spark, folder) -> DataFrame``.

``folder`` holds the inputs ``raw_transactions.parquet``, ``campaigns.parquet``
and ``daily_rates.parquet``. Jobs whose output is a warehouse table also
publish it (a full refresh) in the session's shared folder, apart from the
full warehouse builds, and return the published rows.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from adyield import config
from adyield.operators import (
    analysis, attribution, audience, baskets, checks, cleaning, country_history, dimensions, prices, reach, reports,
    retention, returns, segments,
)
from adyield.plans import modeling, monthly_sales, refresh, views, warehouse
from adyield.plans.model import CampaignModel, model_for
from adyield.sources.readers import read_inputs, read_raw_transactions, table_path
from adyield.sources.store import TableStore


def _model(spark: SparkSession, folder: str) -> CampaignModel:
    return model_for(spark, folder)


def _store(spark: SparkSession, folder: str) -> TableStore:
    """Where single tables of one input folder are published, apart from the full builds.

    Surrogate keys only agree within one build, so refreshing a single table
    never changes the tables of a build.
    """
    own = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{warehouse.default_root(spark)}-tables/{own}")


# -- loading and dimensions ----------------------------------------------------


def raw_transactions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw lines unchanged under the declared schema (full refresh)."""
    raw = read_raw_transactions(spark, table_path(folder, "raw_transactions"), validate=True)
    return _store(spark, folder).write_and_publish("raw_transactions", raw)


def customer_region(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing region of every country value on the raw lines."""
    return dimensions.customer_region(_model(spark, folder).raw)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension, one row per (customer id, country), published."""
    return _store(spark, folder).write_and_publish("dim_customer", _model(spark, folder).dim_customer)


def dim_customer_single_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with one row per customer id (no fan-out)."""
    return dimensions.dim_customer_single_country(_model(spark, folder).raw)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension, one row per stock code, published."""
    return _store(spark, folder).write_and_publish("dim_product", _model(spark, folder).dim_product)


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines renamed, dated and priced, every line kept."""
    return _model(spark, folder).staged


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact with surrogate keys, published."""
    return _store(spark, folder).write_and_publish("fact_sales", _model(spark, folder).fact_sales)


def campaign_list_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted / rejected flag per campaign row; rejected rows published aside."""
    m = _model(spark, folder)
    result = m.campaign_validation
    _store(spark, folder).write_and_publish("rejected_campaigns", dimensions.rejected_campaigns(m.campaigns))
    return result


def dim_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign dimension from accepted campaigns plus the unknown member, published."""
    return _store(spark, folder).write_and_publish("dim_campaign", _model(spark, folder).dim_campaign)


# -- attribution -----------------------------------------------------------------


def campaign_date_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every (calendar day, running campaign) pair with its priority rank."""
    return _model(spark, folder).matches


def bridge_date_to_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign owning each calendar day, published."""
    return _store(spark, folder).write_and_publish("bridge_date_to_campaign", _model(spark, folder).bridge)


def sales_with_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact rows tagged with their day's campaign; registered as a view."""
    df = _model(spark, folder).sales_with_campaign
    df.createOrReplaceTempView("sales_with_campaign")
    return df


def campaign_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days each campaign owns."""
    return _model(spark, folder).active_days


def allocate_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Each owned day's even share of its campaign budget."""
    m = _model(spark, folder)
    return attribution.allocate_budget(m.bridge, m.accepted_campaigns)


def campaign_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Gross revenue and distinct invoices of each owned day."""
    return _model(spark, folder).campaign_daily_sales


def attribute_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The attributed share of each owned day's revenue and orders."""
    m = _model(spark, folder)
    return attribution.attribute_sales(m.campaign_daily_sales, m.rate)


def daily_rates_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current CPC / CTR per campaign day, upserted into the published rate table."""
    m = _model(spark, folder)
    return warehouse.upsert_rates(_store(spark, folder), m.rates, warehouse.rates_table_name(folder), whole_feed=True)


def default_traffic_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed stand-in CPC / CTR per owned day."""
    return attribution.default_traffic_rates(_model(spark, folder).bridge)


def estimate_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated clicks and impressions per owned day."""
    m = _model(spark, folder)
    return attribution.estimate_traffic(m.bridge, m.accepted_campaigns, m.merged_rates)


def fact_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-by-day performance fact, published."""
    return _store(spark, folder).write_and_publish("fact_campaign_performance", _model(spark, folder).perf)


# -- summaries and reports -----------------------------------------------------


def campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and ratios per campaign; registered as a view."""
    df = _model(spark, folder).campaign_summary
    df.createOrReplaceTempView("campaign_summary")
    return df


def channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and ratios per channel; registered as a view."""
    df = _model(spark, folder).channel_summary
    df.createOrReplaceTempView("channel_summary")
    return df


def daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign day's spend, revenue, conversions, clicks and impressions with channel and campaign name."""
    m = _model(spark, folder)
    return reports.daily_performance(m.perf, m.dim_campaign)


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of performance rows, summarised campaigns and channels, in one row."""
    m = _model(spark, folder)
    return reports.dataset_overview(m.perf, m.campaign_summary, m.channel_summary)


def campaign_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five campaign summary rows with the smallest keys."""
    return reports.campaign_preview(_model(spark, folder).campaign_summary)


def channel_roas_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Channels by return on ad spend, best first (NULL last, ties by channel)."""
    return reports.channel_roas_ranking(_model(spark, folder).channel_summary)


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and attributed revenue summed per campaign day."""
    return reports.daily_totals(_model(spark, folder).perf)


def revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Daily attributed revenue with its trailing seven-row mean."""
    return reports.revenue_moving_average(reports.daily_totals(_model(spark, folder).perf))


def campaign_roas_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns by return on ad spend, weakest first (NULL last, ties by key)."""
    return reports.campaign_roas_ranking(_model(spark, folder).campaign_summary)


def channel_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's channel as a slot in the sorted channel list, with the channel count."""
    return reports.channel_index(_model(spark, folder).campaign_summary)


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and conversions with each stage's share of the previous one."""
    return reports.conversion_funnel(_model(spark, folder).perf)


def campaign_break_even(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign against revenue = spend, with a conversions weight and a shared axis bound."""
    return reports.campaign_break_even(_model(spark, folder).campaign_summary)


def program_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Programme spend, attributed revenue, conversions and blended ROAS."""
    return _model(spark, folder).program_totals


def channel_roas_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Best and worst campaign by ROAS within each channel."""
    return reports.channel_roas_spread(_model(spark, folder).campaign_summary)


def channel_spend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of programme spend and attributed revenue."""
    return reports.channel_spend_share(_model(spark, folder).channel_summary)


def channel_roas_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Which channel returns the most per dollar, end to end from the inputs."""
    return reports.channel_roas_ranking(_model(spark, folder).channel_summary)


def campaign_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """The review's analysis set in one long table (see ``modeling.analysis_report``)."""
    return modeling.analysis_report(_model(spark, folder))


# -- validation ------------------------------------------------------------------


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the seven warehouse tables as defined (dimensions include their -1 rows)."""
    return checks.table_row_counts(_model(spark, folder).warehouse_tables())


def earliest_performance_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five earliest campaign days, to confirm dates are populated."""
    return checks.earliest_performance_rows(_model(spark, folder).perf)


def budget_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Summed daily spend against budget per (name, channel, budget), with ROAS, CTR % and CPC."""
    m = _model(spark, folder)
    return checks.budget_reconciliation(m.perf, m.dim_campaign)


def spend_drift_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """How far each campaign's summed rounded daily spend misses its budget, and whether within tolerance."""
    m = _model(spark, folder)
    return checks.spend_drift_by_campaign(m.perf, m.accepted_campaigns)


def health_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report every validation check, as pass / fail, over a full build of the inputs.

    The latest complete build of exactly these inputs is checked; tables it
    lacks are built first.
    """
    built = warehouse.build_warehouse(spark, folder, warehouse.default_root(spark), resume=True)
    return warehouse.health_report(built)


def warehouse_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish all warehouse tables; row counts of what was written."""
    built = warehouse.build_warehouse(spark, folder, warehouse.default_root(spark))
    return built.row_counts()


def warehouse_build_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Finish a stopped build of the same inputs, reusing its completed tables."""
    built = warehouse.build_warehouse(spark, folder, warehouse.default_root(spark), resume=True)
    return built.row_counts()


def fact_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact rows against raw lines, with the difference explained by customer fan-out."""
    m = _model(spark, folder)
    return checks.fact_row_reconciliation(m.raw, m.fact_sales, m.dim_customer)


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers seen with several countries, whose lines the sales fact repeats."""
    return checks.customer_country_conflicts(_model(spark, folder).raw)


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of missing values, returns, zero or negative prices, repeats, re-deliveries and unplaceable dates."""
    m = _model(spark, folder)
    return checks.raw_quality_profile(m.raw, m.start, m.days)


def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that occur more than once, with copy counts and first and last load times."""
    return checks.duplicate_lines_report(_model(spark, folder).raw)


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC load day: lines, lines loaded over a day after invoice time, and the largest lag in days."""
    return checks.late_arrivals_report(_model(spark, folder).raw)


def rates_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rate-feed records counted under each defect they show."""
    m = _model(spark, folder)
    return checks.rates_quality_report(m.rates, m.campaigns)


def campaign_overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days several campaigns want: winner, runner-up and whether a budget tie decided."""
    return checks.campaign_overlap_conflicts(_model(spark, folder).matches)


def campaign_schedule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted campaign's scheduled days, days inside the calendar, days owned and days lost."""
    m = _model(spark, folder)
    return checks.campaign_schedule_coverage(m.accepted_campaigns, m.bridge, m.start, m.days)


# -- analyses --------------------------------------------------------------------


def attribution_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month, the gross revenue and the share of it on campaign-owned days."""
    m = _model(spark, folder)
    return analysis.attribution_coverage_by_month(m.daily_sales_all, m.dim_date, m.bridge)


def monthly_channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Channel spend, revenue, conversions and ROAS per calendar month."""
    m = _model(spark, folder)
    return analysis.monthly_channel_performance(m.perf, m.dim_campaign)


def weekday_weekend_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Channel spend, revenue and ROAS on weekend against weekday campaign days."""
    m = _model(spark, folder)
    return analysis.weekday_weekend_performance(m.perf, m.dim_campaign)


def region_revenue_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows, gross revenue and invoices per (campaign or -1, customer region)."""
    m = _model(spark, folder)
    return analysis.region_revenue_by_campaign(
        m.staged, m.dim_customer, m.bridge, m.start, m.days, m.dim_customer_rows
    )


def customer_value_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, invoices, fact rows and gross revenue per customer region."""
    m = _model(spark, folder)
    return analysis.customer_value_by_region(m.staged, m.dim_customer, m.dim_customer_rows)


def campaign_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest gross revenue on each campaign's days."""
    m = _model(spark, folder)
    return analysis.campaign_top_products(m.staged, m.fanout, m.bridge, 10, m.start, m.days, m.fanout_rows)


def cancellation_share_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Returned lines and value against gross sales per campaign (or -1)."""
    m = _model(spark, folder)
    return analysis.cancellation_share_by_campaign(
        m.staged, m.fanout, m.bridge, m.start, m.days, m.fanout_rows
    )


def campaign_revenue_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily gross on a campaign's days against the campaign-free days of the 28 days before."""
    m = _model(spark, folder)
    return analysis.campaign_revenue_lift(m.daily_sales_all, m.dim_date, m.bridge)


def new_customers_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose first purchase day is owned by each campaign."""
    m = _model(spark, folder)
    return analysis.new_customers_by_campaign(m.raw, m.bridge, m.start, m.days)


def late_row_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign days whose revenue or conversions change once late lines arrive."""
    m = _model(spark, folder)
    return modeling.late_row_restatements(spark, m.inputs, full=m)


def customer_first_purchase_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: customers whose first campaign-day purchase falls on its campaigns, and their lag."""
    m = _model(spark, folder)
    return analysis.customer_first_purchase_lag(m.raw, m.bridge, m.dim_campaign, m.start, m.days)


def approx_distinct_customers_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per campaign (small counts exact)."""
    m = _model(spark, folder)
    return analysis.approx_distinct_customers_by_campaign(m.staged, m.bridge, start=m.start, days=m.days)


def approx_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated p50, p90 and p99 of line value per channel on campaign days."""
    m = _model(spark, folder)
    return analysis.approx_line_revenue_quantiles(
        m.staged, m.fanout, m.bridge, m.dim_campaign, start=m.start, days=m.days, fanout_rows=m.fanout_rows
    )


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stock codes on at least 1% of lines, with estimated line counts and shares."""
    return analysis.approx_top_products(_model(spark, folder).raw)


def performance_export_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write the performance fact partitioned by day; return the rows read back."""
    return warehouse.export_by_date(_store(spark, folder), _model(spark, folder).perf)


def budget_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested shift of spend from below-blend to above-blend channels at the same total."""
    return modeling.budget_reallocation(_model(spark, folder).channel_summary)


def seasonal_baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's gross sales against a month-and-weekday baseline of campaign-free days."""
    return modeling.seasonal_baseline(_model(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """A 28-day forecast of daily gross and attributed revenue."""
    return modeling.revenue_forecast(_model(spark, folder))


def warehouse_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact of a warehouse that is built once and then takes up newly loaded lines only.

    The first run builds it from the lines loaded before the restatement
    cutoff; every run adds what has been loaded since.
    """
    store = TableStore(spark, f"{_store(spark, folder).root}-refreshed")
    inputs = read_inputs(spark, folder, validate=True)
    if not store.latest_version():
        refresh.refresh_warehouse(store, inputs, _dt.datetime.fromisoformat(config.RESTATEMENT_CUTOFF))
    refresh.refresh_warehouse(store, inputs)
    return store.read("fact_sales")


def clean_transactions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines in one spelling and counted once, published beside a quarantine of all others."""
    store = _store(spark, folder)
    cleaned = cleaning.clean_lines(read_raw_transactions(spark, table_path(folder, "raw_transactions"), validate=True))
    single = store.write_and_publish("clean_transactions", cleaning.single_lines(cleaned.where("reason IS NULL")))
    store.write_and_publish("quarantined_transactions", cleaning.quarantine(cleaned, single))
    return single.drop("copies")


def return_adjusted_campaign_roas(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's sales less the returns of what it sold, and the return on ad spend that remains."""
    m = _model(spark, folder)
    return returns.return_adjusted_roas(m.raw, m.bridge, m.accepted_campaigns, m.rate)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in at least 0.1% of baskets that customers combine more often than chance."""
    return baskets.products_bought_together(_model(spark, folder).raw)


def acquisition_channel_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each channel's new customers who still buy in every later month."""
    m = _model(spark, folder)
    return retention.acquisition_channel_retention(m.raw, m.bridge, m.accepted_campaigns)


def customer_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's country over time; published beside the lines with the country valid on their day."""
    store = _store(spark, folder)
    lines = cleaning.clean_lines(_model(spark, folder).raw).drop("reason")
    days = store.write_and_publish("customer_days", country_history.customer_days(lines))
    store.write_and_publish("lines_with_country", country_history.lines_with_valid_country(lines, days))
    return store.write_and_publish("customer_country_history", country_history.country_periods(days))


def sales_fact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a warehouse, store its sales fact by month and total each stored month."""
    root = f"{_store(spark, folder).root}-monthly"
    source, store = TableStore(spark, f"{root}/warehouse"), TableStore(spark, f"{root}/sales")
    refresh.refresh_warehouse(source, read_inputs(spark, folder, validate=True))
    monthly_sales.store_by_month(store, source.read("fact_sales"))
    return monthly_sales.month_totals(monthly_sales.read_months(store))


def customer_reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many customers bought in every period of whole months, from stored daily summaries."""
    sketches = _store(spark, folder).write_and_publish("daily_buyers", reach.daily_buyers(_model(spark, folder).raw))
    return reach.reach_by_months(spark, sketches)


def campaign_audience_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's chance of buying in the 90 days from the scoring day, and whether they did."""
    return audience.audience_scores(_model(spark, folder).raw, config.SCORING_DAY)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    return segments.customer_segments(_model(spark, folder).raw)


def campaign_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """What each campaign's buyers paid, relative to the usual prices of the same products."""
    m = _model(spark, folder)
    return prices.campaign_price_index(m.raw, m.bridge)


def campaign_overlap_budget_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Budget that each campaign loses to bigger campaigns running on the same days."""
    m = _model(spark, folder)
    coverage = checks.campaign_schedule_coverage(m.accepted_campaigns, m.bridge, m.start, m.days)
    return checks.campaign_overlap_budget_shift(m.accepted_campaigns, coverage)


def warehouse_views_published(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, store its three views in the catalog and count what another session reads."""
    built = warehouse.build_warehouse(spark, folder, warehouse.default_root(spark))
    return views.view_row_counts(spark, views.publish_views(spark, built.folders))
