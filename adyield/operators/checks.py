"""Validation of a build and data-quality profiles of the inputs."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adyield import config
from adyield.functions.arith import round_div
from adyield.functions.calendar import epoch_seconds_wall_clock, utc_day
from adyield.sources.schemas import RAW_SOURCE_COLUMNS


def metric_rows(pairs: list[tuple[str, DataFrame, Column]], name_col: str, value_col: str) -> DataFrame:
    """Stack one-row aggregates into (name, value) rows, one per pair.

    Each pair is (name, frame, aggregate expression); the aggregates run as
    independent branches of one union, never as a cross join.
    """
    parts = [
        frame.agg(agg.cast("bigint").alias(value_col)).select(F.lit(name).alias(name_col), value_col)
        for name, frame, agg in pairs
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(TABLE_NAME, row_count) for each built table, in the given order."""
    return metric_rows(
        [(name.upper(), df, F.count(F.lit(1))) for name, df in tables.items()], "table_name", "row_count"
    )


def earliest_performance_rows(perf: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest campaign days."""
    return perf.orderBy(F.asc_nulls_last("date_day"), "date_key").limit(n).select(
        "campaign_key", "date_key", "date_day", "spend", "revenue"
    )


def budget_reconciliation(perf: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Summed daily spend against budget, grouped by (name, channel, budget)."""
    joined = dim_campaign.select("campaign_key", "campaign_name", "channel", "spend_usd").join(
        F.broadcast(perf), "campaign_key"
    )
    grouped = joined.groupBy("campaign_name", "channel", "spend_usd").agg(
        F.sum("spend").alias("total_spend"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("clicks").alias("_clicks"),
        F.sum("impressions").alias("_impressions"),
    )
    return grouped.select(
        "campaign_name",
        "channel",
        F.col("spend_usd").alias("budget_check"),
        "total_spend",
        "total_revenue",
        round_div("total_revenue", "total_spend", 2).alias("roas"),
        round_div(F.col("_clicks") * 100, "_impressions", 2).alias("ctr_pct"),
        round_div("total_spend", "_clicks", 2).alias("cpc"),
    ).orderBy(F.desc_nulls_last("roas"), "campaign_name", "channel")


def spend_drift_by_campaign(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How far each campaign's summed rounded daily spend misses its budget."""
    per_campaign = perf.groupBy("campaign_key").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("spend").alias("total_spend")
    )
    budgets = campaigns.select("campaign_key", F.col("spend_usd").alias("budget"))
    drift = (F.col("total_spend") - F.col("budget")).cast("decimal(28,2)")
    return budgets.join(F.broadcast(per_campaign), "campaign_key").select(
        "campaign_key",
        "budget",
        "n_days",
        "total_spend",
        drift.alias("drift"),
        (F.abs(drift) <= F.col("n_days") * F.lit(Decimal("0.005"))).alias("within_tolerance"),
    )


def customer_country_conflicts(raw: DataFrame) -> DataFrame:
    """Customers seen with two or more country values (NULL counts as one)."""
    per_pair = (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    per_customer = per_pair.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("_lines").alias("lines"),
        F.max("country").alias("greatest_country"),
    )
    return per_customer.where(F.col("countries") >= 2).select(
        "customer_id",
        "countries",
        "lines",
        (F.col("lines") * (F.col("countries") - 1)).alias("extra_fact_rows"),
        "greatest_country",
    )


def fact_row_reconciliation(raw: DataFrame, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows against raw lines, with the part explained by customer fan-out."""
    fanned = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= 2)
    )
    # Lines per customer are pre-aggregated, so no line is shuffled by
    # customer id (one account can hold a large share of all lines).
    per_customer = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    fanned_lines = per_customer.join(fanned.select("customer_id"), "customer_id")
    stacked = metric_rows(
        [
            ("raw_rows", raw, F.count(F.lit(1))),
            ("fact_rows", sales, F.count(F.lit(1))),
            ("fanned_customers", fanned, F.count(F.lit(1))),
            ("fanned_lines", fanned_lines, F.sum("_lines")),
        ],
        "metric",
        "value",
    )
    one = stacked.agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in
                        ("raw_rows", "fact_rows", "fanned_customers", "fanned_lines")])
    return one.select(
        "raw_rows",
        "fact_rows",
        (F.col("fact_rows") - F.col("raw_rows")).alias("extra_rows"),
        "fanned_customers",
        F.coalesce("fanned_lines", F.lit(0)).alias("fanned_lines"),
    )


def line_fingerprint(columns: list[str]) -> Column:
    """32-byte SHA-256 of a line's values (NULL distinct from any text).

    Grouping on it instead of on the columns themselves keeps the shuffle
    small when lines carry long free text.
    """
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"  # the default format drops microseconds
    line = F.to_json(F.struct(*[F.col(c) for c in columns]), {"timestampFormat": exact, "timestampNTZFormat": exact})
    return F.unhex(F.sha2(line, 256))


def raw_quality_profile(
    raw: DataFrame,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
) -> DataFrame:
    """(metric, value) counts of missing values, returns, repeats and unplaceable dates.

    One pass: lines are grouped on a fingerprint of their eight source
    columns (map-side combined), which gives the distinct counts; every
    other metric is a property of the line, summed per group and then
    overall.
    """
    day = F.to_date("invoicedate")
    first, last = F.lit(start), F.lit(config.calendar_end(start, days))
    flags = [
        *[(f"null_{c}", F.col(c).isNull()) for c in RAW_SOURCE_COLUMNS],
        ("negative_quantity", F.col("quantity") < 0),
        ("zero_price", F.col("price") == 0),
        ("negative_price", F.col("price") < 0),
        ("cancellation_lines", F.col("invoice").startswith("C")),
        ("outside_calendar", F.col("invoicedate").isNotNull() & ((day < first) | (day > last))),
    ]
    # Properties are counted where the lines are read; only fingerprints and load times are shuffled.
    counted = raw.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(flag).alias(name) for name, flag in flags])
    groups = raw.groupBy(line_fingerprint(RAW_SOURCE_COLUMNS).alias("_fp")).agg(F.count_distinct("loaded_at").alias("_loads"))
    distinct = groups.agg(F.count(F.lit(1)).alias("_distinct8"), F.coalesce(F.sum("_loads"), F.lit(0)).alias("_distinct9"))
    totals = counted.join(distinct)  # one row each
    repeat = F.col("rows") - F.col("_distinct9")
    redelivered = F.col("rows") - F.col("_distinct8") - repeat
    ordered = ["rows"] + [name for name, _ in flags if name != "outside_calendar"]
    entries = [F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in ordered] + [
        F.struct(F.lit("repeat_rows").alias("metric"), repeat.alias("value")),
        F.struct(F.lit("redelivered_rows").alias("metric"), redelivered.alias("value")),
        F.struct(F.lit("outside_calendar").alias("metric"), F.col("outside_calendar").alias("value")),
    ]
    return totals.select(F.inline(F.array(*entries))).select("metric", F.col("value").cast("bigint"))


# Different lines that one task holds in memory to find repeats.
LINES_A_TASK = 500_000


def duplicate_lines_report(raw: DataFrame) -> DataFrame:
    """Lines equal in all eight source columns that occur more than once.

    Few lines repeat, so summing them where they are read saves nothing and
    needs memory for all lines of a file. They are dealt out by their content
    first, to as many tasks as keep each one's share small.
    """
    tasks = -(-raw.count() // LINES_A_TASK) or 1
    return (
        raw.repartition(tasks, *RAW_SOURCE_COLUMNS)
        .groupBy(*RAW_SOURCE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrivals_report(raw: DataFrame) -> DataFrame:
    """Per UTC load day: lines, lines loaded over a day after invoice time, max lag."""
    invoice_micros = (
        epoch_seconds_wall_clock("invoicedate") * 1_000_000
        + ((F.extract(F.lit("SECOND"), F.col("invoicedate")) * 1_000_000).cast("bigint") % 1_000_000)
    )
    lag = F.unix_micros("loaded_at") - invoice_micros
    day_micros = 86_400 * 1_000_000
    return (
        raw.select(utc_day("loaded_at").alias("load_day"), lag.alias("lag"))
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("lag") > day_micros).alias("late_lines"),
            F.max(F.floor(F.col("lag") / F.lit(day_micros))).cast("bigint").alias("max_lag_days"),
        )
    )


RATE_DEFECTS = (
    "null_cpc",
    "null_ctr",
    "cpc_not_positive",
    "ctr_out_of_range",
    "unknown_campaign",
    "outside_window",
    "superseded",
    "exact_repeat",
)


def rates_quality_report(rates: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Rate-feed records counted under every defect they show."""
    windows = campaigns.select(
        "campaign_key", F.col("start_date").alias("_start"), F.col("end_date").alias("_end"),
        F.lit(True).alias("_known"),
    ).dropDuplicates(["campaign_key"])
    latest = F.max("reported_at").over(Window.partitionBy("campaign_key", "rate_date"))
    flagged = rates.join(windows, "campaign_key", "left").withColumn("_latest", latest)
    known = F.col("_known").isNotNull()
    outside = known & (
        F.col("_start").isNull() | F.col("_end").isNull()
        | (F.col("rate_date") < F.col("_start")) | (F.col("rate_date") > F.col("_end"))
    )
    counts = flagged.agg(
        F.count_if(F.col("cpc").isNull()).alias("null_cpc"),
        F.count_if(F.col("ctr").isNull()).alias("null_ctr"),
        F.count_if(F.col("cpc") <= 0).alias("cpc_not_positive"),
        F.count_if((F.col("ctr") <= 0) | (F.col("ctr") > 1)).alias("ctr_out_of_range"),
        F.count_if(~known).alias("unknown_campaign"),
        F.count_if(outside).alias("outside_window"),
        F.count_if(F.col("reported_at") < F.col("_latest")).alias("superseded"),
        F.count(F.lit(1)).alias("_records"),
    )
    distinct = rates.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    stacked = metric_rows(
        [(name, counts, F.max(name)) for name in RATE_DEFECTS[:-1]]
        + [("_records", counts, F.max("_records")), ("_distinct", distinct, F.max("_distinct"))],
        "reason",
        "records",
    )
    wide = stacked.agg(*[F.max(F.when(F.col("reason") == r, F.col("records"))).alias(r)
                         for r in list(RATE_DEFECTS[:-1]) + ["_records", "_distinct"]])
    entries = [F.struct(F.lit(r).alias("reason"), F.col(r).alias("records")) for r in RATE_DEFECTS[:-1]]
    entries.append(
        F.struct(F.lit("exact_repeat").alias("reason"), (F.col("_records") - F.col("_distinct")).alias("records"))
    )
    return wide.select(F.inline(F.array(*entries))).select("reason", F.col("records").cast("bigint"))


def campaign_overlap_conflicts(matches: DataFrame) -> DataFrame:
    """Days contested by two or more campaigns: winner, runner-up, budget tie."""
    rank = F.col("priority_rank")
    per_day = matches.groupBy("date_key", "date_day").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.max(F.when(rank == 1, F.col("campaign_key"))).alias("winner_key"),
        F.max(F.when(rank == 2, F.col("campaign_key"))).alias("runner_up_key"),
        F.max(F.when(rank == 1, F.col("spend_usd"))).alias("_first"),
        F.max(F.when(rank == 2, F.col("spend_usd"))).alias("_second"),
    )
    return per_day.where(F.col("candidates") >= 2).select(
        "date_key", "date_day", "candidates", "winner_key", "runner_up_key",
        (F.col("_first") == F.col("_second")).alias("budget_tie"),
    )


def campaign_schedule_coverage(
    accepted: DataFrame,
    bridge: DataFrame,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
) -> DataFrame:
    """Scheduled window length, days inside the calendar, days owned and lost."""
    first, last = F.lit(start), F.lit(config.calendar_end(start, days))
    s, e = F.col("start_date"), F.col("end_date")
    scheduled = F.when(s.isNotNull() & e.isNotNull(), F.greatest(F.datediff(e, s) + 1, F.lit(0)))
    # greatest/least skip NULLs, so a NULL bound is handled before clipping.
    clipped = F.datediff(F.least(e, last), F.greatest(s, first)) + 1
    in_calendar = F.when(s.isNotNull() & e.isNotNull(), F.greatest(clipped, F.lit(0))).otherwise(F.lit(0))
    won = bridge.groupBy("campaign_key").agg(F.count(F.lit(1)).alias("_won"))
    return accepted.join(F.broadcast(won), "campaign_key", "left").select(
        "campaign_key",
        scheduled.cast("bigint").alias("scheduled_days"),
        in_calendar.cast("bigint").alias("calendar_days"),
        F.coalesce("_won", F.lit(0)).cast("bigint").alias("won_days"),
        (in_calendar - F.coalesce("_won", F.lit(0))).cast("bigint").alias("lost_days"),
    )


def campaign_overlap_budget_shift(accepted: DataFrame, coverage: DataFrame) -> DataFrame:
    """Budget that each campaign plans for days which a bigger campaign takes.

    The budget counts as spread evenly over the campaign's calendar days. A
    schedule is ``wasteful`` when a positive budget loses at least half of them.
    """
    lost, planned = (F.col(c).cast("int") for c in ("lost_days", "calendar_days"))
    budget = F.coalesce(round_div(F.col("spend_usd") * lost, planned, 2), F.lit(Decimal(0))).cast("decimal(18,2)")
    wasteful = (F.col("spend_usd") > 0) & (lost > 0) & (2 * lost >= planned)
    return accepted.select("campaign_key", "spend_usd").join(coverage, "campaign_key").select(
        "campaign_key", "spend_usd", "calendar_days", "won_days", "lost_days",
        budget.alias("lost_budget"), wasteful.alias("wasteful"),
    )


def health_checks(
    row_counts: DataFrame,
    perf: DataFrame,
    drift: DataFrame,
    by_campaign: DataFrame,
    sales: DataFrame,
    raw: DataFrame,
    accepted: DataFrame,
    bridge: DataFrame,
    validation: DataFrame,
    roas_range: tuple = config.ROAS_RANGE,
    ctr_range: tuple = config.CTR_RANGE,
    cpc_range: tuple = config.CPC_RANGE,
) -> DataFrame:
    """(check, observed, passed) rows; every check passes when observed is 0."""

    def outside(col: str, bounds: tuple) -> Column:
        c = F.col(col)
        return c.isNotNull() & ((c < F.lit(bounds[0])) | (c > F.lit(bounds[1])))

    without_days = accepted.join(F.broadcast(bridge.select("campaign_key").distinct()), "campaign_key", "left_anti")
    stacked = metric_rows(
        [
            ("empty_tables", row_counts, F.count_if(F.col("row_count") == 0)),
            ("null_date_day", perf, F.count_if(F.col("date_day").isNull())),
            ("budget_mismatch", drift, F.count_if(~F.col("within_tolerance"))),
            ("roas_out_of_range", by_campaign, F.count_if(outside("roas", roas_range))),
            ("ctr_out_of_range", by_campaign, F.count_if(outside("ctr", ctr_range))),
            ("cpc_out_of_range", by_campaign, F.count_if(outside("cpc", cpc_range))),
            ("_fact_rows", sales, F.count(F.lit(1))),
            ("_raw_rows", raw, F.count(F.lit(1))),
            ("campaigns_without_days", without_days, F.count(F.lit(1))),
            ("rejected_campaigns", validation, F.count_if(~F.col("accepted"))),
        ],
        "check",
        "observed",
    )
    fact_minus_raw = stacked.agg(
        (F.sum(F.when(F.col("check") == "_fact_rows", F.col("observed")).otherwise(0))
         - F.sum(F.when(F.col("check") == "_raw_rows", F.col("observed")).otherwise(0))).alias("observed")
    ).select(F.lit("fact_minus_raw_rows").alias("check"), F.col("observed").cast("bigint"))
    checks = stacked.where(~F.col("check").startswith("_")).unionByName(fact_minus_raw)
    return checks.select("check", "observed", (F.col("observed") == 0).alias("passed"))
