"""Properties of the building blocks: keys, rounding, partitioning, empty input."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from adyield.functions.arith import round_div
from adyield.operators import dimensions
from adyield.plans import jobs
from adyield.plans.model import CampaignModel
from adyield.sources import schemas
from adyield.sources.readers import Inputs
from compare import diff, rows_of_spark
from folders import data_dir


def test_dense_keys_match_global_row_number(spark):
    df = spark.range(0, 5000, 7).select((F.col("id") * 7919 % 10007).alias("k"), F.col("id").alias("v"))
    df = df.repartition(13)
    keyed = dimensions.dense_keys(df, [F.asc("k")], "key")
    expected = df.withColumn("key", F.row_number().over(Window.orderBy("k")).cast("bigint"))
    assert not diff(rows_of_spark(keyed.select("k", "v", "key")), rows_of_spark(expected.select("k", "v", "key")))


def test_dense_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert dimensions.dense_keys(empty, [F.asc("k")], "key").count() == 0


def _half_up(a: Decimal, b: Decimal, places: int) -> Decimal | None:
    if b == 0:
        return None
    exact = Decimal(abs(a)) / Decimal(abs(b))
    unit = Decimal(1).scaleb(-places)
    rounded = (exact / unit).to_integral_value(rounding=ROUND_HALF_UP) * unit
    return rounded if (a < 0) == (b < 0) or rounded == 0 else -rounded


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False),
            st.integers(min_value=-3000, max_value=3000),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_round_div_is_exact_half_away_from_zero(spark, pairs):
    rows = [(a, b) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(18,2), b bigint")
    got = [(r.a, r.b, r.q2, r.q0) for r in df.select(
        "a", "b", round_div("a", "b", 2).alias("q2"), round_div("a", "b", 0).alias("q0")
    ).collect()]
    for a, b, q2, q0 in got:
        exp2 = _half_up(a, Decimal(b), 2)
        exp0 = _half_up(a, Decimal(b), 0)
        assert q2 == exp2, (a, b, q2, exp2)
        assert (None if q0 is None else Decimal(q0)) == exp0, (a, b, q0, exp0)


def test_round_div_tie_just_below_half(spark):
    # 2.4999999999 must round to 2, not to 3 via an intermediate 2.500000.
    df = spark.createDataFrame([(Decimal("24999999999"), 10**10)], "a decimal(20,0), b bigint")
    assert df.select(round_div("a", "b", 0).alias("q")).first().q == 2


def test_results_survive_repartitioning(spark):
    folder = data_dir("sf0.001")
    base = CampaignModel.from_folder(spark, folder)
    shuffled = CampaignModel(
        spark,
        Inputs(base.raw.repartition(17), base.campaigns.repartition(3), base.rates.repartition(5)),
    )
    assert not diff(rows_of_spark(base.perf), rows_of_spark(shuffled.perf))
    assert not diff(rows_of_spark(base.dim_customer), rows_of_spark(shuffled.dim_customer))


def test_empty_inputs_do_not_raise(spark):
    empty = Inputs(
        spark.createDataFrame([], schemas.RAW_TRANSACTIONS),
        spark.createDataFrame([], schemas.CAMPAIGNS),
        spark.createDataFrame([], schemas.DAILY_RATES),
    )
    model = CampaignModel(spark, empty)
    assert model.perf.count() == 0
    assert model.campaign_summary.count() == 0
    assert model.dim_customer.count() == 1
    assert model.program_totals.first().roas is None


def test_dim_date_attributes(spark):
    rows = {r.date_key: r for r in dimensions.dim_date(spark, dt.date(2009, 1, 1), 1500).collect()}
    assert len(rows) == 1500
    assert rows[1].date_day == dt.date(2009, 1, 1) and rows[1500].date_day == dt.date(2013, 2, 8)
    sunday = rows[4]
    assert (sunday.day_of_week_num, sunday.day_of_week_name, sunday.is_weekend) == (0, "Sun", True)
    assert (rows[1].month_name, rows[1].quarter, rows[1].day_of_week_name) == ("Jan", 1, "Thu")


def test_campaign_validation_reasons(spark):
    campaigns = spark.createDataFrame(
        [
            (-1, "Reserved", "Email", None, None, Decimal("1.00")),
            (7, "Twice", "Email", None, None, Decimal("1.00")),
            (7, "Twice again", "Email", None, None, None),
            (8, "No budget", "Email", None, None, None),
            (9, "Fine", "Email", dt.date(2010, 1, 2), dt.date(2010, 1, 1), Decimal("5.00")),
        ],
        schemas.CAMPAIGNS,
    )
    reasons = sorted((r.campaign_key, r.accepted, r.reason) for r in
                     dimensions.campaign_list_validation(campaigns).collect())
    assert reasons == [(-1, False, "reserved_key"), (7, False, "duplicate_key"), (7, False, "duplicate_key"),
                       (8, False, "null_budget"), (9, True, None)]


def test_fact_sales_keeps_every_line_and_fans_out(spark):
    folder = data_dir("odd")
    model = CampaignModel.from_folder(spark, folder)
    conflicts = jobs.customer_country_conflicts(spark, folder).agg(F.sum("extra_fact_rows")).first()[0] or 0
    assert model.fact_sales.count() == model.raw.count() + conflicts
