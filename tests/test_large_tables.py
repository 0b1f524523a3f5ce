"""Plans that stay within one machine's memory, disk and time on large tables."""

from __future__ import annotations

from folders import data_dir
from pyspark.sql import functions as F

from adyield.operators import baskets, checks, country_history
from adyield.plans.model import CampaignModel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_not_summed_where_lines_are_read(spark, monkeypatch):
    monkeypatch.setattr(checks, "LINES_A_TASK", 1000)
    raw = CampaignModel.from_folder(spark, data_dir("sf0.001")).raw
    report = checks.duplicate_lines_report(raw.unionByName(raw))
    plan = _plan(report)
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    assert report.agg(F.sum("copies")).first()[0] == 2 * raw.count()


def test_product_pairs_are_counted_by_number(spark):
    pairs = baskets.products_bought_together(CampaignModel.from_folder(spark, data_dir("sf0.001")).raw)
    assert "hashpartitioning(a#" in _plan(pairs)
    assert pairs.where("product_a >= product_b").isEmpty()


def test_small_dimensions_are_looked_up_by_their_own_keys(spark):
    plan = _plan(CampaignModel.from_folder(spark, data_dir("sf0.001")).fact_sales)
    assert "missing" not in plan and plan.count("BroadcastHashJoin") >= 2


def test_lines_of_customers_who_never_move_need_no_country_lookup(spark):
    # Made up for the test: customer 1 stays, customer 2 has two countries on one day.
    made = spark.sql("""
        SELECT invoice, 'a' AS stockcode, 1L AS quantity, CAST(day AS timestamp_ntz) AS invoicedate,
               CAST(1 AS decimal(18,4)) AS price, customer_id, country
        FROM VALUES ('1', '2011-01-01', 1L, 'Spain'), ('2', '2011-01-05', 1L, 'Spain'),
                    ('3', '2011-01-01 08:00:00', 2L, 'Spain'), ('4', '2011-01-01 09:00:00', 2L, 'Italy')
             AS t(invoice, day, customer_id, country)""")
    days = country_history.customer_days(made)
    assert {(r.customer_id, r.uniform) for r in days.collect()} == {(1, True), (2, False)}
    found = {r.invoice: r.valid_country for r in country_history.lines_with_valid_country(made, days).collect()}
    assert found == {"1": "Spain", "2": "Spain", "3": "Italy", "4": "Italy"}
