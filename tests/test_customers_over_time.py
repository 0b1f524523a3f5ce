"""Country history, reach of periods and audience scores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adyield.operators import audience, cleaning, country_history, reach
from adyield.plans import jobs
from adyield.plans.model import CampaignModel
from folders import data_dir

LINES = "invoice string, stockcode string, quantity long, at string, price string, customer_id long, country string"


def lines(spark, rows):
    raw = spark.createDataFrame(rows, LINES)
    return raw.withColumns({"invoicedate": F.col("at").cast("timestamp_ntz"), "price": F.col("price").cast("decimal(18,4)")}).drop("at")


def test_each_line_gets_the_country_of_its_day(spark):
    # Made up for the test: a customer who moves away and back, with lines before any country is known.
    made = lines(spark, [
        ("0", "a", 1, "2011-01-01", "1", 7, None),
        ("1", "a", 1, "2011-01-02 09:00:00", "1", 7, "Spain"),
        ("2", "a", 1, "2011-01-02 10:00:00", None, 7, "Italy"),
        ("3", "a", 1, "2011-01-02 10:00:00", "1", 7, "France"),
        ("4", "a", 1, "2011-01-05", "1", 7, None),
        ("5", "a", 1, "2011-01-09", "1", 7, "Italy"),
        ("6", "a", 1, "2011-02-01", "1", 7, "France"),
        ("7", "a", 1, "2011-02-01", "1", None, "Peru"),
        ("8", "a", 1, None, "1", 7, "France"),
    ])
    days = country_history.customer_days(made)
    found = {r.invoice: r.valid_country for r in country_history.lines_with_valid_country(made, days).collect()}
    assert found == {"0": None, "1": "France", "2": "France", "3": "France", "4": "France", "5": "Italy", "6": "France", "7": "Peru", "8": None}
    periods = [tuple(r)[1:4] + (r.lines,) for r in country_history.country_periods(days).orderBy("valid_from").collect()]
    day = dt.date
    assert periods == [
        (day(2011, 1, 2), day(2011, 1, 8), "France", 4), (day(2011, 1, 9), day(2011, 1, 31), "Italy", 1), (day(2011, 2, 1), None, "France", 1),
    ]


def test_no_line_is_repeated_by_the_country_lookup(spark):
    made = cleaning.clean_lines(CampaignModel.from_folder(spark, data_dir("odd")).raw).drop("reason")
    placed = country_history.lines_with_valid_country(made, country_history.customer_days(made))
    assert placed.drop("valid_country").exceptAll(made).isEmpty() and placed.count() == made.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_reach_of_every_period(spark, folder):
    found = {(r.first_month, r.last_month): r.customers for r in jobs.customer_reach_by_period(spark, data_dir(folder)).collect()}
    raw = CampaignModel.from_folder(spark, data_dir(folder)).raw
    bought = raw.where("quantity > 0 AND customer_id IS NOT NULL AND invoicedate >= '2009-01-01' AND invoicedate < '2013-02-09'")
    buyers: dict = {}
    for r in bought.select(F.trunc("invoicedate", "month").alias("month"), "customer_id").distinct().collect():
        buyers.setdefault(r.month, set()).add(r.customer_id)
    months = sorted({m for m, _ in found})
    assert len(months) == 50 and len(found) == 1275
    for i, first in enumerate(months):
        exact: set = set()
        for last in months[i:]:
            exact |= buyers.get(last, set())
            assert abs(found[first, last] - len(exact)) <= max(1, 0.05 * len(exact)), (first, last)


def test_reach_of_single_days_and_of_nothing(spark):
    made = lines(spark, [("1", "a", 1, "2011-01-02", "1", c, None) for c in (1, 2, 2)] + [("2", "a", 1, "2011-01-04", "1", 3, None)])
    sketches = reach.daily_buyers(made)
    assert reach.reach_between(sketches, dt.date(2011, 1, 2), dt.date(2011, 1, 3)) == 2
    assert reach.reach_between(sketches, dt.date(2011, 1, 2), dt.date(2011, 1, 4)) == 3
    assert reach.reach_between(sketches, dt.date(2012, 1, 2), dt.date(2012, 1, 4)) == 0
    assert {r.customers for r in reach.reach_by_months(spark, reach.daily_buyers(made.limit(0))).collect()} == {0}


def test_later_lines_change_no_score_and_buyers_rank_higher(spark):
    on = dt.date(2012, 10, 1)
    raw = CampaignModel.from_folder(spark, data_dir("sf0.01")).raw
    scored = {r.customer_id: r for r in audience.audience_scores(raw, on).collect()}
    earlier = raw.where("invoicedate < '2012-10-01'")
    assert {c: r.score for c, r in scored.items()} == {r.customer_id: r.score for r in audience.audience_scores(earlier, on).collect()}
    wanted = earlier.where("quantity > 0 AND customer_id IS NOT NULL").select("customer_id").distinct()
    assert scored.keys() == {r.customer_id for r in wanted.collect()}
    later = raw.where("quantity > 0 AND invoicedate >= '2012-10-01' AND invoicedate < '2012-12-30'").select("customer_id").distinct()
    buyers = {r.customer_id for r in later.collect()}
    assert {c for c, r in scored.items() if r.bought} == buyers & scored.keys()
    yes, no = ([r.score for r in scored.values() if r.bought is b] for b in (True, False))
    right = sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))
    assert right >= 0.6 and all(0 <= r.score <= 1 for r in scored.values()), right


def test_scores_without_anything_to_learn_from(spark):
    made = lines(spark, [("1", "a", 1, "2012-09-30", "1", 1, None), ("1", "a", 1, "2012-12-30", "1", 1, None)])
    assert [tuple(r) for r in audience.audience_scores(made, dt.date(2012, 10, 1)).collect()] == [(1, 0.5, False)]
    assert audience.audience_scores(made.limit(0), dt.date(2012, 10, 1)).isEmpty()
