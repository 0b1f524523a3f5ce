"""Every raw line is either kept, counted as a repeat or set aside with a reason."""

from __future__ import annotations

from pyspark.sql import functions as F

from adyield.operators import baskets, cleaning
from adyield.plans.model import CampaignModel
from folders import data_dir


def test_no_line_is_lost(spark):
    raw = CampaignModel.from_folder(spark, data_dir("odd")).raw
    cleaned = cleaning.clean_lines(raw)
    single = cleaning.single_lines(cleaned.where("reason IS NULL"))
    aside = cleaning.quarantine(cleaned, single)
    reasons = {r.reason: r.n for r in aside.groupBy("reason").agg(F.sum("lines").alias("n")).collect()}
    assert single.count() + sum(reasons.values()) == raw.count()
    assert {"repeat", "no invoice", "no stockcode", "no quantity", "no invoicedate", "no price"} == set(reasons)


def test_a_basket_of_very_many_codes(spark):
    # Made up for the test: one invoice with 1,500 codes among single ones.
    large = spark.range(1500).selectExpr("'x' invoice", "CAST(10000 + id AS string) stockcode", "1L quantity")
    small = spark.range(2000).selectExpr("CAST(id AS string) invoice", "CAST(10000 + id % 1500 AS string) stockcode", "1L quantity")
    pairs = baskets.products_bought_together(large.union(small), one_in=3000)
    assert pairs.count() == 1500 * 1499 // 2
