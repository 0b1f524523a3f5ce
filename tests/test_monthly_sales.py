"""The sales fact stored by month."""

from __future__ import annotations

import datetime as dt
import os

from adyield.plans import monthly_sales
from adyield.plans.model import CampaignModel
from adyield.sources.store import TableStore
from compare import diff, rows_of_spark
from folders import data_dir


def test_only_changed_months_are_written_and_only_needed_ones_read(spark, scratch_dir):
    model = CampaignModel.from_folder(spark, data_dir("odd"))
    fact = model.fact_sales.cache()
    store = TableStore(spark, os.path.join(scratch_dir, "m"))
    # Lines of January 2011 (days 731 to 761) come later.
    late = "date_key BETWEEN 731 AND 761"
    first = monthly_sales.store_by_month(store, fact.where(f"NOT ({late})"))
    assert monthly_sales.UNDATED in first and "2011-01" not in first
    assert monthly_sales.store_by_month(store, fact) == ["2011-01"]
    assert monthly_sales.store_by_month(store, fact) == [] and store.latest_version() == 2
    assert not diff(rows_of_spark(monthly_sales.read_months(store).drop("sales_month")), rows_of_spark(fact))

    period = monthly_sales.read_months(store, dt.date(2011, 1, 5), dt.date(2011, 2, 3))
    assert {f.split("month=")[1][:7] for f in period.inputFiles()} == {"2011-01", "2011-02"}
    assert period.count() == fact.where("date_key BETWEEN 731 AND 789").count()

    key = model.bridge.where("date_key > 700").first().campaign_key
    sold = monthly_sales.campaign_sales(store, key, model.bridge)
    wanted = model.sales_with_campaign.where(f"campaign_key = {key}").drop("campaign_key")
    assert not diff(rows_of_spark(sold.select(*fact.columns)), rows_of_spark(wanted))
    assert monthly_sales.campaign_sales(store, 12345, model.bridge).isEmpty()

    gone = monthly_sales.store_by_month(store, fact.where(late))
    assert gone == [] and [r.fact_rows for r in monthly_sales.month_totals(monthly_sales.read_months(store)).collect()] == [fact.where(late).count()]
    fact.unpersist()


def test_nothing_to_store(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "n"))
    fact = CampaignModel.from_folder(spark, data_dir("odd")).fact_sales
    assert monthly_sales.store_by_month(store, fact.limit(0)) == []
    assert monthly_sales.read_months(store).isEmpty()
