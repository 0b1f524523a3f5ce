"""The first-purchase lag report against a brute-force DuckDB statement."""

from __future__ import annotations

import math

import pytest

from adyield.plans import jobs
from compare import duckdb_over
from folders import data_dir

BRUTE_FORCE = """
WITH cal AS (SELECT CAST(DATE '2009-01-01' + CAST(i AS INTEGER) AS DATE) AS d, i + 1 AS k FROM range(1500) t(i)),
acc AS (SELECT * FROM campaigns WHERE campaign_key <> -1 AND spend_usd IS NOT NULL
        AND campaign_key IN (SELECT campaign_key FROM campaigns GROUP BY 1 HAVING count(*) = 1)),
owner AS (SELECT d, arg_max(campaign_key, (spend_usd, -campaign_key)) AS campaign_key
          FROM cal JOIN acc ON d BETWEEN start_date AND end_date GROUP BY d),
bought AS (SELECT DISTINCT customer_id, CAST(invoicedate AS DATE) AS day FROM raw_transactions
           WHERE customer_id IS NOT NULL AND invoicedate IS NOT NULL),
per AS (SELECT b.customer_id, min(b.day) AS first_day,
               arg_min(o.campaign_key, b.day) FILTER (WHERE o.campaign_key IS NOT NULL) AS ck,
               min(b.day) FILTER (WHERE o.campaign_key IS NOT NULL) AS cday
        FROM bought b LEFT JOIN owner o ON o.d = b.day GROUP BY 1)
SELECT a.channel, count(*) AS customers, avg(CASE WHEN cday = first_day THEN 1.0 ELSE 0.0 END) AS same_day_share,
       avg(date_diff('day', first_day, cday)) AS mean_lag
FROM per JOIN acc a ON a.campaign_key = per.ck WHERE ck IS NOT NULL GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_purchase_lag_matches_brute_force(spark, folder):
    got = {r.channel: r for r in jobs.customer_first_purchase_lag(spark, data_dir(folder)).collect()}
    expected = {r[0]: r for r in duckdb_over(data_dir(folder)).execute(BRUTE_FORCE).fetchall()}
    assert set(got) == set(expected)
    for channel, (_, customers, share, mean_lag) in expected.items():
        row = got[channel]
        assert row.customers == customers
        assert math.isclose(row.same_day_share, share, rel_tol=1e-9)
        assert math.isclose(row.mean_lag_days, mean_lag, rel_tol=1e-9)
        assert row.median_lag_days >= 0
