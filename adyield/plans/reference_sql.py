"""Independent statements of what the jobs return, as DuckDB SQL.

Each constant states one job's result directly from the three input tables
(``raw_transactions``, ``campaigns``, ``daily_rates``) the plain way: the
calendar is joined, the customer fan-out is a real join, distinct counts are
``COUNT(DISTINCT ...)``. The tests run them over small tables and compare
with the Spark jobs, which compute the same results without building the
fan-out or joining the calendar.

DuckDB divides decimals into doubles, so every rounded ratio is written in
integer units: for a, b scaled to integers, round(a / b) half away from zero
is sign(a) * sign(b) * ((2 * |a| + |b|) // (2 * |b|)).
"""

from __future__ import annotations


def _rdiv(num: str, den: str, scale: int, precision: int = 18) -> str:
    """SQL for round(num / den, log10(scale)) on integer-valued operands."""
    places = len(str(scale)) - 1
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    body = (
        f"sign({num}) * sign({den}) * ((2 * abs(CAST({num} AS HUGEINT)) * {scale} + abs(CAST({den} AS HUGEINT)))"
        f" // (2 * abs(CAST({den} AS HUGEINT))))"
    )
    if places == 0:
        return f"CASE WHEN ({den}) <> 0 THEN CAST({body} AS BIGINT) END"
    return f"CASE WHEN ({den}) <> 0 THEN CAST(CAST({body} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{places})) END"


_CALENDAR_START = "DATE '2009-01-01'"
_CALENDAR_DAYS = 1500
_EUROPE = (
    "'France', 'Germany', 'Spain', 'Italy', 'Netherlands', 'Belgium', 'Portugal', 'Austria', "
    "'Switzerland', 'Sweden', 'Norway', 'Finland', 'Denmark', 'Greece', 'Ireland', 'Poland', 'Czech Republic'"
)


def _region(col: str) -> str:
    return (
        f"CASE WHEN {col} = 'United Kingdom' THEN 'UK' WHEN {col} IN ({_EUROPE}) THEN 'Europe (non-UK)' "
        f"WHEN {col} IN ('USA', 'Canada') THEN 'North America' ELSE 'Other' END"
    )


# The whole warehouse as common table expressions; every statement below
# starts from it.
_BASE = f"""
WITH cal AS (
  SELECT CAST(i + 1 AS BIGINT) AS date_key, CAST({_CALENDAR_START} + CAST(i AS INTEGER) AS DATE) AS date_day
  FROM range({_CALENDAR_DAYS}) t(i)
),
acc AS (
  SELECT * FROM campaigns
  WHERE campaign_key <> -1 AND spend_usd IS NOT NULL
    AND campaign_key IN (SELECT campaign_key FROM campaigns GROUP BY campaign_key HAVING count(*) = 1)
),
matches AS (
  SELECT d.date_key, d.date_day, a.campaign_key, a.spend_usd,
         CAST(row_number() OVER (PARTITION BY d.date_key ORDER BY a.spend_usd DESC, a.campaign_key) AS INTEGER) AS priority_rank
  FROM cal d JOIN acc a ON d.date_day BETWEEN a.start_date AND a.end_date
),
bridge AS (SELECT date_key, date_day, campaign_key FROM matches WHERE priority_rank = 1),
active AS (SELECT campaign_key, CAST(count(*) AS BIGINT) AS n_days FROM bridge GROUP BY campaign_key),
cust_pairs AS (SELECT DISTINCT customer_id, country FROM raw_transactions WHERE customer_id IS NOT NULL),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id, country ASC NULLS LAST) AS BIGINT) AS customer_key,
         customer_id, country AS customer_country, {_region('country')} AS region
  FROM cust_pairs
  UNION ALL SELECT -1, NULL, 'Unknown', 'Unknown'
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY stock_code) AS BIGINT) AS product_key, stock_code, description
  FROM (SELECT stockcode AS stock_code, max(description) AS description FROM raw_transactions
        WHERE stockcode IS NOT NULL GROUP BY stockcode)
  UNION ALL SELECT -1, NULL, 'Unknown Product'
),
staged AS (
  SELECT invoice AS invoice_no, stockcode AS stock_code, customer_id, CAST(invoicedate AS DATE) AS transaction_date,
         quantity, price AS unit_price, CAST(quantity * price AS DECIMAL(20,4)) AS line_revenue
  FROM raw_transactions
),
fact_sales AS (
  SELECT COALESCE(d.date_key, -1) AS date_key, COALESCE(c.customer_key, -1) AS customer_key,
         COALESCE(p.product_key, -1) AS product_key, s.invoice_no, s.quantity, s.unit_price, s.line_revenue,
         s.customer_id, s.stock_code, s.transaction_date
  FROM staged s
  LEFT JOIN cal d ON d.date_day = s.transaction_date
  LEFT JOIN (SELECT * FROM dim_customer WHERE customer_id IS NOT NULL) c ON c.customer_id = s.customer_id
  LEFT JOIN (SELECT * FROM dim_product WHERE stock_code IS NOT NULL) p ON p.stock_code = s.stock_code
),
sales_with_campaign AS (
  SELECT f.*, COALESCE(b.campaign_key, -1) AS campaign_key FROM fact_sales f LEFT JOIN bridge b ON b.date_key = f.date_key
),
daily AS (
  SELECT date_key, CAST(sum(line_revenue) AS DECIMAL(30,4)) AS gross_revenue,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS gross_orders
  FROM fact_sales WHERE date_key <> -1 GROUP BY date_key
),
rates_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_key, rate_date
                               ORDER BY reported_at DESC, cpc DESC NULLS LAST, ctr DESC NULLS LAST) AS rn
  FROM daily_rates
),
rates_merged AS (
  SELECT campaign_key, rate_date, CASE WHEN cpc > 0 THEN cpc END AS cpc,
         CASE WHEN ctr > 0 AND ctr <= 1 THEN ctr END AS ctr, reported_at
  FROM rates_ranked WHERE rn = 1
),
owned AS (
  SELECT b.campaign_key, b.date_key, b.date_day, a.spend_usd, ad.n_days, r.cpc, r.ctr,
         dl.gross_revenue, COALESCE(dl.gross_orders, 0) AS gross_orders,
         CAST(a.spend_usd * 100 AS HUGEINT) AS spend_cents,
         CAST(r.cpc * 100 AS HUGEINT) AS cpc_cents, CAST(r.ctr * 10000 AS HUGEINT) AS ctr_units
  FROM bridge b JOIN acc a ON a.campaign_key = b.campaign_key JOIN active ad ON ad.campaign_key = b.campaign_key
  LEFT JOIN rates_merged r ON r.campaign_key = b.campaign_key AND r.rate_date = b.date_day
  LEFT JOIN daily dl ON dl.date_key = b.date_key
),
perf AS (
  SELECT campaign_key, date_key, date_day,
    {_rdiv('spend_cents', 'n_days * 100', 100)} AS spend,
    CAST(round(CAST(COALESCE(gross_revenue, 0) AS DECIMAL(38,4)) * 0.03, 2) AS DECIMAL(18,2)) AS revenue,
    CAST(round(CAST(gross_orders AS DECIMAL(20,0)) * 0.03, 0) AS BIGINT) AS conversions,
    {_rdiv('spend_cents', 'n_days * cpc_cents', 1)} AS clicks,
    {_rdiv('spend_cents * 10000', 'n_days * cpc_cents * ctr_units', 1)} AS impressions
  FROM owned
),
perf_labelled AS (
  SELECT p.*, c.campaign_name, c.channel, c.spend_usd FROM perf p JOIN acc c ON c.campaign_key = p.campaign_key
),
campaign_summary AS (
  SELECT campaign_key, campaign_name, channel,
    CAST(sum(spend) AS DECIMAL(28,2)) AS total_spend, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
    CAST(sum(conversions) AS BIGINT) AS total_conversions, CAST(sum(clicks) AS BIGINT) AS total_clicks,
    CAST(sum(impressions) AS BIGINT) AS total_impressions,
    {_rdiv('sum(revenue) * 100', 'sum(spend) * 100', 100)} AS roas,
    {_rdiv('sum(clicks)', 'sum(impressions)', 10000)} AS ctr,
    {_rdiv('sum(spend) * 100', 'sum(clicks) * 100', 100)} AS cpc,
    {_rdiv('sum(conversions)', 'sum(clicks)', 10000)} AS conversion_rate
  FROM perf_labelled GROUP BY campaign_key, campaign_name, channel
),
campaign_summary_final AS (SELECT * FROM campaign_summary),
channel_summary AS (
  SELECT channel, CAST(count(DISTINCT campaign_key) AS BIGINT) AS campaigns,
    CAST(sum(spend) AS DECIMAL(28,2)) AS total_spend, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
    CAST(sum(conversions) AS BIGINT) AS total_conversions,
    {_rdiv('sum(revenue) * 100', 'sum(spend) * 100', 100)} AS roas,
    {_rdiv('sum(clicks)', 'sum(impressions)', 10000)} AS ctr,
    {_rdiv('sum(spend) * 100', 'sum(clicks) * 100', 100)} AS cpc,
    {_rdiv('sum(conversions)', 'sum(clicks)', 10000)} AS conversion_rate
  FROM perf_labelled GROUP BY channel
)
"""

RAW_TRANSACTIONS_LOAD = "SELECT * FROM raw_transactions"

CUSTOMER_REGION = f"SELECT country, {_region('country')} AS region FROM (SELECT DISTINCT country FROM raw_transactions)"

DIM_CUSTOMER = _BASE + "SELECT * FROM dim_customer"

DIM_CUSTOMER_SINGLE_COUNTRY = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id,
       customer_country, {_region('customer_country')} AS region
FROM (SELECT customer_id, max(country) AS customer_country FROM raw_transactions
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL SELECT -1, NULL, 'Unknown', 'Unknown'
"""

DIM_PRODUCT = _BASE + "SELECT * FROM dim_product"

STAGE_TRANSACTIONS = _BASE + "SELECT * FROM staged"

FACT_SALES = _BASE + """SELECT date_key, customer_key, product_key, invoice_no, quantity, unit_price, line_revenue
FROM fact_sales"""

CAMPAIGN_LIST_VALIDATION = """
SELECT campaign_key, reason IS NULL AS accepted, reason FROM (
  SELECT campaign_key,
    CASE WHEN campaign_key = -1 THEN 'reserved_key'
         WHEN count(*) OVER (PARTITION BY campaign_key) > 1 THEN 'duplicate_key'
         WHEN spend_usd IS NULL THEN 'null_budget' END AS reason
  FROM campaigns)
"""

DIM_CAMPAIGN = _BASE + """SELECT campaign_key, campaign_name, channel, start_date, end_date, spend_usd FROM acc
UNION ALL SELECT -1, 'Unknown / No Campaign', 'None', NULL, NULL, CAST(0 AS DECIMAL(18,2))"""

CAMPAIGN_DATE_MATCHES = _BASE + "SELECT date_key, date_day, campaign_key, spend_usd, priority_rank FROM matches"

BRIDGE_DATE_TO_CAMPAIGN = _BASE + "SELECT * FROM bridge"

SALES_WITH_CAMPAIGN = _BASE + """SELECT date_key, customer_key, product_key, campaign_key, invoice_no, quantity,
unit_price, line_revenue FROM sales_with_campaign"""

CAMPAIGN_ACTIVE_DAYS = _BASE + "SELECT * FROM active"

ALLOCATE_BUDGET = _BASE + f"""SELECT campaign_key, date_key,
  {_rdiv('spend_cents', 'n_days * 100', 1000000, 38)} AS daily_spend
FROM owned"""

CAMPAIGN_DAILY_SALES = _BASE + """SELECT campaign_key, date_key, date_day, gross_revenue,
CAST(gross_orders AS BIGINT) AS gross_orders FROM owned"""

ATTRIBUTE_SALES = _BASE + """SELECT campaign_key, date_key,
  CAST(CAST(COALESCE(gross_revenue, 0) AS DECIMAL(38,4)) * 0.03 AS DECIMAL(38,6)) AS attributed_revenue,
  CAST(CAST(gross_orders AS DECIMAL(20,0)) * 0.03 AS DECIMAL(38,2)) AS attributed_orders
FROM owned"""

DAILY_RATES_MERGE = _BASE + "SELECT * FROM rates_merged"

DEFAULT_TRAFFIC_RATES = _BASE + """SELECT campaign_key, date_key,
  CAST(0.50 + (('0x' || substr(md5('42|cpc|' || campaign_key || '|' || strftime(date_day, '%Y-%m-%d')), 1, 8))::BIGINT % 201) / 100 AS DECIMAL(8,2)) AS cpc,
  CAST(0.01 + (('0x' || substr(md5('42|ctr|' || campaign_key || '|' || strftime(date_day, '%Y-%m-%d')), 1, 8))::BIGINT % 301) / 10000 AS DECIMAL(8,4)) AS ctr
FROM bridge"""

ESTIMATE_TRAFFIC = _BASE + "SELECT campaign_key, date_key, clicks, impressions FROM perf"

FACT_CAMPAIGN_PERFORMANCE = _BASE + "SELECT * FROM perf"

CAMPAIGN_SUMMARY = _BASE + "SELECT * FROM campaign_summary_final"

CHANNEL_SUMMARY = _BASE + "SELECT * FROM channel_summary"

DAILY_PERFORMANCE = _BASE + """SELECT date_day, spend, revenue, conversions, clicks, impressions, channel, campaign_name
FROM perf_labelled"""

DATASET_OVERVIEW = _BASE + """SELECT (SELECT CAST(count(*) AS BIGINT) FROM perf) AS daily_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM campaign_summary_final) AS campaigns,
  (SELECT CAST(count(*) AS BIGINT) FROM channel_summary) AS channels"""

CAMPAIGN_PREVIEW = _BASE + "SELECT * FROM campaign_summary_final ORDER BY campaign_key LIMIT 5"

CHANNEL_ROAS_RANKING = _BASE + """SELECT CAST(row_number() OVER (ORDER BY roas DESC NULLS LAST, channel NULLS LAST) AS INTEGER) AS position,
  channel, total_spend, total_revenue, roas FROM channel_summary"""

CHANNEL_ROAS_ENTRY = CHANNEL_ROAS_RANKING

DAILY_TOTALS = _BASE + """SELECT date_day, CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
  CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue FROM perf GROUP BY date_day"""

REVENUE_MOVING_AVERAGE = _BASE + """SELECT date_day, revenue,
  CAST(avg(revenue) OVER (ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_7d
FROM (SELECT date_day, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue FROM perf GROUP BY date_day)"""

CAMPAIGN_ROAS_RANKING = _BASE + """SELECT CAST(row_number() OVER (ORDER BY roas ASC NULLS LAST, campaign_key) AS INTEGER) AS position,
  campaign_key, campaign_name, channel, roas FROM campaign_summary_final"""

CHANNEL_INDEX = _BASE + """SELECT campaign_key, channel,
  CAST(CASE WHEN channel IS NOT NULL THEN dense_rank() OVER (ORDER BY channel NULLS LAST) END AS INTEGER) AS channel_slot,
  CAST((SELECT count(DISTINCT channel) FROM campaign_summary_final) AS INTEGER) AS channel_count
FROM campaign_summary_final"""

CONVERSION_FUNNEL = _BASE + """, t AS (
  SELECT CAST(COALESCE(sum(impressions), 0) AS BIGINT) AS i, CAST(COALESCE(sum(clicks), 0) AS BIGINT) AS c,
         CAST(COALESCE(sum(conversions), 0) AS BIGINT) AS v FROM perf)
SELECT 1 AS stage_order, 'Impressions' AS stage, i AS total, CAST(NULL AS DOUBLE) AS share_of_previous FROM t
UNION ALL SELECT 2, 'Clicks', c, CASE WHEN i <> 0 THEN c / i END FROM t
UNION ALL SELECT 3, 'Conversions', v, CASE WHEN c <> 0 THEN v / c END FROM t"""

CAMPAIGN_BREAK_EVEN = _BASE + """SELECT campaign_key, channel, total_spend, total_revenue,
  total_revenue > total_spend AS above_break_even,
  CASE WHEN max(total_conversions) OVER () <> 0
       THEN CAST(total_conversions AS DOUBLE) / max(total_conversions) OVER () * 300 + 30 END AS weight,
  CAST(1.05 * greatest(max(total_spend) OVER (), max(total_revenue) OVER ()) AS DOUBLE) AS bound
FROM campaign_summary_final"""

PROGRAM_TOTALS = _BASE + f"""SELECT CAST(sum(spend) AS DECIMAL(28,2)) AS total_spend,
  CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(conversions) AS BIGINT) AS total_conversions,
  {_rdiv('sum(revenue) * 100', 'sum(spend) * 100', 100)} AS roas
FROM perf"""

CHANNEL_ROAS_SPREAD = _BASE + """, rated AS (SELECT * FROM campaign_summary_final WHERE roas IS NOT NULL)
SELECT channel,
  arg_max(campaign_key, (roas, -campaign_key)) AS best_campaign_key, max(roas) AS best_roas,
  arg_min(campaign_key, (roas, campaign_key)) AS worst_campaign_key, min(roas) AS worst_roas
FROM rated GROUP BY channel"""

TABLE_ROW_COUNTS = _BASE + """
SELECT 'FACT_SALES' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_sales
UNION ALL SELECT 'DIM_DATE', count(*) FROM cal
UNION ALL SELECT 'DIM_CUSTOMER', count(*) FROM dim_customer
UNION ALL SELECT 'DIM_PRODUCT', count(*) FROM dim_product
UNION ALL SELECT 'DIM_CAMPAIGN', count(*) + 1 FROM acc
UNION ALL SELECT 'BRIDGE_DATE_TO_CAMPAIGN', count(*) FROM bridge
UNION ALL SELECT 'FACT_CAMPAIGN_PERFORMANCE', count(*) FROM perf"""

WAREHOUSE_FULL_BUILD = TABLE_ROW_COUNTS
WAREHOUSE_BUILD_RESTART = TABLE_ROW_COUNTS

EARLIEST_PERFORMANCE_ROWS = _BASE + """SELECT campaign_key, date_key, date_day, spend, revenue FROM perf
ORDER BY date_day LIMIT 5"""

BUDGET_RECONCILIATION = _BASE + f"""SELECT campaign_name, channel, spend_usd AS budget_check,
  CAST(sum(spend) AS DECIMAL(28,2)) AS total_spend, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
  {_rdiv('sum(revenue) * 100', 'sum(spend) * 100', 100)} AS roas,
  {_rdiv('sum(clicks) * 100', 'sum(impressions)', 100)} AS ctr_pct,
  {_rdiv('sum(spend) * 100', 'sum(clicks) * 100', 100)} AS cpc
FROM perf_labelled GROUP BY campaign_name, channel, spend_usd"""

SPEND_DRIFT_BY_CAMPAIGN = _BASE + """SELECT campaign_key, spend_usd AS budget, CAST(count(*) AS BIGINT) AS n_days,
  CAST(sum(spend) AS DECIMAL(28,2)) AS total_spend, CAST(sum(spend) - spend_usd AS DECIMAL(28,2)) AS drift,
  abs(sum(spend) - spend_usd) <= count(*) * 0.005 AS within_tolerance
FROM perf_labelled GROUP BY campaign_key, spend_usd"""

CUSTOMER_COUNTRY_CONFLICTS = """SELECT customer_id, countries, lines, lines * (countries - 1) AS extra_fact_rows,
  greatest_country FROM (
  SELECT customer_id, CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS countries,
         CAST(count(*) AS BIGINT) AS lines, max(country) AS greatest_country
  FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE countries >= 2"""

FACT_ROW_RECONCILIATION = _BASE + """, fanned AS (
  SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2)
SELECT r.raw_rows, f.fact_rows, f.fact_rows - r.raw_rows AS extra_rows, c.fanned_customers, l.fanned_lines FROM
  (SELECT CAST(count(*) AS BIGINT) AS raw_rows FROM raw_transactions) r,
  (SELECT CAST(count(*) AS BIGINT) AS fact_rows FROM fact_sales) f,
  (SELECT CAST(count(*) AS BIGINT) AS fanned_customers FROM fanned) c,
  (SELECT CAST(count(*) AS BIGINT) AS fanned_lines FROM raw_transactions WHERE customer_id IN (SELECT customer_id FROM fanned)) l"""

RAW_QUALITY_PROFILE = """WITH c AS (SELECT
  count(*) AS rows_,
  count(*) FILTER (WHERE invoice IS NULL) AS null_invoice,
  count(*) FILTER (WHERE stockcode IS NULL) AS null_stockcode,
  count(*) FILTER (WHERE description IS NULL) AS null_description,
  count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE invoicedate IS NULL) AS null_invoicedate,
  count(*) FILTER (WHERE price IS NULL) AS null_price,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
  count(*) FILTER (WHERE country IS NULL) AS null_country,
  count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
  count(*) FILTER (WHERE price = 0) AS zero_price,
  count(*) FILTER (WHERE price < 0) AS negative_price,
  count(*) FILTER (WHERE starts_with(invoice, 'C')) AS cancellation_lines,
  count(*) FILTER (WHERE invoicedate IS NOT NULL AND (CAST(invoicedate AS DATE) < DATE '2009-01-01'
                                                      OR CAST(invoicedate AS DATE) > DATE '2013-02-08')) AS outside_calendar,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_transactions)) AS d9,
  (SELECT count(*) FROM (SELECT DISTINCT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
                         FROM raw_transactions)) AS d8
FROM raw_transactions)
SELECT m AS metric, CAST(v AS BIGINT) AS value FROM c, LATERAL (VALUES
  ('rows', rows_), ('null_invoice', null_invoice), ('null_stockcode', null_stockcode),
  ('null_description', null_description), ('null_quantity', null_quantity), ('null_invoicedate', null_invoicedate),
  ('null_price', null_price), ('null_customer_id', null_customer_id), ('null_country', null_country),
  ('negative_quantity', negative_quantity), ('zero_price', zero_price), ('negative_price', negative_price),
  ('cancellation_lines', cancellation_lines), ('repeat_rows', rows_ - d9), ('redelivered_rows', rows_ - d8 - (rows_ - d9)),
  ('outside_calendar', outside_calendar)) v(m, v)"""

DUPLICATE_LINES_REPORT = """SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
  CAST(count(*) AS BIGINT) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_transactions GROUP BY ALL HAVING count(*) > 1"""

LATE_ARRIVALS_REPORT = """SELECT load_day, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE lag_us > 86400000000) AS BIGINT) AS late_lines,
  CAST(max(floor(lag_us / 86400000000)) AS BIGINT) AS max_lag_days
FROM (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day,
             epoch_us(loaded_at) - epoch_us(invoicedate) AS lag_us FROM raw_transactions)
GROUP BY load_day"""

RATES_QUALITY_REPORT = """WITH r AS (
  SELECT d.*, c.campaign_key IS NOT NULL AS known, c.start_date, c.end_date,
         max(d.reported_at) OVER (PARTITION BY d.campaign_key, d.rate_date) AS latest
  FROM daily_rates d LEFT JOIN campaigns c ON c.campaign_key = d.campaign_key),
t AS (SELECT
  count(*) FILTER (WHERE cpc IS NULL) AS null_cpc,
  count(*) FILTER (WHERE ctr IS NULL) AS null_ctr,
  count(*) FILTER (WHERE cpc <= 0) AS cpc_not_positive,
  count(*) FILTER (WHERE ctr <= 0 OR ctr > 1) AS ctr_out_of_range,
  count(*) FILTER (WHERE NOT known) AS unknown_campaign,
  count(*) FILTER (WHERE known AND (start_date IS NULL OR end_date IS NULL OR rate_date < start_date OR rate_date > end_date)) AS outside_window,
  count(*) FILTER (WHERE reported_at < latest) AS superseded,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_rates)) AS exact_repeat
FROM r)
SELECT m AS reason, CAST(v AS BIGINT) AS records FROM t, LATERAL (VALUES
  ('null_cpc', null_cpc), ('null_ctr', null_ctr), ('cpc_not_positive', cpc_not_positive),
  ('ctr_out_of_range', ctr_out_of_range), ('unknown_campaign', unknown_campaign), ('outside_window', outside_window),
  ('superseded', superseded), ('exact_repeat', exact_repeat)) v(m, v)"""

CAMPAIGN_OVERLAP_CONFLICTS = _BASE + """SELECT date_key, date_day, CAST(count(*) AS BIGINT) AS candidates,
  max(campaign_key) FILTER (WHERE priority_rank = 1) AS winner_key,
  max(campaign_key) FILTER (WHERE priority_rank = 2) AS runner_up_key,
  max(spend_usd) FILTER (WHERE priority_rank = 1) = max(spend_usd) FILTER (WHERE priority_rank = 2) AS budget_tie
FROM matches GROUP BY date_key, date_day HAVING count(*) >= 2"""

CAMPAIGN_SCHEDULE_COVERAGE = _BASE + """, w AS (
  SELECT a.campaign_key,
    CASE WHEN start_date IS NULL OR end_date IS NULL THEN NULL
         ELSE greatest(date_diff('day', start_date, end_date) + 1, 0) END AS scheduled_days,
    (SELECT count(*) FROM cal WHERE date_day BETWEEN a.start_date AND a.end_date) AS calendar_days,
    (SELECT count(*) FROM bridge b WHERE b.campaign_key = a.campaign_key) AS won_days
  FROM acc a)
SELECT campaign_key, CAST(scheduled_days AS BIGINT) AS scheduled_days, CAST(calendar_days AS BIGINT) AS calendar_days,
  CAST(won_days AS BIGINT) AS won_days, CAST(calendar_days - won_days AS BIGINT) AS lost_days FROM w"""

ATTRIBUTION_COVERAGE_BY_MONTH = _BASE + """SELECT CAST(year(d.date_day) AS INTEGER) AS year,
  CAST(month(d.date_day) AS INTEGER) AS month,
  CAST(sum(f.line_revenue) AS DECIMAL(30,4)) AS gross_revenue,
  CAST(COALESCE(sum(f.line_revenue) FILTER (WHERE b.date_key IS NOT NULL), 0) AS DECIMAL(30,4)) AS campaign_day_revenue,
  CASE WHEN sum(f.line_revenue) <> 0 THEN CAST(COALESCE(sum(f.line_revenue) FILTER (WHERE b.date_key IS NOT NULL), 0) AS DOUBLE)
       / CAST(sum(f.line_revenue) AS DOUBLE) END AS coverage
FROM fact_sales f JOIN cal d ON d.date_key = f.date_key LEFT JOIN bridge b ON b.date_key = f.date_key
GROUP BY 1, 2"""

MONTHLY_CHANNEL_PERFORMANCE = _BASE + f"""SELECT CAST(year(date_day) AS INTEGER) AS year,
  CAST(month(date_day) AS INTEGER) AS month, channel,
  CAST(sum(spend) AS DECIMAL(28,2)) AS spend, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
  CAST(sum(conversions) AS BIGINT) AS conversions,
  {_rdiv('sum(revenue) * 100', 'sum(spend) * 100', 100)} AS roas
FROM perf_labelled GROUP BY 1, 2, 3"""

REGION_REVENUE_BY_CAMPAIGN = _BASE + """SELECT s.campaign_key, c.region, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(s.line_revenue) AS DECIMAL(30,4)) AS gross_revenue, CAST(count(DISTINCT s.invoice_no) AS BIGINT) AS invoices
FROM sales_with_campaign s JOIN dim_customer c ON c.customer_key = s.customer_key
GROUP BY 1, 2"""

CAMPAIGN_TOP_PRODUCTS = _BASE + """SELECT campaign_key, product_rank, stock_code, gross_revenue, lines FROM (
  SELECT s.campaign_key, p.stock_code, CAST(sum(s.line_revenue) AS DECIMAL(30,4)) AS gross_revenue,
         CAST(count(*) AS BIGINT) AS lines,
         CAST(row_number() OVER (PARTITION BY s.campaign_key ORDER BY sum(s.line_revenue) DESC NULLS LAST, p.stock_code) AS INTEGER) AS product_rank
  FROM sales_with_campaign s JOIN dim_product p ON p.product_key = s.product_key
  WHERE s.campaign_key <> -1 AND s.product_key <> -1
  GROUP BY 1, 2)
WHERE product_rank <= 10"""

CANCELLATION_SHARE_BY_CAMPAIGN = _BASE + """SELECT campaign_key, lines, returned_lines, returned_value, gross_revenue,
  CASE WHEN gross_revenue <> 0 THEN CAST(returned_value AS DOUBLE) / CAST(gross_revenue AS DOUBLE) END AS return_share
FROM (SELECT campaign_key, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS returned_lines,
  CAST(COALESCE(-sum(line_revenue) FILTER (WHERE quantity < 0), 0) AS DECIMAL(30,4)) AS returned_value,
  CAST(COALESCE(sum(line_revenue) FILTER (WHERE quantity > 0), 0) AS DECIMAL(30,4)) AS gross_revenue
  FROM sales_with_campaign GROUP BY campaign_key)"""

WEEKDAY_WEEKEND_PERFORMANCE = _BASE + f"""SELECT channel, dayofweek(date_day) IN (0, 6) AS is_weekend,
  CAST(count(*) AS BIGINT) AS days, CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
  CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
  {_rdiv('sum(revenue) * 100', 'sum(spend) * 100', 100)} AS roas
FROM perf_labelled GROUP BY 1, 2"""

CAMPAIGN_REVENUE_LIFT = _BASE + """, dg AS (
  SELECT d.date_key, COALESCE((SELECT sum(line_revenue) FROM fact_sales f WHERE f.date_key = d.date_key), 0) AS gross
  FROM cal d),
firsts AS (SELECT campaign_key, min(date_key) AS first_key FROM bridge GROUP BY campaign_key),
camp AS (SELECT b.campaign_key, avg(CAST(dg.gross AS DOUBLE)) AS campaign_daily_gross
         FROM bridge b JOIN dg ON dg.date_key = b.date_key GROUP BY 1),
base AS (SELECT f.campaign_key, avg(CAST(dg.gross AS DOUBLE)) AS baseline_daily_gross
         FROM firsts f JOIN dg ON dg.date_key BETWEEN f.first_key - 28 AND f.first_key - 1
         WHERE dg.date_key NOT IN (SELECT date_key FROM bridge) GROUP BY 1)
SELECT c.campaign_key, c.campaign_daily_gross, b.baseline_daily_gross,
  CASE WHEN b.baseline_daily_gross <> 0 THEN c.campaign_daily_gross / b.baseline_daily_gross END AS lift
FROM camp c LEFT JOIN base b ON b.campaign_key = c.campaign_key"""

CUSTOMER_VALUE_BY_REGION = _BASE + """SELECT c.region, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers,
  CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(f.line_revenue) AS DECIMAL(30,4)) AS gross_revenue
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key GROUP BY 1"""

CHANNEL_SPEND_SHARE = _BASE + """SELECT channel, total_spend, total_revenue,
  CASE WHEN sum(total_spend) OVER () <> 0 THEN CAST(total_spend AS DOUBLE) / CAST(sum(total_spend) OVER () AS DOUBLE) END AS spend_share,
  CASE WHEN sum(total_revenue) OVER () <> 0 THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS revenue_share
FROM channel_summary"""

NEW_CUSTOMERS_BY_CAMPAIGN = _BASE + """SELECT b.campaign_key, CAST(count(*) AS BIGINT) AS new_customers
FROM (SELECT customer_id, min(CAST(invoicedate AS DATE)) AS first_day FROM raw_transactions
      WHERE customer_id IS NOT NULL AND invoicedate IS NOT NULL GROUP BY customer_id) f
JOIN bridge b ON b.date_day = f.first_day GROUP BY 1"""

PERFORMANCE_EXPORT_BY_DATE = FACT_CAMPAIGN_PERFORMANCE

CLEAN_TRANSACTIONS_LOAD = """WITH trimmed AS (
  SELECT trim(invoice) AS invoice, upper(trim(stockcode)) AS stockcode, description, quantity, invoicedate, price, customer_id,
         trim(country) AS country, loaded_at FROM raw_transactions
),
spelling AS (
  SELECT lower(country) AS name, country, row_number() OVER (PARTITION BY lower(country) ORDER BY count(*) DESC, country) AS place
  FROM trimmed WHERE country IS NOT NULL GROUP BY country
)
SELECT t.invoice, t.stockcode, t.description, t.quantity, t.invoicedate, t.price, t.customer_id, s.country, min(t.loaded_at) AS loaded_at
FROM trimmed t LEFT JOIN spelling s ON s.name = lower(t.country) AND s.place = 1
WHERE t.invoice IS NOT NULL AND t.stockcode IS NOT NULL AND t.quantity IS NOT NULL AND t.invoicedate IS NOT NULL AND t.price IS NOT NULL
GROUP BY ALL"""

RETURN_ADJUSTED_CAMPAIGN_ROAS = _BASE + """, lines AS (
  SELECT row_number() OVER () AS line, *, COALESCE(quantity * price, 0) AS value FROM raw_transactions
),
bought AS (SELECT DISTINCT customer_id, stockcode, invoicedate FROM lines WHERE quantity > 0),
matched AS (
  SELECT r.line, p.invoicedate AS purchase FROM (SELECT * FROM lines WHERE quantity < 0) r
  ASOF JOIN bought p ON p.customer_id = r.customer_id AND p.stockcode = r.stockcode AND r.invoicedate >= p.invoicedate
),
credited AS (
  SELECT COALESCE(b.campaign_key, -1) AS campaign_key, l.quantity, l.value, m.line IS NOT NULL AS has_purchase
  FROM lines l LEFT JOIN matched m ON m.line = l.line
  LEFT JOIN bridge b ON b.date_day = CAST(COALESCE(m.purchase, l.invoicedate) AS DATE)
),
sums AS (
  SELECT k.campaign_key,
    COALESCE(sum(CASE WHEN quantity > 0 THEN value END), 0) AS sold,
    COALESCE(sum(CASE WHEN quantity < 0 AND has_purchase THEN -value END), 0) AS matched,
    COALESCE(sum(CASE WHEN quantity < 0 AND NOT has_purchase THEN -value END), 0) AS unmatched
  FROM (SELECT DISTINCT campaign_key FROM bridge UNION ALL SELECT -1) k LEFT JOIN credited o ON o.campaign_key = k.campaign_key GROUP BY 1
)
SELECT s.campaign_key, sold, matched, unmatched, sold - matched - unmatched AS net_value,
  CASE WHEN a.spend_usd <> 0 THEN 0.03 * CAST(sold - matched - unmatched AS DOUBLE) / CAST(a.spend_usd AS DOUBLE) END AS net_roas
FROM sums s LEFT JOIN acc a ON a.campaign_key = s.campaign_key"""

PRODUCTS_BOUGHT_TOGETHER = """WITH held AS (
  SELECT DISTINCT invoice, stockcode AS code FROM raw_transactions
  WHERE invoice IS NOT NULL AND quantity > 0 AND regexp_matches(stockcode, '^[0-9]{5}')
),
n AS (SELECT count(DISTINCT invoice) AS n FROM held),
single AS (SELECT code, count(*) AS c FROM held GROUP BY code),
pairs AS (SELECT a.code AS product_a, b.code AS product_b, count(*) AS baskets FROM held a JOIN held b ON a.invoice = b.invoice AND a.code < b.code GROUP BY ALL)
SELECT product_a, product_b, baskets, CAST(baskets AS DOUBLE) * n / (CAST(a.c AS DOUBLE) * b.c) AS lift
FROM pairs JOIN single a ON a.code = product_a JOIN single b ON b.code = product_b CROSS JOIN n
WHERE baskets * 1000 >= n AND baskets * n > a.c * b.c"""

ACQUISITION_CHANNEL_RETENTION = _BASE + """, bought AS (
  SELECT customer_id, CAST(invoicedate AS DATE) AS day, year(invoicedate) * 12 + month(invoicedate) AS month, quantity * price AS value
  FROM raw_transactions WHERE quantity > 0 AND customer_id IS NOT NULL AND invoicedate IS NOT NULL
),
firsts AS (
  SELECT f.customer_id, f.month, CASE WHEN b.campaign_key IS NULL THEN 'None' ELSE a.channel END AS channel
  FROM (SELECT customer_id, min(day) AS day, min(month) AS month FROM bought GROUP BY 1) f
  LEFT JOIN bridge b ON b.date_day = f.day LEFT JOIN acc a ON a.campaign_key = b.campaign_key
),
grid AS (
  SELECT customer_id, month, channel, CAST(unnest(range((SELECT max(month) FROM bought) - month + 1)) AS INTEGER) AS month_offset FROM firsts
),
activity AS (SELECT customer_id, month, sum(value) AS value FROM bought GROUP BY ALL)
SELECT g.channel, g.month_offset, count(*) AS eligible_customers, count(a.customer_id) AS active_customers,
  CAST(count(a.customer_id) AS DOUBLE) / count(*) AS retention, COALESCE(sum(a.value), 0) AS gross_revenue
FROM grid g LEFT JOIN activity a ON a.customer_id = g.customer_id AND a.month = g.month + g.month_offset GROUP BY ALL"""

CUSTOMER_COUNTRY_HISTORY = f"""WITH spelled AS (
  SELECT lower(trim(country)) AS name, arg_min(trim(country), (-n, trim(country))) AS chosen
  FROM (SELECT trim(country) AS country, count(*) AS n FROM raw_transactions WHERE country IS NOT NULL GROUP BY 1) GROUP BY 1
),
lines AS (
  SELECT customer_id, invoicedate, CAST(invoicedate AS DATE) AS day, chosen AS country, quantity * price AS value
  FROM raw_transactions LEFT JOIN spelled ON name = lower(trim(country)) WHERE customer_id IS NOT NULL
),
last_seen AS (
  SELECT customer_id, day, country FROM lines WHERE day IS NOT NULL AND country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY invoicedate DESC, country) = 1
),
starts AS (
  SELECT * FROM last_seen
  QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY day)
),
periods AS (SELECT *, CAST(lead(day) OVER (PARTITION BY customer_id ORDER BY day) - 1 AS DATE) AS valid_to FROM starts)
SELECT p.customer_id, p.day AS valid_from, p.valid_to, p.country AS customer_country, {_region('p.country')} AS region,
  count(*) AS lines, COALESCE(sum(l.value), 0) AS gross_revenue
FROM periods p JOIN lines l ON l.customer_id = p.customer_id AND l.day >= p.day AND (p.valid_to IS NULL OR l.day <= p.valid_to)
GROUP BY ALL"""

SALES_FACT_BY_MONTH = _BASE + """
SELECT CASE WHEN date_key <> -1 THEN CAST(date_trunc('month', transaction_date) AS DATE) END AS sales_month,
  count(*) AS fact_rows, count(DISTINCT invoice_no) AS invoices, COALESCE(sum(line_revenue), 0) AS gross_revenue
FROM fact_sales GROUP BY 1"""

CUSTOMER_SEGMENTS = """WITH bought AS (
  SELECT customer_id, max(CAST(invoicedate AS DATE)) AS last_day, count(DISTINCT invoice) AS invoices
  FROM raw_transactions WHERE quantity > 0 AND customer_id IS NOT NULL AND invoicedate IS NOT NULL GROUP BY 1
),
net AS (SELECT customer_id, COALESCE(sum(quantity * price), 0) AS net_value FROM raw_transactions GROUP BY 1),
measured AS (
  SELECT customer_id, (SELECT max(last_day) FROM bought) - last_day AS recency_days, invoices, net_value
  FROM bought JOIN net USING (customer_id)
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY net_value) - 1) // count(*) OVER ()
FROM measured"""

CAMPAIGN_PRICE_INDEX = _BASE + """, bought AS (
  SELECT stockcode, quantity, quantity * price AS paid, campaign_key
  FROM raw_transactions LEFT JOIN bridge ON date_day = CAST(invoicedate AS DATE)
  WHERE quantity > 0 AND price > 0 AND regexp_matches(stockcode, '^[0-9]{5}')
),
usual AS (
  SELECT a.campaign_key, b.stockcode, CAST(sum(b.paid) AS DOUBLE) / sum(b.quantity) AS price
  FROM active a JOIN bought b ON b.campaign_key IS DISTINCT FROM a.campaign_key GROUP BY ALL
)
SELECT campaign_key, sum(quantity), sum(paid), sum(quantity * price), CAST(sum(paid) AS DOUBLE) / sum(quantity * price)
FROM bought JOIN usual USING (campaign_key, stockcode) GROUP BY 1"""

CAMPAIGN_OVERLAP_BUDGET_SHIFT = _BASE + f""", days AS (
  SELECT a.campaign_key, a.spend_usd, count(m.date_key) AS planned, count(*) FILTER (priority_rank = 1) AS won,
    count(*) FILTER (priority_rank > 1) AS lost
  FROM acc a LEFT JOIN matches m USING (campaign_key) GROUP BY ALL
)
SELECT campaign_key, spend_usd, planned, won, lost,
  COALESCE({_rdiv('(CAST(spend_usd * 100 AS HUGEINT) * lost)', '(planned * 100)', 100)}, 0), spend_usd > 0 AND lost > 0 AND 2 * lost >= planned
FROM days"""

# Query name -> statement, for every job whose result SQL can state exactly.
BY_QUERY = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.isupper() and isinstance(value, str) and not name.startswith("_")
}
