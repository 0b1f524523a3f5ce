"""Declared schemas of the three inputs and of the built tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The eight columns a source line carries; loaded_at is landing metadata.
RAW_SOURCE_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields if f.name != "loaded_at"]

CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_key", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("spend_usd", T.DecimalType(18, 2)),
    ]
)

DAILY_RATES = T.StructType(
    [
        T.StructField("campaign_key", T.LongType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("cpc", T.DecimalType(8, 2)),
        T.StructField("ctr", T.DecimalType(8, 4)),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

INPUT_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS,
    "campaigns": CAMPAIGNS,
    "daily_rates": DAILY_RATES,
}

DIM_DATE = "date_key bigint, date_day date, year int, quarter int, month int, month_name string, day int, day_of_week_num int, day_of_week_name string, is_weekend boolean"
DIM_CUSTOMER = "customer_key bigint, customer_id bigint, customer_country string, region string"
DIM_PRODUCT = "product_key bigint, stock_code string, description string"
FACT_SALES = "date_key bigint, customer_key bigint, product_key bigint, invoice_no string, quantity bigint, unit_price decimal(18,4), line_revenue decimal(20,4)"
BRIDGE = "date_key bigint, date_day date, campaign_key bigint"
FACT_CAMPAIGN_PERFORMANCE = "campaign_key bigint, date_key bigint, date_day date, spend decimal(18,2), revenue decimal(18,2), conversions bigint, clicks bigint, impressions bigint"
