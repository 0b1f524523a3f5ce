"""The summary views as catalog views, which any session on the same catalog can query.

Each view is one SQL statement that names the folders of one build. Folders
are never changed after a build, so a view shows either the old or the new
build and never rows of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adyield import config

VIEWS = ("sales_with_campaign", "campaign_summary", "channel_summary")


def _rows_of(folders: str | list[str]) -> str:
    """A table as a subquery over its Parquet folders."""
    folders = [folders] if isinstance(folders, str) else folders
    return "(" + " UNION ALL ".join(f"SELECT * FROM parquet.`{f.replace('`', '``')}`" for f in folders) + ")"


def _ratio(num: str, den: str, places: int) -> str:
    """``num / den`` rounded half away from zero on the exact quotient; NULL if ``den`` is 0."""
    scale = 10**places
    units = f"CAST(sign({num}) * sign({den}) AS INT) * ((2 * {scale} * abs({num}) + abs({den})) DIV (2 * abs(nullif({den}, 0))))"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * CAST({1 / scale:.{places}f} AS DECIMAL({places + 1},{places})) AS DECIMAL(18,{places}))"


RATIOS = ", ".join(
    f"{_ratio(num, den, places)} AS {name}"
    for name, num, den, places in (
        ("roas", "total_revenue", "total_spend", 2),
        ("ctr", "total_clicks", "total_impressions", 4),
        ("cpc", "total_spend", "total_clicks", 2),
        ("conversion_rate", "total_conversions", "total_clicks", 4),
    )
)
TOTALS = ", ".join(f"sum({c}) AS total_{c}" for c in ("spend", "revenue", "conversions", "clicks", "impressions"))


def view_statements(folders: dict[str, str | list[str]]) -> dict[str, str]:
    """The query behind each view, over the table folders of one build."""
    sales, bridge, campaigns, perf = (
        _rows_of(folders[t]) for t in ("fact_sales", "bridge_date_to_campaign", "dim_campaign", "fact_campaign_performance")
    )
    credited = f"{perf} p JOIN {campaigns} c ON c.campaign_key = p.campaign_key WHERE p.campaign_key <> {config.UNKNOWN_KEY}"
    return {
        "sales_with_campaign": f"""SELECT s.date_key, s.customer_key, s.product_key,
            coalesce(b.campaign_key, {config.UNKNOWN_KEY}L) AS campaign_key, s.invoice_no, s.quantity, s.unit_price, s.line_revenue
            FROM {sales} s LEFT JOIN {bridge} b ON b.date_key = s.date_key""",
        "campaign_summary": f"""SELECT campaign_key, campaign_name, channel, total_spend, total_revenue, total_conversions,
            total_clicks, total_impressions, {RATIOS}
            FROM (SELECT c.campaign_key, c.campaign_name, c.channel, {TOTALS} FROM {credited}
                  GROUP BY c.campaign_key, c.campaign_name, c.channel)""",
        "channel_summary": f"""SELECT channel, campaigns, total_spend, total_revenue, total_conversions, {RATIOS}
            FROM (SELECT c.channel, count(DISTINCT c.campaign_key) AS campaigns, {TOTALS} FROM {credited} GROUP BY c.channel)""",
    }


def publish_views(spark: SparkSession, folders: dict[str, str | list[str]], database: str = "marketing") -> list[str]:
    """Store the three views in a catalog database, replacing those of an earlier build; returns their qualified names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, statement in view_statements(folders).items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {statement}")
        names.append(f"{database}.{name}")
    return names


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows that a new session, which made none of the views, reads from each."""
    other = spark.newSession()
    counts = [(name.split(".")[-1], other.table(name).count()) for name in names]
    return spark.createDataFrame(counts, "view_name string, row_count long")
