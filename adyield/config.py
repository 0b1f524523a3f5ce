"""Default parameters of the warehouse build.

Every value here is a default argument somewhere else; callers can override
each one per call.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

# Standard calendar: 1,500 consecutive days starting 2009-01-01 (ends 2013-02-08).
CALENDAR_START = _dt.date(2009, 1, 1)
CALENDAR_DAYS = 1500

# Share of a campaign day's gross revenue and orders credited to the campaign.
ATTRIBUTION_RATE = Decimal("0.03")

# Seed of the hashed stand-in CPC / CTR values used when no rate feed is given.
DEFAULT_RATE_SEED = "42"

# Key, name and channel of the dimension row that absorbs failed lookups.
UNKNOWN_KEY = -1
UNKNOWN_CAMPAIGN_NAME = "Unknown / No Campaign"
UNKNOWN_CAMPAIGN_CHANNEL = "None"
UNKNOWN_PRODUCT_DESCRIPTION = "Unknown Product"
UNKNOWN_CUSTOMER_COUNTRY = "Unknown"
UNKNOWN_REGION = "Unknown"

# Expected ranges of the campaign ratios, used by the health checks.
ROAS_RANGE = (Decimal("1.7"), Decimal("6.8"))
CTR_RANGE = (Decimal("0.01"), Decimal("0.04"))
CPC_RANGE = (Decimal("0.50"), Decimal("2.50"))

# Load-time cutoff of the "before" build in the late-row restatement report.
RESTATEMENT_CUTOFF = "2013-01-01 00:00:00"

# Day from which the audience report looks ahead.
SCORING_DAY = _dt.date(2012, 10, 1)

# Rows of the seven warehouse tables, in reporting order.
WAREHOUSE_TABLES = (
    "fact_sales",
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_campaign",
    "bridge_date_to_campaign",
    "fact_campaign_performance",
)


def calendar_end(start: _dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> _dt.date:
    """Last day of a calendar of ``days`` days from ``start``."""
    return start + _dt.timedelta(days=days - 1)
