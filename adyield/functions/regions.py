"""Marketing region of a ship-to country.

Matching is exact: case and blanks count, so ' France' and 'france' fall to
'Other' along with NULL and every unlisted country.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country -> region rollup used by the customer dimension.
UK_COUNTRY = "United Kingdom"
EUROPE_NON_UK_COUNTRIES = (
    "France", "Germany", "Spain", "Italy", "Netherlands", "Belgium",
    "Portugal", "Austria", "Switzerland", "Sweden", "Norway",
    "Finland", "Denmark", "Greece", "Ireland", "Poland", "Czech Republic",
)
NORTH_AMERICA_COUNTRIES = ("USA", "Canada")

UK_REGION = "UK"
EUROPE_NON_UK_REGION = "Europe (non-UK)"
NORTH_AMERICA_REGION = "North America"
OTHER_REGION = "Other"


def region_of(country: Column | str) -> Column:
    """Region label of a country column."""
    c = F.col(country) if isinstance(country, str) else country
    return (
        F.when(c == UK_COUNTRY, F.lit(UK_REGION))
        .when(c.isin(*EUROPE_NON_UK_COUNTRIES), F.lit(EUROPE_NON_UK_REGION))
        .when(c.isin(*NORTH_AMERICA_COUNTRIES), F.lit(NORTH_AMERICA_REGION))
        .otherwise(F.lit(OTHER_REGION))
    )
