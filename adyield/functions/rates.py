"""Repeatable stand-in cost-per-click and click-through-rate values.

When no rate feed is available each campaign day draws a CPC on the grid
0.50, 0.51, .., 2.50 and a CTR on 0.0100, 0.0101, .., 0.0400 from a hash of
(seed, tag, campaign, day). The draw depends only on those values, so it is
the same on every rebuild, partitioning and engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid sizes: 201 CPC steps of 0.01 from 0.50, 301 CTR steps of 0.0001 from 0.0100.
CPC_STEPS = 201
CTR_STEPS = 301


def rate_hash(seed: str, tag: str, campaign_key: Column, day: Column) -> Column:
    """First 8 hex digits of md5('seed|tag|key|yyyy-MM-dd') as an unsigned integer."""
    text = F.concat_ws(
        "|",
        F.lit(seed),
        F.lit(tag),
        campaign_key.cast("string"),
        F.date_format(day, "yyyy-MM-dd"),
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hashed_cpc(seed: str, campaign_key: Column, day: Column) -> Column:
    steps = F.pmod(rate_hash(seed, "cpc", campaign_key, day), F.lit(CPC_STEPS)) + 50
    return (steps.cast("decimal(10,0)") / 100).cast("decimal(8,2)")


def hashed_ctr(seed: str, campaign_key: Column, day: Column) -> Column:
    steps = F.pmod(rate_hash(seed, "ctr", campaign_key, day), F.lit(CTR_STEPS)) + 100
    return (steps.cast("decimal(10,0)") / 10000).cast("decimal(8,4)")
