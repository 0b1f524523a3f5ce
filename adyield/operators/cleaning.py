"""Cleaning of raw transaction lines before the warehouse uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.operators.sales import sized_broadcast
from adyield.sources import schemas

# A line without one of these cannot be used; the first one missing is the reason.
REQUIRED = ("invoice", "stockcode", "quantity", "invoicedate", "price")


def country_spellings(raw: DataFrame) -> DataFrame:
    """Spellings of a country that are replaced, with the one on most lines (ties: the lowest).

    Spellings belong together if they differ in letter case and outer spaces only.
    """
    counted = raw.where("country IS NOT NULL").groupBy(F.trim("country").alias("spelling")).agg(F.count("*").alias("lines"))
    best = counted.groupBy(F.lower("spelling").alias("name")).agg(F.min(F.struct(-F.col("lines"), "spelling"))["spelling"].alias("chosen"))
    return counted.join(best, F.lower("spelling") == F.col("name")).where("spelling <> chosen").select("spelling", "chosen")


def clean_lines(raw: DataFrame) -> DataFrame:
    """Raw lines in one spelling, with the ``reason`` to set a line aside (NULL for usable ones).

    Outer spaces go from invoice, code and country, codes become upper case,
    and countries get their most frequent spelling. Other values stay.
    """
    spellings = country_spellings(raw)
    lines = raw.withColumns({
        "invoice": F.trim("invoice"), "stockcode": F.upper(F.trim("stockcode")), "country": F.trim("country"),
    }).join(sized_broadcast(spellings, spellings.count()), F.col("country") == F.col("spelling"), "left")
    reason = F.coalesce(*[F.when(F.col(c).isNull(), f"no {c}") for c in REQUIRED])
    return lines.withColumn("country", F.coalesce("chosen", "country")).withColumn("reason", reason).select(*raw.columns, "reason")


def single_lines(usable: DataFrame) -> DataFrame:
    """One row for each set of lines equal in all but their load time: the earliest, with the number of ``copies``."""
    return usable.groupBy(*schemas.RAW_SOURCE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"), F.count("*").alias("copies"))


def quarantine(cleaned: DataFrame, single: DataFrame) -> DataFrame:
    """Lines set aside and surplus repeats, each with its reason and the number of ``lines`` it stands for."""
    columns = [f.name for f in schemas.RAW_TRANSACTIONS.fields]
    unusable = cleaned.where("reason IS NOT NULL").select(*columns, "reason", F.lit(1).cast("long").alias("lines"))
    surplus = single.where("copies > 1").select(*columns, F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("lines"))
    return unusable.unionByName(surplus)
