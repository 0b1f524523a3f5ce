"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def products_bought_together(raw: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of product codes in at least one of ``one_in`` baskets and more often than chance.

    A basket is an invoice with the codes of its purchased lines; charges,
    whose codes don't start with five digits, are left out. ``lift`` compares
    the baskets with both codes to what independent purchases would give.

    Only codes that are frequent themselves can be in a frequent pair. There
    are at most ``one_in`` times as many of them as codes in an average
    basket, whatever the number of lines. Pairs are formed from these alone,
    one code of a basket at a time, so a basket of thousands of codes is never
    expanded at once. Until they are counted, codes are known by their number
    in order, which takes a fraction of the room and time of text.
    """
    bought = raw.where(
        F.col("invoice").isNotNull() & (F.col("quantity") > 0) & F.col("stockcode").rlike("^[0-9]{5}")
    ).select("invoice", F.col("stockcode").alias("code")).distinct()
    n = bought.select("invoice").distinct().count()
    frequent = bought.groupBy("code").agg(F.count("*").alias("held")).where(F.col("held") * one_in >= n)
    numbered = frequent.withColumn("number", F.row_number().over(Window.orderBy("code")))
    codes = bought.join(F.broadcast(numbered), "code").groupBy("invoice").agg(F.sort_array(F.collect_list("number")).alias("codes"))
    lower = codes.where(F.size("codes") > 1).select("codes", F.posexplode("codes").alias("at", "a"))
    pairs = lower.select("a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.count("*").alias("baskets")).where(F.col("baskets") * one_in >= n)
    for side in ("a", "b"):
        named = numbered.select(F.col("number").alias(side), F.col("code").alias(f"product_{side}"), F.col("held").alias(f"held_{side}"))
        together = together.join(named, side)
    whole = [F.col(c).cast("decimal(19,0)") for c in ("baskets", "held_a", "held_b")]
    return together.where(whole[0] * F.lit(n).cast("decimal(19,0)") > whole[1] * whole[2]).select(
        "product_a", "product_b", "baskets",
        (F.col("baskets").cast("double") * n / (F.col("held_a").cast("double") * F.col("held_b"))).alias("lift"),
    )
