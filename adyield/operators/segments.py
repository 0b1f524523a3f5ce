"""Customers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.operators.dimensions import dense_keys
from adyield.session import checkpointed

SCORES = 5
# Measure (greater is better) -> score column.
MEASURES = {"-recency_days": "recency_score", "invoices": "frequency_score", "net_value": "value_score"}


def customer_totals(raw: DataFrame) -> DataFrame:
    """``last_day``, ``invoices`` and ``net_value`` of every customer with a purchase.

    Lines are summed per customer and invoice first, so a customer with a
    large share of all lines is spread over its invoices.
    """
    bought = (F.col("quantity") > 0) & F.col("invoicedate").isNotNull()
    value = (F.col("quantity") * F.col("price")).cast("decimal(20,4)")
    invoices = raw.where("customer_id IS NOT NULL").groupBy("customer_id", "invoice").agg(
        F.max(F.when(bought, F.to_date("invoicedate"))).alias("last_day"), F.sum(value).alias("value")
    )
    totals = invoices.groupBy("customer_id").agg(
        F.max("last_day").alias("last_day"),
        F.count(F.when(F.col("last_day").isNotNull(), F.col("invoice"))).alias("invoices"),
        F.coalesce(F.sum("value"), F.lit(Decimal(0))).cast("decimal(30,4)").alias("net_value"),
    )
    return totals.where("last_day IS NOT NULL")


def _score_limits(customers: DataFrame, n: int) -> dict[str, list[Decimal]]:
    """Per measure, the values that a customer must exceed for each score above 1.

    A score of 1 + k takes at least k / 5 of all customers to be strictly
    worse, so its limit is the value at that place in ascending order. All
    measures are put in one order, one after the other.
    """
    values = F.explode(F.array(*(
        F.struct(F.lit(i).alias("measure"), F.expr(m).cast("decimal(30,4)").alias("value")) for i, m in enumerate(MEASURES)
    )))
    # The customer id parts equal values, which may be most of them.
    placed = dense_keys(
        customers.select("customer_id", values.alias("v")).select("customer_id", "v.*"),
        [F.col("measure"), F.col("value"), F.col("customer_id")], "place",
    )
    wanted = [i * n - (-k * n // SCORES) for i in range(len(MEASURES)) for k in range(1, SCORES)]
    # Among fewer than five customers, several scores share a limit.
    found = {r.place: r.value for r in placed.where(F.col("place").isin(wanted)).collect()}
    each = SCORES - 1
    return {m: [found[p] for p in wanted[i * each : (i + 1) * each]] for i, m in enumerate(MEASURES)}


def customer_segments(raw: DataFrame) -> DataFrame:
    """Recency, frequency and value of every customer with a purchase, each with a score from 1 to 5 (best).

    Equal values always get equal scores. ``net_value`` takes returns and
    undated lines into account; purchases need a date.
    """
    customers = checkpointed(customer_totals(raw))
    n, newest = customers.agg(F.count("*"), F.max("last_day")).first()
    customers = customers.withColumn("recency_days", F.datediff(F.lit(newest).cast("date"), "last_day"))
    limits = _score_limits(customers, n) if n else dict.fromkeys(MEASURES, [])

    def score(measure: str) -> Column:
        return sum(((F.expr(measure) > F.lit(limit)).cast("int") for limit in limits[measure]), F.lit(1))

    return customers.select(
        "customer_id", "recency_days", "invoices", "net_value", *(score(m).alias(name) for m, name in MEASURES.items())
    )
