"""Which customers are likely to buy soon."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["recency", "buying_days", "recent_days", "year_days", "same_season", "tenure"]


def buying_days(raw: DataFrame) -> DataFrame:
    """The days on which each known customer bought something."""
    bought = raw.where("quantity > 0 AND customer_id IS NOT NULL AND invoicedate IS NOT NULL")
    return bought.select("customer_id", F.to_date("invoicedate").alias("day")).distinct()


def buying_habits(days: DataFrame, on: _dt.date, ahead: int) -> DataFrame:
    """Habits before the day ``on`` of customers who had bought by then, and whether they ``bought`` in the ``ahead`` days from it.

    Numbers of days are whole powers of two, so that many customers share the
    same habits.
    """
    ago = F.datediff(F.lit(on), "day")
    past = ago > 0
    counts = {
        "recency": F.min(F.when(past, ago)),
        "buying_days": F.count_if(past),
        "recent_days": F.count_if(past & (ago <= ahead)),
        "year_days": F.count_if(past & (ago <= 365)),
        "same_season": F.count_if((ago <= 365) & (ago > 365 - ahead)),
        "tenure": F.max(ago),
    }
    habits = days.where(ago > -ahead).groupBy("customer_id").agg(
        *[F.floor(F.log2(n + 1)).cast("double").alias(name) for name, n in counts.items()], F.max(~past).alias("bought")
    )
    return habits.where("recency IS NOT NULL")


def audience_scores(raw: DataFrame, on: _dt.date, ahead: int = 90) -> DataFrame:
    """Each earlier customer's chance of buying in the ``ahead`` days from ``on``, and whether they did.

    The model learns from the latest period of that length before ``on`` and
    from the same season a year earlier; nothing from ``on`` or later enters a
    score. Customers with equal habits are one weighted row in fitting, so the
    rows to learn from stay few whatever the number of customers, and their
    order is fixed, so runs agree. Without both outcomes to learn from,
    everyone scores 0.5.
    """
    days = buying_days(raw)
    habits = buying_habits(days, on, ahead)
    earlier = days.where(F.col("day") < F.lit(on))
    periods = [buying_habits(earlier, on - _dt.timedelta(days=back), ahead) for back in (ahead, 365)]
    seen = periods[0].unionByName(periods[1]).groupBy(*FEATURES, F.col("bought").cast("double").alias("label"))
    examples = seen.agg(F.count("*").cast("double").alias("weight")).repartition(1).sortWithinPartitions(*FEATURES, "label").cache()
    try:
        if examples.select("label").distinct().count() < 2:
            return habits.select("customer_id", F.lit(0.5).alias("score"), "bought")
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LogisticRegression(weightCol="weight", regParam=0.001).fit(vectors.transform(examples))
    finally:
        examples.unpersist()
    scored = model.transform(vectors.transform(habits))
    return scored.select("customer_id", F.round(vector_to_array("probability")[1], 6).alias("score"), "bought")
