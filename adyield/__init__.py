"""adyield: campaign return-on-ad-spend analytics on Apache Spark.

The package turns retail transaction lines, a campaign list and a daily
cost-per-click / click-through-rate feed into a small star schema, credits
each day's sales to the campaign that owns the day, spreads budgets over the
days a campaign owns, and reports ROAS, CTR, CPC and conversion rate with
rankings, trends, a funnel, break-even and data-quality checks.

Layout:

* ``sources``   - declared input schemas, validated readers, table publishing.
* ``functions`` - column-level helpers (exact decimal rounding, regions,
  calendar attributes, hashed stand-in rates).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - end-to-end jobs: the warehouse build and one entry point per
  report, each taking ``(spark, folder)``.
* ``streaming`` - Structured Streaming versions of the landing, daily sales,
  performance and rate-upsert jobs.
"""

__version__ = "0.1.0"
