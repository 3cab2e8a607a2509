"""tillflow: retail analytics and sales forecasting on Spark.

The package maps point-of-sale source tables onto a canonical retail schema,
computes revenue, store, profit and customer reports, builds leakage-free
time-series features, fits and compares forecasting models over many store and
product series, and grades tables of assistant answers against facts computed
from the data.  Every job is a lazy DataFrame plan; actions happen only where a
job must write a table.

Layout:

* ``functions``  column expressions shared by all jobs (time parsing, rounding,
  text helpers, exact distributed quantiles)
* ``sources``    reading raw tables, JDBC and CSV, canonical ingest, catalog
* ``operators``  DataFrame to DataFrame building blocks (cleaning, labels,
  enrichment, features, series, splits, models)
* ``plans``      the jobs themselves: functions of ``(spark, source_dir)`` that
  read the source tables and return the report DataFrame
* ``streaming``  Structured Streaming loads and incremental merges
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
