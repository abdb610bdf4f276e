"""Retail demand and promotion analytics on Spark.

The package turns a daily calendar, wide daily unit sales and weekly shelf prices into a
department x store x week panel, profiles it, derives lag features, fits and compares
regressors on time-ordered folds and forecasts discount scenarios, all as DataFrame jobs.

Layout:
    sources    table readers, schemas and versioned table storage
    functions  reusable column expressions (week start, safe logs, buckets, moments)
    operators  DataFrame -> DataFrame building blocks grouped by topic
    plans      whole jobs over a folder of input tables, each taking (spark, root)
    streaming  Structured Streaming jobs over the point-of-sale feed
"""

__version__ = "0.1.0"
