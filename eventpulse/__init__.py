"""eventpulse: product analytics for feed and messenger event logs on Apache Spark.

The package turns raw event tables into daily KPI reports, 15-minute metric
monitors with anomaly detectors, A/A and A/B experiment statistics and
masked cross-validation scores.  Every job is a DataFrame plan: Catalyst
prunes columns and pushes date filters into the Parquet scan, aggregations
run partial-then-final, and nothing is gathered on the Spark driver.

Layout:
  sources    table schemas, readers, ad-hoc SQL and sinks
  functions  column expressions (slots, rounding, deviations, hashing, p-values)
  operators  reusable DataFrame operators (filters, windows, ranks, reshaping)
  plans      the analytics jobs built from them
  streaming  Structured Streaming versions of the slot, daily and alert jobs
  jobs       ready-to-run entry points taking (spark, data_dir)
"""

__version__ = "0.1.0"
