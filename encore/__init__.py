"""encore: a Spark-native music-listening warehouse.

Turns raw JSON activity logs and song-catalogue files into typed staging
tables and a star schema (one song-play fact, four dimensions), and runs
quality checks, incremental merges, streaming ingest and listening analytics
over them.  Every job is a DataFrame plan: Catalyst and AQE choose joins,
prune columns and push filters; Python only ever runs as small Arrow-batched
helpers.

Layout:
  schemas     declared table schemas, widths, keys and sort keys
  session     a tuned SparkSession and the shared scratch folder
  functions/  column expressions (time parts, JSON value coercion)
  sources/    readers for raw files and stored tables, the warehouse folder
  operators/  reusable DataFrame operators (star builders, keys, checks, ...)
  plans/      jobs that read a folder of tables and compose operators
  streaming/  Structured Streaming versions of the ingest and rollups
"""

__version__ = "0.1.0"
