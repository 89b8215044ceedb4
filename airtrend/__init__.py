"""airtrend: daily environmental observations on Spark.

Loads whitespace feeds, CSV exports and weather API replies into typed
tables, deduplicates and merges corrections incrementally, and keeps monthly
statistics, day-over-day and week-over-week changes and long-term trends
current for many series at once.

Layout:
    functions/  Column expressions (percent change, unit conversion, dates, text).
    sources/    Readers and writers (landing objects, feeds, CSV, replies, tables).
    operators/  DataFrame -> DataFrame building blocks (winners, merges, windows, stats).
    plans/      End-to-end jobs: ``job(spark, tables_dir, ...) -> DataFrame``.
    streaming/  Structured Streaming jobs (change stream, incremental refresh).
"""

__version__ = "0.1.0"
