"""Scheduled refresh jobs: apply pending staging changes and keep analytics current."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.plans.common import inputs, job_store
from airtrend.plans.ingest import load_new_files
from airtrend.schemas import HARMONIZED_COLUMNS, STAGING_SCHEMA
from airtrend.sources.runs import Run
from airtrend.sources.tables import TableStore
from airtrend.streaming import derived, refresh
from airtrend.streaming.changes import staging_stream

UPDATE_TASK = "daily_update"


def _tables(spark, tables_dir, store, *analytics: str) -> refresh.RefreshTables:
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    tables = refresh.RefreshTables(job_store(spark, store))
    refresh.initialize(spark, tables, harmonized, (derived.MONTHLY, *analytics))
    return tables


def apply_changes(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The update procedure for one batch holding all of staging; one row of counts.

    The batch is merged into the store's harmonized table, which starts as a
    copy of the input (quarantine, winners, merge by day, renormalize, touched
    year partitions only); the counts describe the batch against the target as
    it was, so applying the same batch again inserts nothing.
    """
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    tables = _tables(spark, tables_dir, store)
    counts = refresh.batch_counts(staging, tables.read_target(spark))
    written = tables.analytics().replace(counts, "apply_changes_counts")
    # The time numbers this batch above those of earlier calls.
    refresh.apply_batch(staging, time.time_ns() // 1000, tables, "single batches")
    return written


def _run(spark, tables_dir, store, *analytics: str, max_files_per_trigger=None) -> refresh.RefreshTables:
    tables = _tables(spark, tables_dir, store, *analytics)
    stream = staging_stream(spark, tables_dir, max_files_per_trigger)
    refresh.run_refresh(spark, stream, tables, tables.store.within("_checkpoints").path("refresh"))
    return tables


def incremental_refresh(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One scheduled firing: merge everything pending in staging, then stop.

    Returns the harmonized table as the refresh leaves it. With the same store,
    the next firing goes on from there and merges only rows appended since.
    """
    tables = _run(spark, tables_dir, store, max_files_per_trigger=max_files_per_trigger)
    return tables.read_target(spark).select(*HARMONIZED_COLUMNS)


def refresh_analytics(spark: SparkSession, tables_dir: str, store: TableStore | None = None
                      ) -> DataFrame:
    """Monthly statistics kept current by the refresh (touched months recomputed only)."""
    monthly = _run(spark, tables_dir, store).analytics().read(spark, derived.MONTHLY)
    return monthly.select("site_code", "year", "month", "avg_co2", "max_co2", "min_co2",
                          F.col("n_rows").alias("n_days"))


def refresh_daily_changes(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Daily and weekly changes per site, kept current by the refresh.

    A correction reaches its own day and the days one and seven later.
    """
    tables = _run(spark, tables_dir, store, derived.DAILY)
    return tables.analytics().read(spark, derived.DAILY).select(*derived.DAILY_COLUMNS)


def refresh_trend(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Annual means, their changes and slopes per site, kept current by the refresh.

    Only the readings of site-years that a merge changed are averaged again.
    """
    return _run(spark, tables_dir, store, derived.TREND).analytics().read(spark, derived.TREND)


def scheduled_update(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """One daily firing as a whole: load new files, merge, update all analytics, log the run.

    New and replaced files are appended to the store's staging table once. All
    loads above the last merged one are then merged. Either step can be stopped and
    run again: it has changed all its tables or none. Returns the harmonized table.
    """
    landed, staging = inputs(spark, tables_dir, "landed_files", "co2_staging")
    tables = _tables(spark, tables_dir, store, derived.DAILY, derived.TREND)
    raw = tables.store.within("raw")
    run = Run(spark, tables.store, UPDATE_TASK)
    try:
        if not raw.exists(spark, "co2_staging"):
            raw.replace(staging.select(*STAGING_SCHEMA.fieldNames()), "co2_staging")
        loaded = load_new_files(spark, landed, raw)
        merged = tables.store.note(spark, "merged from loads") or 0
        pending = raw.read(spark, "co2_staging").where(F.col("load_id") > merged)
        last = pending.agg(F.max("load_id")).first()[0]
        if last is not None:
            refresh.apply_batch(pending, last, tables, "loads")
        run.succeeded(tables.store, loaded, 0)
    except Exception as error:
        run.failed(error)
        raise
    return tables.read_target(spark).select(*HARMONIZED_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (registered as views) that state what
# the tables hold after all of staging has been merged.

_MERGED_CTE = """
WITH w AS (
  SELECT site_code, year, month, day, decimal_date, co2_emission FROM co2_staging
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_code, year, month, day
                             ORDER BY load_id DESC, co2_emission DESC NULLS LAST, decimal_date DESC NULLS LAST) = 1),
m AS (
  SELECT t.site_code, t.year, t.month, t.day, t.decimal_date,
         CASE WHEN w.site_code IS NULL THEN t.co2_emission ELSE w.co2_emission END AS co2_emission,
         CASE WHEN w.site_code IS NULL THEN t.normalized_co2 ELSE w.co2_emission / 400.0 END AS normalized_co2
  FROM co2_harmonized t LEFT JOIN w
    ON t.site_code = w.site_code AND t.year = w.year AND t.month = w.month AND t.day = w.day
  UNION ALL
  SELECT w.*, w.co2_emission / 400.0 FROM w ANTI JOIN co2_harmonized t USING (site_code, year, month, day))
"""

INCREMENTAL_REFRESH_SQL = _MERGED_CTE + "SELECT * FROM m"

REFRESH_ANALYTICS_SQL = _MERGED_CTE + """
SELECT site_code, year, month, avg(co2_emission) AS avg_co2, max(co2_emission) AS max_co2,
       min(co2_emission) AS min_co2, count(*) AS n_days
FROM m GROUP BY site_code, year, month
"""

_MERGED_DAILY_CTE = _MERGED_CTE + """
, d AS (
  SELECT site_code, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, avg(co2_emission) AS value
  FROM m WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2 HAVING date IS NOT NULL)
"""

REFRESH_DAILY_CHANGES_SQL = _MERGED_DAILY_CTE + """
SELECT d.site_code, d.date, d.value, d.value - b.value AS daily_change,
       CASE WHEN b.value <> 0 THEN (d.value - b.value) / b.value * 100 END AS daily_pct_change,
       CASE WHEN k.value <> 0 THEN (d.value - k.value) / k.value * 100 END AS weekly_pct_change
FROM d LEFT JOIN d b ON b.site_code = d.site_code AND b.date = d.date - 1
       LEFT JOIN d k ON k.site_code = d.site_code AND k.date = d.date - 7
"""

REFRESH_TREND_SQL = _MERGED_DAILY_CTE + """
, a AS (SELECT site_code, CAST(year(date) AS INTEGER) AS year, avg(value) AS annual_mean,
               count(*) AS n_days FROM d WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT a.site_code, a.year, a.annual_mean, a.n_days, a.annual_mean - p.annual_mean AS change_from_prev,
       regr_slope(a.annual_mean, a.year) OVER (PARTITION BY a.site_code) AS slope_per_year
FROM a LEFT JOIN a p ON p.site_code = a.site_code AND p.year = a.year - 1
"""
