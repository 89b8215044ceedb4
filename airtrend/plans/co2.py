"""CO2 jobs: harmonize, aggregate, deduplicate, merge and audit the readings.

Inputs are the staging table (every loaded CSV row, append-only), the
harmonized table (one row per site-day, plus the normalized measure) and the
run log. Each job writes the table its step owns and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airtrend.functions.dates import calendar_date
from airtrend.functions.scalar import to_ppm, unit_factor
from airtrend.operators import daily as daily_ops
from airtrend.operators import merge as merge_ops
from airtrend.operators import stats as stats_ops
from airtrend.operators.guards import require_unique
from airtrend.operators.ranking import recent_runs as recent_runs_op
from airtrend.operators.winners import STAGING_KEYS, latest_per_key, staging_winners
from airtrend.plans.common import inputs, job_store
from airtrend.schemas import DAILY_CO2_SCHEMA, HARMONIZED_COLUMNS
from airtrend.sources.runs import run_log
from airtrend.sources.tables import TableStore

SITE = ["site_code"]
REFERENCE_PPM = 400.0


# ---------------------------------------------------------------- analytics

def monthly_stats(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Mean, highest and lowest reading of each month per site (flagship).

    Reads the harmonized table and replaces the monthly analytics table.
    """
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    stats = stats_ops.monthly_stats(harmonized, SITE)
    return job_store(spark, store).within("analytics").replace(stats, "monthly_co2")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per site in staging and in the harmonized table, for monitoring."""
    staging, harmonized = inputs(spark, tables_dir, "co2_staging", "co2_harmonized")
    return stats_ops.row_counts({"staging_rows": staging, "harmonized_rows": harmonized},
                                "site_code")


def consistency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: null keys, impossible dates, repeated keys and rows, null and zero measures."""
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    return stats_ops.consistency_report(staging)


def _daily(harmonized: DataFrame) -> DataFrame:
    return daily_ops.daily_values(harmonized, SITE)


def long_term_trend(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Annual mean, change from the previous year and slope per site."""
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    trend = stats_ops.annual_trend(_daily(harmonized), SITE)
    return job_store(spark, store).within("analytics").replace(trend, "long_term_trend")


def daily_percent_change(spark: SparkSession, tables_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Percent change of each site's daily value from the calendar day before."""
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    out = daily_ops.percent_change(_daily(harmonized), SITE, days=1).select(
        "site_code", "date", "value", "prev_value", "pct_change")
    return job_store(spark, store).within("analytics").replace(out, "daily_percent_change")


def weekly_percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change of each site's daily value from seven calendar days earlier."""
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    out = daily_ops.percent_change(_daily(harmonized), SITE, days=7, prev="week_ago_value")
    return out.select("site_code", "date", "value", "week_ago_value", "pct_change")


def daily_percent_change_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change from each site's previous observed day, stepping over gaps."""
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    out = daily_ops.percent_change(_daily(harmonized), SITE, basis="observation")
    return out.select("site_code", "date", "value", "prev_date", "prev_value", "pct_change")


def daily_change(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Fill the date-keyed table: daily concentration and change from the day before.

    The table is created in the environment's namespace if missing; its
    contents are replaced, and a second row for a (site_code, date) aborts
    the write.
    """
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    daily = daily_ops.daily_values(harmonized, SITE, out="co2_ppm")
    out = daily_ops.daily_change(daily, SITE, value="co2_ppm").select(
        "site_code", "date", "co2_ppm", "daily_change")
    target = job_store(spark, store).within("harmonized")
    target.ensure(spark, "daily_co2", DAILY_CO2_SCHEMA)
    return target.replace(require_unique(out, ["site_code", "date"]), "daily_co2")


def clean_monthly_stats_ppm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statistics per site from the latest reading per real day, in ppm."""
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    dated = staging.where(calendar_date().isNotNull())
    winners = staging_winners(dated)
    ppm = winners.withColumn("ppm", to_ppm(F.col("co2_emission"), F.col("unit")))
    return ppm.groupBy("site_code", "year", "month").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("ppm").alias("n_values"),
        F.avg("ppm").alias("avg_ppm"),
        F.max("ppm").alias("max_ppm"),
        F.min("ppm").alias("min_ppm"))


def convert_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging measurement in ppm, whatever unit its load declared."""
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    factor = unit_factor(F.col("unit"))
    return staging.select("load_id", "site_code", "year", "month", "day", "co2_emission", "unit",
                          (F.col("co2_emission") * factor).alias("value_ppm"),
                          factor.isNotNull().alias("unit_known"))


# ---------------------------------------------------------------- cleaning

def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staging reading per site and day: the one from the latest load."""
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    return staging_winners(staging).select(
        "site_code", "year", "month", "day", "decimal_date", "co2_emission", "unit", "load_id")


def correction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-days whose value changed between loads, with first and latest value."""
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    keyed = staging.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                          & F.col("day").isNotNull())
    v = F.col("co2_emission")
    # A day's few loads and values are collected beside its first and latest reading, so rows are shuffled once.
    # Zero has one sign in the set; null and not-a-number count as one value each.
    numbers = F.collect_set(F.when(~F.isnan(v), v + 0.0))
    per_day = keyed.groupBy(*STAGING_KEYS).agg(
        F.size(F.collect_set("load_id")).alias("n_loads"),
        (F.size(numbers) + F.max(v.isNull().cast("int")) + F.max(F.coalesce(F.isnan(v), F.lit(False)).cast("int"))).alias("n_values"),
        # Lowest load; within it the larger value first, null last.
        F.min(F.struct(F.col("load_id"), v.isNull(), -v, v.alias("v"))).alias("first"),
        # Highest load; within it the larger value first, null last.
        F.max(F.struct(F.col("load_id"), v.isNotNull(), v.alias("v"))).alias("latest"))
    return per_day.where(F.col("n_values") > 1).select(
        *STAGING_KEYS, F.col("first.v").alias("first_value"), F.col("latest.v").alias("latest_value"),
        F.col("n_loads").cast("long").alias("n_loads"), F.col("n_values").cast("long").alias("n_values"))


def normalized_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonized rows whose normalized value is missing, stale or orphaned."""
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    return merge_ops.normalized_audit(harmonized, REFERENCE_PPM)


# ---------------------------------------------------------------- building

def harmonize(staging: DataFrame, reference: float = REFERENCE_PPM) -> DataFrame:
    """Staging rows as harmonized rows: reading columns plus the normalized measure."""
    picked = staging.select("site_code", "year", "month", "day", "decimal_date", "co2_emission")
    return merge_ops.with_normalized(merge_ops.add_column(picked, "normalized_co2", "double"),
                                     reference)


def harmonized_build(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the harmonized table with every staging row, normalized against 400."""
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    target = job_store(spark, store).within("harmonized")
    return target.replace(harmonize(staging), "co2_harmonized", ["year"]).select(*HARMONIZED_COLUMNS)


def full_rebuild(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                 env: str = "dev") -> DataFrame:
    """Rebuild the harmonized and monthly tables of one environment from staging."""
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    base = job_store(spark, store, env).for_env(env)
    harmonized = base.within("harmonized").replace(harmonize(staging), "co2_harmonized", ["year"])
    stats = stats_ops.monthly_stats(harmonized, SITE)
    return base.within("analytics").replace(stats, "monthly_co2")


def _stored_target(spark, tables_dir, store) -> tuple[TableStore, DataFrame]:
    """The store and its harmonized table; one that has none yet starts with the input."""
    target = job_store(spark, store).within("harmonized")
    if target.exists(spark, "co2_harmonized"):
        return target, target.read(spark, "co2_harmonized")
    return target, inputs(spark, tables_dir, "co2_harmonized")[0]


def normalize_column(spark: SparkSession, tables_dir: str, reference: float = REFERENCE_PPM,
                     store: TableStore | None = None) -> DataFrame:
    """Recompute normalized_co2 = co2_emission / reference and write the table back."""
    target, harmonized = _stored_target(spark, tables_dir, store)
    out = merge_ops.with_normalized(harmonized.select(*HARMONIZED_COLUMNS), reference)
    return target.replace(out, "co2_harmonized", ["year"]).select(*HARMONIZED_COLUMNS)


def insert_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append staging readings through a column subset; decimal_date stays null."""
    harmonized, staging = inputs(spark, tables_dir, "co2_harmonized", "co2_staging")
    rows = staging.select("site_code", "year", "month", "day", "co2_emission",
                          (F.col("co2_emission") / F.lit(REFERENCE_PPM)).alias("normalized_co2"))
    return merge_ops.insert_select(harmonized, rows)


def _merge_and_write(spark, tables_dir, keys, order, store) -> tuple[DataFrame, dict]:
    """Merge staging into the store's harmonized table, in its place; also count the rows."""
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    store, target = _stored_target(spark, tables_dir, store)
    merged = merge_ops.upsert(target, staging, keys, ["co2_emission"], order_by=order, marker=True)
    counts = Observation("merge")
    watched = merged.observe(counts, F.count_if(F.col(merge_ops.MATCHED)).alias("rows_updated"),
                             F.count_if(F.col(merge_ops.MATCHED).isNull()).alias("rows_inserted"))
    return store.replace(watched.select(*HARMONIZED_COLUMNS), "co2_harmonized", ["year"]), counts.get


def upsert_by_day(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge all staging rows into the harmonized table on site and calendar day.

    With the same store, each merge builds on the last one.
    """
    return upsert_by_day_counts(spark, tables_dir, store)[0]


def upsert_by_day_counts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> tuple[DataFrame, dict]:
    """The day-keyed merge, returning the merged table and rows updated and inserted."""
    return _merge_and_write(spark, tables_dir, STAGING_KEYS, ["load_id", "co2_emission", "decimal_date"], store)


def upsert_by_year(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The scheduled merge keyed on site and year: one winner per site-year."""
    return _merge_and_write(spark, tables_dir, ["site_code", "year"], ["load_id", "month", "day", "co2_emission"], store)[0]


def add_column(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Give a stored table of readings its normalized column, then append staging rows that fill it.

    Files stored before stay as they are; their rows read null in the new column.
    """
    harmonized, staging = inputs(spark, tables_dir, "co2_harmonized", "co2_staging")
    target = job_store(spark, store).within("harmonized")
    target.replace(harmonized.select(*HARMONIZED_COLUMNS).drop("normalized_co2"), "readings")
    target.add_column(spark, "readings", "normalized_co2", "double")
    target.append(harmonize(staging), "readings")
    return target.read(spark, "readings")


def recent_runs(spark: SparkSession, tables_dir: str, n: int = 10, store: TableStore | None = None) -> DataFrame:
    """The ten most recent task runs by completion time, unfinished runs first.

    With a store, these are the runs that its own jobs logged.
    """
    return recent_runs_op(run_log(spark, store) if store else inputs(spark, tables_dir, "run_log")[0], n)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (registered as views under their
# names) that state what each job returns; the tests compare the jobs with them.

_REAL_DATE = ("try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)")

_DAILY_CTE = f"""
WITH d AS (
  SELECT site_code, dt AS date, avg(co2_emission) AS value
  FROM (SELECT site_code, {_REAL_DATE} AS dt, co2_emission FROM co2_harmonized
        WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL)
  WHERE dt IS NOT NULL GROUP BY site_code, dt)
"""

MONTHLY_STATS_SQL = """
SELECT site_code, year, month, avg(co2_emission) AS avg_co2, max(co2_emission) AS max_co2,
       min(co2_emission) AS min_co2, count(*) AS n_rows
FROM co2_harmonized GROUP BY site_code, year, month
"""

ROW_COUNT_SQL = """
SELECT site_code, CAST(sum(s) AS BIGINT) AS staging_rows, CAST(sum(h) AS BIGINT) AS harmonized_rows
FROM (SELECT site_code, 1 AS s, 0 AS h FROM co2_staging
      UNION ALL SELECT site_code, 0, 1 FROM co2_harmonized)
GROUP BY site_code
"""

CONSISTENCY_REPORT_SQL = f"""
WITH per_site AS (
  SELECT site_code, count(*) AS total_rows,
    count(*) FILTER (WHERE year IS NULL OR month IS NULL OR day IS NULL) AS null_key_rows,
    count(*) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                     AND {_REAL_DATE} IS NULL) AS impossible_date_rows,
    count(*) FILTER (WHERE co2_emission IS NULL) AS null_measure_rows,
    count(*) FILTER (WHERE co2_emission = 0) AS zero_measure_rows
  FROM co2_staging GROUP BY site_code),
keys AS (
  SELECT site_code, count(*) - count(DISTINCT (year, month, day)) AS repeated_key_rows
  FROM co2_staging WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  GROUP BY site_code),
dist AS (SELECT site_code, count(*) AS n FROM (SELECT DISTINCT * FROM co2_staging) GROUP BY site_code)
SELECT p.site_code, p.total_rows, p.null_key_rows, p.impossible_date_rows, p.null_measure_rows,
       CAST(coalesce(k.repeated_key_rows, 0) AS BIGINT) AS repeated_key_rows,
       p.total_rows - d.n AS duplicate_rows, p.zero_measure_rows
FROM per_site p LEFT JOIN keys k USING (site_code) LEFT JOIN dist d USING (site_code)
"""

LONG_TERM_TREND_SQL = _DAILY_CTE + """
, a AS (SELECT site_code, CAST(year(date) AS INTEGER) AS year, avg(value) AS annual_mean,
               count(*) AS n_days FROM d WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT a.site_code, a.year, a.annual_mean, a.n_days, a.annual_mean - p.annual_mean AS change_from_prev,
       regr_slope(a.annual_mean, a.year) OVER (PARTITION BY a.site_code) AS slope_per_year
FROM a LEFT JOIN a p ON p.site_code = a.site_code AND p.year = a.year - 1
"""

DAILY_PERCENT_CHANGE_SQL = _DAILY_CTE + """
SELECT a.site_code, a.date, a.value, b.value AS prev_value,
       CASE WHEN b.value = 0 THEN NULL ELSE (a.value - b.value) / b.value * 100 END AS pct_change
FROM d a LEFT JOIN d b ON a.site_code = b.site_code AND b.date = a.date - 1
"""

WEEKLY_PERCENT_CHANGE_SQL = _DAILY_CTE + """
SELECT a.site_code, a.date, a.value, b.value AS week_ago_value,
       CASE WHEN b.value = 0 THEN NULL ELSE (a.value - b.value) / b.value * 100 END AS pct_change
FROM d a LEFT JOIN d b ON a.site_code = b.site_code AND b.date = a.date - 7
"""

DAILY_CHANGE_SQL = _DAILY_CTE + """
SELECT a.site_code, a.date, a.value AS co2_ppm, a.value - b.value AS daily_change
FROM d a LEFT JOIN d b ON a.site_code = b.site_code AND b.date = a.date - 1
"""

DAILY_PERCENT_CHANGE_OBSERVED_SQL = _DAILY_CTE + """
SELECT site_code, date, value, lag(date) OVER w AS prev_date, lag(value) OVER w AS prev_value,
       CASE WHEN lag(value) OVER w = 0 THEN NULL
            ELSE (value - lag(value) OVER w) / lag(value) OVER w * 100 END AS pct_change
FROM d WINDOW w AS (PARTITION BY site_code ORDER BY date)
"""

RECENT_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY completed_time DESC NULLS FIRST, run_id) AS INTEGER) AS rank, *
FROM run_log ORDER BY completed_time DESC NULLS FIRST, run_id LIMIT 10
"""

_WINNER_ORDER = ("load_id DESC, co2_emission DESC NULLS LAST, decimal_date DESC NULLS LAST, "
                 "unit DESC NULLS LAST")
PPM_CASE = """CASE lower(replace(trim(unit), 'μ', 'µ'))
  WHEN 'ppm' THEN 1.0 WHEN 'ppb' THEN 0.001 WHEN 'ppt' THEN 0.000001
  WHEN 'µmol/mol' THEN 1.0 WHEN 'umol/mol' THEN 1.0 WHEN 'mol/mol' THEN 1000000.0
  WHEN '%' THEN 10000.0 WHEN 'percent' THEN 10000.0 END"""

CLEAN_MONTHLY_STATS_PPM_SQL = f"""
WITH w AS (
  SELECT * FROM co2_staging
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND {_REAL_DATE} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_code, year, month, day ORDER BY {_WINNER_ORDER}) = 1),
p AS (SELECT *, co2_emission * {PPM_CASE} AS ppm FROM w)
SELECT site_code, year, month, count(*) AS n_days, count(ppm) AS n_values, avg(ppm) AS avg_ppm,
       max(ppm) AS max_ppm, min(ppm) AS min_ppm
FROM p GROUP BY site_code, year, month
"""

CONVERT_UNITS_SQL = f"""
SELECT load_id, site_code, year, month, day, co2_emission, unit,
       co2_emission * {PPM_CASE} AS value_ppm, ({PPM_CASE}) IS NOT NULL AS unit_known
FROM co2_staging
"""

DEDUPLICATE_SQL = f"""
SELECT site_code, year, month, day, decimal_date, co2_emission, unit, load_id FROM co2_staging
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_code, year, month, day ORDER BY {_WINNER_ORDER}) = 1
"""

CORRECTION_HISTORY_SQL = """
WITH s AS (SELECT * FROM co2_staging WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
f AS (SELECT site_code, year, month, day, co2_emission AS first_value FROM s
      QUALIFY row_number() OVER (PARTITION BY site_code, year, month, day
                                 ORDER BY load_id, co2_emission DESC NULLS LAST) = 1),
l AS (SELECT site_code, year, month, day, co2_emission AS latest_value FROM s
      QUALIFY row_number() OVER (PARTITION BY site_code, year, month, day
                                 ORDER BY load_id DESC, co2_emission DESC NULLS LAST) = 1),
c AS (SELECT site_code, year, month, day, count(DISTINCT load_id) AS n_loads,
             count(DISTINCT co2_emission) + max(CASE WHEN co2_emission IS NULL THEN 1 ELSE 0 END) AS n_values
      FROM s GROUP BY site_code, year, month, day)
SELECT c.site_code, c.year, c.month, c.day, f.first_value, l.latest_value,
       CAST(c.n_loads AS BIGINT) AS n_loads, CAST(c.n_values AS BIGINT) AS n_values
FROM c JOIN f USING (site_code, year, month, day) JOIN l USING (site_code, year, month, day)
WHERE c.n_values > 1
"""

NORMALIZED_AUDIT_SQL = """
SELECT site_code, year, month, day, co2_emission, normalized_co2, issue FROM (
  SELECT *, CASE
      WHEN co2_emission IS NULL THEN CASE WHEN normalized_co2 IS NOT NULL THEN 'orphan' END
      WHEN normalized_co2 IS NULL THEN 'missing'
      WHEN abs(normalized_co2 - co2_emission / 400.0) > 1e-9 * abs(co2_emission / 400.0) THEN 'stale'
    END AS issue
  FROM co2_harmonized)
WHERE issue IS NOT NULL
"""

NORMALIZE_COLUMN_SQL = """
SELECT site_code, year, month, day, decimal_date, co2_emission, co2_emission / 400.0 AS normalized_co2
FROM co2_harmonized
"""

HARMONIZED_BUILD_SQL = """
SELECT site_code, year, month, day, decimal_date, co2_emission, co2_emission / 400.0 AS normalized_co2
FROM co2_staging
"""

FULL_REBUILD_SQL = """
SELECT site_code, year, month, avg(co2_emission) AS avg_co2, max(co2_emission) AS max_co2,
       min(co2_emission) AS min_co2, count(*) AS n_rows
FROM co2_staging GROUP BY site_code, year, month
"""

INSERT_SELECT_SQL = """
SELECT site_code, year, month, day, decimal_date, co2_emission, normalized_co2 FROM co2_harmonized
UNION ALL
SELECT site_code, year, month, day, CAST(NULL AS DOUBLE), co2_emission, co2_emission / 400.0
FROM co2_staging
"""

UPSERT_BY_DAY_SQL = f"""
WITH w AS (
  SELECT site_code, year, month, day, co2_emission FROM co2_staging
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_code, year, month, day ORDER BY {_WINNER_ORDER}) = 1)
SELECT t.site_code, t.year, t.month, t.day, t.decimal_date,
       CASE WHEN w.site_code IS NOT NULL THEN w.co2_emission ELSE t.co2_emission END AS co2_emission,
       t.normalized_co2
FROM co2_harmonized t LEFT JOIN w
  ON t.site_code = w.site_code AND t.year = w.year AND t.month = w.month AND t.day = w.day
UNION ALL
SELECT s.site_code, s.year, s.month, s.day, s.decimal_date, s.co2_emission, CAST(NULL AS DOUBLE)
FROM co2_staging s
WHERE NOT EXISTS (SELECT 1 FROM co2_harmonized t WHERE t.site_code = s.site_code AND t.year = s.year
                  AND t.month = s.month AND t.day = s.day)
"""

UPSERT_BY_YEAR_SQL = """
WITH w AS (
  SELECT site_code, year, co2_emission FROM co2_staging WHERE year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_code, year ORDER BY load_id DESC, month DESC NULLS LAST,
                             day DESC NULLS LAST, co2_emission DESC NULLS LAST) = 1)
SELECT t.site_code, t.year, t.month, t.day, t.decimal_date,
       CASE WHEN w.site_code IS NOT NULL THEN w.co2_emission ELSE t.co2_emission END AS co2_emission,
       t.normalized_co2
FROM co2_harmonized t LEFT JOIN w ON t.site_code = w.site_code AND t.year = w.year
UNION ALL
SELECT s.site_code, s.year, s.month, s.day, s.decimal_date, s.co2_emission, CAST(NULL AS DOUBLE)
FROM co2_staging s
WHERE NOT EXISTS (SELECT 1 FROM co2_harmonized t WHERE t.site_code = s.site_code AND t.year = s.year)
"""

ADD_COLUMN_SQL = """
SELECT site_code, year, month, day, decimal_date, co2_emission, CAST(NULL AS DOUBLE) AS normalized_co2
FROM co2_harmonized
UNION ALL
SELECT site_code, year, month, day, decimal_date, co2_emission, co2_emission / 400.0 FROM co2_staging
"""
