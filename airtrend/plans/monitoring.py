"""Watch over the tables and the schedule: gaps, units, merges, missed runs, seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrend.operators.daily import daily_values
from airtrend.operators.merge import with_normalized
from airtrend.operators.winners import STAGING_KEYS, STAGING_ORDER, latest_per_key
from airtrend.plans.common import inputs, job_store
from airtrend.schemas import HARMONIZED_COLUMNS
from airtrend.sources.tables import TableStore


def co2_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of days without a value between a site's first and last observed day.

    Day-over-day changes are null after a gap, so this tells where they mean little.
    """
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    observed = daily_values(harmonized, ["site_code"]).where("value is not null")
    following = F.lead("date").over(Window.partitionBy("site_code").orderBy("date"))
    missing = F.datediff("next", "date") - 1
    return (observed.withColumn("next", following).where(missing > 0)
            .select("site_code", F.date_add("date", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"),
                    missing.cast("int").alias("missing_days")))


def unit_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and values per site, load and declared unit, to notice when a site's unit drifts."""
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    return staging.groupBy("site_code", "load_id", "unit").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("co2_emission").alias("n_values"))


def merge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and year, how many days the harmonized table has in step with staging.

    A day is ``outdated`` if the latest load says otherwise, ``missing`` if only
    staging has it and ``unsourced`` if only the harmonized table has it. Both
    tables are reduced in one aggregate, so no join can be skewed by a hot site.
    """
    staging, harmonized = inputs(spark, tables_dir, "co2_staging", "co2_harmonized")
    value = F.col("co2_emission")
    loaded = staging.select(*STAGING_KEYS, F.struct("load_id", value.alias("value")).alias("loaded"))
    merged = harmonized.select(*STAGING_KEYS, F.struct(value.isNull().alias("empty"), value.alias("value")).alias("merged"))
    days = (loaded.unionByName(merged, allowMissingColumns=True).dropna(subset=STAGING_KEYS)
            .groupBy(*STAGING_KEYS).agg(F.max("loaded").alias("loaded"), F.min("merged").alias("least"), F.max("merged").alias("most")))
    in_both = F.col("loaded").isNotNull() & F.col("least").isNotNull()
    same = F.col("least.value").eqNullSafe(F.col("loaded.value")) & F.col("most.value").eqNullSafe(F.col("loaded.value"))
    return days.groupBy("site_code", "year").agg(
        F.count_if(in_both & same).alias("in_step"), F.count_if(in_both & ~same).alias("outdated"),
        F.count_if(F.col("least").isNull()).alias("missing"), F.count_if(F.col("loaded").isNull()).alias("unsourced"))


def missed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a daily task did not run, or ran without success.

    A task is expected on every UTC day from its first to its last scheduled run.
    """
    (log,) = inputs(spark, tables_dir, "run_log")
    days = log.groupBy("task_name", F.to_date("scheduled_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if(F.upper("state") == "SUCCEEDED").alias("n_good"))
    following = F.lead("day").over(Window.partitionBy("task_name").orderBy("day"))
    failed = days.where("n_good = 0").select("task_name", "day", "n_runs", F.lit("not_succeeded").alias("reason"))
    between = days.withColumn("next", following).where(F.datediff("next", "day") > 1)
    idle = between.select("task_name", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"),
                          F.lit(0).cast("long").alias("n_runs"), F.lit("not_run").alias("reason"))
    return failed.unionByName(idle)


def seasonal_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each calendar month lies from its year's mean, averaged over a site's complete years.

    A year is complete with a value in all twelve months; others are left out, as
    their mean would lean to the months they have.
    """
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    daily = daily_values(harmonized, ["site_code"]).where("value is not null")
    monthly = daily.groupBy("site_code", F.year("date").alias("year"), F.month("date").alias("month")).agg(F.avg("value").alias("mean"))
    year = Window.partitionBy("site_code", "year")
    placed = monthly.select("site_code", "month", (F.col("mean") - F.avg("mean").over(year)).alias("departure"),
                            F.count(F.lit(1)).over(year).alias("months"))
    return placed.where("months = 12").groupBy("site_code", "month").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("departure").alias("departure"))


def monthly_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's monthly means for the twelve months after its last one, from its own trend and season.

    The model is a straight line over time plus a constant per calendar month, fitted
    by least squares. Taking each calendar month's average off time and value leaves
    the slope to a plain quotient, and the constants follow. Sites need every
    calendar month in two years.
    """
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    daily = daily_values(harmonized, ["site_code"]).where("value is not null")
    monthly = (daily.groupBy("site_code", F.year("date").alias("y"), F.month("date").alias("month"))
               .agg(F.avg("value").alias("mean")).withColumn("t", F.col("y") * 12 + F.col("month") - 1))
    same_month = Window.partitionBy("site_code", "month")
    placed = monthly.withColumns({"month_mean": F.avg("mean").over(same_month), "month_t": F.avg("t").over(same_month), "years": F.count(F.lit(1)).over(same_month)})
    dv, dt = F.col("mean") - F.col("month_mean"), F.col("t") - F.col("month_t")
    seasons = F.collect_set(F.struct("month", "month_mean", "month_t"))  # twelve at most
    fitted = placed.where("years > 1").groupBy("site_code").agg(
        (F.sum(dt * dv) / F.sum(dt * dt)).alias("slope"), F.sum(dv * dv).alias("vv"), F.sum(dt * dv).alias("tv"),
        F.count(F.lit(1)).alias("n"), seasons.alias("seasons"))
    last = monthly.groupBy("site_code").agg(F.max("t").alias("last"))
    # What the slope explains is taken off the squares of the departures.
    error = F.sqrt(F.greatest(F.col("vv") - F.col("slope") * F.col("tv"), F.lit(0.0)) / F.col("n"))
    ahead = (fitted.where(F.size("seasons") == 12).join(last, "site_code")
             .select("site_code", "slope", "last", error.alias("fit_error"), F.explode("seasons").alias("s")))
    t = F.col("last") + 1 + F.pmod(F.col("s.month") - 1 - (F.col("last") + 1), F.lit(12))
    return ahead.select("site_code", F.floor(t / 12).cast("int").alias("year"), F.col("s.month").cast("int").alias("month"),
                        (F.col("s.month_mean") + F.col("slope") * (t - F.col("s.month_t"))).alias("forecast"), "fit_error")


def merge_replay(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """What each daily merge at 12:00 UTC inserted, updated and really changed, over the whole load history.

    The harmonized table starts empty and is written as the last merge leaves it.
    Rows reduce to one winner per site-day and merge before they are compared in order.
    """
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    noon = F.timestamp_seconds(F.ceil((F.unix_micros("loaded_at") / 1_000_000 - 43_200) / 86_400) * 86_400 + 43_200)
    fired = staging.withColumn("fired_at", noon)
    keyed = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    taken = fired.groupBy("fired_at").agg(F.count(F.lit(1)).alias("batch_rows"), F.count_if(~keyed).alias("quarantined"))
    base = job_store(spark, store)
    won = latest_per_key(fired.where(keyed), [*STAGING_KEYS, "fired_at"], STAGING_ORDER)
    in_order = Window.partitionBy(*STAGING_KEYS).orderBy("fired_at")
    steps = won.withColumns({"nth": F.row_number().over(in_order), "held": F.lag("co2_emission").over(in_order), "next": F.lead("fired_at").over(in_order),
                             "first_date": F.first("decimal_date").over(in_order)})
    steps = base.within("_work").replace(steps, "merge_replay_steps")
    final = steps.where("next is null").withColumn("decimal_date", F.col("first_date"))
    base.within("harmonized").replace(with_normalized(final).select(*HARMONIZED_COLUMNS), "co2_harmonized", ["year"])

    updated = F.col("nth") > 1
    merged = steps.groupBy("fired_at").agg(F.count_if(~updated).alias("rows_inserted"), F.count_if(updated).alias("rows_updated"),
                                           F.count_if(updated & ~F.col("held").eqNullSafe(F.col("co2_emission"))).alias("rows_changed"))
    # One row per day at most, so the running total is a small window.
    until = Window.orderBy("fired_at").rowsBetween(Window.unboundedPreceding, 0)
    filled = taken.join(merged, "fired_at", "left").fillna(0, ["rows_inserted", "rows_updated", "rows_changed"])
    return filled.withColumn("table_rows", F.sum("rows_inserted").over(until)).select(
        "fired_at", "batch_rows", "quarantined", "rows_inserted", "rows_updated", "rows_changed", "table_rows")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables that state what each report returns.

_DATE = "try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)"
_DAILY = f"""
WITH d AS (
  SELECT site_code, {_DATE} AS date, avg(co2_emission) AS value FROM co2_harmonized
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND co2_emission IS NOT NULL
    AND {_DATE} IS NOT NULL
  GROUP BY ALL)
"""

CO2_GAP_REPORT_SQL = _DAILY + """
, g AS (SELECT site_code, date, lead(date) OVER (PARTITION BY site_code ORDER BY date) AS next FROM d)
SELECT site_code, date + 1 AS gap_start, next - 1 AS gap_end, CAST(next - date - 1 AS INTEGER) AS missing_days
FROM g WHERE next - date > 1
"""

UNIT_MIX_REPORT_SQL = """
SELECT site_code, load_id, unit, count(*) AS n_rows, count(co2_emission) AS n_values
FROM co2_staging GROUP BY ALL
"""

MERGE_AUDIT_SQL = """
WITH s AS (
  SELECT site_code, year, month, day, co2_emission AS v, true AS here FROM co2_staging
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_code, year, month, day
                             ORDER BY load_id DESC, co2_emission DESC NULLS LAST) = 1),
j AS (
  SELECT coalesce(s.site_code, h.site_code) AS site_code, coalesce(s.year, h.year) AS year,
         coalesce(s.month, h.month) AS month, coalesce(s.day, h.day) AS day,
         bool_or(s.here) AS staged, bool_or(h.site_code IS NOT NULL) AS merged,
         bool_and(s.v IS NOT DISTINCT FROM h.co2_emission) AS same
  FROM s FULL JOIN (SELECT * FROM co2_harmonized WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL) h
    ON s.site_code = h.site_code AND s.year = h.year AND s.month = h.month AND s.day = h.day
  GROUP BY 1, 2, 3, 4)
SELECT site_code, year, count(*) FILTER (staged AND merged AND same) AS in_step,
       count(*) FILTER (staged AND merged AND NOT same) AS outdated,
       count(*) FILTER (NOT merged) AS missing, count(*) FILTER (staged IS NULL) AS unsourced
FROM j GROUP BY site_code, year
"""

MISSED_RUNS_SQL = """
WITH r AS (SELECT task_name, CAST(scheduled_time AS DATE) AS day, upper(state) = 'SUCCEEDED' AS good FROM run_log),
t AS (SELECT task_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r GROUP BY task_name)
SELECT t.task_name, t.day, count(r.day) AS n_runs,
       CASE WHEN count(r.day) = 0 THEN 'not_run' ELSE 'not_succeeded' END AS reason
FROM t LEFT JOIN r ON r.task_name = t.task_name AND r.day = t.day
GROUP BY t.task_name, t.day HAVING NOT coalesce(bool_or(r.good), false)
"""

SEASONAL_CYCLE_SQL = _DAILY + """
, m AS (SELECT site_code, year(date) AS y, CAST(month(date) AS INTEGER) AS month, avg(value) AS v FROM d GROUP BY ALL),
y AS (SELECT site_code, y, avg(v) AS mean FROM m GROUP BY ALL HAVING count(*) = 12)
SELECT site_code, month, count(*) AS n_years, avg(v - mean) AS departure
FROM m JOIN y USING (site_code, y) GROUP BY site_code, month
"""

MONTHLY_FORECAST_SQL = _DAILY + """
, m AS (SELECT site_code, CAST(month(date) AS INTEGER) AS month, year(date) * 12 + month(date) - 1 AS t, avg(value) AS v FROM d GROUP BY ALL),
c AS (SELECT site_code, month, avg(v) AS cv, avg(t) AS ct FROM m GROUP BY ALL HAVING count(*) > 1),
s AS (SELECT site_code FROM c GROUP BY site_code HAVING count(*) = 12),
b AS (SELECT site_code, sum((t - ct) * (v - cv)) / sum((t - ct) * (t - ct)) AS slope, max(t) AS last
      FROM m JOIN c USING (site_code, month) SEMI JOIN s USING (site_code) GROUP BY site_code),
e AS (SELECT site_code, sqrt(avg(pow(v - cv - slope * (t - ct), 2))) AS fit_error
      FROM m JOIN c USING (site_code, month) JOIN b USING (site_code) GROUP BY site_code),
f AS (SELECT site_code, slope, last + k AS t, CAST((last + k) % 12 + 1 AS INTEGER) AS month FROM b, range(1, 13) r(k))
SELECT site_code, CAST(t // 12 AS INTEGER) AS year, month, cv + slope * (t - ct) AS forecast, fit_error
FROM f JOIN c USING (site_code, month) JOIN e USING (site_code)
"""

MERGE_REPLAY_SQL = """
WITH f AS (
  SELECT *, CASE WHEN loaded_at <= date_trunc('day', loaded_at) + INTERVAL 12 HOUR THEN date_trunc('day', loaded_at) + INTERVAL 12 HOUR
                 ELSE date_trunc('day', loaded_at) + INTERVAL 36 HOUR END AS fired_at FROM co2_staging),
b AS (SELECT fired_at, count(*) AS batch_rows, count(*) FILTER (year IS NULL OR month IS NULL OR day IS NULL) AS quarantined FROM f GROUP BY 1),
w AS (SELECT site_code, year, month, day, fired_at, co2_emission FROM f WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY site_code, year, month, day, fired_at ORDER BY load_id DESC, co2_emission DESC NULLS LAST) = 1),
o AS (SELECT *, row_number() OVER k AS nth, lag(co2_emission) OVER k AS held FROM w
      WINDOW k AS (PARTITION BY site_code, year, month, day ORDER BY fired_at)),
g AS (SELECT fired_at, count(*) FILTER (nth = 1) AS i, count(*) FILTER (nth > 1) AS u,
             count(*) FILTER (nth > 1 AND held IS DISTINCT FROM co2_emission) AS c FROM o GROUP BY 1)
SELECT fired_at, batch_rows, quarantined, coalesce(i, 0) AS rows_inserted, coalesce(u, 0) AS rows_updated, coalesce(c, 0) AS rows_changed,
       CAST(sum(coalesce(i, 0)) OVER (ORDER BY fired_at) AS BIGINT) AS table_rows
FROM b LEFT JOIN g USING (fired_at)
"""
