"""Weather jobs: plan yearly requests, settle replies, flatten and analyse observations.

Recorded replies stand in for the remote service: each row is one HTTP
attempt. Requests are settled under the retry rule (see
``airtrend.sources.replies``), successful bodies are flattened into
observation rows, and one kept observation per station, data type and day
feeds the monthly, day-over-day and annual analyses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.functions.dates import day_of
from airtrend.operators import daily as daily_ops
from airtrend.operators import stats as stats_ops
from airtrend.operators.winners import latest_per_key
from airtrend.plans.common import inputs, job_store
from airtrend.schemas import REPLY_SCHEMA
from airtrend.sources import replies as rep
from airtrend.sources.fetch import WAIT_SECONDS, Service, fetch_replies, latest_run, recorded_service
from airtrend.sources.tables import TableStore

AS_OF = dt.date(2026, 10, 15)
START_YEAR = 2020
DATASET = "GHCND"
PLANNED_TYPE = "TAVG"
PAGE_LIMIT = 1000
SERIES = ["station_id", "datatype"]


def plan_requests(stations: DataFrame, as_of: dt.date = AS_OF, start_year: int = START_YEAR,
                  datasetid: str = DATASET, datatypeid: str = PLANNED_TYPE,
                  limit: int = PAGE_LIMIT) -> DataFrame:
    """One request per station and year from ``start_year`` to the year of ``as_of``.

    Each window runs from 1 January to 31 December, or to ``as_of`` in its
    year. Years are generated per station row (no join).
    """
    last = as_of.year
    years = F.sequence(F.lit(start_year), F.lit(last)) if last >= start_year else F.array().cast("array<int>")
    planned = stations.select("station_id", F.explode(years).alias("year"))
    end = F.least(F.make_date(F.col("year"), F.lit(12), F.lit(31)), F.lit(as_of))
    return planned.select(
        "station_id", F.col("year").cast("int").alias("year"), F.lit(datasetid).alias("datasetid"),
        F.lit(datatypeid).alias("datatypeid"),
        F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("startdate"),
        end.alias("enddate"), F.lit(limit).cast("int").alias("limit"))


def request_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Yearly TAVG requests per station from 2020 to the as-of year."""
    (stations,) = inputs(spark, tables_dir, "weather_stations")
    return plan_requests(stations, as_of)


def _parsed(spark, tables_dir) -> DataFrame:
    (replies,) = inputs(spark, tables_dir, "weather_replies")
    return rep.parsed_bodies(replies)


def api_fetch(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replay every request against the recorded replies under the retry rule.

    The replies are stored as they came before anything parses them, so later
    steps never ask the service again. ``live_weather_fetch`` sends requests.
    """
    (replies,) = inputs(spark, tables_dir, "weather_replies")
    raw = job_store(spark, store).within("raw")
    stored = raw.replace(replies, "weather_replies")
    return raw.replace(rep.api_outcomes(rep.final_replies(stored)), "weather_requests")


def live_weather_fetch(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                       service: Service | None = None, wait: float = WAIT_SECONDS, as_of: dt.date = AS_OF) -> DataFrame:
    """Send the planned TAVG requests, store every reply, then write observations and failures.

    ``service`` answers the requests (see ``airtrend.sources.fetch``); without one,
    the recorded replies do, and nothing waits. Called again with the same
    store, only requests without a usable reply are sent. Returns the stored replies.
    """
    stations, recorded = inputs(spark, tables_dir, "weather_stations", "weather_replies")
    raw = job_store(spark, store).within("raw")
    plan = plan_requests(stations, as_of).withColumnRenamed("datatypeid", "datatype")
    stored = fetch_replies(plan, service or recorded_service(recorded), raw, wait=wait if service else 0)
    current = latest_run(stored)
    rep.write_observations(rep.flatten_observations(rep.parsed_bodies(current)), raw.path("fetched_observations_json"))
    failed = raw.replace(rep.failed_requests(rep.final_replies(current)), "fetch_failures")
    rep.write_failure_log(failed, raw.path("fetch_failures_log"))
    return stored.select(*REPLY_SCHEMA.fieldNames())


def json_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation row per results element of each successful final body."""
    return rep.flatten_observations(_parsed(spark, tables_dir))


def failed_requests(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Requests that ended without usable data; also written as the 'station year' log."""
    (replies,) = inputs(spark, tables_dir, "weather_replies")
    failed = rep.failed_requests(rep.final_replies(replies))
    raw = job_store(spark, store).within("raw")
    written = raw.replace(failed, "failed_requests")
    rep.write_failure_log(written, raw.path("failed_requests_log"))
    return written


def page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful requests whose result set was cut short by the record cap."""
    return rep.page_audit(_parsed(spark, tables_dir))


def default_stations(stations: DataFrame, min_latitude: float = 42.0) -> DataFrame:
    return stations.where(F.col("latitude") >= min_latitude).select("station_id")


def select_observations(flat: DataFrame, datatype: str, stations: DataFrame,
                        start: dt.date, end: dt.date) -> DataFrame:
    """Observations of one data type, a station list and an inclusive date range.

    ``stations`` is a DataFrame of station ids (a semi join, so the list is
    never collected).
    """
    day = day_of("date")
    picked = flat.where((F.col("datatype") == datatype) & day.between(F.lit(start), F.lit(end)))
    return picked.join(stations.select(F.col("station_id").alias("station")).distinct(),
                       "station", "left_semi").select(*flat.columns)


def observation_filter(spark: SparkSession, tables_dir: str, datatype: str = PLANNED_TYPE,
                       start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 12, 31)
                       ) -> DataFrame:
    """Flat observations of TAVG at stations north of 42 degrees during 2025."""
    (stations,) = inputs(spark, tables_dir, "weather_stations")
    flat = json_flatten(spark, tables_dir)
    return select_observations(flat, datatype, default_stations(stations), start, end)


def weather_ingest(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """The whole weather job for the planned yearly TAVG requests.

    Stores their replies first, then writes the flat records as JSON,
    the failure log (planned requests without replies count as failed with 0
    attempts) and the page audit, and a one-row report of requests sent,
    failed and truncated (one row per figure).
    """
    stations, replies = inputs(spark, tables_dir, "weather_stations", "weather_replies")
    raw = job_store(spark, store).within("raw")
    plan = plan_requests(stations, as_of).select("station_id", "year",
                                                 F.col("datatypeid").alias("datatype"))
    stored = raw.replace(replies.join(plan, rep.REQUEST_KEYS, "left_semi"), "weather_replies")
    finals = raw.replace(rep.final_replies(stored).drop("body"), "weather_requests")
    parsed = rep.parsed_bodies(stored)
    flat = rep.flatten_observations(parsed)
    rep.write_observations(flat, raw.path("weather_observations_json"))
    missing = plan.join(finals, rep.REQUEST_KEYS, "left_anti").select(
        *rep.REQUEST_KEYS, F.lit(0).alias("attempts"), F.lit(None).cast("int").alias("last_status"))
    failures = raw.replace(rep.failed_requests(finals).unionByName(missing), "failed_requests")
    rep.write_failure_log(failures, raw.path("failed_requests_log"))
    audit = raw.replace(rep.page_audit(parsed), "page_audit")
    report = (finals.agg(F.lit("requests_sent").alias("metric"), F.count(F.lit(1)).alias("value"))
              .unionByName(failures.agg(F.lit("requests_failed").alias("metric"),
                                        F.count(F.lit(1)).alias("value")))
              .unionByName(audit.agg(F.lit("requests_truncated").alias("metric"),
                                     F.count_if("truncated").alias("value"))))
    raw.replace(report, "weather_ingest_report")
    return spark.read.schema(flat.schema).json(raw.path("weather_observations_json"))


def kept_observations(parsed: DataFrame) -> DataFrame:
    """One observation per (station, data type, day): from the latest final reply.

    Within that body the first element in array order wins. Elements without
    date, station or data type are dropped; a null value stays.
    """
    flat = rep.flatten_observations(parsed, with_position=True)
    usable = flat.where(F.col("date").isNotNull() & F.col("station").isNotNull()
                        & F.col("datatype").isNotNull())
    keyed = usable.select(F.col("station").alias("station_id"), "datatype",
                          day_of("date").alias("date"), "final_reply_id",
                          (-F.col("pos")).alias("neg_pos"), "value", "attributes")
    kept = latest_per_key(keyed, ["station_id", "datatype", "date"], ["final_reply_id", "neg_pos"],
                          ["value", "attributes"])
    return kept.select("station_id", "datatype", "date", "value", "attributes")


def weather_observations_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per station, data type and day from the latest successful reply."""
    return kept_observations(_parsed(spark, tables_dir))


def weather_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean, minimum and maximum per station and data type."""
    kept = kept_observations(_parsed(spark, tables_dir))
    monthly = kept.groupBy(*SERIES, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("value").alias("n_days"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return monthly.select(*SERIES, F.col("year").cast("int").alias("year"),
                          F.col("month").cast("int").alias("month"), "n_days", "mean_value",
                          "min_value", "max_value")


def weather_daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change per station and data type (null across gaps)."""
    kept = kept_observations(_parsed(spark, tables_dir)).select(*SERIES, "date", "value")
    with_prev = daily_ops.value_days_before(kept, SERIES, 1)
    return with_prev.select(*SERIES, "date", "value", "prev_value",
                            (F.col("value") - F.col("prev_value")).alias("daily_change"))


def weather_annual_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual mean per station and data type, change from the previous year, slope."""
    kept = kept_observations(_parsed(spark, tables_dir)).select(*SERIES, "date", "value")
    return stats_ops.annual_trend(kept, SERIES)


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station catalog with requests, failures, records and observed day range."""
    stations, replies = inputs(spark, tables_dir, "weather_stations", "weather_replies")
    reqs = rep.settle_requests(replies).groupBy("station_id").agg(F.count(F.lit(1)).alias("n_requests"))
    days = F.transform("response.results", lambda r: day_of(r["date"]))
    recs = rep.parsed_bodies(replies).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_succeeded"),
        F.sum(F.coalesce(F.array_size("response.results"), F.lit(0))).alias("n_records"),
        F.min(F.array_min(days)).alias("first_date"), F.max(F.array_max(days)).alias("last_date"))
    out = stations.join(reqs, "station_id", "left").join(recs, "station_id", "left")
    return out.select("station_id", "name", "latitude", "longitude", "elevation", "mindate",
                      "maxdate", "datacoverage",
                      F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests"),
                      (F.coalesce("n_requests", F.lit(0)) - F.coalesce("n_succeeded", F.lit(0))).cast("long").alias("n_failed"),
                      F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
                      "first_date", "last_date")


def weather_retry_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Planned TAVG requests still to send: never answered, or not successful."""
    stations, replies = inputs(spark, tables_dir, "weather_stations", "weather_replies")
    plan = plan_requests(stations, as_of).select("station_id", "year", "startdate", "enddate")
    finals = rep.final_replies(replies.where(F.col("datatype") == PLANNED_TYPE))
    outcome = finals.select("station_id", "year", "succeeded")
    joined = plan.join(outcome, ["station_id", "year"], "left")
    return joined.where(~F.coalesce(F.col("succeeded"), F.lit(False))).select(
        "station_id", "year", "startdate", "enddate",
        F.when(F.col("succeeded").isNull(), F.lit("missing")).otherwise(F.lit("failed")).alias("reason"))


def station_year_coverage(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per planned station-year: days the station could report, days that arrived."""
    stations, replies = inputs(spark, tables_dir, "weather_stations", "weather_replies")
    plan = plan_requests(stations, as_of).join(
        stations.select("station_id", "mindate", "maxdate"), "station_id")
    lo = F.greatest(F.col("startdate"), F.col("mindate"))
    hi = F.least(F.col("enddate"), F.col("maxdate"))
    expected = F.coalesce(F.greatest(F.datediff(hi, lo) + 1, F.lit(0)), F.lit(0))
    finals = rep.final_replies(replies)
    flat = rep.flatten_observations(rep.parsed_bodies(replies))
    days = (flat.where(F.col("datatype") == PLANNED_TYPE)
            .select(F.col("station").alias("station_id"), day_of("date").alias("day"))
            .where(F.col("day").isNotNull() & (F.col("day") <= F.lit(as_of))
                   & (F.year("day") >= START_YEAR))
            .distinct())
    observed = days.groupBy("station_id", F.year("day").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("observed_days"))
    ok = (finals.where(F.col("datatype") == PLANNED_TYPE)
          .select("station_id", "year", F.col("succeeded").alias("ok")))
    out = plan.withColumn("expected_days", expected.cast("int")) \
        .join(observed, ["station_id", "year"], "left").join(ok, ["station_id", "year"], "left")
    obs = F.coalesce(F.col("observed_days"), F.lit(0)).cast("int")
    return out.select("station_id", "year", "expected_days", obs.alias("observed_days"),
                      F.when(F.col("expected_days") > 0, obs / F.col("expected_days")).alias("coverage"),
                      F.coalesce(F.col("ok"), F.lit(False)).alias("succeeded"))


def standardize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentrations and weather observations in one (source, series, date, value) schema."""
    from airtrend.functions.dates import calendar_date
    (harmonized,) = inputs(spark, tables_dir, "co2_harmonized")
    co2 = harmonized.select(F.lit("co2").alias("source"), F.col("site_code").alias("series_id"),
                            calendar_date().alias("date"),
                            F.col("co2_emission").cast("double").alias("value")) \
        .where(F.col("date").isNotNull())
    flat = json_flatten(spark, tables_dir)
    weather = flat.select(F.lit("weather").alias("source"),
                          F.concat(F.col("station"), F.lit("|"), F.col("datatype")).alias("series_id"),
                          day_of("date").alias("date"), F.col("value").cast("double").alias("value"))
    return co2.unionByName(weather)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (registered as views) that state
# what the planning and settling jobs return.

REQUEST_PLAN_SQL = """
SELECT station_id, CAST(y AS INTEGER) AS year, 'GHCND' AS datasetid, 'TAVG' AS datatypeid,
       make_date(CAST(y AS INTEGER), 1, 1) AS startdate,
       least(make_date(CAST(y AS INTEGER), 12, 31), DATE '2026-10-15') AS enddate, 1000 AS "limit"
FROM weather_stations, range(2020, 2027) r(y)
"""

_SETTLED_CTE = """
WITH m AS (SELECT DISTINCT reply_id, station_id, datatype, year, attempt, status FROM weather_replies),
o AS (SELECT *, row_number() OVER (PARTITION BY station_id, datatype, year ORDER BY attempt, reply_id) AS pos,
             count(*) OVER (PARTITION BY station_id, datatype, year) AS n FROM m),
f AS (SELECT *, min(CASE WHEN status <> 503 THEN pos END)
                  OVER (PARTITION BY station_id, datatype, year) AS first_stop FROM o),
fin AS (SELECT * FROM f WHERE pos = least(coalesce(first_stop, n), 3)),
b AS (SELECT DISTINCT reply_id, body FROM weather_replies),
r AS (SELECT fin.station_id, fin.datatype, fin.year, CAST(fin.pos AS INTEGER) AS attempts,
             fin.status AS final_status, b.body,
             fin.status = 200 AND coalesce(CASE WHEN json_valid(b.body) THEN json_type(b.body) = 'OBJECT'
                                                 ELSE false END, false) AS succeeded
      FROM fin LEFT JOIN b ON b.reply_id = fin.reply_id)
"""

API_FETCH_SQL = _SETTLED_CTE + """
SELECT station_id, datatype, year, attempts, final_status, succeeded,
       CASE WHEN succeeded THEN body END AS body FROM r
"""

FAILED_REQUESTS_SQL = _SETTLED_CTE + """
SELECT station_id, datatype, year, attempts,
       CAST(CASE WHEN final_status = 200 THEN 0 ELSE final_status END AS INTEGER) AS last_status
FROM r WHERE NOT succeeded
"""

WEATHER_RETRY_PLAN_SQL = _SETTLED_CTE + """
, p AS (SELECT station_id, CAST(y AS INTEGER) AS year, make_date(CAST(y AS INTEGER), 1, 1) AS startdate,
               least(make_date(CAST(y AS INTEGER), 12, 31), DATE '2026-10-15') AS enddate
        FROM weather_stations, range(2020, 2027) t(y))
SELECT p.station_id, p.year, p.startdate, p.enddate,
       CASE WHEN r.succeeded IS NULL THEN 'missing' ELSE 'failed' END AS reason
FROM p LEFT JOIN r ON r.station_id = p.station_id AND r.year = p.year AND r.datatype = 'TAVG'
WHERE NOT coalesce(r.succeeded, false)
"""
