"""Weather tables and reports on a made-up network of three stations, with hand-written results."""

import datetime as dt
import json
import uuid

import pytest

from airtrend.plans import weather
from airtrend.schemas import HARMONIZED_SCHEMA, REPLY_SCHEMA
from airtrend.session import work_root
from airtrend.sources.tables import TableStore

T0 = dt.datetime(2026, 1, 1)
AS_OF = dt.date(2025, 6, 1)
NEW_YEAR = dt.date(2025, 1, 1)


def _body(*records, **metadata):
    return json.dumps({"metadata": metadata, "results": [
        {"date": f"{day}T00:00:00", "datatype": datatype, "station": station, "attributes": "", "value": value}
        for station, datatype, day, value in records]})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """North has three years of requests, South is below the filter's latitude, Quiet was never asked."""
    folder = str(tmp_path_factory.mktemp("network"))
    stations = [("North", 45.0, dt.date(2024, 12, 30), dt.date(2025, 1, 3)), ("South", 41.9, NEW_YEAR, dt.date(2030, 1, 1)),
                ("Quiet", 42.0, NEW_YEAR, NEW_YEAR)]
    (spark.createDataFrame(stations, "station_id string, latitude double, mindate date, maxdate date")
     .selectExpr("station_id", "station_id as name", "latitude", "0D as longitude", "0D as elevation", "'METERS' as elevation_unit",
                 "mindate", "maxdate", "1D as datacoverage").write.parquet(f"{folder}/weather_stations.parquet"))
    replies = [
        ("North", "TAVG", 2024, 200, _body(("North", "TAVG", "2024-12-31", 2.0))),
        ("North", "TAVG", 2025, 200, _body(("North", "TAVG", "2025-01-01", 4.0), ("North", "TAVG", "2025-01-01", 8.0),
                                           ("North", "TMAX", "2025-01-02", 9.0), ("North", "TAVG", "2025-01-03", 6.0))),
        ("North", "TAVG", 2023, 404, None),
        ("South", "TAVG", 2025, 200, _body(("South", "TAVG", "2025-01-01", 1.0), resultset={"offset": 1, "count": 5, "limit": 1})),
        ("North", "TMAX", 2025, 200, _body(("North", "TMAX", "2025-01-02", 7.0))),
    ]
    rows = [(i, station, datatype, year, 1, status, T0, body) for i, (station, datatype, year, status, body) in enumerate(replies)]
    spark.createDataFrame(rows, REPLY_SCHEMA).write.parquet(f"{folder}/weather_replies.parquet")
    readings = [("M", 2025, 1, 1, 2025.0, 425.0, 1.0625), ("M", 2025, 2, 30, 2025.2, 426.0, 1.065)]
    spark.createDataFrame(readings, HARMONIZED_SCHEMA).write.parquet(f"{folder}/co2_harmonized.parquet")
    return folder


def test_filter_by_type_latitude_and_year(spark, tables):
    assert sorted(r.value for r in weather.observation_filter(spark, tables).collect()) == [4.0, 6.0, 8.0]


def test_latest_reply_and_first_record_win(spark, tables):
    kept = {(r.station_id, r.datatype, str(r.date)): r.value for r in weather.weather_observations_clean(spark, tables).collect()}
    assert kept == {("North", "TAVG", "2024-12-31"): 2.0, ("North", "TAVG", "2025-01-01"): 4.0, ("North", "TMAX", "2025-01-02"): 7.0,
                    ("North", "TAVG", "2025-01-03"): 6.0, ("South", "TAVG", "2025-01-01"): 1.0}


def test_years_are_compared_within_a_series(spark, tables):
    trend = {tuple(r)[:3]: tuple(r)[3:] for r in weather.weather_annual_trend(spark, tables).collect()}
    assert trend == {("North", "TAVG", 2024): (2.0, 1, None, 3.0), ("North", "TAVG", 2025): (5.0, 2, 3.0, 3.0),
                     ("North", "TMAX", 2025): (7.0, 1, None, None), ("South", "TAVG", 2025): (1.0, 1, None, None)}


def test_inventory_counts_requests_and_records(spark, tables):
    stations = {r.station_id: (r.n_requests, r.n_failed, r.n_records, r.first_date, r.last_date)
                for r in weather.station_inventory(spark, tables).collect()}
    assert stations == {"North": (4, 1, 6, dt.date(2024, 12, 31), dt.date(2025, 1, 3)), "South": (1, 0, 1, NEW_YEAR, NEW_YEAR),
                        "Quiet": (0, 0, 0, None, None)}


def test_coverage_counts_only_days_a_station_could_report(spark, tables):
    years = {(r.station_id, r.year): (r.expected_days, r.observed_days, r.coverage, r.succeeded)
             for r in weather.station_year_coverage(spark, tables, AS_OF).collect()}
    assert len(years) == 3 * 6
    assert years["North", 2024] == (2, 1, 0.5, True) and years["North", 2025] == (3, 2, 2 / 3, True)
    assert years["North", 2023] == (0, 0, None, False)
    assert years["South", 2025] == (152, 1, 1 / 152, True) and years["Quiet", 2025] == (1, 0, 0.0, False)


def test_both_sources_share_one_calendar(spark, tables):
    rows = sorted((r.source, r.series_id, str(r.date), r.value) for r in weather.standardize_dates(spark, tables).collect())
    # 30 February is no date.
    assert rows == [("co2", "M", "2025-01-01", 425.0)] + [("weather", *row) for row in [
        ("North|TAVG", "2024-12-31", 2.0), ("North|TAVG", "2025-01-01", 4.0), ("North|TAVG", "2025-01-01", 8.0), ("North|TAVG", "2025-01-03", 6.0),
        ("North|TMAX", "2025-01-02", 7.0), ("North|TMAX", "2025-01-02", 9.0), ("South|TAVG", "2025-01-01", 1.0)]]


def test_ingest_reports_what_was_sent_failed_and_cut_short(spark, tables):
    store = TableStore(f"{work_root(spark)}/test-{uuid.uuid4().hex[:8]}")
    observations = weather.weather_ingest(spark, tables, store, AS_OF)
    assert sorted(r.value for r in observations.collect()) == [1.0, 2.0, 4.0, 6.0, 8.0, 9.0]
    report = {r.metric: r.value for r in store.within("raw").read(spark, "weather_ingest_report").collect()}
    # Of 18 planned requests, four were answered, one of them with an error.
    assert report == {"requests_sent": 4, "requests_failed": 15, "requests_truncated": 1}
