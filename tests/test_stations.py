"""Station catalog and the pairing of temperatures with concentrations, on made-up rows."""

import datetime as dt
import json

from airtrend.plans import stations

T0 = dt.datetime(2026, 1, 1)


def _write(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_latest_usable_reply_gives_the_record(spark, tmp_path):
    def body(*records):
        return json.dumps({"results": list(records)})

    rows = [  # made-up replies of a station service
        (1, "a", 200, T0, body({"id": "S1", "name": "old", "elevation": 3.5}, {"id": "S2", "mindate": "2020-02-01"})),
        (2, "b", 200, T0 + dt.timedelta(days=1), body({"id": "S1", "name": "Zürich"}, {"id": "S1", "name": "repeat"}, {"name": "no id"})),
        (3, "c", 200, T0 + dt.timedelta(days=2), body({"id": "S1", "name": "cut off"})[:-3]),
        (4, "d", 503, T0 + dt.timedelta(days=2), body({"id": "S1"})),
        (5, "e", 200, T0, "{}"),
        (6, "f", 200, T0, None),
    ]
    _write(spark.createDataFrame(rows, "reply_id long, area_id string, status int, received_at timestamp, body string"), tmp_path, "station_replies")
    got = {r.station_id: r for r in stations.station_scan(spark, str(tmp_path)).collect()}
    assert set(got) == {"S1", "S2"}
    assert got["S1"].name == "Zürich" and got["S1"].elevation is None
    assert got["S2"].mindate == dt.date(2020, 2, 1)


def test_nearest_site_across_the_date_line_and_at_the_pole(spark):
    places = spark.createDataFrame([("W1", 0.0, 179.9), ("W2", 89.9, 10.0), ("W3", 50.0, 0.0), ("W4", None, 1.0), ("W5", 10.0, 10.0)],
                                   "station_id string, latitude double, longitude double")
    sites = spark.createDataFrame([("A", 0.0, -179.9), ("B", 89.9, -170.0), ("C", 52.0, 0.0), ("D", 10.0, 10.1), ("E", 10.0, 9.9), ("F", 10.0, None)],
                                  "site_code string, latitude double, longitude double")
    got = {r.station_id: (r.site_code, r.distance_km) for r in stations.nearest_sites(places, sites).collect()}
    assert {k: v[0] for k, v in got.items()} == {"W1": "A", "W2": "B", "W5": got["W5"][0]}
    assert got["W5"][0] in ("D", "E") and abs(got["W1"][1] - 22.24) < 0.01 and abs(got["W2"][1] - 22.24) < 0.01


def test_temperature_follows_concentration_without_the_season(spark, monkeypatch):
    from airtrend.plans import stations

    # Made-up days: temperature is twice the concentration's departure plus a season.
    days = [("S", "C", 1.0, dt.date(2020 + y, m, 1), 10.0 * m + 2 * y * m, 400.0 + y * m) for y in range(2) for m in (1, 2, 3)]
    days.append(("T", "C", 1.0, dt.date(2020, 1, 1), 5.0, 400.0))
    joined = spark.createDataFrame(days, "station_id string, site_code string, distance_km double, date date, temperature double, co2_ppm double")
    monkeypatch.setattr(stations, "weather_station_temperature_join", lambda *_: joined)
    found = {r.station_id: (r.n_months, r.correlation and round(r.correlation, 9), r.slope and round(r.slope, 9)) for r in stations.co2_temperature_relation(spark, "").collect()}
    assert found == {"S": (6, 1.0, 2.0), "T": (1, None, None)}


def test_relation_of_a_station_without_variation_is_null(spark, monkeypatch):
    # Made-up days of one year, so no month departs from its average.
    days = [("S", "C", 1.0, dt.date(2020, m, 1), 10.0 * m, 400.0 + m) for m in (1, 2, 3)]
    joined = spark.createDataFrame(days, "station_id string, site_code string, distance_km double, date date, temperature double, co2_ppm double")
    monkeypatch.setattr(stations, "weather_station_temperature_join", lambda *_: joined)
    assert [tuple(r) for r in stations.co2_temperature_relation(spark, "").collect()] == [("S", "C", 3, None, None)]
