"""Weather analyses on a few made-up replies with hand-written results."""

import datetime as dt
import json

import pytest

from airtrend.plans import weather
from airtrend.schemas import REPLY_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def _body(*values):
    return json.dumps({"results": [{"date": f"2025-{day}T00:00:00", "datatype": "TAVG", "station": "S", "attributes": "", "value": v}
                                   for day, v in values]})


@pytest.fixture
def tables(spark, tmp_path):
    rows = [(1, "S", "TAVG", 2025, 1, 503, T0, None),
            (2, "S", "TAVG", 2025, 2, 200, T0, _body(("01-01", 1.0), ("01-02", 4.0), ("01-02", 9.0), ("01-04", 5.0), ("02-01", None))),
            (3, "S", "TAVG", 2024, 1, 404, T0, None)]
    spark.createDataFrame(rows, REPLY_SCHEMA).write.parquet(f"{tmp_path}/weather_replies.parquet")
    return str(tmp_path)


def test_first_record_of_a_day_counts_and_gaps_have_no_change(spark, tables):
    changes = {r["date"]: (r["value"], r["daily_change"]) for r in weather.weather_daily_change(spark, tables).collect()}
    assert changes == {dt.date(2025, 1, 1): (1.0, None), dt.date(2025, 1, 2): (4.0, 3.0), dt.date(2025, 1, 4): (5.0, None),
                       dt.date(2025, 2, 1): (None, None)}


def test_months_count_days_with_a_value(spark, tables):
    months = {r["month"]: (r["n_days"], r["mean_value"], r["min_value"], r["max_value"]) for r in weather.weather_monthly_stats(spark, tables).collect()}
    assert months == {1: (3, 10 / 3, 1.0, 5.0), 2: (0, None, None, None)}
