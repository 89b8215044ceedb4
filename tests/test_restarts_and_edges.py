"""Jobs that go on from their store, tables stored as folders, and rare inputs."""

import pytest
from pyspark.sql import functions as F
from airtrend.operators.guards import require_unique
from airtrend.plans import refresh
from airtrend.plans.co2 import correction_history
from airtrend.plans.common import job_store
from airtrend.session import new_run_root
from airtrend.streaming import changes, latest
from airtrend.streaming.weather import streaming_weather_observations

KEYS = ["site_code", "year", "month", "day"]


@pytest.fixture(scope="module")
def folder_tables(spark, data_root):
    """The smallest tables, with each one stored as a folder of several files."""
    out = new_run_root(spark, "folders")
    for name in ("co2_staging", "co2_harmonized", "weather_replies", "landed_files"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [refresh.incremental_refresh, refresh.refresh_analytics, latest.streaming_latest_readings,
                                 latest.streaming_monthly_stats, streaming_weather_observations, changes.change_stream])
def test_streams_read_folders_like_single_files(spark, data_root, folder_tables, job):
    one, many = (job(spark, tables) for tables in (f"{data_root}/sf0.001", folder_tables))
    assert one.count() == many.count() > 0
    if job is not streaming_weather_observations:
        fields = [c for c in one.columns if dict(one.dtypes)[c] != "double"]
        assert rows(one.select(fields)) == rows(many.select(fields))


def test_next_firing_keeps_the_merge_and_adds_new_rows(spark, folder_tables):
    store = job_store(spark)
    first = rows(refresh.incremental_refresh(spark, folder_tables, store))
    assert rows(refresh.incremental_refresh(spark, folder_tables, store)) == first
    # A reading made up for the test.
    staging = spark.read.parquet(f"{folder_tables}/co2_staging.parquet")
    new = staging.limit(1).withColumns({"site_code": F.lit("NEW"), "year": F.lit(2020), "month": F.lit(2), "day": F.lit(3), "load_id": F.lit(10**9).cast("long")})
    new.select(staging.columns).write.mode("append").parquet(f"{folder_tables}/co2_staging.parquet")
    again = refresh.incremental_refresh(spark, folder_tables, store)
    assert again.count() == len(first) + 1 and again.where("site_code = 'NEW'").count() == 1


def test_same_batch_again_inserts_nothing(spark, data_root):
    store = job_store(spark)
    first, second = (refresh.apply_changes(spark, f"{data_root}/sf0.001", store).first() for _ in range(2))
    assert first["rows_inserted"] > 0 and second["rows_inserted"] == 0


def test_second_row_for_a_key_fails_the_write(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 3.0)], "site string, day int, value double")
    with pytest.raises(Exception, match="duplicate key"):
        require_unique(df, ["site", "day"]).write.parquet(new_run_root(spark, "guard"))
    assert require_unique(df.limit(1), ["site", "day"]).collect() == df.limit(1).collect()


def test_corrections_are_counted_in_one_pass(spark, tmp_path):
    # Made-up readings: copies, both zeros, a null and values that are no numbers.
    days = {1: [(1, 5.0), (1, 5.0), (2, 5.0)], 2: [(1, 0.0), (2, -0.0)], 3: [(1, 7.0), (1, None), (3, 6.0)], 4: [(1, float("nan")), (2, float("nan")), (3, 1.0)]}
    rows = [("S", 2020, 1, day, load, value) for day, readings in days.items() for load, value in readings]
    spark.createDataFrame(rows, "site_code string, year int, month int, day int, load_id long, co2_emission double").write.parquet(f"{tmp_path}/co2_staging.parquet")
    history = correction_history(spark, str(tmp_path))
    assert "Expand" not in history._jdf.queryExecution().executedPlan().toString()
    found = {r.day: (r.latest_value, r.n_loads, r.n_values) for r in history.collect()}
    assert found == {3: (6.0, 2, 3), 4: (1.0, 3, 2)}
