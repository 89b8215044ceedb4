"""Joins of tables whose small files hold many rows."""

import pytest
from pyspark.sql import functions as F

from airtrend.llm.storage import stored
from airtrend.sources.tables import TableStore
from airtrend.streaming.derived import DAILY, build_daily, update_daily

KEYS = ["site_code", "year", "month", "day"]


@pytest.fixture
def readings(spark, tmp_path):
    """Readings that repeat so much that their file is small, in a session that would broadcast it."""
    day = F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") % 5000).cast("int"))
    rows = spark.range(400_000).select(
        F.format_string("S%03d", (F.col("id") / 5000).cast("int")).alias("site_code"), F.year(day).alias("year"), F.month(day).alias("month"),
        F.day(day).alias("day"), F.lit(None).cast("double").alias("decimal_date"), (400 + F.xxhash64("id") % 100 / 10).alias("co2_emission"),
        F.lit(None).cast("double").alias("normalized_co2"))
    rows.write.parquet(f"{tmp_path}/co2_harmonized.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    yield str(tmp_path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def is_broadcast(df):
    return "Broadcast" in df._jdf.queryExecution().executedPlan().toString()


def test_stored_tables_are_not_sent_whole(spark, readings):
    rows = stored(spark.read.parquet(f"{readings}/co2_harmonized.parquet"), "rows")
    assert not is_broadcast(rows.join(rows.select(*KEYS).distinct(), KEYS))


def test_joins_with_an_empty_table_are_left_out(spark, tmp_path):
    days = spark.range(3)
    empty = TableStore(str(tmp_path)).ensure(spark, "days", days.schema)
    joined = days.join(empty.withColumn("found", F.lit(True)), "id", "left")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.where("found is null").count() == 3


def test_corrections_reach_the_next_week_without_reading_the_others(spark, tmp_path):
    store = TableStore(str(tmp_path))
    days = [("S", 2020, 12, 25, 10.0), ("S", 2020, 12, 31, 20.0), ("S", 2021, 1, 1, 30.0), ("S", 2021, 1, 7, 40.0)]
    schema = "site_code string, year int, month int, day int, co2_emission double"
    build_daily(spark.createDataFrame(days, schema), store)
    changed = spark.createDataFrame([("S", 2020, 12, 31, 25.0)], schema)
    # The merged readings are not needed, so an empty table stands for them.
    update_daily(changed.limit(0), changed, store)
    found = {str(r.date): (r.value, r.daily_change, r.daily_pct_change, r.weekly_pct_change) for r in store.read(spark, DAILY).collect()}
    assert found == {"2020-12-25": (10.0, None, None, None), "2020-12-31": (25.0, None, None, None),
                     "2021-01-01": (30.0, 5.0, 20.0, 200.0), "2021-01-07": (40.0, None, None, 60.0)}
