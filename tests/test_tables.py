"""Tables that change at once, and merges that go on from what is stored."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from airtrend.operators.daily import daily_values
from airtrend.plans import co2, refresh
from airtrend.plans.common import job_store
from airtrend.schemas import HARMONIZED_SCHEMA, STAGING_SCHEMA
from airtrend.session import new_run_root
from airtrend.sources.tables import TableChanged
from airtrend.streaming import derived
from airtrend.streaming import refresh as merging

LANDED = "file_path string, modified_at timestamp, content string"


def values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def staging(spark, *rows):
    """Made-up staging rows of one site: (load, date, value)."""
    return spark.createDataFrame([(load, "S", "f", None, d.year, d.month, d.day, 2024.5, value, "ppm") for load, d, value in rows], STAGING_SCHEMA)


def tables(spark, folder, harmonized, *batches):
    """Input tables in a new folder; each further batch of staging becomes its own file."""
    harmonized.write.parquet(f"{folder}/co2_harmonized.parquet")
    for batch in batches:
        batch.write.mode("append").parquet(f"{folder}/co2_staging.parquet")
    return folder


def day(n):
    return dt.date(2023, 12, 20) + dt.timedelta(days=n)


def target(spark, *rows):
    return spark.createDataFrame([("S", d.year, d.month, d.day, 2024.5, value, None) for d, value in rows], HARMONIZED_SCHEMA)


def test_a_table_is_read_while_it_is_replaced(spark):
    store = job_store(spark)
    before = store.replace(spark.range(3).selectExpr("id", "cast(id % 2 as int) part"), "t", ["part"])
    store.replace(before.selectExpr("id + 10 as id", "part"), "t", ["part"])
    assert values(before, "id") == [(0,), (1,), (2,)]
    assert values(store.read(spark, "t"), "id") == [(10,), (11,), (12,)]
    store.overwrite_partitions(store.read(spark, "t").where("part = 1").selectExpr("id * 2 as id", "part"), "t")
    assert values(store.read(spark, "t"), "id", "part") == [(10, 0), (12, 0), (22, 1)]
    assert len(store.unused(spark, "t")) == 1


def test_a_stop_midway_leaves_every_table_as_it_was(spark):
    store = job_store(spark)
    for name in ("a", "b"):
        store.replace(spark.range(2), name)
    with pytest.raises(ZeroDivisionError), store.together(spark) as changing:
        changing.replace(spark.range(5), "a")
        changing.append(spark.range(5), "b")
        assert changing.read(spark, "a").count() == 5 and changing.read(spark, "b").count() == 7
        assert store.read(spark, "a").count() == 2
        1 / 0
    assert store.read(spark, "a").count() == store.read(spark, "b").count() == 2


def test_writers_at_the_same_time(spark):
    store = job_store(spark)
    store.replace(spark.range(1), "log")
    with store.together(spark) as one:
        one.append(spark.range(2), "log")
        store.append(spark.range(4), "log")
    assert store.read(spark, "log").count() == 7
    with pytest.raises(TableChanged), store.together(spark) as one:
        one.replace(spark.range(2), "log")
        store.append(spark.range(4), "log")
    assert store.read(spark, "log").count() == 11


def test_a_new_column_leaves_stored_files_alone(spark):
    store = job_store(spark)
    files = set(store.replace(spark.range(2), "t").inputFiles())
    wider = store.add_column(spark, "t", "note", "string")
    assert set(wider.inputFiles()) == files and values(wider, "note") == [(None,), (None,)]
    store.append(spark.createDataFrame([(7, "x")], "id long, note string"), "t")
    assert [tuple(r) for r in store.read(spark, "t").where("note is not null").collect()] == [(7, "x")]
    with pytest.raises(ValueError):
        store.add_column(spark, "t", "note", "int")


def test_each_merge_builds_on_the_last(spark):
    folder = tables(spark, new_run_root(spark, "made-up"), target(spark, (day(0), 1.0)), staging(spark, (1, day(0), 2.0), (1, day(1), 3.0)))
    store = job_store(spark)
    _, first = co2.upsert_by_day_counts(spark, folder, store)
    merged, second = co2.upsert_by_day_counts(spark, folder, store)
    assert first == {"rows_updated": 1, "rows_inserted": 1} and second == {"rows_updated": 2, "rows_inserted": 0}
    assert values(merged, "day", "co2_emission") == [(20, 2.0), (21, 3.0)]
    assert values(co2.normalize_column(spark, folder, 2.0, store), "normalized_co2") == [(1.0,), (1.5,)]


def test_a_new_checkpoint_loses_nothing(spark):
    folder = tables(spark, new_run_root(spark, "made-up"), target(spark, (day(0), 1.0)), staging(spark, (1, day(0), 2.0), (1, day(1), 3.0)))
    store = job_store(spark)
    refresh.incremental_refresh(spark, folder, store)
    # The staging table is recreated with other rows, so its stream starts anew.
    folder = tables(spark, new_run_root(spark, "made-up"), target(spark), staging(spark, (2, day(2), 4.0)), staging(spark, (3, day(3), 5.0)))
    own = merging.RefreshTables(store)
    stream = refresh.staging_stream(spark, folder, 1)
    merging.run_refresh(spark, stream, own, new_run_root(spark, "checkpoint"))
    assert values(own.read_target(spark), "day", "co2_emission") == [(20, 2.0), (21, 3.0), (22, 4.0), (23, 5.0)]


def test_a_failing_batch_changes_nothing_and_is_logged(spark):
    store = job_store(spark)
    own = merging.RefreshTables(store)
    merging.initialize(spark, own, target(spark, (day(0), 1.0)))
    bad = staging(spark, (1, day(0), 2.0)).withColumn("co2_emission", F.raise_error(F.lit("made-up fault")).cast("double"))
    with pytest.raises(Exception, match="made-up fault"):
        merging.apply_batch(bad, 0, own)
    merging.apply_batch(staging(spark, (1, day(1), 3.0)), 0, own)
    assert values(own.read_target(spark), "co2_emission") == [(1.0,), (3.0,)]
    runs = co2.recent_runs(spark, "", store=store).orderBy("run_id").collect()
    assert [(r.state, r.rows_inserted, r.rows_updated) for r in runs] == [("FAILED", None, None), ("SUCCEEDED", 1, 0)]
    assert "made-up fault" in runs[0].error_message and runs[0].completed_time >= runs[0].scheduled_time


def test_late_corrections_reach_later_days_and_years(spark):
    own = merging.RefreshTables(job_store(spark))
    merging.initialize(spark, own, target(spark, *[(day(n), 400.0 + n) for n in range(25)]), tuple(derived.TABLES))
    # 28 December is corrected, 30 December emptied, and a day of another year comes in.
    merging.apply_batch(staging(spark, (1, day(8), 500.0), (1, day(10), None), (1, dt.date(2021, 5, 5), 390.0)), 0, own)
    daily = own.analytics().read(spark, derived.DAILY)
    got = {r.date: (r.value, r.daily_change, r.weekly_pct_change) for r in daily.collect()}
    assert got[day(8)] == (500.0, 93.0, (500.0 - 401) / 401 * 100)
    assert got[day(9)][1] == 409.0 - 500 and got[day(11)][1] is None and got[day(10)] == (None, None, None)
    assert got[day(15)] == (415.0, 1.0, (415.0 - 500) / 500 * 100) and got[day(17)][2] is None
    harmonized = own.read_target(spark)
    again = job_store(spark).within("analytics")
    derived.build_missing(spark, again, harmonized, tuple(derived.TABLES))
    for name in derived.TABLES:
        columns = again.read(spark, name).columns
        assert str(values(own.analytics().read(spark, name), *columns)) == str(values(again.read(spark, name), *columns))


def test_analytics_follow_a_table_that_another_job_replaced(spark):
    store = job_store(spark)
    own = merging.RefreshTables(store)
    merging.initialize(spark, own, target(spark, (day(0), 1.0)), (derived.DAILY,))
    store.within("harmonized").replace(target(spark, (day(0), 7.0)), "co2_harmonized", ["year"])
    merging.apply_batch(staging(spark, (1, day(1), 3.0)), 0, own)
    assert values(own.analytics().read(spark, derived.DAILY), "value", "daily_change") == [(3.0, -4.0), (7.0, None)]


def test_daily_update_loads_each_file_once(spark):
    def landed(*files):
        return spark.createDataFrame([(path, dt.datetime(2024, 1, at), text) for path, at, text in files], LANDED)

    folder = tables(spark, new_run_root(spark, "made-up"), target(spark, (day(0), 1.0)), staging(spark, (5, day(0), 2.0), (5, day(1), 3.0)))
    first = [("landing/feeds/S/a.txt", 2, "# made up\n2023 12 21 2023.9 30\n"), ("landing/exports/T/b.csv", 1, "h\n2023,12,21,2023.9,NULL\n"),
             ("landing/exports/T/bad.csv", 1, "h\n2023,12\n"), ("landing/other.txt", 1, "2023 12 22 2023.9 30\n")]
    landed(*first).write.parquet(f"{folder}/landed_files.parquet")
    store = job_store(spark)
    expected = [("S", 20, 2.0), ("S", 21, 30.0), ("T", 21, None)]
    for _ in range(2):
        assert [tuple(r) for r in refresh.scheduled_update(spark, folder, store).select("site_code", "day", "co2_emission").orderBy("site_code", "day").collect()] == expected
    # The feed is uploaded again with a correction.
    landed(("landing/feeds/S/a.txt", 3, "2023 12 21 2023.9 31\n")).write.mode("append").parquet(f"{folder}/landed_files.parquet")
    assert refresh.scheduled_update(spark, folder, store).where("co2_emission = 31").count() == 1
    raw = store.within("raw")
    loads = raw.read(spark, "co2_staging").groupBy("load_id", "source_file").count().where("load_id > 5")
    assert values(loads, "load_id", "source_file") == [(6, "landing/exports/T/b.csv"), (7, "landing/feeds/S/a.txt"), (8, "landing/feeds/S/a.txt")]
    assert values(raw.read(spark, "seen_files").where("reason is not null"), "file_path", "reason") == [("landing/exports/T/bad.csv", "field_count")]
    assert daily_values(raw.within("harmonized").read(spark, "co2_harmonized"), ["site_code"]).count() == 3
    states = [r.state for r in co2.recent_runs(spark, folder, store=store).collect()]
    assert states == ["SUCCEEDED"] * 5


def test_partitions_are_written_without_a_shuffle(spark):
    store = job_store(spark)
    spark.sparkContext.setJobGroup(store.root, "write")
    try:
        store.replace(spark.range(0, 100, 1, 4).selectExpr("id", "id % 3 as year"), "t", ["year"], gather=False)
    finally:
        spark.sparkContext.setJobGroup("others", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(store.root)]
    assert stages and max(stages) == 1
    assert store.read(spark, "t").where("year = 1").count() == 33


def test_a_merge_shuffles_readings_only_to_match_them(spark, tmp_path):
    tables = merging.RefreshTables(job_store(spark))
    # The target repeats a site-day, which stays two rows but is one changed day.
    merging.initialize(spark, tables, spark.createDataFrame([("S", 2024, 1, 1, 2024.0, 400.0, 1.0)] * 2, HARMONIZED_SCHEMA))
    now = dt.datetime(2024, 1, 5)
    batch = spark.createDataFrame([(1, "S", "f", now, 2024, 1, day, 2024.1, 420.0, None) for day in (1, 2)], STAGING_SCHEMA)
    matched = merging._matched(batch, tables, str(tmp_path))
    target, changed = merging._merged(matched), merging._changed_days(matched)
    assert values(target, "day", "decimal_date", "normalized_co2", "_hit") == [(1, 2024.0, 1.05, True)] * 2 + [(2, 2024.1, 1.05, None)]
    assert values(changed, "day", "load_id", "inserted") == [(1, 1, False), (2, 1, True)]
    assert not any("Exchange" in df._jdf.queryExecution().executedPlan().toString() for df in (target, changed))


def test_a_trend_update_shuffles_changed_years_once(spark):
    written = []

    class Store:
        def read(self, spark, name):
            return spark.createDataFrame([("S", 2023, 400.0, 1)], "site_code string, year int, annual_mean double, n_days long")

        def replace(self, df, name):
            written.append(df)

    readings = spark.createDataFrame([("S", 2024, 1, day, 2024.0, 400.0 + day, 1.0) for day in (1, 1, 4)], HARMONIZED_SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        derived.update_trend(readings, readings, Store())
        plan = written[0]._jdf.queryExecution().executedPlan().toString()
        assert values(written[0], "year", "annual_mean", "n_days") == [(2023, 400.0, 1), (2024, 402.5, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(site_code" in plan and not re.search(r"hashpartitioning\([^)]*\bdate#", plan)


class Written:
    """Keeps what would be written; all its tables read as the given one."""

    def __init__(self, stored=None):
        self.stored = stored

    def read(self, spark, name):
        return self.stored

    def replace(self, df, *_, **__):
        self.df = df

    overwrite_partitions = replace

    def plan(self):
        return self.df._jdf.queryExecution().executedPlan().toString()


def test_daily_changes_are_built_with_one_shuffle(spark):
    store = Written()
    derived.build_daily(target(spark, (day(0), 10.0), (day(0), 20.0), (day(1), 30.0), (day(2), None)), store)
    assert values(store.df, "date", "value", "daily_change") == [(day(0), 15.0, None), (day(1), 30.0, 15.0), (day(2), None, None)]
    assert store.plan().count("Exchange ") == 1


def test_only_changed_months_are_computed_anew_and_without_a_join(spark):
    # The stored means are made up, so that a month computed anew shows.
    store = Written(spark.createDataFrame([("S", 2023, m, -1.0, -1.0, -1.0, 1) for m in (11, 12)],
                                          "site_code string, year int, month int, avg_co2 double, max_co2 double, min_co2 double, n_rows long"))
    readings = target(spark, (dt.date(2023, 11, 5), 10.0), (day(0), 20.0), (day(1), 40.0)).withColumn(derived.CHANGED, F.col("co2_emission") == 40)
    derived.update_monthly(readings, readings.where(derived.CHANGED), store)
    assert values(store.df, "month", "avg_co2", "n_rows") == [(11, -1.0, 1), (12, 30.0, 2)]
    assert "Join" not in store.plan()


def test_a_trend_follows_from_the_stored_days(spark):
    store = job_store(spark).within("analytics")
    derived.build_missing(spark, store, target(spark, (dt.date(2022, 1, 1), 5.0), (day(0), 10.0), (day(1), 20.0)), (derived.DAILY, derived.TREND))
    changed = target(spark, (day(1), 30.0))
    # No readings are needed, so an empty table stands for them.
    for name in (derived.DAILY, derived.TREND):
        derived.TABLES[name].update(changed.limit(0), changed, store)
    assert values(store.read(spark, derived.TREND), "year", "annual_mean", "change_from_prev") == [(2022, 5.0, None), (2023, 20.0, 15.0)]
