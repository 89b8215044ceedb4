"""Incremental refresh equals one big merge; replays change nothing; retry rule."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from airtrend.schemas import HARMONIZED_COLUMNS, HARMONIZED_SCHEMA, REPLY_SCHEMA, STAGING_SCHEMA
from airtrend.session import work_root
from airtrend.sources import replies as rep
from airtrend.sources.tables import TableStore
from airtrend.streaming import refresh

T0 = dt.datetime(2026, 1, 1)
TARGET = [("S", 2025, 1, 1, 2025.0, 426.0, 1.0), ("S", 2025, 1, 2, 2025.01, 428.0, 1.07)]
STAGING = [
    (1, "S", "f", T0, 2025, 1, 1, 2025.0, 430.0, "ppm"),
    (1, "S", "f", T0, 2025, 1, 3, 2025.02, 432.0, "ppm"),
    (2, "S", "g", T0, 2025, 1, 3, 2025.9, 433.0, "ppm"),
    (3, "S", "h", T0, 2025, 1, 1, 2025.0, None, "ppm"),
    (3, "S", "h", T0, None, 1, 5, None, 1.0, "ppm"),
]


def _tables(spark):
    store = TableStore(f"{work_root(spark)}/test-{uuid.uuid4().hex[:8]}")
    tables = refresh.RefreshTables(store)
    refresh.initialize(spark, tables, spark.createDataFrame(TARGET, HARMONIZED_SCHEMA))
    return tables


def _state(spark, tables):
    t = tables.harmonized().read(spark, tables.target, HARMONIZED_SCHEMA).select(*HARMONIZED_COLUMNS)
    return sorted(tuple(r) for r in t.collect())


def test_split_batches_and_replay_equal_one_batch(spark):
    staging = spark.createDataFrame(STAGING, STAGING_SCHEMA)
    one = _tables(spark)
    refresh.apply_batch(staging, 0, one)
    split = _tables(spark)
    # Made-up batch split: the later load first, the older one after it.
    refresh.apply_batch(staging.where("load_id = 2"), 0, split)
    refresh.apply_batch(staging.where("load_id <> 2"), 1, split)
    refresh.apply_batch(staging.where("load_id <> 2"), 1, split)
    assert _state(spark, one) == _state(spark, split)
    rows = {(r[3]): r for r in _state(spark, one)}
    assert rows[1][5] is None and rows[1][6] is None        # a later null overwrites
    assert rows[3][4] == 2025.9 and rows[3][5] == 433.0      # inserted with the winner's columns
    assert rows[2][5] == 428.0                               # untouched
    quarantined = one.harmonized().read(spark, one.quarantine)
    assert quarantined.count() == 1


def _replies(spark, rows):
    return spark.createDataFrame(
        [(i + 1, s, "TAVG", y, a, st, T0, b) for i, (s, y, a, st, b) in enumerate(rows)], REPLY_SCHEMA)


BODY = '{"metadata":{"resultset":{"offset":1,"count":3,"limit":1000}},"results":[' \
       '{"date":"2025-01-01T00:00:00","datatype":"TAVG","station":"A","attributes":"H","value":1.5},' \
       '{"date":"2025-01-02T00:00:00","datatype":"TAVG","station":"A","attributes":"H","value":2.5}]}'


def test_retry_rule(spark):
    # Made-up replies of a fake service, one script per request.
    replies = _replies(spark, [
        ("A", 2020, 1, 200, BODY),
        ("B", 2020, 1, 200, "{}"),
        ("C", 2020, 1, 503, "<html/>"), ("C", 2020, 2, 503, "<html/>"), ("C", 2020, 3, 200, BODY),
        ("D", 2020, 1, 503, None), ("D", 2020, 2, 503, None), ("D", 2020, 3, 503, None),
        ("E", 2020, 1, 503, None), ("E", 2020, 2, 400, "bad"),
        ("F", 2020, 1, 429, None),
        ("G", 2020, 1, 200, BODY[:60]),
        ("H", 2020, 1, 200, BODY + " junk"), ("I", 2020, 1, 200, "{'a':1}"), ("J", 2020, 1, 200, "[{}]"),
    ])
    finals = {r.station_id: (r.attempts, r.final_status, r.succeeded)
              for r in rep.final_replies(replies).collect()}
    assert finals == {"A": (1, 200, True), "B": (1, 200, True), "C": (3, 200, True),
                      "D": (3, 503, False), "E": (2, 400, False), "F": (1, 429, False),
                      "G": (1, 200, False), "H": (1, 200, False), "I": (1, 200, False), "J": (1, 200, False)}
    failed = {r.station_id: r.last_status for r in rep.failed_requests(rep.final_replies(replies)).collect()}
    assert failed == {"D": 503, "E": 400, "F": 429, "G": 0, "H": 0, "I": 0, "J": 0}
    parsed = rep.parsed_bodies(replies)
    flat = rep.flatten_observations(parsed)
    assert flat.where(F.col("station_id") == "A").count() == 2
    assert flat.where(F.col("station_id") == "B").count() == 0
    audit = {r.station_id: r.truncated for r in rep.page_audit(parsed).collect()}
    assert audit == {"A": True, "B": False, "C": True}


def test_bodies_stay_where_they_are(spark):
    replies = _replies(spark, [("A", 2020, 1, 200, BODY), ("B", 2020, 1, 200, "{}"), ("C", 2020, 1, 200, BODY), ("C", 2020, 2, 200, "{}"), ("D", 2020, 2, 200, BODY)])
    logged_twice = replies.unionByName(replies.where("station_id = 'B'"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        parsed = rep.parsed_bodies(logged_twice)
        plan = parsed._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.station_id, r.final_reply_id, r.attempts) for r in parsed.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == [("A", 1, 1), ("B", 2, 1), ("C", 3, 1), ("D", 5, 1)]
    # Only the exceptional bodies move, to keep one copy of each.
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_observations_are_stored_compressed(spark, tmp_path):
    flat = rep.flatten_observations(rep.parsed_bodies(_replies(spark, [(s, 2020, 1, 200, BODY) for s in "ABCDEFGH"])))
    rep.write_observations(flat, f"{tmp_path}/json")
    assert spark.read.json(f"{tmp_path}/json").count() == flat.count() > 0
    written = [f for f in tmp_path.glob("json/part-*")]
    assert written and all(f.suffix == ".gz" for f in written)
