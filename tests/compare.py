"""Compare a Spark result with a DuckDB statement over the same input tables."""

import math
import os

import duckdb

TABLES = ["landed_files", "co2_staging", "co2_harmonized", "weather_stations", "weather_replies",
          "run_log", "co2_sites", "station_replies"]


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(_norm(v)))
                 for v in row)


def _close(a, b):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, tables_dir, sql):
    cols, expected = duck_rows(tables_dir, sql)
    assert spark_df.columns == list(cols), (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, expected) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, bad[:3]
