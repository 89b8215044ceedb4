"""Medians and the screening of staged readings, on made-up rows."""

import datetime as dt
import random
from statistics import median

from airtrend.plans import screening
from airtrend.schemas import STAGING_SCHEMA
from airtrend.sources.tables import TableStore

T0 = dt.datetime(2026, 1, 1)


def test_medians_are_exact_for_small_large_and_repeated_groups(spark):
    draw = random.Random(3)
    groups = {"large": [draw.gauss(420, 5) for _ in range(5001)], "even": [draw.random() for _ in range(400)],
              "repeats": [1.0] * 900 + [2.0] * 900, "most": [7.0] * 500 + [1.0, 9.0], "one": [3.5], "none": [None], "two": [1.0, None, 4.0]}
    rows = [(key, value) for key, values in groups.items() for value in values]
    found = screening.exact_medians(spark.createDataFrame(rows, "k string, v double").repartition(7), "k", "v", "m").collect()
    expected = {key: median([v for v in values if v is not None]) for key, values in groups.items() if key != "none"}
    assert {r["k"]: r["m"] for r in found} == expected


def test_far_readings_are_set_aside_and_the_rest_kept(spark, tmp_path):
    values = [(420.0, "ppm"), (421.0, None), (422.0, "made-up unit"), (0.0, "ppm"), (0.0, "ppm"), (421000.0, "ppb"), (421000.0, "ppm"), (None, "ppm"), (420.0, "ppm")]
    rows = [(i, "S", "f", T0, None if i == 3 else 2025, 2, 30, None, v, unit) for i, (v, unit) in enumerate(values)]
    rows += [(50, "T", "f", T0, 2025, 1, 1, None, 1.0, "ppm"), (51, "U", "f", T0, 2025, 1, 1, None, None, "ppm")]
    spark.createDataFrame(rows, STAGING_SCHEMA).write.parquet(f"{tmp_path}/in/co2_staging.parquet")
    store = TableStore(f"{tmp_path}/store")
    listed = screening.implausible_readings(spark, f"{tmp_path}/in", store=store).collect()
    assert sorted((r["load_id"], r["value_ppm"], r["site_median"]) for r in listed) == [(3, 0.0, 420.5), (4, 0.0, 420.5), (6, 421000.0, 420.5)]
    kept = store.within("raw").read(spark, "screened_staging")
    assert kept.columns == STAGING_SCHEMA.fieldNames()
    assert sorted(r["load_id"] for r in kept.collect()) == [0, 1, 2, 5, 7, 8, 50, 51]
