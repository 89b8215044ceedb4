"""Scalar formulas: golden values, zero and null handling, units and dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airtrend.functions import (calendar_date, convert_units, normalize, pct_change,
                                register_sql_functions, to_ppm, weekly_pct_change)


def test_percent_change_golden_values(spark):
    df = spark.createDataFrame([(426.11, 425.94, 425.50)], "a double, b double, c double")
    row = df.select(pct_change("a", "b").alias("d"), weekly_pct_change("a", "c").alias("w")).first()
    assert round(row.d, 5) == 0.03991
    assert round(row.w, 5) == 0.14336
    assert df.select(pct_change("a", "b")).schema[0].dataType.typeName() == "double"


def test_percent_change_zero_and_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 1.0), (1.0, None)], "a double, b double")
    assert [r[0] for r in df.select(pct_change("a", "b")).collect()] == [None, None, None]


def test_sql_functions_match_columns(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT percent_change(426.11, 425.94) AS d, weekly_percent_change(426.11, 425.50) AS w, "
                    "normalize_co2(426.11, 400.0) AS n, to_ppm(420000.0, ' PPB') AS p").first()
    assert round(row.d, 5) == 0.03991 and round(row.w, 5) == 0.14336
    assert row.n == pytest.approx(1.065275)
    assert row.p == pytest.approx(420.0)


def test_normalize_rejects_zero_reference(spark):
    with pytest.raises(ValueError):
        normalize(F.col("a"), 0)
    df = spark.createDataFrame([(426.11,)], "a double")
    assert df.select(normalize("a", 400.0)).first()[0] == pytest.approx(1.065275)


def test_unit_conversion(spark):
    rows = [(1.0, "ppm"), (1000.0, "ppb"), (2.0, " PPM "), (3.0, "μmol/mol"), (4.0, "µmol/mol"),
            (1.0, "%"), (5.0, None), (6.0, "furlong")]
    df = spark.createDataFrame(rows, "v double, u string")
    got = [r[0] for r in df.select(to_ppm("v", "u")).collect()]
    assert got == [1.0, 1.0, 2.0, 3.0, 4.0, 10000.0, None, None]
    assert df.select(convert_units(F.lit(1.0), F.lit("ppm"), F.lit("ppb"))).first()[0] == pytest.approx(1000.0)


def test_calendar_date_rejects_impossible_days(spark):
    df = spark.createDataFrame([(2025, 2, 29), (2024, 2, 29), (2025, 4, 31), (2025, 13, 1), (None, 1, 1)],
                               "y int, m int, d int")
    got = [r[0] for r in df.select(calendar_date("y", "m", "d")).collect()]
    assert got == [None, dt.date(2024, 2, 29), None, None, None]
