"""Scalar measures: normalization, percent change and unit conversion.

Every function returns a native ``Column`` so it stays inside whole-stage
codegen; ``register_sql_functions`` exposes the same formulas to SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Factors that turn a concentration in the named unit into parts per million.
# Unit text is trimmed and compared in lower case; the micro sign (U+00B5)
# and the Greek small mu (U+03BC) both mean micro.
UNIT_FACTORS_TO_PPM = {
    "ppm": 1.0,
    "ppb": 0.001,
    "ppt": 0.000001,
    "µmol/mol": 1.0,
    "umol/mol": 1.0,
    "mol/mol": 1000000.0,
    "%": 10000.0,
    "percent": 10000.0,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(value, reference=400.0) -> Column:
    """Ratio of a value to a reference value.

    A literal reference of 0 is rejected at once; a column reference of 0 makes
    the job fail at run time instead of producing infinities.
    """
    if isinstance(reference, (int, float)):
        if reference == 0:
            raise ValueError("normalize: the reference value must not be 0")
        return _col(value) / F.lit(float(reference))
    ref = _col(reference)
    return F.when(ref == 0, F.raise_error(F.lit("normalize: reference value is 0"))) \
        .otherwise(_col(value) / ref)


def pct_change(current, previous) -> Column:
    """Percent change of ``current`` against ``previous``, current value first.

    ``(426.11, 425.94)`` gives 0.0399117. Null when either input is null or
    the previous value is 0.
    """
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def weekly_pct_change(current, week_ago) -> Column:
    """Percent change against the value seven days earlier (same formula)."""
    return pct_change(current, week_ago)


def _unit_key(unit) -> Column:
    u = F.regexp_replace(_col(unit), r"^\s+|\s+$", "")
    return F.replace(F.lower(u), F.lit("μ"), F.lit("µ"))


def unit_factor(unit) -> Column:
    """Factor to ppm for a unit text; null for a null or unknown unit."""
    pairs = []
    for name, factor in UNIT_FACTORS_TO_PPM.items():
        pairs += [F.lit(name), F.lit(factor)]
    return F.try_element_at(F.create_map(*pairs), _unit_key(unit))


def to_ppm(value, unit) -> Column:
    """A concentration expressed in ppm, whatever its unit; null if unknown."""
    return _col(value) * unit_factor(unit)


def convert_units(value, from_unit, to_unit) -> Column:
    """Convert a concentration between any two listed units."""
    return to_ppm(value, from_unit) / unit_factor(to_unit)


def register_sql_functions(spark: SparkSession) -> None:
    """Register the formulas as temporary SQL functions.

    ``normalize_co2(value, reference)``, ``percent_change(current, previous)``,
    ``weekly_percent_change(current, week_ago)`` and ``to_ppm(value, unit)``.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION normalize_co2(value DOUBLE, reference DOUBLE) "
        "RETURNS DOUBLE RETURN CASE WHEN reference = 0 "
        "THEN raise_error('normalize: reference value is 0') ELSE value / reference END")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION percent_change(current DOUBLE, previous DOUBLE) "
        "RETURNS DOUBLE RETURN try_divide(current - previous, previous) * 100.0")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION weekly_percent_change(current DOUBLE, week_ago DOUBLE) "
        "RETURNS DOUBLE RETURN try_divide(current - week_ago, week_ago) * 100.0")
    cases = " ".join(f"WHEN '{k}' THEN CAST({v!r} AS DOUBLE)" for k, v in UNIT_FACTORS_TO_PPM.items())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION to_ppm(value DOUBLE, unit STRING) "
        "RETURNS DOUBLE RETURN value * (CASE replace(lower(regexp_replace(unit, '^\\\\s+|\\\\s+$', '')), "
        f"'μ', 'µ') {cases} ELSE NULL END)")
