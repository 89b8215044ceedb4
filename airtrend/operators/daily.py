"""Daily series: one value per series and day, and changes between days.

Windows are partitioned by the series keys only after the raw rows have been
reduced to one row per series and day, so a window partition is bounded by
the number of days in a series, however many raw rows a series has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrend.functions.dates import calendar_date
from airtrend.functions.scalar import pct_change


def daily_values(df: DataFrame, by: Sequence[str], value: str = "co2_emission",
                 out: str = "value") -> DataFrame:
    """Mean of the non-null measure per series and real calendar date.

    Rows whose (year, month, day) form no real date are dropped; a day whose
    measures are all null keeps a null value.
    """
    dated = df.select(*by, calendar_date().alias("date"), F.col(value))
    return (dated.where(F.col("date").isNotNull())
            .groupBy(*by, "date").agg(F.avg(value).alias(out)))


def _series_window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy(F.unix_date("date"))


def value_days_before(df: DataFrame, by: Sequence[str], days: int, value: str = "value",
                      out: str = "prev_value") -> DataFrame:
    """Add the same series' value exactly ``days`` calendar days earlier.

    Null when that day has no row: gaps are not bridged.
    """
    frame = _series_window(by).rangeBetween(-days, -days)
    return df.withColumn(out, F.max(value).over(frame))


def previous_observation(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Add the series' latest earlier date with a row, and its value."""
    w = Window.partitionBy(*by).orderBy("date")
    return (df.withColumn("prev_date", F.lag("date", 1).over(w))
            .withColumn("prev_value", F.lag(value, 1).over(w)))


def percent_change(df: DataFrame, by: Sequence[str], days: int = 1, basis: str = "calendar",
                   value: str = "value", prev: str = "prev_value") -> DataFrame:
    """Percent change from ``days`` calendar days before, or from the previous observation."""
    if basis == "calendar":
        with_prev = value_days_before(df, by, days, value, prev)
    elif basis == "observation":
        with_prev = previous_observation(df, by, value)
        if prev != "prev_value":
            with_prev = with_prev.withColumnRenamed("prev_value", prev)
    else:
        raise ValueError(f"unknown basis {basis!r}")
    return with_prev.withColumn("pct_change", pct_change(F.col(value), F.col(prev)))


def daily_change(df: DataFrame, by: Sequence[str], value: str = "value",
                 out: str = "daily_change") -> DataFrame:
    """Absolute change from the calendar day before (null across a gap)."""
    with_prev = value_days_before(df, by, 1, value, "_prev")
    return with_prev.withColumn(out, F.col(value) - F.col("_prev")).drop("_prev")


CHANGES = ["daily_change", "daily_pct_change", "weekly_pct_change"]


def refreshed_changes(stored: DataFrame, fresh: DataFrame, by: Sequence[str]) -> DataFrame:
    """Changes since the day before and the week before, after some days got new values.

    ``stored`` has the series keys, date, value and the columns of ``CHANGES`` as
    they were, ``fresh`` the keys, date and value of new or corrected days; several
    values of a day are averaged. Only days that are reached by a fresh value are
    computed anew; the others keep what was stored. A year's days meet once, with the
    week before them, which is passed on to the next year.
    """
    known = stored.select(F.lit(False).alias("fresh"), *by, "date", "value", *CHANGES)
    corrected = fresh.select(F.lit(True).alias("fresh"), *by, "date", "value")
    years = F.array_distinct(F.array(F.year("date"), F.year(F.date_add("date", 7))))
    # Rows are shuffled with plain columns, which take less room than structs.
    days = (known.unionByName(corrected, allowMissingColumns=True).withColumn("in_year", F.explode(years)).repartition(*by, "in_year")
            .groupBy(*by, "in_year", "date").agg(
                F.max("fresh").alias("fresh"), F.avg(F.when(F.col("fresh"), F.col("value"))).alias("mean"),
                F.max(F.when(~F.col("fresh"), F.col("value"))).alias("known"), *[F.max(c).alias(c) for c in CHANGES])
            .withColumn("own", F.struct("fresh", F.when(F.col("fresh"), F.col("mean")).otherwise(F.col("known")).alias("value"))))

    def ago(n: int) -> Column:
        return F.max("own").over(_series_window([*by, "in_year"]).rangeBetween(-n, -n))

    days = days.select("*", ago(1).alias("day_ago"), ago(7).alias("week_ago")).where(F.year("date") == F.col("in_year"))
    value, day_ago, week_ago = (F.col(f"{c}.value") for c in ("own", "day_ago", "week_ago"))
    reached = F.col("fresh") | F.coalesce("day_ago.fresh", F.lit(False)) | F.coalesce("week_ago.fresh", F.lit(False))
    anew = [value - day_ago, pct_change(value, day_ago), pct_change(value, week_ago)]
    return days.select(*by, "date", value.alias("value"), *[
        F.when(reached, c).otherwise(F.col(name)).alias(name) for name, c in zip(CHANGES, anew)])
