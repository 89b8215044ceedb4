"""Analytics tables that follow the harmonized table, one merge after another.

Each table knows how to be computed from the whole harmonized table and how to
be brought up to date after a merge, given the site-days whose reading changed.
A merge updates those tables that the store has, in the order of ``TABLES``, so
that a table can follow from one before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrend.functions.dates import calendar_date
from airtrend.operators.daily import CHANGES, daily_values, refreshed_changes
from airtrend.operators.stats import annual_means, monthly_stats, trend_of_years
from airtrend.operators.winners import STAGING_KEYS, latest_per_key
from airtrend.sources.tables import TableStore

SITE = ["site_code"]
MONTH = ["site_code", "year", "month"]
DAILY_COLUMNS = [*SITE, "date", "value", *CHANGES]

MONTHLY, DAILY, TREND = "monthly_co2", "daily_changes", "annual_trend"

# Marks the readings that a merge has changed.
CHANGED = "changed"


def _years(dates: DataFrame, *days: int) -> list[int]:
    """Years of the dates shifted by each number of days: a short list, bounded by the calendar."""
    shifted = F.array(*[F.year(F.date_add("date", d)) for d in days])
    return [r[0] for r in dates.select(F.explode(shifted)).distinct().collect()]


def _dates(changed: DataFrame) -> DataFrame:
    return changed.select(*STAGING_KEYS, "co2_emission", calendar_date().alias("date")).where("date is not null")


def _with_year(daily: DataFrame) -> DataFrame:
    return daily.select(*DAILY_COLUMNS, F.year("date").alias("year"))


def build_monthly(harmonized: DataFrame, store: TableStore) -> None:
    store.replace(monthly_stats(harmonized, SITE), MONTHLY, ["year"])


def update_monthly(harmonized: DataFrame, changed: DataFrame, store: TableStore) -> None:
    """Compute the months of changed days anew and keep the others.

    The readings tell themselves whether they changed, so they are shuffled once and
    need no join with the changed months.
    """
    years = [r[0] for r in changed.select("year").distinct().collect()]
    touched = F.max(CHANGED).over(Window.partitionBy(*MONTH)).alias("touched")
    readings = harmonized.where(F.col("year").isin(years)).select(*MONTH, "co2_emission", touched).where("touched")
    fresh = monthly_stats(readings, SITE).withColumn("fresh", F.lit(True))
    kept = store.read(changed.sparkSession, MONTHLY).where(F.col("year").isin(years)).withColumn("fresh", F.lit(False))
    statistics = [c for c in fresh.columns if c not in (*MONTH, "fresh")]
    months = latest_per_key(kept.unionByName(fresh), MONTH, ["fresh"], statistics).drop("fresh")
    store.overwrite_partitions(months, MONTHLY)


def build_daily(harmonized: DataFrame, store: TableStore) -> None:
    values = harmonized.select(*SITE, calendar_date().alias("date"), F.col("co2_emission").alias("value")).where("date is not null")
    nothing = harmonized.sparkSession.createDataFrame([], "site_code string, date date, value double, " + ", ".join(f"{c} double" for c in CHANGES))
    store.replace(_with_year(refreshed_changes(nothing, values, SITE)), DAILY, ["year"], gather=False)


def update_daily(harmonized: DataFrame, changed: DataFrame, store: TableStore) -> None:
    """Compute changed days anew, and the days one and seven later, also across the year's end.

    A merge gives all rows of a site-day the same reading, which so is the day's mean.
    """
    dates = _dates(changed)
    read, written = _years(dates, -7, 0, 7), _years(dates, 0, 7)
    stored = store.read(changed.sparkSession, DAILY).where(F.col("year").isin(read))
    days = _with_year(refreshed_changes(stored, dates.select(*SITE, "date", F.col("co2_emission").alias("value")), SITE))
    store.overwrite_partitions(days.where(F.col("year").isin(written)), DAILY, gather=False)


def build_trend(harmonized: DataFrame, store: TableStore) -> None:
    """Average the stored days if the store has them, else the readings."""
    spark = harmonized.sparkSession
    days = store.read(spark, DAILY) if store.exists(spark, DAILY) else daily_values(harmonized, SITE)
    store.replace(trend_of_years(annual_means(days, SITE), SITE), TREND)


def update_trend(harmonized: DataFrame, changed: DataFrame, store: TableStore) -> None:
    """Average the changed site-years anew; the trend follows from the annual means of all years."""
    touched = _dates(changed).select("site_code", "year").distinct()
    years = [r[0] for r in touched.select("year").distinct().collect()]
    readings = harmonized.where(F.col("year").isin(years)).join(touched, ["site_code", "year"], "left_semi")
    trend = store.read(changed.sparkSession, TREND)
    kept = trend.join(touched, ["site_code", "year"], "left_anti").select("site_code", "year", "annual_mean", "n_days")
    # The join has brought each site-year together, so its days need not be shuffled again.
    fresh = annual_means(daily_values(readings, ["site_code", "year"]), SITE)
    store.replace(trend_of_years(kept.unionByName(fresh), SITE), TREND)


def follow_trend(harmonized: DataFrame, changed: DataFrame, store: TableStore) -> None:
    """Update the trend from the stored days if the store has them, else from the readings.

    The stored days of a site-year lie in one file, so they are averaged before the
    shuffle. All site-years of the changed years are.
    """
    spark = changed.sparkSession
    if not store.exists(spark, DAILY):
        update_trend(harmonized, changed, store)
        return
    in_changed_years = F.col("year").isin(_years(_dates(changed), 0))
    kept = store.read(spark, TREND).where(~in_changed_years).select("site_code", "year", "annual_mean", "n_days")
    fresh = annual_means(store.read(spark, DAILY).where(in_changed_years), SITE)
    store.replace(trend_of_years(kept.unionByName(fresh), SITE), TREND)


@dataclass(frozen=True)
class Derived:
    build: Callable[[DataFrame, TableStore], None]
    update: Callable[[DataFrame, DataFrame, TableStore], None]


TABLES = {
    MONTHLY: Derived(build_monthly, update_monthly),
    DAILY: Derived(build_daily, update_daily),
    TREND: Derived(build_trend, follow_trend),
}


def build_missing(spark: SparkSession, store: TableStore, harmonized: DataFrame, names: tuple[str, ...]) -> None:
    """Compute the named tables that the store does not have yet."""
    for name in names:
        if not store.exists(spark, name):
            TABLES[name].build(harmonized, store)
