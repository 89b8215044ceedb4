"""Screen staged readings before a merge takes them over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrend.functions.scalar import unit_factor
from airtrend.plans.common import inputs, job_store
from airtrend.plans.co2 import PPM_CASE
from airtrend.session import ensure_checkpoint_dir
from airtrend.sources.tables import TableStore

LIMIT = 0.1


def value_ppm() -> Column:
    """A reading in ppm; one without a known unit is taken to be in ppm."""
    return F.col("co2_emission") * F.coalesce(unit_factor(F.col("unit")), F.lit(1.0))


def exact_medians(values: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The exact median of ``value`` for each ``key``, the mean of the middle two for an even number.

    Equal values are counted first. The rest is sorted over all tasks, so a key
    that holds most rows is spread too: counts per key and task tell which task
    holds the middle, and only rows there are ranked. Null values do not count.
    """
    ensure_checkpoint_dir(values.sparkSession)
    counted = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    ranged = counted.orderBy(key, value).withColumn("part", F.spark_partition_id()).checkpoint()
    of_key = Window.partitionBy(key)
    earlier = of_key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy(key, "part").agg(F.sum("n").alias("own"))
             .withColumn("before", F.coalesce(F.sum("own").over(earlier), F.lit(0)))
             .withColumn("total", F.sum("own").over(of_key))
             .withColumns({"low": F.expr("(total + 1) div 2"), "high": F.expr("total div 2 + 1")})
             .where("before < high and before + own >= low"))
    upto = Window.partitionBy(key, "part").orderBy(value)
    ranked = ranged.join(parts, [key, "part"]).withColumn("last", F.col("before") + F.sum("n").over(upto))
    middle = ranked.where("last - n < high and last >= low")
    return middle.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias(name))


def implausible_readings(spark: SparkSession, tables_dir: str, limit: float = LIMIT, store: TableStore | None = None) -> DataFrame:
    """Readings far from their site's usual level, such as zeros and values in an undeclared unit.

    A reading is listed if it differs from the median of all its site's readings by
    more than ``limit`` times that median. Listed readings go to the table
    ``implausible_readings``, all others, null measures included, to
    ``screened_staging``; both change together.
    """
    (staging,) = inputs(spark, tables_dir, "co2_staging")
    values = staging.withColumn("value_ppm", value_ppm())
    judged = values.join(exact_medians(values, "site_code", "value_ppm", "site_median"), "site_code", "left")
    far = F.coalesce(F.abs(F.col("value_ppm") - F.col("site_median")) > limit * F.abs("site_median"), F.lit(False))
    raw = job_store(spark, store).within("raw")
    with raw.together(spark) as both:
        both.replace(judged.where(~far).select(*staging.columns), "screened_staging")
        both.replace(judged.where(far).select("load_id", "site_code", "source_file", "year", "month", "day",
                                              "co2_emission", "unit", "value_ppm", "site_median"), "implausible_readings")
    return raw.read(spark, "implausible_readings")


# Reference SQL (DuckDB, input tables as views).
IMPLAUSIBLE_READINGS_SQL = f"""
WITH v AS (SELECT *, co2_emission * coalesce({PPM_CASE}, 1.0) AS value_ppm FROM co2_staging),
m AS (SELECT site_code, median(value_ppm) AS site_median FROM v GROUP BY site_code)
SELECT load_id, site_code, source_file, year, month, day, co2_emission, unit, value_ppm, site_median
FROM v JOIN m USING (site_code) WHERE abs(value_ppm - site_median) > {LIMIT} * abs(site_median)
"""
