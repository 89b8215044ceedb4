"""Streaming winners per site-day, and monthly statistics over them.

The ``latest_readings`` table is the stream's only memory: each micro-batch
is reduced to its winners, which compete with those in the table, so no state
store grows with the number of site-days. There is no watermark: a correction
of any age replaces the earlier value, and a batch that is run again changes
nothing. Only the touched year partitions are rewritten, and the touched months
are computed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrend.operators.winners import staging_winners
from airtrend.sources.files import scratch
from airtrend.sources.tables import TableStore
from airtrend.streaming.changes import staging_stream

LATEST_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("decimal_date", T.DoubleType()),
    T.StructField("co2_emission", T.DoubleType()),
    T.StructField("load_id", T.LongType()),
])
LATEST_COLUMNS = LATEST_SCHEMA.fieldNames()

STREAM_MONTHLY_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("avg_co2", T.DoubleType()),
    T.StructField("max_co2", T.DoubleType()),
    T.StructField("min_co2", T.DoubleType()),
    T.StructField("n_days", T.LongType()),
])


def winners(readings: DataFrame) -> DataFrame:
    """The winning reading of each site-day (rows with null key parts left out)."""
    return staging_winners(readings, carry=()).select(*LATEST_COLUMNS)


def _publish_batch(batch: DataFrame, batch_id: int, store: TableStore) -> None:
    """Merge one batch; both tables change together, so a batch that was stopped midway just runs again."""
    spark = batch.sparkSession
    with scratch(spark, "latest") as folder, store.together(spark) as tables:
        winners(batch).write.parquet(folder)
        changed = spark.read.schema(LATEST_SCHEMA).parquet(folder)
        # A short list, bounded by the calendar.
        years = [r[0] for r in changed.select("year").distinct().collect()]
        if not years:
            return
        of_years = F.col("year").isin(years)
        tables.overwrite_partitions(winners(tables.read(spark, "latest_readings").where(of_years).unionByName(changed)), "latest_readings")
        months = changed.select("site_code", "year", "month").distinct()
        fresh = (tables.read(spark, "latest_readings").where(of_years)
                 .join(months, ["site_code", "year", "month"], "left_semi")
                 .groupBy("site_code", "year", "month")
                 .agg(F.avg("co2_emission").alias("avg_co2"), F.max("co2_emission").alias("max_co2"),
                      F.min("co2_emission").alias("min_co2"), F.count(F.lit(1)).alias("n_days")))
        kept = tables.read(spark, "monthly_latest").where(of_years).join(months, ["site_code", "year", "month"], "left_anti")
        tables.overwrite_partitions(kept.unionByName(fresh), "monthly_latest")


def run_latest(spark: SparkSession, staging: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Consume everything pending and publish winners and monthly statistics, then stop."""
    store.ensure(spark, "latest_readings", LATEST_SCHEMA, ["year"])
    store.ensure(spark, "monthly_latest", STREAM_MONTHLY_SCHEMA, ["year"])
    query = (staging.writeStream
             .foreachBatch(lambda df, bid: _publish_batch(df, bid, store))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _run(spark, tables_dir, store) -> TableStore:
    from airtrend.plans.common import job_store
    target = job_store(spark, store).within("analytics")
    stream = staging_stream(spark, tables_dir)
    run_latest(spark, stream, target, target.within("_checkpoints").path("latest"))
    return target


def streaming_latest_readings(spark: SparkSession, tables_dir: str, store: TableStore | None = None
                              ) -> DataFrame:
    """Latest reading per site and day, maintained as staging rows stream in."""
    target = _run(spark, tables_dir, store)
    return target.read(spark, "latest_readings", LATEST_SCHEMA)


def streaming_monthly_stats(spark: SparkSession, tables_dir: str, store: TableStore | None = None
                            ) -> DataFrame:
    """Monthly statistics per site over each day's latest value, kept current by the stream."""
    target = _run(spark, tables_dir, store)
    return target.read(spark, "monthly_latest", STREAM_MONTHLY_SCHEMA)
