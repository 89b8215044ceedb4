"""The change stream: staging rows not yet consumed, resumable from a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtrend.schemas import STAGING_SCHEMA
from airtrend.sources.tables import TableStore


def table_pattern(tables_dir: str, name: str) -> str:
    """A path pattern that only one table matches, stored as one file or as a folder of them.

    A stream refuses the plain path of a single file but takes a pattern.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def staging_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the staging table as a stream with the declared schema.

    Staging is append-only (loads add files), so a file stream delivers every
    row once; offsets live in the checkpoint of the query that reads it.
    ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_pattern(tables_dir, "co2_staging"))


def consume_changes(stream: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Deliver everything pending to a Parquet sink, then stop.

    The file sink commits each micro-batch in its own log, so a restart from
    the checkpoint neither loses nor repeats rows.
    """
    query = (stream.writeStream.format("parquet").option("path", sink_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def change_stream(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Consume the staging table as a change stream and return every delivered row."""
    from airtrend.plans.common import job_store
    raw = job_store(spark, store).within("raw")
    stream = staging_stream(spark, tables_dir)
    consume_changes(stream, raw.path("staging_changes"), raw.path("_checkpoints/staging_changes"))
    return spark.read.schema(STAGING_SCHEMA).parquet(raw.path("staging_changes"))
