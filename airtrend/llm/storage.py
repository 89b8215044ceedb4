"""Intermediate tables that several Spark jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtrend.session import limit_broadcasts, new_run_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Later jobs then read finished files instead of repeating the work, also
    when an executor that did part of it is lost. Joins of such tables are planned
    for their rows, of which small files can hold many.
    """
    limit_broadcasts(df.sparkSession)
    path = f"{new_run_root(df.sparkSession, 'llm')}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
