"""The run log: one record when a task begins, another when it succeeds or fails.

A run that was stopped midway keeps only its first record and so shows as
unfinished. Both records carry the run's id; ``run_log`` shows the latest one.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.operators.winners import latest_per_key
from airtrend.schemas import RUN_LOG_SCHEMA
from airtrend.sources.tables import TableStore

TABLE = "run_log"


def _log(store: TableStore) -> TableStore:
    return store.within("monitoring")


def _record(spark: SparkSession, store: TableStore, *values) -> None:
    log = _log(store)
    log.ensure(spark, TABLE, RUN_LOG_SCHEMA)
    log.append(spark.createDataFrame([values], RUN_LOG_SCHEMA).coalesce(1), TABLE)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class Run:
    """One run of a task, on record from the moment it begins."""

    def __init__(self, spark: SparkSession, store: TableStore, task: str):
        self.spark, self.store, self.task = spark, store, task
        self.id, self.begun = time.time_ns() // 1000, _now()
        _record(spark, store, self.id, task, "EXECUTING", self.begun, None, None, None, None)

    def succeeded(self, store: TableStore, inserted: int, updated: int) -> None:
        """Record success through ``store``, so that it becomes visible with the run's tables."""
        _record(self.spark, store, self.id, self.task, "SUCCEEDED", self.begun, _now(), inserted, updated, None)

    def failed(self, error: BaseException) -> None:
        _record(self.spark, self.store, self.id, self.task, "FAILED", self.begun, _now(), None, None, f"{type(error).__name__}: {error}")


def run_log(spark: SparkSession, store: TableStore) -> DataFrame:
    """One row per run: how it stands or ended."""
    records = _log(store).ensure(spark, TABLE, RUN_LOG_SCHEMA)
    order = ["completed_time", "state", "scheduled_time", "task_name", "rows_inserted", "rows_updated", "error_message"]
    return latest_per_key(records, ["run_id"], order).select(*RUN_LOG_SCHEMA.fieldNames())
