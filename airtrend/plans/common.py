"""Shared pieces of the jobs: input tables and where results are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtrend.session import apply_job_conf, new_run_root
from airtrend.sources.tables import TableStore, read_table


def job_store(spark: SparkSession, store: TableStore | None = None, env: str = "dev") -> TableStore:
    """The caller's table store, or a fresh one under the shared work root."""
    apply_job_conf(spark)
    return store if store is not None else TableStore(new_run_root(spark, "tables"), env)


def inputs(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    apply_job_conf(spark)
    return [read_table(spark, tables_dir, n) for n in names]
