"""Top-n operators with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark cut each group to ``n`` rows on the map
    side before the shuffle (a partial window group limit).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table by a total ``order``, numbered from 1.

    The limit runs as a distributed top-k (each task keeps ``n`` rows); only
    the ``n`` survivors are numbered.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def recent_runs(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest runs by completion time, unfinished runs first, ties by run id."""
    order = [F.col("completed_time").desc_nulls_first(), F.col("run_id").asc()]
    ranked = top_n(log, order, n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), *log.columns)
