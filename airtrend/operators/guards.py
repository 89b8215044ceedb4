"""Checks that make a write fail instead of storing bad rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the job that evaluates ``df`` if two rows share ``keys``.

    Acts as the table's primary key: the check runs inside the write, so a
    second row for a key aborts the write instead of being stored. It is part of
    the first key's own column, so it can't be optimized away with an unused one.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    msg = F.lit("duplicate key (" + ", ".join(keys) + ")")
    return df.withColumn(keys[0], F.when(n > 1, F.raise_error(msg)).otherwise(F.col(keys[0])))
