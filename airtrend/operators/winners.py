"""Pick one row per key by a total order, without gathering a key's rows.

``latest_per_key`` is a grouped ``max`` over a struct whose first fields are
the ordering and whose last fields are the payload. Struct comparison is
field by field with null lowest, so "the larger value, null lowest" orders
come for free. The aggregate is combined map-side, so a key that holds a
third of all rows still reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIN = "_winner"


def _named(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence,
                   carry: Sequence = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` and ``carry`` are column names or aliased columns; the result
    holds ``keys`` followed by every order and carry field.
    """
    fields = [_named(c) for c in list(order) + list(carry)]
    packed = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(_WIN))
    return packed.select(*keys, f"{_WIN}.*")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence,
                     carry: Sequence = ()) -> DataFrame:
    """One row per ``keys``: the row with the least ``order`` tuple."""
    fields = [_named(c) for c in list(order) + list(carry)]
    packed = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias(_WIN))
    return packed.select(*keys, f"{_WIN}.*")


# The order that decides which staging row holds a site-day's reading:
# the highest load, then the larger measure, then the larger decimal date,
# nulls lowest. The unit is last so that equal rows compare equal.
STAGING_KEYS = ["site_code", "year", "month", "day"]
STAGING_ORDER = ["load_id", "co2_emission", "decimal_date"]


def staging_winners(staging: DataFrame, carry: Sequence = ("unit",)) -> DataFrame:
    """The winning staging row of every site-day with no null key part."""
    keyed = staging.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                          & F.col("day").isNotNull())
    return latest_per_key(keyed, STAGING_KEYS, STAGING_ORDER, carry)
