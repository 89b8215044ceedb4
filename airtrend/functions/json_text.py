"""Read JSON texts that may be cut off, followed by other text, or no objects at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_END = "_end"


def with_json_object(df: DataFrame, text: str, schema: T.StructType, out: str) -> DataFrame:
    """Add the object that a text holds, null unless the whole text is one JSON object.

    Spark's parser stops after the first value and so accepts text behind it.
    Here the text is read as the first of two array elements; the second one
    arrives only if nothing else stood between. Fields missing from the object
    are null.
    """
    closed = T.StructType(schema.fields + [T.StructField(_END, T.BooleanType())])
    listed = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{_END}":true}}]'))
    parsed = F.from_json(listed, T.ArrayType(closed), {"allowSingleQuotes": "false"})
    # A generated column is computed once, however many later filters and columns read it.
    both = df.select("*", F.explode(F.array(parsed)).alias(_END))
    whole = (F.size(_END) == 2) & F.get(_END, F.lit(1))[_END]
    return both.select(*df.columns, F.when(whole, F.get(_END, F.lit(0))).alias(out))
