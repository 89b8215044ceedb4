"""Streaming flatten of weather replies: each request's records once it is settled.

Replies arrive in send order. Per request the state holds the attempts read
so far (only 503 replies stay pending) and whether the request is settled;
a settled request ignores later copies of its replies. The settling reply
is emitted once, and successful bodies are flattened by JVM expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airtrend.functions.json_text import with_json_object
from airtrend.schemas import FLAT_OBSERVATION_SCHEMA, REPLY_SCHEMA
from airtrend.sources import replies as rep
from airtrend.sources.tables import TableStore
from airtrend.streaming.changes import table_pattern

# The retry rule, restated here so the state function needs nothing but pandas
# on the Python workers.
RETRY_STATUS = 503
MAX_ATTEMPTS = 3

FINAL_SCHEMA = ("station_id string, datatype string, year int, final_reply_id long, "
                "final_status int, body string")
STATE_SCHEMA = "settled boolean, seen string"


def _settle(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Read a request's replies in order; emit the final reply when it is known."""
    settled, seen = (state.get if state.exists else (False, ""))
    if settled:
        for _ in batches:
            pass
        return
    pending = {}
    for item in filter(None, seen.split(";")):
        rid, attempt, status = item.split(",")
        pending[int(rid)] = (int(attempt), int(rid), int(status), None)
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            pending.setdefault(int(row.reply_id), (int(row.attempt), int(row.reply_id),
                                                   int(row.status), row.body))
    ordered = sorted(pending.values())
    final = None
    for pos, reply in enumerate(ordered[:MAX_ATTEMPTS], start=1):
        if reply[2] != RETRY_STATUS or pos == MAX_ATTEMPTS:
            final = reply
            break
    if final is None:
        state.update((False, ";".join(f"{r[1]},{r[0]},{r[2]}" for r in ordered)))
        return
    state.update((True, ""))
    station_id, datatype, year = key
    yield pd.DataFrame({"station_id": [station_id], "datatype": [datatype], "year": [int(year)],
                        "final_reply_id": [final[1]], "final_status": [final[2]],
                        "body": [final[3]]})


# Ship this module's functions by value: workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def settled_stream(replies: DataFrame) -> DataFrame:
    """One row per request as soon as its final reply is read."""
    return (replies.select("reply_id", *rep.REQUEST_KEYS, "attempt", "status", "body")
            .groupBy(*rep.REQUEST_KEYS)
            .applyInPandasWithState(_settle, FINAL_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def observations_stream(replies: DataFrame) -> DataFrame:
    """Flat observation rows of successful settled requests."""
    finals = settled_stream(replies)
    parsed = with_json_object(finals.where(F.col("final_status") == rep.OK_STATUS), "body",
                              rep.RESPONSE_SCHEMA, "response")
    return rep.flatten_observations(parsed.where("response is not null"))


def streaming_weather_observations(spark: SparkSession, tables_dir: str,
                                   store: TableStore | None = None) -> DataFrame:
    """Flatten replies continuously into a Parquet table; returns the table."""
    from airtrend.plans.common import job_store
    raw = job_store(spark, store).within("raw")
    stream = spark.readStream.schema(REPLY_SCHEMA).parquet(table_pattern(tables_dir, "weather_replies"))
    query = (observations_stream(stream).writeStream.format("parquet")
             .option("path", raw.path("weather_observations_stream"))
             .option("checkpointLocation", raw.within("_checkpoints").path("weather_stream"))
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(FLAT_OBSERVATION_SCHEMA).parquet(raw.path("weather_observations_stream"))
