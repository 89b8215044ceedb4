"""Weather API replies: settle each request under the retry rule, then flatten.

A request is (station_id, datatype, year). Its replies are read by attempt: a
503 leads to the next attempt, three at most, and any other status ends it;
the final reply is the last one read. A request succeeds when the final reply
has status 200 and a body that parses as a JSON object.

Settling works on reply metadata only. Nearly every 200 reply is the final one of
its request, so just the exceptions are looked up: the other bodies are parsed
where they are stored and never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrend.functions.json_text import with_json_object
from airtrend.schemas import RESPONSE_SCHEMA

REQUEST_KEYS = ["station_id", "datatype", "year"]
RETRY_STATUS = 503
MAX_ATTEMPTS = 3
OK_STATUS = 200
#: Exceptional replies that are sent to every task, eight bytes and two small fields each; more are joined.
FEW = 200_000


def read_in_order(replies: DataFrame) -> DataFrame:
    """Reply metadata with each reply's position in its request and whether it is the final one.

    Logged copies of a reply (same reply_id) count once. Replies are read in
    (attempt, reply_id) order.
    """
    meta = replies.groupBy("reply_id", *REQUEST_KEYS, "attempt", "status").agg(F.count(F.lit(1)).alias("copies"))
    by_request = Window.partitionBy(*REQUEST_KEYS)
    ordered = by_request.orderBy("attempt", "reply_id")
    read = (meta.withColumn("pos", F.row_number().over(ordered))
            .withColumn("n_replies", F.count(F.lit(1)).over(by_request))
            .withColumn("first_stop", F.min(F.when(F.col("status") != RETRY_STATUS, F.col("pos")))
                        .over(by_request)))
    final_pos = F.least(F.coalesce(F.col("first_stop"), F.col("n_replies")), F.lit(MAX_ATTEMPTS))
    return read.withColumn("final", F.col("pos") == final_pos)


def settle_requests(replies: DataFrame) -> DataFrame:
    """One row per request: its final reply id, status and attempts read."""
    return (read_in_order(replies).where("final")
            .select(*REQUEST_KEYS, F.col("reply_id").alias("final_reply_id"),
                    F.col("pos").cast("int").alias("attempts"), F.col("status").alias("final_status")))


def final_bodies(replies: DataFrame) -> DataFrame:
    """The body of every request that ended in a 200 reply, with the request's columns and attempts.

    A 200 reply is exceptional if it is not final, was logged more than once or is
    not in the place its attempt number says. If there are few of those, as usual,
    they are sent to the bodies.
    """
    spark = replies.sparkSession
    plain = F.col("final") & (F.col("copies") == 1) & (F.col("pos") == F.col("attempt"))
    exceptions = read_in_order(replies).where((F.col("status") == OK_STATUS) & ~plain).select("reply_id", "final", "pos")
    found = exceptions.limit(FEW + 1).toArrow()
    if len(found) <= FEW:
        exceptions = F.broadcast(spark.createDataFrame(found))
    bodies = replies.where(F.col("status") == OK_STATUS).select("reply_id", *REQUEST_KEYS, "attempt", "body")
    columns = [*REQUEST_KEYS, F.col("reply_id").alias("final_reply_id"), F.col("attempt").cast("int").alias("attempts"), "body"]
    usual = bodies.join(exceptions, "reply_id", "left_anti").select(*columns)
    one_copy = Window.partitionBy("reply_id").orderBy("year")
    others = (bodies.join(exceptions.where("final"), "reply_id").withColumn("attempt", F.col("pos"))
              .withColumn("copy", F.row_number().over(one_copy)).where("copy = 1"))
    return usual.unionByName(others.select(*columns))


def final_replies(replies: DataFrame) -> DataFrame:
    """Every request with its outcome and, for 200 finals, the body.

    Columns: station_id, datatype, year, final_reply_id, attempts,
    final_status, succeeded, body (null unless succeeded).
    """
    checked = with_json_object(final_bodies(replies), "body", T.StructType([]), "response")
    good = F.col("response").isNotNull()
    answered = checked.select(*REQUEST_KEYS, "final_reply_id", "attempts", F.lit(OK_STATUS).alias("final_status"),
                              good.alias("succeeded"), F.when(good, F.col("body")).alias("body"))
    refused = settle_requests(replies).where(F.col("final_status") != OK_STATUS)
    return answered.unionByName(refused.withColumns({"succeeded": F.lit(False), "body": F.lit(None).cast("string")}))


def parsed_bodies(replies: DataFrame) -> DataFrame:
    """Successful requests with their final body parsed as (metadata, results)."""
    return (with_json_object(final_bodies(replies), "body", RESPONSE_SCHEMA, "response")
            .where("response is not null").drop("body"))


def flatten_observations(parsed: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per element of each successful body's results array.

    Columns: station_id, request_datatype, year, date, datatype, station,
    attributes, value (plus final_reply_id and pos when ``with_position``).
    """
    cols = [F.col("station_id"), F.col("datatype").alias("request_datatype"), F.col("year")]
    extra = [F.col("final_reply_id")] if with_position else []
    exploded = parsed.select(*cols, *extra, F.posexplode("response.results").alias("pos", "rec"))
    out = [F.col("station_id"), F.col("request_datatype"), F.col("year"),
           F.col("rec.date").alias("date"), F.col("rec.datatype").alias("datatype"),
           F.col("rec.station").alias("station"), F.col("rec.attributes").alias("attributes"),
           F.col("rec.value").alias("value")]
    if with_position:
        out += [F.col("final_reply_id"), F.col("pos")]
    return exploded.select(*out)


def api_outcomes(finals: DataFrame) -> DataFrame:
    """One row per request: attempts read, final status, success and usable body."""
    return finals.select(*REQUEST_KEYS, "attempts", "final_status", "succeeded", "body")


def failed_requests(finals: DataFrame) -> DataFrame:
    """Requests that ended without usable data.

    ``last_status`` is the final status, or 0 for a 200 whose body is not a
    JSON object.
    """
    failed = finals.where(~F.col("succeeded"))
    return failed.select(*REQUEST_KEYS, "attempts",
                         F.when(F.col("final_status") == OK_STATUS, F.lit(0))
                         .otherwise(F.col("final_status")).cast("int").alias("last_status"))


def page_audit(parsed: DataFrame) -> DataFrame:
    """Successful requests whose result set was cut short by the record cap."""
    rs = F.col("response.metadata.resultset")
    returned = F.when(F.col("response.results").isNull(), F.lit(0)).otherwise(F.size("response.results"))
    count, offset = rs["count"], rs["offset"]
    truncated = F.coalesce(count > offset - 1 + returned, F.lit(False))
    return parsed.select(*REQUEST_KEYS, count.alias("count"), offset.alias("offset"),
                         rs["limit"].alias("limit"), returned.cast("int").alias("returned"),
                         truncated.alias("truncated"))


def write_observations(flat: DataFrame, path: str) -> None:
    """Write flat observations as JSON lines, gzipped: their text repeats so much that it shrinks to a small part."""
    flat.write.mode("overwrite").option("compression", "gzip").json(path)


def write_failure_log(failed: DataFrame, path: str) -> None:
    """Write 'station year' lines, space-separated, no header."""
    (failed.select(F.concat_ws(" ", "station_id", F.col("year").cast("string")).alias("value"))
     .write.mode("overwrite").text(path))


def read_failure_log(spark, path: str) -> DataFrame:
    """Read a failure log back as (station string, year int) rows."""
    line = spark.read.text(path)
    return line.select(F.regexp_extract("value", r"^(.*) (-?\d+)$", 1).alias("station"),
                       F.regexp_extract("value", r"^(.*) (-?\d+)$", 2).cast("int").alias("year"))
