"""Spark schemas of the tables this package reads and writes.

Measures are 64-bit doubles (Spark's FLOAT is 32-bit) and calendar parts are
32-bit integers, as in the daily feeds.
"""

from pyspark.sql import types as T

STAGING_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("decimal_date", T.DoubleType()),
    T.StructField("co2_emission", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

HARMONIZED_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("decimal_date", T.DoubleType()),
    T.StructField("co2_emission", T.DoubleType()),
    T.StructField("normalized_co2", T.DoubleType()),
])
HARMONIZED_COLUMNS = [f.name for f in HARMONIZED_SCHEMA.fields]

MONTHLY_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("avg_co2", T.DoubleType()),
    T.StructField("max_co2", T.DoubleType()),
    T.StructField("min_co2", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
])

DAILY_CO2_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("co2_ppm", T.DoubleType()),
    T.StructField("daily_change", T.DoubleType()),
])

REPLY_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# One observation record of a weather reply body.
OBSERVATION_STRUCT = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

# A weather reply body: paging metadata plus the records.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("metadata", T.StructType([
        T.StructField("resultset", T.StructType([
            T.StructField("offset", T.IntegerType()),
            T.StructField("count", T.IntegerType()),
            T.StructField("limit", T.IntegerType()),
        ])),
    ])),
    T.StructField("results", T.ArrayType(OBSERVATION_STRUCT)),
])

FLAT_OBSERVATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("request_datatype", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

# A reply of the station metadata service.
STATION_REPLY_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("elevationUnit", T.StringType()),
        T.StructField("mindate", T.DateType()),
        T.StructField("maxdate", T.DateType()),
        T.StructField("datacoverage", T.DoubleType()),
    ]))),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("scheduled_time", T.TimestampType()),
    T.StructField("completed_time", T.TimestampType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("error_message", T.StringType()),
])
