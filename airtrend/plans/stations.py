"""Station jobs: the station catalog, and temperatures beside the concentrations nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrend.functions.json_text import with_json_object
from airtrend.operators.daily import daily_values
from airtrend.operators.winners import earliest_per_key, latest_per_key
from airtrend.plans.common import inputs, job_store
from airtrend.plans.weather import kept_observations
from airtrend.schemas import STATION_REPLY_SCHEMA
from airtrend.sources import replies as rep
from airtrend.sources.tables import TableStore

EARTH_RADIUS_KM = 6371.0


def station_scan(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The station catalog: one current record per station, from the latest reply that holds it.

    Also written as JSON, with the requests that gave no usable reply beside it.
    """
    (replies,) = inputs(spark, tables_dir, "station_replies")
    read = with_json_object(replies, "body", STATION_REPLY_SCHEMA, "response")
    usable = (F.col("status") == rep.OK_STATUS) & F.col("response").isNotNull()
    raw = job_store(spark, store).within("raw")
    raw.replace(read.where(~usable).select("reply_id", "area_id", "status", "received_at"), "station_requests_failed")

    records = read.where(usable).select("received_at", "reply_id", F.posexplode("response.results").alias("pos", "r"))
    keyed = records.where("r.id is not null").select(F.col("r.id").alias("station_id"), "received_at", "reply_id", (-F.col("pos")).alias("first"), "r")
    current = latest_per_key(keyed, ["station_id"], ["received_at", "reply_id", "first"], ["r"])
    catalog = current.select("station_id", "r.name", "r.latitude", "r.longitude", "r.elevation", F.col("r.elevationUnit").alias("elevation_unit"),
                             "r.mindate", "r.maxdate", "r.datacoverage")
    catalog.write.mode("overwrite").option("ignoreNullFields", False).json(raw.path("weather_stations_json"))
    return spark.read.schema(catalog.schema).json(raw.path("weather_stations_json"))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_sites(stations: DataFrame, sites: DataFrame, within_km: float = 100.0) -> DataFrame:
    """The nearest site of each station (ties: smallest code), if there is one within ``within_km``.

    Space is cut into cubes with edges of ``within_km``. Two places closer than
    that lie in the same cube or in neighbouring ones, also across the date line
    and at the poles, so stations are joined only with sites around them.
    """
    def cube(lat: str, lon: str) -> list[Column]:
        a, b = F.radians(lat), F.radians(lon)
        return [F.floor(x * (EARTH_RADIUS_KM / within_km)) for x in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))]

    placed = sites.dropna(subset=["latitude", "longitude"]).select(
        "site_code", F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon"))
    placed = placed.select("*", *[c.alias(n) for n, c in zip("xyz", cube("site_lat", "site_lon"))])
    around = stations.dropna(subset=["latitude", "longitude"]).select("station_id", "latitude", "longitude", *[
        c.alias(n) for n, c in zip("xyz", cube("latitude", "longitude"))])
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    near = around.join(placed, list("xyz")).select("station_id", "site_code", distance_km(
        F.col("latitude"), F.col("longitude"), F.col("site_lat"), F.col("site_lon")).alias("distance_km"))
    return earliest_per_key(near.where(F.col("distance_km") <= within_km), ["station_id"], ["distance_km", "site_code"])


def weather_station_temperature_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature of each station beside the concentration at the nearest measuring site."""
    stations, replies, sites, harmonized = inputs(spark, tables_dir, "weather_stations", "weather_replies", "co2_sites", "co2_harmonized")
    co2 = daily_values(harmonized, ["site_code"], out="co2_ppm").where("co2_ppm is not null")
    measuring = sites.join(co2.select("site_code").distinct(), "site_code", "left_semi")
    pairs = nearest_sites(stations, measuring)
    temperature = kept_observations(rep.parsed_bodies(replies)).where("datatype = 'TAVG' and value is not null")
    return (temperature.join(pairs, "station_id").join(co2, ["site_code", "date"])
            .select("station_id", "site_code", "distance_km", "date", F.col("value").alias("temperature"), "co2_ppm"))


def co2_temperature_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a station's temperature rises with the nearby concentration once the season is taken out.

    Both are averaged by month, and each month is compared with the station's
    average for that calendar month.
    """
    days = weather_station_temperature_join(spark, tables_dir)
    months = days.groupBy("station_id", "site_code", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg("temperature").alias("temperature"), F.avg("co2_ppm").alias("co2_ppm"))
    season = Window.partitionBy("station_id", "month")
    warm, dense = (F.col(c) - F.avg(c).over(season) for c in ("temperature", "co2_ppm"))
    departures = months.select("station_id", "site_code", warm.alias("warm"), dense.alias("dense"))
    warm_varies, dense_varies = (F.max(c) > F.min(c) for c in ("warm", "dense"))
    # Computed for stations without variation too, so it must not fail there.
    correlation = F.try_divide(F.covar_pop("warm", "dense"), F.stddev_pop("warm") * F.stddev_pop("dense"))
    return departures.groupBy("station_id", "site_code").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.when(warm_varies & dense_varies, correlation).alias("correlation"),
        F.when(dense_varies, F.regr_slope("warm", "dense")).alias("slope"))


# Reference SQL (DuckDB, input tables as views) stating which site is paired with each station.
NEAREST_SITES_SQL = """
WITH p AS (
  SELECT station_id, site_code, 2 * 6371.0 * asin(sqrt(
           pow(sin(radians(s.latitude - w.latitude) / 2), 2)
           + cos(radians(w.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - w.longitude) / 2), 2))) AS distance_km
  FROM weather_stations w, co2_sites s)
SELECT station_id, distance_km, site_code FROM p WHERE distance_km <= 100
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, site_code) = 1
"""
