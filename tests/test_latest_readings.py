"""Latest readings kept by the stream's batches, and files of partitioned tables."""

from airtrend.plans.common import job_store
from airtrend.schemas import STAGING_SCHEMA
from airtrend.streaming.latest import LATEST_SCHEMA, STREAM_MONTHLY_SCHEMA, _publish_batch


def test_batches_in_any_order_keep_the_latest_load(spark):
    # Made-up readings: (load, month, day, value) of one site.
    def batch(*rows):
        return spark.createDataFrame([(load, "S", "f", None, 2024, month, day, 2024.5, value, "ppm") for load, month, day, value in rows], STAGING_SCHEMA)

    store = job_store(spark).within("analytics")
    store.ensure(spark, "latest_readings", LATEST_SCHEMA, ["year"])
    store.ensure(spark, "monthly_latest", STREAM_MONTHLY_SCHEMA, ["year"])
    batches = [batch((2, 1, 1, 420.0), (2, 1, 2, 422.0)), batch((1, 1, 1, 1.0), (3, 1, 2, None), (1, 2, 1, 430.0)), batch((1, None, 1, 5.0))]
    for batch_id in (0, 1, 1, 2):
        _publish_batch(batches[batch_id], batch_id, store)
    latest = store.read(spark, "latest_readings", LATEST_SCHEMA)
    assert sorted((r.month, r.day, r.load_id, r.co2_emission) for r in latest.collect()) == [(1, 1, 2, 420.0), (1, 2, 3, None), (2, 1, 1, 430.0)]
    monthly = store.read(spark, "monthly_latest", STREAM_MONTHLY_SCHEMA)
    assert sorted((r.month, r.avg_co2, r.n_days) for r in monthly.collect()) == [(1, 420.0, 2), (2, 430.0, 1)]


def test_partitioned_tables_have_few_files(spark):
    store = job_store(spark)
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "cast(if(id % 5 = 4, null, 2020 + id % 5) as int) AS year")
    written = store.replace(rows, "by_year", ["year"])
    assert written.count() == 4000 and written.where("year is null").count() == 800
    assert len(written.inputFiles()) == 5
