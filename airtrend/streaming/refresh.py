"""Incremental refresh: merge pending staging rows into the harmonized table.

Each micro-batch of the change stream goes through ``apply_batch``:

1. rows with a null year, month or day are set aside (quarantine);
2. the rest reduce to one winner per site-day (highest load, then larger
   measure, then larger decimal date);
3. winners are compared with the winners kept from earlier batches (the
   ``merge_state`` table), so a batch never overwrites a newer reading with
   an older one;
4. only the year partitions holding changed site-days are rewritten, and the
   analytics tables that the store has follow the changed days;
5. the run log tells when the batch began and how it ended.

All tables of a batch become visible at once, together with a note of how far
its stream has got. A batch that was stopped midway has changed nothing and is
run again; one that was published is not applied twice. The note belongs to the
stream's own identity, so a new checkpoint starts from its own beginning, and
the state table keeps rows that come a second time from changing anything.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrend.functions.scalar import normalize
from airtrend.operators.winners import STAGING_KEYS, latest_per_key
from airtrend.schemas import HARMONIZED_COLUMNS, HARMONIZED_SCHEMA, STAGING_SCHEMA
from airtrend.sources.files import scratch
from airtrend.sources.runs import Run
from airtrend.sources.tables import TableStore
from airtrend.streaming import derived

REFERENCE_PPM = 400.0
ORDER = ["load_id", "co2_emission", "decimal_date"]
TASK = "co2_refresh"

STATE_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("co2_emission", T.DoubleType()),
    T.StructField("decimal_date", T.DoubleType()),
    # True when the first merge of this site-day inserted the target row.
    T.StructField("inserted", T.BooleanType()),
])


@dataclass(frozen=True)
class RefreshTables:
    """Where the refresh keeps its tables (all partitioned by year)."""

    store: TableStore
    target: str = "co2_harmonized"
    state: str = "merge_state"
    quarantine: str = "staging_quarantine"

    def harmonized(self) -> TableStore:
        return self.store.within("harmonized")

    def analytics(self) -> TableStore:
        return self.store.within("analytics")

    def read_target(self, spark: SparkSession) -> DataFrame:
        return self.harmonized().read(spark, self.target, HARMONIZED_SCHEMA)


def initialize(spark: SparkSession, tables: RefreshTables, harmonized: DataFrame,
               analytics: tuple[str, ...] = (derived.MONTHLY,)) -> None:
    """Set up what a merge needs, and the analytics tables that it is to keep current.

    A store without a harmonized table starts with ``harmonized``; one that has it
    goes on from there. Tables that exist are kept.
    """
    with tables.store.together(spark) as store:
        own = replace(tables, store=store)
        if not own.harmonized().exists(spark, own.target):
            own.harmonized().replace(harmonized.select(*HARMONIZED_COLUMNS), own.target, ["year"], gather=False)
        own.harmonized().ensure(spark, own.state, STATE_SCHEMA, ["year"])
        own.harmonized().ensure(spark, own.quarantine, STAGING_SCHEMA)
        _follow_other_jobs(spark, own)
        derived.build_missing(spark, own.analytics(), own.read_target(spark), analytics)


def _follow_other_jobs(spark: SparkSession, tables: RefreshTables) -> None:
    """Compute the analytics tables anew if another job has changed the harmonized table."""
    version = tables.harmonized().version(spark, tables.target)
    if tables.store.note(spark, "merged") != version:
        for name, table in derived.TABLES.items():
            if tables.analytics().exists(spark, name):
                table.build(tables.read_target(spark), tables.analytics())
        tables.store.set_note("merged", version)


def _key_cond(keys):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _matched(batch: DataFrame, tables: RefreshTables, folder: str) -> DataFrame:
    """The target rows of the batch's years beside newer readings of their site-days, written to ``folder``.

    Winners of the batch count if they are newer than what was merged before; these
    rows have ``_new``. Rows without ``_old`` are missing in the target. The target may
    repeat a site-day, so ``_first`` marks one of its rows. All that a merge writes
    follows from these rows, so readings and target are shuffled only here.
    """
    spark, h = batch.sparkSession, tables.harmonized()
    winners, years = latest_per_key(batch, STAGING_KEYS, ORDER), _years(batch)
    prior = (h.read(spark, tables.state, STATE_SCHEMA).where(F.col("year").isin(years))
             .select(*STAGING_KEYS, F.struct(*ORDER).alias("_merged"), "inserted"))
    newer = (winners.join(prior, STAGING_KEYS, "left").where(F.col("_merged").isNull() | (F.struct(*ORDER) > F.col("_merged")))
             .select(*STAGING_KEYS, *[F.col(c).alias(f"_new_{c}") for c in ORDER], "inserted", F.lit(True).alias("_new")))
    repeats = Window.partitionBy(*STAGING_KEYS).orderBy("day")
    target = (tables.read_target(spark).where(F.col("year").isin(years))
              .select("*", F.lit(True).alias("_old"), (F.row_number().over(repeats) == 1).alias("_first")))
    target.join(newer, STAGING_KEYS, "full").write.parquet(f"{folder}/matched")
    return spark.read.parquet(f"{folder}/matched")


def _years(days: DataFrame) -> list[int]:
    """The years of some site-days: a short list, bounded by the calendar."""
    return [r[0] for r in days.select("year").distinct().collect()]


def _merged(matched: DataFrame) -> DataFrame:
    """The target with new readings and new rows; ``_hit`` is true, false or, for new rows, null."""
    new, old = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    # A target row keeps its own decimal date unless it came from a merge.
    ours = ~old | (new & F.coalesce("inserted", F.lit(False)))
    return matched.select(
        *STAGING_KEYS,
        F.when(ours, F.col("_new_decimal_date")).otherwise(F.col("decimal_date")).alias("decimal_date"),
        F.when(new, F.col("_new_co2_emission")).otherwise(F.col("co2_emission")).alias("co2_emission"),
        F.when(new, normalize(F.col("_new_co2_emission"), REFERENCE_PPM)).otherwise(F.col("normalized_co2")).alias("normalized_co2"),
        F.when(old, new).alias("_hit"))


def _changed_days(matched: DataFrame) -> DataFrame:
    """One row per site-day with a newer reading; ``inserted`` tells whether its target row comes from a merge."""
    return matched.where(F.col("_new") & F.coalesce("_first", F.lit(True))).select(
        *STAGING_KEYS, *[F.col(f"_new_{c}").alias(c) for c in ORDER], F.coalesce("inserted", F.col("_old").isNull()).alias("inserted"))


def _merge(batch: DataFrame, tables: RefreshTables, folder: str) -> tuple[int, int]:
    """Merge one batch into all tables; return the rows inserted and updated."""
    spark, h = batch.sparkSession, tables.harmonized()
    keyed = _key_cond(["year", "month", "day"])
    h.append(batch.where(~keyed).select(*STAGING_SCHEMA.fieldNames()), tables.quarantine)
    matched = _matched(batch.where(keyed), tables, folder)
    changed = _changed_days(matched)
    years = _years(changed)
    if not years:
        return 0, 0
    counts = Observation("merge")
    merged = _merged(matched.where(F.col("year").isin(years))).observe(
        counts, F.count_if(F.col("_hit").isNull()).alias("inserted"), F.count_if(F.col("_hit")).alias("updated"))
    h.overwrite_partitions(merged.select(*HARMONIZED_COLUMNS), tables.target, gather=False)

    state = h.read(spark, tables.state, STATE_SCHEMA).where(F.col("year").isin(years))
    h.overwrite_partitions(
        state.join(changed.select(*STAGING_KEYS), STAGING_KEYS, "left_anti").unionByName(changed), tables.state, gather=False)

    readings = _merged(matched).select(*HARMONIZED_COLUMNS, F.coalesce("_hit", F.lit(True)).alias(derived.CHANGED))
    for name, table in derived.TABLES.items():
        if tables.analytics().exists(spark, name):
            table.update(readings, changed, tables.analytics())
    tables.store.set_note("merged", h.version(spark, tables.target))
    return counts.get["inserted"], counts.get["updated"]


def apply_batch(batch: DataFrame, batch_id: int, tables: RefreshTables, source: str = "batches") -> None:
    """Merge one batch of staging rows, unless this batch of this ``source`` was merged before."""
    spark, position = batch.sparkSession, f"merged from {source}"
    done = tables.store.note(spark, position)
    if done is not None and done >= batch_id:
        return
    run = Run(spark, tables.store, TASK)
    try:
        with tables.store.together(spark) as store, scratch(spark, "merge") as folder:
            own = replace(tables, store=store)
            _follow_other_jobs(spark, own)
            inserted, updated = _merge(batch, own, folder)
            store.set_note(position, batch_id)
            run.succeeded(store, inserted, updated)
    except Exception as error:
        run.failed(error)
        raise


def batch_counts(batch: DataFrame, harmonized: DataFrame) -> DataFrame:
    """Counts of one batch against a target: rows, quarantined, keys, updates, inserts."""
    keyed = _key_cond(["year", "month", "day"])
    totals = batch.agg(F.count(F.lit(1)).alias("batch_rows"),
                       F.count_if(~keyed).alias("quarantined"))
    winners = latest_per_key(batch.where(keyed), STAGING_KEYS, ORDER)
    tkeys = harmonized.where(_key_cond(STAGING_KEYS)).groupBy(*STAGING_KEYS).agg(
        F.count(F.lit(1)).alias("_t"))
    matched = winners.join(tkeys, STAGING_KEYS, "left")
    per = matched.agg(F.count(F.lit(1)).alias("distinct_keys"),
                      F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("rows_updated"),
                      F.count_if(F.col("_t").isNull()).alias("rows_inserted"))
    # Both sides are single-row aggregates; unnest them side by side.
    return totals.unionByName(per, allowMissingColumns=True).agg(
        *[F.max(c).cast("long").alias(c) for c in
          ["batch_rows", "quarantined", "distinct_keys", "rows_updated", "rows_inserted"]])


def run_refresh(spark: SparkSession, stream: DataFrame, tables: RefreshTables, checkpoint: str) -> None:
    """One scheduled firing: merge everything pending, then stop."""
    name = f"refresh-{uuid.uuid4().hex}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A stream keeps its id in its checkpoint, so a restart has the same one and a new checkpoint another.
        own = next(query.id for query in spark.streams.active if query.name == name)
        apply_batch(batch, batch_id, tables, f"stream {own}")

    query = (stream.writeStream.queryName(name).foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
