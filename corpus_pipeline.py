"""Clean a text corpus and pack it for training.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again as the next stage's ``docs``. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.llm.packing import pack_documents, read_tokenizer
from airtrend.llm.quality_rules import keep_good
from airtrend.llm.quality_votes import learned_quality
from airtrend.llm.simhash import without_near_duplicates
from airtrend.llm.storage import stored
from airtrend.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled good."""
    every, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return docs.where(learned_quality(docs, every, labels) >= 0.5)


def drop_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before it kept."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
