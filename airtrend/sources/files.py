"""Small files and folders on whatever storage Spark writes to.

Spark's own readers and writers move the data; these helpers handle the few
things beside it: which folders a write made, and short texts that say which
of them belong to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from airtrend.session import new_run_root


def _open(spark: SparkSession, path: str):
    """The path as Spark's storage layer knows it, and the file system that holds it."""
    context = spark.sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(context._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if there is no such folder."""
    where, system = _open(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(where)) if system.exists(where) else []


def read_text(spark: SparkSession, path: str) -> str:
    where, system = _open(spark, path)
    stream = system.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a text under a name that is still free; tell whether it was.

    The file appears whole or not at all: it is written under another name
    first and then renamed.
    """
    where, system = _open(spark, path)
    draft, _ = _open(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = system.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    done = not system.exists(where) and system.rename(draft, where)
    if not done:
        system.delete(draft, False)
    return done


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder for intermediate results, removed when the block ends."""
    folder = new_run_root(spark, label)
    try:
        yield folder
    finally:
        where, system = _open(spark, folder)
        system.delete(where, True)
