"""Parquet tables that change all at once, in named namespaces under a shared root.

Every write goes to a new folder. What a table consists of is stated in a
snapshot, a small file that lists the folders of all tables of an environment,
and a write counts only once the next snapshot names its folder. So a job can
read a table while it replaces it, a stopped job leaves every table as it was,
and several tables can change together.

Dev and prod are two ``TableStore`` instances over different environments, so
the same job writes each environment's tables in its own place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airtrend.sources import files


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class TableChanged(RuntimeError):
    """Another job changed the same table in the meantime; nothing was published."""


@dataclass
class Changes:
    """What a block has written, on top of the snapshot that it began with."""

    base: dict
    tables: dict = field(default_factory=dict)
    added: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def on(self, snapshot: dict) -> dict:
        """The snapshot with these changes; appended folders join those that others added."""
        for key in self.tables:
            if snapshot["tables"].get(key) != self.base["tables"].get(key):
                raise TableChanged(key)
        tables = snapshot["tables"] | self.tables
        for key, folders in self.added.items():
            tables[key] = tables[key] | {"folders": tables[key]["folders"] + folders}
        return {"tables": tables, "notes": snapshot["notes"] | self.notes}


@dataclass(frozen=True)
class TableStore:
    """Where an environment keeps its tables.

    ``root`` must be shared storage that every executor can reach. A table has one
    writer at a time, but any number of jobs can append to it.
    """

    root: str
    env: str = "dev"
    namespace: str = "harmonized"
    changes: Changes | None = field(default=None, compare=False, repr=False)

    def within(self, namespace: str) -> "TableStore":
        return replace(self, namespace=namespace)

    def for_env(self, env: str) -> "TableStore":
        return replace(self, env=env)

    def path(self, name: str) -> str:
        """Folder of a table, or of plain files that a job exports under this name."""
        return f"{self.root.rstrip('/')}/{self.env}/{self.namespace}/{name}"

    # ------------------------------------------------------------ snapshots

    def _snapshots(self) -> str:
        return replace(self, namespace="_snapshots").path("")

    def _latest(self, spark: SparkSession) -> tuple[int, dict]:
        found = [n for n in files.names(spark, self._snapshots()) if n.endswith(".json")]
        if not found:
            return 0, {"tables": {}, "notes": {}}
        return int(found[-1].split(".")[0]), json.loads(files.read_text(spark, self._snapshots() + found[-1]))

    def _snapshot(self, spark: SparkSession) -> dict:
        return self._latest(spark)[1] if self.changes is None else self.changes.on(self.changes.base)

    @contextmanager
    def together(self, spark: SparkSession) -> Iterator["TableStore"]:
        """A store whose writes all become visible when the block ends, or not at all if it fails."""
        if self.changes is not None:
            yield self
            return
        changes = Changes(self._latest(spark)[1])
        yield replace(self, changes=changes)
        while True:
            number, current = self._latest(spark)
            if files.write_new(spark, f"{self._snapshots()}{number + 1:010d}.json", json.dumps(changes.on(current))):
                return

    def note(self, spark: SparkSession, key: str):
        """A short fact stored beside the tables, None if there is none."""
        return self._snapshot(spark)["notes"].get(key)

    def set_note(self, key: str, value) -> None:
        """Store a fact that becomes visible with the tables of the same ``together`` block."""
        self.changes.notes[key] = value

    def _key(self, name: str) -> str:
        return f"{self.namespace}/{name}"

    def _entry(self, spark: SparkSession, name: str) -> dict | None:
        return self._snapshot(spark)["tables"].get(self._key(name))

    # ---------------------------------------------------------------- reads

    def exists(self, spark: SparkSession, name: str) -> bool:
        return self._entry(spark, name) is not None

    def version(self, spark: SparkSession, name: str) -> list[str]:
        """The folders that a table consists of; they differ after every change."""
        return self._entry(spark, name)["folders"]

    def unused(self, spark: SparkSession, name: str) -> list[str]:
        """Folders of earlier versions, to be removed once no job reads them any more."""
        used = {folder.split("/")[0] for folder in self.version(spark, name)}
        return [f"{self.path(name)}/{n}" for n in files.names(spark, self.path(name)) if n not in used]

    def read(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table as it is now; later changes do not reach the result."""
        entry = self._entry(spark, name)
        if entry is None:
            raise LookupError(f"there is no table {self.path(name)}")
        stored = T.StructType.fromJson(entry["schema"])
        wanted = stored.fieldNames() if schema is None else schema.fieldNames()
        if not entry["folders"]:
            # The limit tells Spark that nothing will come, so it leaves out joins with this table.
            return spark.createDataFrame([], stored).limit(0).select(*wanted)
        return (spark.read.schema(stored).option("basePath", self.path(name))
                .parquet(*[f"{self.path(name)}/{folder}" for folder in entry["folders"]]).select(*wanted))

    # --------------------------------------------------------------- writes

    def _write(self, df: DataFrame, name: str, partition_by: list[str] | None, gather: bool = True) -> list[str]:
        """Write ``df`` to a new folder; return it, or the folder of each partition in it.

        With ``gather``, rows of a partition meet before the write, so it gets few
        files; a large partition is still written by several tasks. Without it every
        task writes its own rows of each partition, and none is shuffled for the write.
        """
        folder = f"v={uuid.uuid4().hex}"
        if not partition_by:
            df.write.parquet(f"{self.path(name)}/{folder}")
            return [folder]
        rows = df.hint("rebalance", *partition_by) if gather else df
        rows.write.partitionBy(*partition_by).parquet(f"{self.path(name)}/{folder}")
        found = [folder]
        for _ in partition_by:
            found = [f"{f}/{n}" for f in found for n in files.names(df.sparkSession, f"{self.path(name)}/{f}") if "=" in n]
        return found

    def _put(self, name: str, schema: T.StructType, partition_by: list[str] | None, folders: list[str]) -> None:
        self.changes.added.pop(self._key(name), None)
        self.changes.tables[self._key(name)] = {"schema": schema.jsonValue(), "partition_by": partition_by or [], "folders": folders}

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None, gather: bool = True) -> DataFrame:
        """Replace the table with ``df``, which may read it; return the table as written.

        ``gather=False`` spares large tables a shuffle for more files in each partition.
        """
        spark = df.sparkSession
        with self.together(spark) as store:
            store._put(name, df.schema, partition_by, self._write(df, name, partition_by, gather))
        return store.read(spark, name)

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table, through the columns that ``df`` has; the others are null."""
        spark = df.sparkSession
        with self.together(spark) as store:
            entry = store._entry(spark, name)
            folders = self._write(df, name, entry["partition_by"])
            store.changes.added.setdefault(self._key(name), []).extend(folders)

    def overwrite_partitions(self, df: DataFrame, name: str, gather: bool = True) -> None:
        """Replace only the partitions that ``df`` holds rows for; it may read the table. ``gather`` as for ``replace``."""
        spark = df.sparkSession
        with self.together(spark) as store:
            entry = store._entry(spark, name)
            fresh = self._write(df, name, entry["partition_by"], gather)
            replaced = {folder.split("/", 1)[1] for folder in fresh}
            kept = [folder for folder in entry["folders"] if folder.split("/", 1)[1] not in replaced]
            store._put(name, T.StructType.fromJson(entry["schema"]), entry["partition_by"], kept + fresh)

    def add_column(self, spark: SparkSession, name: str, column: str, dtype: str) -> DataFrame:
        """Add a column that is null on every stored row; no stored file is written again."""
        with self.together(spark) as store:
            entry = store._entry(spark, name)
            stored = T.StructType.fromJson(entry["schema"])
            if column in stored.fieldNames():
                raise ValueError(f"{self.path(name)} already has a column {column}")
            wider = T.StructType([*stored.fields, T.StructField(column, T.DataType.fromDDL(dtype))])
            store._put(name, wider, entry["partition_by"], entry["folders"])
        return store.read(spark, name)

    def ensure(self, spark: SparkSession, name: str, schema: T.StructType,
               partition_by: list[str] | None = None) -> DataFrame:
        """Create an empty typed table if it is missing; keep an existing one."""
        if not self.exists(spark, name):
            self.create_empty(spark, name, schema, partition_by)
        return self.read(spark, name, schema)

    def create_empty(self, spark: SparkSession, name: str, schema: T.StructType,
                     partition_by: list[str] | None = None) -> DataFrame:
        """Create an empty typed table, discarding any existing one."""
        with self.together(spark) as store:
            store._put(name, schema, partition_by, [])
        return store.read(spark, name)
