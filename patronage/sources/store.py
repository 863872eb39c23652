"""Where jobs keep their tables, and joins against small dimension tables.

Stored tables live under one root folder that every executor can reach. By default the root
is the cluster's ``spark.checkpoint.dir``, the shared folder Spark already uses to cut
lineage, so a job needs no other setting.

A stored table is a folder of versions. Every write goes to a new folder of Parquet files, and a
small marker file, put in place last, names the folders that make up the table from then on. So a
job that stops half-way changes nothing for readers, a job may read the table it replaces, and a
DataFrame read earlier stays readable. Each table has one writer at a time. Old versions are kept
until the folder is cleared between runs; a job that rewrites a table often deletes those of its own
with ``drop_superseded``.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A dimension table is broadcast only when a count proves it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000
# Where the session has too few shuffle partitions, a fixed partitioning gives each task about so many rows.
TASK_ROWS = 250_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Where none is set and Spark runs in one process, a new temporary folder becomes it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^,\]]*(,\s*\d+)?\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return root.rstrip("/")


class _Files:
    """The few file operations that publishing needs, on whatever storage holds the folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark.sparkContext._jvm
        self.folder = folder
        self.fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def names(self, name: str) -> list[str]:
        path = self._path(name)
        return sorted(s.getPath().getName() for s in self.fs.listStatus(path)) if self.fs.exists(path) else []

    def read(self, name: str) -> str:
        stream = self.fs.open(self._path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def delete(self, name: str) -> None:
        self.fs.delete(self._path(name), True)

    def publish(self, name: str, text: str) -> None:
        """Write a file that is either absent or whole."""
        draft = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self.fs.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self.fs.exists(self._path(name)) or not self.fs.rename(draft, self._path(name)):
            raise RuntimeError(f"{self.folder}/{name} was published by another writer")


class Warehouse:
    """A folder of named, versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, set[str]] = {}

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str, namespace: str = "tables") -> Warehouse:
        """A warehouse under the shared root, stable for one input folder, so reruns find it."""
        tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_root(spark)}/patronage/{namespace}/{tag}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version(self, name: str) -> int | None:
        """The number of the latest published version, or None for a table never written."""
        markers = [n for n in _Files(self.spark, self.path(name)).names("published") if re.fullmatch(r"\d+\.json", n)]
        return int(markers[-1].removesuffix(".json")) if markers else None

    def _marker(self, name: str, version: int | None) -> dict | None:
        version = self.version(name) if version is None else version
        return None if version is None else json.loads(_Files(self.spark, self.path(name)).read(f"published/{version:012d}.json"))

    def _rows(self, name: str, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        root = self.path(name)
        # the known schema also serves a table without rows
        return self.spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{f}" for f in folders]).select(*schema.names)

    def try_read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The latest or a given version of a table; None if it was never written."""
        marker = self._marker(name, version)
        return None if marker is None else self._rows(name, marker["folders"], T.StructType.fromJson(marker["schema"]))

    def read(self, name: str) -> DataFrame:
        df = self.try_read(name)
        if df is None:
            raise LookupError(f"no stored table {name} under {self.root}")
        return df

    def read_partitions(self, name: str, partition_by: str, values: list) -> DataFrame | None:
        """Only the named partitions of the latest version."""
        marker = self._marker(name, None)
        if marker is None:
            return None
        wanted = {_partition_folder(partition_by, v) for v in values}
        return self._rows(name, [f for f in marker["folders"] if f.split("/")[-1] in wanted], T.StructType.fromJson(marker["schema"]))

    def _publish(self, df: DataFrame, name: str, partition_by: str | None, keep: list[str]) -> DataFrame:
        files, folder = _Files(self.spark, self.path(name)), f"_version=v{uuid.uuid4().hex}"
        writer = _together(df, partition_by).write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{self.path(name)}/{folder}")
        new = [f"{folder}/{n}" for n in files.names(folder) if "=" in n] if partition_by else [folder]
        self._written.setdefault(name, set()).update(new)
        marker = {"folders": keep + new, "schema": df.schema.jsonValue()}
        files.publish(f"published/{(self.version(name) or 0) + 1:012d}.json", json.dumps(marker))
        return self._rows(name, marker["folders"], df.schema)

    def restore(self, name: str, version: int | None) -> None:
        """Make an earlier version of a table current again; None empties it. Writes no rows."""
        latest = self.version(name)
        if latest == version:
            return
        marker = self._marker(name, latest if version is None else version)
        folders = [] if version is None else marker["folders"]
        _Files(self.spark, self.path(name)).publish(f"published/{latest + 1:012d}.json", json.dumps(marker | {"folders": folders}))

    def drop_superseded(self, name: str, keep: int = 2) -> None:
        """Delete what this object wrote to a table and none of its latest ``keep`` versions holds.

        Files that other objects or earlier runs wrote stay. DataFrames read from a dropped version
        can't be read any more, so ``keep`` must cover the versions that readers still use.
        """
        latest, written = self.version(name) or 0, self._written.get(name, set())
        used = {f for v in range(max(1, latest - keep + 1), latest + 1) for f in self._marker(name, v)["folders"]}
        self._written[name] = written & used
        partly_used = {f.split("/")[0] for f in self._written[name]}
        files = _Files(self.spark, self.path(name))
        for folder in {f if f.split("/")[0] in partly_used else f.split("/")[0] for f in written - used}:
            files.delete(folder)

    def replace(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as the whole table, replacing earlier rows and schema; return the stored rows."""
        return self._publish(df, name, partition_by, [])

    def replace_partitions(self, df: DataFrame, name: str, partition_by: str, values: list) -> DataFrame:
        """Replace the named partitions by the rows of ``df``; a partition without rows disappears.

        The files of other partitions are neither read nor written.
        """
        marker = self._marker(name, None)
        gone = {_partition_folder(partition_by, v) for v in values}
        keep = [] if marker is None else [f for f in marker["folders"] if f.split("/")[-1] not in gone]
        return self._publish(df, name, partition_by, keep)


def _partition_folder(column: str, value) -> str:
    """The folder name Spark gives a partition of a date or whole-number column."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _together(df: DataFrame, column: str) -> DataFrame:
    """Bring each partition's rows together before they are written.

    Otherwise every task writes a file into every partition. Adaptive execution splits partitions
    that are too large for one task.
    """
    return df.hint("rebalance", F.col(column))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the cluster's checkpoint folder, computing it once.

    The rows are cached while the checkpoint is written (a plain checkpoint would compute them
    twice) and the cache is dropped once the checkpoint holds them. This cuts the lineage of rows
    that several later steps use.
    """
    shared_root(df.sparkSession)  # names a checkpoint folder where none is set
    df = df.persist()
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def hashed(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Hash ``df`` on ``keys`` into the session's number of shuffle partitions, which stays fixed.

    If ``rows``, about the number of rows, is too much for these, there are more partitions, so that a
    task's memory doesn't grow with the table.

    For rows that take far more memory than their shuffle does: columns of repeated values compress
    well, and a later step may multiply the rows. Adaptive execution sizes partitions from the
    compressed shuffle and would merge them until a task holds too much.
    """
    return df.repartition(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS)), *keys)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count shows it holds at most ``max_rows`` rows.

    Beyond that the planner keeps a shuffled join, and adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def key_bucket(cols: list[str], buckets: int) -> Column:
    """A stable hash bucket of the key columns, for partitioning a table that is upserted by key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


class PartitionedTable:
    """A stored table that is upserted by key, a few partitions at a time.

    A change reads and rewrites only the partitions it names and is published as a whole.
    Replaying a change gives the same table, so a retried batch is harmless.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: list[str], partition: str):
        self.wh = warehouse
        self.name = name
        self.key = key
        self.partition = partition

    def version(self) -> int | None:
        return self.wh.version(self.name)

    def read(self, version: int | None = None) -> DataFrame | None:
        return self.wh.try_read(self.name, version)

    def replace(self, rows: DataFrame, replaced_keys: DataFrame | None, partitions: list) -> None:
        """Replace the rows of ``replaced_keys`` by ``rows`` within ``partitions``.

        ``rows`` and ``replaced_keys`` carry the partition column; ``partitions`` lists every
        partition they touch (a bounded list: partitions are buckets or periods). With
        ``replaced_keys`` None the named partitions are rewritten whole from ``rows``.
        """
        if not partitions:
            return
        if replaced_keys is not None:
            stored = self.wh.read_partitions(self.name, self.partition, partitions)
            if stored is not None:
                rows = stored.join(replaced_keys.select(*self.key).distinct(), self.key, "left_anti").select(*rows.columns).unionByName(rows)
        self.wh.replace_partitions(rows, self.name, self.partition, partitions)


class AppendLog:
    """An append-only Parquet table of immutable rows, partitioned by batch and, if given, a column.

    Each batch writes its own partitions (``_batch``), so writing a batch again replaces what it
    wrote before and a retry appends nothing twice; nothing older is ever rewritten. Readers
    prune by partition and remove repeated rows themselves.
    """

    def __init__(self, warehouse: Warehouse, name: str, partition: str | None = None):
        self.wh = warehouse
        self.name = name
        self.partition = partition

    def append(self, rows: DataFrame, batch: int) -> None:
        """``batch`` is any integer that identifies the batch."""
        (
            (_together(rows, self.partition) if self.partition else rows)
            .withColumn("_batch", F.lit(batch).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*([self.partition] if self.partition else []), "_batch")
            .parquet(self.wh.path(self.name))
        )

    def read(self, schema: T.StructType) -> DataFrame:
        """All rows appended so far, as ``schema``: also before a batch brought any row."""
        return self.wh.spark.read.schema(schema).parquet(self.wh.path(self.name)).select(*schema.names)
