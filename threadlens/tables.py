"""Table storage on plain Parquet: versioned tables and batch-keyed logs.

Versioned table
    Every write goes to a fresh ``version-NNNNNNNNNN`` folder under the table location
    and becomes visible once Spark's ``_SUCCESS`` marker is there. Readers take the
    newest committed version, so a rerun replaces a table's contents atomically and a
    failed write is never half-read. Earlier versions are left in place for time travel;
    retention is the operator's choice.

Batch log
    Streaming folds write one ``log/batch_id=N`` partition per micro-batch. A batch
    whose partition is already committed is not written again, so a replayed batch is
    applied once. ``snapshot-N`` folders hold compacted state up to batch N; readers
    union the newest snapshot with the log partitions after it.

Work folder
    Tables that a job writes without an explicit location go under the session's
    ``spark.checkpoint.dir``, the shared folder the cluster names for state. A local
    session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Layout of the job folders; a new layout gets a new folder, so state written by an
# older layout is never read back.
LAYOUT = "layout2"

_VERSION = re.compile(r"^version-(\d{10})-([0-9a-f]{8})$")
_SNAPSHOT = re.compile(r"^snapshot-(\d{12})$")
_SUCCESS = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """The shared folder for state and written tables, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A local session without the setting: the machine is the cluster.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadlens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_root(spark: SparkSession, inputs: str) -> str:
    """Folder of the tables a job derives from the input folder ``inputs``.

    The path is taken as its file system qualifies it, so a job finds its state again
    whatever folder it is started from."""
    fs, jpath = _fs(spark, inputs)
    tag = hashlib.sha1(fs.makeQualified(jpath).toString().encode()).hexdigest()[:12]
    return f"{work_root(spark)}/threadlens/{LAYOUT}/{tag}"


def content_tag(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when files at ``paths`` are added, replaced or rewritten."""
    found = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        for status in fs.globStatus(jpath) or []:
            inside = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
            found += [f"{x.getPath().getName()} {x.getLen()} {x.getModificationTime()}" for x in inside]
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def _committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{_SUCCESS}")


def _versions(spark: SparkSession, location: str) -> list[str]:
    """Version folder names, oldest first. A name is a counter plus a random suffix, so
    two writers that race for the same counter write to different folders and readers
    still agree on the newest one."""
    found = (_VERSION.match(name) for name in _children(spark, location))
    return sorted((m.group(0) for m in found if m), key=lambda n: (int(n[8:18]), n))


def write_table(
    df: DataFrame, location: str, partition_by: list[str] | None = None, cluster_by: str | None = None
) -> str:
    """Write ``df`` as the new current version of the table at ``location``.

    ``cluster_by``: sort each partition's rows by this key column before writing, so
    every row group covers a narrow key range and point reads on the key skip the
    other row groups through Parquet min/max statistics. Sorting within partitions adds
    no shuffle; range partitioning would, and its sampling pass would run the whole
    upstream plan twice.
    """
    spark = df.sparkSession
    versions = _versions(spark, location)
    counter = int(versions[-1][8:18]) + 1 if versions else 1
    path = f"{location}/version-{counter:010d}-{uuid.uuid4().hex[:8]}"
    if cluster_by is not None:
        df = df.sortWithinPartitions(cluster_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_version(spark: SparkSession, location: str) -> str | None:
    for name in reversed(_versions(spark, location)):
        path = f"{location}/{name}"
        if _committed(spark, path):
            return path
    return None


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of a table; an empty frame of ``schema`` when none exists."""
    path = current_version(spark, location)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version of table {location}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, location: str, cluster_by: str | None = None) -> DataFrame:
    """Write ``df`` as the new version and return the written rows (lineage cut)."""
    write_table(df, location, cluster_by=cluster_by)
    return read_table(df.sparkSession, location)


def upsert_table(df: DataFrame, location: str, key: str) -> DataFrame:
    """Write ``df`` into a keyed table: its rows replace those with their keys, others stay.

    Where the session has a table format with ``MERGE``, that does the same in place."""
    spark = df.sparkSession
    if current_version(spark, location) is not None:
        df = replace_table(df, f"{location}/incoming")  # used twice below, computed once
        before = read_table(spark, location)
        df = df.unionByName(before.join(df.select(key), key, "left_anti").select(*df.columns))
    return replace_table(df, location, cluster_by=key)


# ---------------------------------------------------------------- batch logs


def batch_committed(spark: SparkSession, location: str, batch_id: int) -> bool:
    return _committed(spark, f"{location}/log/batch_id={batch_id}")


def append_batch(df: DataFrame, location: str, batch_id: int) -> bool:
    """Write one micro-batch's rows to the log unless that batch is already committed.

    Returns False for a replayed batch that was committed before.
    """
    spark = df.sparkSession
    if batch_committed(spark, location, batch_id):
        return False
    # A crashed attempt may have left files there; this batch's own folder is written anew.
    df.write.mode("overwrite").parquet(f"{location}/log/batch_id={batch_id}")
    return True


def _snapshots(spark: SparkSession, location: str) -> list[int]:
    found = (_SNAPSHOT.match(name) for name in _children(spark, location))
    return sorted(int(m.group(1)) for m in found if m)


def latest_snapshot(spark: SparkSession, location: str) -> tuple[str, int] | None:
    for upto in reversed(_snapshots(spark, location)):
        path = f"{location}/snapshot-{upto:012d}"
        if _committed(spark, path):
            return path, upto
    return None


def write_snapshot(df: DataFrame, location: str, upto_batch: int) -> str:
    path = f"{location}/snapshot-{upto_batch:012d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def create_log_if_missing(spark: SparkSession, location: str, schema: T.StructType) -> bool:
    """Create an empty keyed log (its ``base`` table) unless the location already holds one."""
    base = f"{location}/base"
    if _committed(spark, base) or exists(spark, f"{location}/log") or _snapshots(spark, location):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(base)
    return True


def read_log(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest snapshot (or the empty base) plus every committed log batch after it."""
    parts: list[DataFrame] = []
    snap = latest_snapshot(spark, location)
    after = -1
    if snap is not None:
        parts.append(spark.read.schema(schema).parquet(snap[0]))
        after = snap[1]
    elif _committed(spark, f"{location}/base"):
        parts.append(spark.read.schema(schema).parquet(f"{location}/base"))
    committed = [f"{location}/log/batch_id={i}" for i in log_batches(spark, location) if i > after]
    if committed:
        parts.append(spark.read.schema(schema).parquet(*committed))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_batches(spark: SparkSession, location: str) -> list[int]:
    """Ids of the committed batches in the log, in order.

    One listing finds them all, whatever their number."""
    fs, jpath = _fs(spark, f"{location}/log/batch_id=*/{_SUCCESS}")
    found = [status.getPath().getParent().getName() for status in fs.globStatus(jpath) or []]
    return sorted(int(name.split("=", 1)[1]) for name in found)


def last_log_batch(spark: SparkSession, location: str) -> int | None:
    return max(log_batches(spark, location), default=None)
