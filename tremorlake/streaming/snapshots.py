"""The changes a stream lands, one folder per micro-batch, and the tables merged from them.

A micro-batch writes only its own prepared rows, to a folder named by its batch
id, so what it writes follows its size and not the table's. A retried batch
writes the same folder again. Once the stream has read everything that landed,
the changes since the last merged table are merged in one go, into a snapshot
named by the newest of them. A stop at any point leaves changes that the next
run merges, so restarts neither lose nor apply twice any batch. Only file names
are listed on the driver; no table data passes through it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "snapshots"
CHANGES = "staged"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: the folder itself, or a glob for one file."""
    if is_directory(spark, path):
        return path
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{leaf}}}"


def committed_batches(spark: SparkSession, state_dir: str, kind: str = SNAPSHOTS) -> list[int]:
    """Batch ids whose folder of that kind was written completely."""
    fs, root = _fs_and_path(spark, f"{state_dir}/{kind}")
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.isdigit() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name))
    return sorted(ids)


def snapshot_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/{SNAPSHOTS}/{batch_id:012d}"


def newest_snapshot(spark: SparkSession, state_dir: str, initial: DataFrame) -> DataFrame:
    """The last merged table, else ``initial``."""
    ids = committed_batches(spark, state_dir)
    return spark.read.parquet(snapshot_path(state_dir, ids[-1])) if ids else initial


def _unmerged(spark: SparkSession, state_dir: str) -> list[int]:
    done = committed_batches(spark, state_dir)
    return [i for i in committed_batches(spark, state_dir, CHANGES) if not done or i > done[-1]]


def fresh_changes(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The rows of all micro-batches since the last merged table; None without any."""
    paths = [f"{state_dir}/{CHANGES}/{i:012d}" for i in _unmerged(spark, state_dir)]
    changes = spark.read.parquet(*paths) if paths else None
    return None if changes is None or changes.isEmpty() else changes


def merge_changes(spark: SparkSession, state_dir: str, initial: DataFrame,
                  merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge all changes since the last merged table into it: merge(changes, table).

    Writes the new table once and returns it; without changes the last one stays.
    """
    table, changes = newest_snapshot(spark, state_dir, initial), fresh_changes(spark, state_dir)
    if changes is None:
        return table
    path = snapshot_path(state_dir, _unmerged(spark, state_dir)[-1])
    merge(changes, table).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def staged_batch(rows: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's prepared rows once and read them back.

    The landed documents are parsed a single time, whatever is made of the rows.
    """
    path = f"{state_dir}/{CHANGES}/{batch_id:012d}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)
