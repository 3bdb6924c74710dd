"""A versioned table store on any Hadoop-compatible file system.

Every write goes to a new version folder ``<root>/<name>/v=<stamp>``; Spark's
job commit leaves a ``_SUCCESS`` marker there. Readers take the newest version
that has the marker, so a reader sees either the old or the new table, never a
mix, and a job never overwrites a folder that its own plan reads. Old versions
are left in place for time travel and for readers still scanning them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                names.append(name)
    return sorted(names)


def data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """(path, length, modificationTime) of the present files below ``paths``; their contents are not read."""
    return spark.read.format("binaryFile").load(list(paths)).select("path", "length", "modificationTime")


def files_state(spark: SparkSession, *paths: str) -> str:
    """A short name for the present files below ``paths``: it changes with any name, size or modification time.

    The contents are not read.
    """
    files = data_files(spark, *paths)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(mark)).first()
    return f"{count}-{int(total or 0) & (2**64 - 1):016x}"


def latest_number(spark: SparkSession, folder: str, prefix: str) -> int | None:
    """The largest number among the folders ``<prefix><number>`` below ``folder``."""
    fs, hpath = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return max((int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)), default=None)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a job has finished writing ``path``."""
    fs, done = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(done)


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    versions = _versions(spark, f"{root}/{name}")
    return f"{root}/{name}/{versions[-1]}" if versions else None


def newest_table(spark: SparkSession, root: str, pattern: str) -> str | None:
    """The name of the table written last among those whose names match ``pattern``, such as ``index/*/terms``."""
    fs, top = _fs(spark, root)
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(top, f"{pattern}/v=*/_SUCCESS")) or []
    versions = [status.getPath().getParent() for status in found]
    if not versions:
        return None
    newest = max(versions, key=lambda path: path.getName()).getParent()
    depth = pattern.count("/") + 1
    return "/".join(newest.toString().split("/")[-depth:])


def write_version(
    df: DataFrame,
    root: str,
    name: str,
    *,
    cluster_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    max_records_per_file: int | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name`` and return its folder.

    ``cluster_by`` range-partitions rows so each file holds a narrow key range;
    ``sort_by`` orders rows inside each file so Parquet row-group statistics
    let a key filter skip unrelated data.
    """
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}/v={stamp}"
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = latest_version(spark, root, name)
    return spark.read.parquet(path) if path else None


def version_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders of every committed version, oldest first."""
    return [f"{root}/{name}/{v}" for v in _versions(spark, f"{root}/{name}")]


def read_all_versions(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Union of every committed version: the form of an append-only table."""
    folders = version_folders(spark, root, name)
    return spark.read.parquet(*folders) if folders else None
