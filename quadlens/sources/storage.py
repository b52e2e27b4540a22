"""Where jobs keep their outputs, and how an output is replaced without deleting anything.

Every write goes to a new version folder ``<root>/version=<sortable id>``; readers take the newest
complete version (one holding ``_SUCCESS``). A run therefore replaces the previous run's output
for every reader, atomically, and a failed run leaves the previous version in force. Old
versions are never removed by this library: retention is left to whoever owns the storage.

Scratch and output roots live under the shared folder the cluster names in
``spark.checkpoint.dir``; a session without one (a local test) gets a fresh local folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for local sessions that lack one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="quadlens-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a named job's outputs under the shared folder."""
    return "/".join([shared_dir(spark), "quadlens", *parts])


def new_version_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    open_files: int = 0,
    **options: str,
) -> str:
    """Write ``df`` as a new version under ``root`` and return the version's path.

    Spark sorts a task's rows by partition before it writes them. With few partitions, let each task
    keep ``open_files`` files open instead, so that its memory doesn't grow with its rows.
    """
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{new_version_id()}"
    writer = df.write.format(fmt).mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with held_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", open_files):
        writer.save(path)
    return path


@contextmanager
def held_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Hold a session setting at ``value`` for a while; 0 leaves it as it is."""
    before = spark.conf.get(name, None)
    if value:
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if value and before is None:
            spark.conf.unset(name)
        elif value:
            spark.conf.set(name, before)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root``, or None."""
    fs, hroot = _hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return None
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            names.append(name)
    jvm = spark.sparkContext._jvm
    for name in sorted(names, reverse=True):
        marker = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/_SUCCESS")
        if fs.exists(marker):
            return f"{root.rstrip('/')}/{name}"
    return None


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of every complete version under ``root``, oldest first."""
    fs, hroot = _hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            path = f"{root.rstrip('/')}/{name}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")):
                out.append(path)
    return sorted(out)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``."""
    fs, hpath = _hadoop_fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def read_latest(
    spark: SparkSession, root: str, fmt: str = "parquet", schema: str | None = None
) -> DataFrame:
    """Read the newest complete version under ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def replace_output(
    df: DataFrame, root: str, fmt: str = "parquet", schema: str | None = None, **options: str
) -> DataFrame:
    """Write ``df`` as the new current output under ``root`` and return it read back."""
    path = write_version(df, root, fmt, **options)
    reader = df.sparkSession.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).load(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used between rounds of iterative jobs so that plans stay small and a lost executor only
    costs the current round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
