"""Committed, replaceable tables on any Hadoop file system.

A table written by :func:`overwrite_table` is a folder of versions::

    <path>/_versions/<n>/part-*.parquet   one write each
    <path>/_versions/<n>/_SUCCESS         Spark's commit marker

A new version is written beside the old ones, so a job may replace a table it
is reading, and a failed write leaves the previous version in force.  Readers
take the highest version that carries the commit marker and never see
superseded or half-written files.  Nothing is deleted: old versions are kept,
and removing them is a retention decision for the table's owner.

Paths without ``_versions`` are read as they are (plain Parquet or the given
format), which is how tables produced by other tools are consumed.

All file-system calls go through the Hadoop ``FileSystem`` API of the
session, so the same code works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSIONS_DIR = "_versions"
SUCCESS_FILE = "_SUCCESS"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, path: str, folder: str = VERSIONS_DIR) -> list[tuple[int, bool]]:
    """(version number, committed) for every version folder of a table."""
    base = path.rstrip("/") + "/" + folder
    fs, p = _jvm_path(spark, base)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.isdigit():
            marker = f"{base}/{name}/{SUCCESS_FILE}"
            found.append((int(name), path_exists(spark, marker)))
    return sorted(found)


def committed_path(spark: SparkSession, path: str) -> str:
    """The folder holding the committed data of a table at ``path``."""
    committed = [n for n, ok in _versions(spark, path) if ok]
    if committed:
        return f"{path.rstrip('/')}/{VERSIONS_DIR}/{committed[-1]}"
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed table exists at ``path``.

    A folder left by an interrupted write (no commit marker) does not count.
    """
    if any(ok for _, ok in _versions(spark, path)):
        return True
    return path_exists(spark, path.rstrip("/") + "/" + SUCCESS_FILE)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Batch snapshot of the committed version of a table."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(committed_path(spark, path))


def overwrite_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    validate: Callable[[DataFrame], None] | None = None,
) -> str:
    """Replace a table's contents with ``df``; return the new version's folder.

    Safe while ``df`` itself reads the table: the new version goes to a new
    folder and becomes visible only when its commit marker is written.  With
    ``validate``, the written files are read back and passed to it before
    the marker is written; if it raises, the version is never published.
    One writer per table.
    """
    spark = df.sparkSession
    existing = _versions(spark, path)
    version = existing[-1][0] + 1 if existing else 0
    target = f"{path.rstrip('/')}/{VERSIONS_DIR}/{version}"
    (
        df.write.format(fmt)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .mode("errorifexists")
        .save(target)
    )
    if validate is not None:
        validate(spark.read.format(fmt).load(target))
    fs, marker = _jvm_path(spark, f"{target}/{SUCCESS_FILE}")
    fs.create(marker, False).close()
    return target


def create_table_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` as the first version of a table unless one is committed.

    Returns True when this call wrote the table.
    """
    if table_exists(df.sparkSession, path):
        return False
    overwrite_table(df, path, fmt)
    return True


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job scratch.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Jobs keep their intermediate tables and stream checkpoints under it, so
    they survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running this job"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    path = f"{work_root(spark)}/stay_analytics/{name}-{uuid.uuid4().hex[:12]}"
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the configured work root."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def upsert_table(df: DataFrame, path: str, keys: list[str]) -> str:
    """Replace the rows of ``keys`` present in ``df`` and add the new ones.

    Keys compare NULL-safely.  Writes a new committed version, so it is safe
    to run again with the same ``df`` after a failure.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        old = read_table(spark, path)
        cond = None
        for k in keys:
            c = old[k].eqNullSafe(df[k])
            cond = c if cond is None else cond & c
        merged = old.join(df, cond, "left_anti").unionByName(df.select(*old.columns))
    else:
        merged = df
    return overwrite_table(merged, path)
