"""Sinks: report tables, replace-on-rerun writes and keyed merges.

Tables are kept as numbered versions ``<root>/_versions/v=000001``, ``v=000002`` ...;
a version is complete once Spark has written its ``_SUCCESS`` marker.  The
session's catalog gives the current version the table's name (the last part of
``root``), so ``spark.table(name)`` shows one run's rows; sessions without a
lasting catalog use :func:`read_current`.  Spark skips folders that start with
an underscore, so reading ``root`` itself fails instead of mixing versions.

* :func:`replace_table` publishes a new version: the table is replaced for
  every reader at once, and a run stopped half-way leaves an unmarked folder
  that no reader sees and the next run numbers past.
* :func:`merge_by_key` upserts rows into a keyed table by reading the latest
  version and publishing the next one; without a table format that supports
  ``MERGE INTO`` on the classpath, this gives the same target on every rerun.
* :func:`append_changes` adds the changed keys of a streaming batch and :func:`read_changes` shows
  the latest row of each key.
* :func:`write_report` saves a result as Parquet, CSV or JSON at a path.

Nothing here deletes data: earlier versions stay until an operator's
retention policy removes them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

VERSION_FOLDER = "_versions"
VERSION_PREFIX = "v="
BATCH_COLUMN = "__batch_id"


def write_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Save ``df`` at ``path`` as ``parquet``, ``csv`` (with a header) or ``json``.

    ``mode`` is Spark's save mode; by default an existing path is an error.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path


def replace_table(df: DataFrame, root: str) -> str:
    """Publish ``df`` as the new current version of the table at ``root``; return its folder."""
    return publish_version(df.sparkSession, df, root)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """``(number, complete)`` of every version folder under ``root``."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{VERSION_FOLDER}")
    if not fs.exists(p):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX) :].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[len(VERSION_PREFIX) :]), done))
    return sorted(out)


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished."""
    return [n for n, done in _versions(spark, root) if done]


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker of a version assembled from several writes."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/_SUCCESS")
    fs.create(p, True).close()


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_FOLDER}/{VERSION_PREFIX}{version:06d}"


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest complete version of the table at ``root``, if any."""
    versions = complete_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete version of the table at ``root``."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of the table at {root}")
    return spark.read.parquet(path)


def next_version_path(spark: SparkSession, root: str) -> str:
    """Folder for the next version of the table at ``root``.

    The number follows every existing version folder, complete or not, so a
    folder left unfinished by a stopped run is never written into (and
    never read).
    """
    versions = _versions(spark, root)
    return version_path(root, (versions[-1][0] if versions else 0) + 1)


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The latest complete version of a versioned table; empty when there is none."""
    versions = complete_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def publish_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path."""
    path = next_version_path(spark, root)
    df.write.mode("errorifexists").parquet(path)
    name_current(spark, root, path, df.schema)
    return path


def name_current(spark: SparkSession, root: str, path: str, schema: StructType) -> None:
    """Let the catalog's table named like ``root`` show the version at ``path``.

    A table or view of that name that does not show a version of ``root`` is left as it is.
    The catalog entry is external, so replacing it touches no data.  A folder name that is no
    valid table name gets no entry.
    """
    name = root.rstrip("/").rsplit("/", 1)[-1]
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        return
    if spark.catalog.tableExists(name):
        about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if f"{root.rstrip('/').split(':', 1)[-1].lstrip('/')}/{VERSION_FOLDER}/" not in (about.get("Location") or ""):
            return
        if spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def merge_by_key(
    spark: SparkSession, incoming: DataFrame, root: str, keys: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Upsert ``incoming`` into the keyed table at ``root`` and return the merged table.

    Incoming rows replace target rows with the same key (NULL key values
    match each other) and new keys are inserted; no row is deleted.  Rows of ``incoming`` that repeat a key must
    be copies (any one is kept).  The merged result depends only on the
    previous target and ``incoming``, so running the same merge again leaves
    the same rows.
    """
    schema = schema or incoming.schema
    keys = list(keys)
    target = read_latest(spark, root, schema)
    fresh = incoming.select(*schema.fieldNames()).dropDuplicates(keys)
    incoming_keys = fresh.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    same_key = None
    for k in keys:
        cond = target[k].eqNullSafe(incoming_keys[f"__k_{k}"])
        same_key = cond if same_key is None else same_key & cond
    kept = target.join(incoming_keys, same_key, "left_anti")
    merged = kept.unionByName(fresh)
    path = publish_version(spark, merged, root)
    return spark.read.schema(schema).parquet(path)


def append_changes(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add the changed rows of one micro-batch to the change table at ``root``.

    Only changed keys are written, into a folder of the batch.  A batch that is replayed after its folder was
    completed is not written again.
    """
    folder = f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    fs, done = _fs(batch.sparkSession, f"{folder}/_SUCCESS")
    if not fs.exists(done):
        batch.write.mode("append").parquet(folder)


def read_added(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of a change table with the number of their batch; empty before the first batch."""
    numbered = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    fs, path = _fs(spark, root)
    return spark.read.schema(numbered).parquet(root) if fs.exists(path) else spark.createDataFrame([], numbered)


def read_changes(spark: SparkSession, root: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The latest row per key of a change table; empty before the first batch."""
    changes = read_added(spark, root, schema)
    latest = [F.max_by(c, BATCH_COLUMN).alias(c) for c in schema.fieldNames() if c not in keys]
    return changes.groupBy(*keys).agg(*latest).select(*schema.fieldNames())
