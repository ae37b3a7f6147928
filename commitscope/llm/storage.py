"""Tables and files that an operator writes to the shared folder and reads again.

The shared folder is the one named by ``spark.checkpoint.dir``.  A step that
several later steps read, or that must not be computed twice, is written there
once; a lost executor then costs only its unfinished tasks.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from commitscope.session import new_run_dir


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a compressed table in a new run folder and return a reader of it."""
    path = f"{new_run_dir(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_file_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder URI for files that tasks write themselves."""
    folder = f"{new_run_dir(spark, purpose)}/files"
    file_system, path = open_folder(folder)
    file_system.create_dir(path, recursive=True)
    return folder


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it, for local, HDFS and object storage."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)
