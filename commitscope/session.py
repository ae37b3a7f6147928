"""Where jobs keep checkpoints and the tables they write.

Jobs that cut lineage or write report tables need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; the library reads it
from the session and never picks a machine-local folder on its own.  A caller
can point written tables elsewhere with ``spark.commitscope.tableDir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

TABLE_DIR_CONF = "spark.commitscope.tableDir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session does not name one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not value:
        # A checkpoint folder set on the context (setCheckpointDir) names the shared folder too.
        current = spark.sparkContext.getCheckpointDir()
        value = current.rsplit("/", 1)[0] if current else None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return value.rstrip("/")


def table_dir(spark: SparkSession) -> str:
    """Root folder of the tables that jobs write, one sub-folder per table."""
    value = spark.conf.get(TABLE_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    return f"{shared_dir(spark)}/commitscope-tables"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{table_dir(spark)}/{name}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/commitscope-runs/{purpose}-{uuid.uuid4().hex[:12]}"
