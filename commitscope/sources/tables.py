"""Load the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitscope.schemas import ALL_TABLES, conform


def table_location(source_dir: str, name: str) -> str:
    """Path of table ``name`` under ``source_dir`` (one Parquet dataset per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir`` and cast it to its declared schema.

    The read is lazy: Catalyst prunes the columns a query does not use and
    pushes its filters into the Parquet scan.
    """
    if name not in ALL_TABLES:
        raise KeyError(f"unknown table {name!r}")
    df = spark.read.parquet(table_location(source_dir, name))
    return conform(df, ALL_TABLES[name], name)
