"""How commit rows changed from one SQL dump to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.schemas import COMMIT_LOG

CURRENT_SOURCE = "commit_log"


def row_versions(dump_rows: DataFrame, log: DataFrame) -> DataFrame:
    """The values each ``commit_log`` id had, and from which source to which.

    Sources in time order are the dump files by name, then ``log`` itself.  Of several tuples of an id in one file
    the last counts, and successive equal rows are one version.  ``to_source`` is where the next version
    begins.  One shuffle by id serves every step; an id has at most a few tuples per dump.
    """
    columns = COMMIT_LOG.fieldNames()
    values = [c for c in columns if c != "id"]
    place = ["is_log", "source", "line_no", "tuple_no"]
    dumped = dump_rows.where("id IS NOT NULL").select(
        *columns, F.lit(False).alias("is_log"), F.col("dump_file").alias("source"), "line_no", "tuple_no"
    )
    held = log.select(
        *columns,
        F.lit(True).alias("is_log"),
        F.lit(CURRENT_SOURCE).alias("source"),
        F.lit(0).cast("bigint").alias("line_no"),
        F.lit(0).alias("tuple_no"),
    )
    of_id = Window.partitionBy("id")
    in_time = of_id.orderBy(*place)
    source = F.struct("is_log", "source")
    last = dumped.unionByName(held).withColumn("__next", F.lead(source).over(in_time)).where(~source.eqNullSafe(F.col("__next")))
    row = F.struct(*values)
    same = row.eqNullSafe(F.lag(row).over(in_time)) & (F.row_number().over(in_time) > 1)
    marked = last.withColumn("__same", same).withColumn("__held", F.max("is_log").over(of_id))
    versions = marked.where(~F.col("__same")).withColumn("to_source", F.lead("source").over(in_time))
    return versions.select(
        "id",
        F.row_number().over(in_time).alias("version"),
        F.col("source").alias("from_source"),
        "to_source",
        (F.col("__held") & F.col("to_source").isNull()).alias("is_current"),
        *values,
    )
