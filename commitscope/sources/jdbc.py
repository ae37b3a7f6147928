"""Reading source tables from a relational database, split into id ranges.

Spark's JDBC source splits a read into ``num_partitions`` range queries on a
numeric column.  The bounds only decide the stride: the first range also
takes everything below it and NULL, the last everything above, so each row
is read exactly once whatever the bounds.  :func:`id_range_predicates` states
those ranges; :func:`read_by_id_ranges` applies the same split to any other
source (such as a Parquet snapshot of the table) so the two paths can be
checked against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitscope.schemas import conform


def id_range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """SQL predicates covering every value of ``column`` once, NULL included."""
    if num_partitions <= 1 or upper - lower < 1:
        return ["1 = 1"]
    n = min(num_partitions, upper - lower)
    stride = (upper - lower) // n
    bounds = [lower + i * stride for i in range(1, n)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    column: str = "id",
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` id ranges and cast it to ``schema``.

    Timestamps are read without a zone (``preferTimestampNTZ``), so values
    come back exactly as stored.  Several ranges need both bounds; a missing one is an error, since
    the table would otherwise come through a single connection.
    """
    missing = [name for name, bound in (("lower", lower), ("upper", upper)) if bound is None]
    if num_partitions > 1 and missing:
        raise ValueError(f"reading {table} in {num_partitions} ranges needs {' and '.join(missing)}")
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    if num_partitions > 1:
        df = spark.read.jdbc(
            url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=num_partitions, properties=props
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform(df, schema, table)


def read_by_id_ranges(source: DataFrame, column: str, lower: int, upper: int, num_partitions: int) -> DataFrame:
    """``source`` read as the union of the JDBC-style id ranges.

    Each range is a filtered scan; on a Parquet source sorted by id the
    filter prunes row groups, so the ranges read disjoint parts of the files.
    """
    parts = [source.where(F.expr(p)) for p in id_range_predicates(column, lower, upper, num_partitions)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL text over ``tables`` registered as temporary views under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args) if args else spark.sql(sql)
