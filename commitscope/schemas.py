"""Declared schemas of the source tables.

The source database declares no DDL that the library can read, so the column
names and types are fixed here, in one place.  Loaders cast every table to its
schema: extra columns are dropped and a missing column fails the load with its
name (see :func:`conform`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REPOSITORY = _schema(("id", LongType()), ("name", StringType()))

GIT_AUTHOR = _schema(("id", LongType()), ("name", StringType()))

GIT_COMMIT = _schema(
    ("id", LongType()),
    ("repository_id", LongType()),
    ("author_id", LongType()),
    ("date", TimestampNTZType()),
    ("sha", StringType()),
    ("number_of_inserted_line", LongType()),
    ("number_of_deleted_line", LongType()),
    ("number_of_modified_line", LongType()),
    ("churn", LongType()),
    ("help_others", LongType()),
    ("legacy_refactor", LongType()),
    ("new_work", LongType()),
    ("impact", DoubleType()),
    ("cyclomatic_complexity", LongType()),
)

COMMIT_LOG = _schema(
    ("id", LongType()),
    ("repository_id", LongType()),
    ("author_id", LongType()),
    ("date", TimestampNTZType()),
    ("type", StringType()),
    ("msg", StringType()),
    ("number_of_inserted_line", LongType()),
    ("number_of_deleted_line", LongType()),
    ("number_of_modified_line", LongType()),
)

PULL_REQUEST = _schema(("id", LongType()), ("repository_id", LongType()), ("status", StringType()))

PULL_COMMIT = _schema(("id", LongType()), ("pull_request_id", LongType()), ("log_commit_id", LongType()))

REPOSITORY_CONTRIBUTOR = _schema(("repository_id", LongType()), ("contributor_id", LongType()))

DUMP_LINE = _schema(
    ("line_id", LongType()),
    ("dump_file", StringType()),
    ("line_no", LongType()),
    ("text", StringType()),
)

PULL_REQUEST_EVENT = _schema(
    ("id", LongType()),
    ("pull_request_id", LongType()),
    ("kind", StringType()),
    ("actor_id", LongType()),
    ("date", TimestampNTZType()),
)

MEMBERSHIP_EVENT = _schema(
    ("id", LongType()),
    ("repository_id", LongType()),
    ("contributor_id", LongType()),
    ("kind", StringType()),
    ("date", TimestampNTZType()),
)

# The seven tables of the source database, in load order.
SOURCE_TABLES: dict[str, StructType] = {
    "repository": REPOSITORY,
    "git_author": GIT_AUTHOR,
    "git_commit": GIT_COMMIT,
    "commit_log": COMMIT_LOG,
    "pull_request": PULL_REQUEST,
    "pull_commit": PULL_COMMIT,
    "repository_contributor": REPOSITORY_CONTRIBUTOR,
}

ALL_TABLES: dict[str, StructType] = {
    **SOURCE_TABLES,
    "dump_line": DUMP_LINE,
    "pull_request_event": PULL_REQUEST_EVENT,
    "membership_event": MEMBERSHIP_EVENT,
}

# Columns of commit_log in the order a SQL dump declares them.
DUMP_COLUMN_ORDER = (
    "id",
    "author_id",
    "repository_id",
    "type",
    "msg",
    "date",
    "number_of_inserted_line",
    "number_of_deleted_line",
    "number_of_modified_line",
)


class MissingColumnsError(ValueError):
    """A source table lacks columns of its declared schema."""


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` and cast them to their types.

    Extra columns are ignored.  A missing column raises
    :class:`MissingColumnsError` naming every missing column.  Matching is by
    exact column name, as in the source database.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing column(s) {', '.join(missing)}")
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )
