"""Small hand-made tables with the edge cases the metrics must handle.

All rows are made up for the tests: two repositories share a name, one
repository is empty, commits have NULL and unknown authors, NULL measures,
dates straddling midnight and the bounds of the default date range, and
statuses and types in mixed case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from commitscope import schemas


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


ROWS = {
    "repository": [(1, "alpha"), (2, "beta"), (3, "empty"), (4, "alpha")],
    "git_author": [(10, "Ana"), (11, "Bo"), (12, "Idle"), (13, None)],
    "git_commit": [
        (1, 1, 10, ts("2023-01-01 23:59:00"), "a1", 10, 2, 1, 4, 1, 0, 9, 1.5, 3),
        (2, 1, 10, ts("2023-01-02 00:01:00"), "a2", 5, 3, None, 2, 0, 2, 3, 0.5, 2),
        (3, 1, 11, ts("2023-02-01 12:00:00"), "a3", 7, 0, None, 1, 0, 0, 7, 2.0, 1),
        (4, 2, None, ts("2023-03-01 08:00:00"), "a4", 1, 1, 1, None, 0, 0, 1, 0.25, None),
        (5, 2, 99, ts("2023-03-11 08:00:00"), "a5", 2, 2, 2, 3, 1, 1, 0, 0.25, None),
        (6, 4, 10, ts("2023-04-01 00:00:00"), "a6", 4, 4, 4, 0, 0, 1, 3, 1.0, 5),
        (7, 4, 13, None, "a7", 1, 0, 0, 1, 0, 0, 1, 0.5, 1),
        (8, 77, 11, ts("2023-05-01 00:00:00"), "a8", 100, 50, 0, 9, 0, 0, 100, 9.0, 9),
    ],
    "commit_log": [
        (1, 1, 10, ts("2023-01-01 00:00:00"), "bug", "Fix login", 10, 4, 1),
        (2, 1, 10, ts("2023-01-01 18:00:00"), "Bug", "feature: add prefix", 5, None, 2),
        (3, 1, 11, ts("2024-05-31 23:59:59"), "feat", "new FEATURE", 5, 2, 0),
        (4, 1, 11, ts("2024-06-01 00:00:00"), "", "fix late", 8, 1, 0),
        (5, 2, None, ts("2023-06-15 09:00:00"), None, None, 3, 0, None),
        (6, 3, 10, ts("2023-06-15 10:00:00"), "feat", "docs", 1, 0, 1),
        (7, 2, 12, ts("2022-12-31 23:59:59"), "chore", "fix early", 2, None, 0),
    ],
    "pull_request": [(100, 1, "merged"), (101, 1, "Closed"), (102, 1, "open"), (103, 4, None)],
    "pull_commit": [(1, 100, 1), (2, 101, 1), (3, 999, 1), (4, 100, 3)],
    "repository_contributor": [(1, 1), (1, 10), (2, 1), (4, 11)],
}


def tables(spark: SparkSession) -> dict:
    return {name: spark.createDataFrame(rows, schemas.ALL_TABLES[name]) for name, rows in ROWS.items()}
