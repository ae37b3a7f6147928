"""Joins in which a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000


def look_up(rows: DataFrame, groups: DataFrame, key: str | list[str], count_col: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key and says how many of ``total`` rows have it.

    At most ``FREQUENT`` keys can each hold that part of all rows.  These are broadcast and their rows stay where they
    are; only the rows of the other keys are shuffled, so no task gets all rows of a frequent one.  Rows with a
    null key drop out.  ``groups`` is read three times and should be a stored table.
    """
    often = F.col(count_col) * FREQUENT >= total
    frequent, others = F.broadcast(groups.where(often)), groups.where(~often)
    rest = rows.join(frequent, key, "left_anti")
    return rows.join(frequent, key).unionByName(rest.join(others, key))
