"""How long contributors stay, and when the pace of a repository changed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.columns import commit_day, days_between
from commitscope.operators.relations import distinct_commits
from commitscope.plans.metrics import DEFAULT_END

# --- survival ----------------------------------------------------------------------------


def contributor_survival(commits: DataFrame, as_of: str = DEFAULT_END, idle_days: int = 90) -> DataFrame:
    """The product-limit estimate of the share of authors still active after each length of tenure.

    Takes the commits dated before ``as_of``.  An author whose last commit day lies more than ``idle_days`` before it
    has left; the others count as at risk up to their tenure, but not as leaving.  Authors are reduced to one row
    per tenure before the running totals, so these see at most one row per day of the calendar.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    spans = commits.where(F.col("author_id").isNotNull() & (F.col("date") < end)).groupBy("author_id").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    left = days_between("last", end) > idle_days
    per_tenure = spans.groupBy(days_between("first", "last").alias("tenure_days")).agg(
        F.count_if(left).alias("left_authors"), F.count_if(~left).alias("active_authors")
    )
    longer = Window.orderBy(F.desc("tenure_days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = per_tenure.withColumn("at_risk", F.sum(F.col("left_authors") + F.col("active_authors")).over(longer))
    staying = 1 - F.col("left_authors") / F.col("at_risk")
    return counted.select(
        "tenure_days", "at_risk", "left_authors", "active_authors", F.product(staying).over(shorter).alias("survival")
    )


CONTRIBUTOR_SURVIVAL_SQL = """
WITH spans AS (
    SELECT author_id, CAST(MIN(date) AS DATE) AS first, CAST(MAX(date) AS DATE) AS last FROM git_commit
    WHERE author_id IS NOT NULL AND date < TIMESTAMP '2024-06-01' GROUP BY author_id),
tenures AS (
    SELECT CAST(last - first AS INTEGER) AS tenure_days,
           COUNT(*) FILTER (WHERE DATE '2024-06-01' - last > 90) AS left_authors,
           COUNT(*) FILTER (WHERE DATE '2024-06-01' - last <= 90) AS active_authors
    FROM spans GROUP BY 1),
counted AS (SELECT *, SUM(left_authors + active_authors) OVER (ORDER BY tenure_days DESC) AS at_risk FROM tenures)
SELECT t.tenure_days, CAST(t.at_risk AS BIGINT) AS at_risk, t.left_authors, t.active_authors,
       (SELECT PRODUCT(1 - s.left_authors / s.at_risk) FROM counted s WHERE s.tenure_days <= t.tenure_days) AS survival
FROM counted t
"""


# --- changes of pace -----------------------------------------------------------------------

# A cumulative sum strays this far, in standard deviations times the root of the days, in one of twenty steady series.
STRAY = 136

STRETCH = pa.schema({"repository_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "commits": pa.int64()})


def steady_stretches(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """``start, end`` of the stretches of ``values`` that remain when no change of level is left to cut at.

    A stretch is cut where the sum so far lies furthest from its share of the total, if that is more than chance
    explains.  Sums are whole numbers of any size, so ties and limits are exact.
    """
    total = np.concatenate([[0], np.cumsum(values.astype(np.int64))])
    # Python's own whole numbers, which are slow, only where 64 bits may not hold the squares.
    fits = len(values) * int(np.abs(values).max()) ** 2 < 2**63
    square = np.concatenate([[0], np.cumsum(values.astype(np.int64 if fits else object) ** 2)])
    waiting = [(0, len(values))]
    while waiting:
        start, end = waiting.pop()
        days = end - start
        whole = int(total[end] - total[start])
        astray = np.abs(days * (total[start + 1 : end] - total[start]) - np.arange(1, days) * whole)
        if days > 1:
            cut = int(astray.argmax())
            spread = days * int(square[end] - square[start]) - whole**2
            if 10_000 * int(astray[cut]) ** 2 > STRAY**2 * days * spread:
                waiting += [(start + cut + 1, end), (start, start + cut + 1)]
                continue
        yield start, end


def activity_change_points(commits: DataFrame) -> DataFrame:
    """Each repository's calendar days, split where its number of commits a day changed.

    Returns ``repository_id, start_day, end_day, commits, commits_per_day`` per stretch, without gaps from a
    repository's first to its last day.  Commits are counted per day first, so a repository comes to its task
    as one row per active day, however many commits it has.
    """
    known = commits.where(F.col("repository_id").isNotNull() & F.col("date").isNotNull())
    daily = (
        distinct_commits(known, "repository_id", "date")
        .groupBy("repository_id", commit_day("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("commits"))
        .withColumn("day", F.unix_date("day"))
    )

    # Arrow tables, since most repositories are small and a pandas frame for each costs more than its split.
    def split(series: pa.Table) -> pa.Table:
        day = series["day"].to_numpy()
        first = int(day.min())
        values = np.zeros(int(day.max()) - first + 1, np.int64)
        values[day - first] = series["commits"].to_numpy()
        repository = series["repository_id"][0].as_py()
        found = [(repository, first + a, first + b - 1, int(values[a:b].sum())) for a, b in steady_stretches(values)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), STRETCH.types)], schema=STRETCH)

    stretches = daily.groupBy("repository_id").applyInArrow(split, "repository_id bigint, start int, end int, commits bigint")
    days = F.col("end") - F.col("start") + 1
    return stretches.select(
        "repository_id",
        F.date_from_unix_date("start").alias("start_day"),
        F.date_from_unix_date("end").alias("end_day"),
        "commits",
        (F.col("commits") / days).alias("commits_per_day"),
    )
