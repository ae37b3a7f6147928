"""Links between the two commit tables, which share no key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.columns import commit_day, seconds_between

_PERSON = ["author_id", "repository_id"]


def nearest_git_commit(log: DataFrame, commits: DataFrame, limit_hours: float = 24) -> DataFrame:
    """For each ``commit_log`` row the ``git_commit`` of its author and repository that is nearest in time.

    Returns ``id, git_commit_id, seconds_apart`` (negative when the git commit is earlier); both are NULL when none
    lies within ``limit_hours``, or when the row lacks an author, repository or date.  Of two equally near ones the
    earlier counts, then the smaller id.

    Both tables are lined up by time within an author's day in a repository, where each row sees the last git
    commit before it and the next one after it.  The nearest ones of other days
    come from a table with one row per day, so no task orders an author's whole history, and no pair of rows is built.
    """
    complete = F.expr("author_id IS NOT NULL AND repository_id IS NOT NULL AND date IS NOT NULL")
    none = F.lit(None).cast("bigint")
    git = commits.where(complete).select(*_PERSON, "date", F.col("id").alias("git_id"), none.alias("log_id"))
    wanted = log.where(complete).select(*_PERSON, "date", none.alias("git_id"), F.col("id").alias("log_id"))
    events = git.unionByName(wanted).withColumn("day", commit_day("date"))
    lined_up = events.unionByName(_commits_of_other_days(events))

    # The last commit passed on the way to a row is the nearest one on that side, with the smallest id of its time.
    day = Window.partitionBy(*_PERSON, "day")
    is_log = F.col("log_id").isNotNull()
    forward = day.orderBy("date", is_log, F.desc("git_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = day.orderBy(F.desc("date"), is_log, F.desc("git_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    commit = F.when(~is_log, F.struct("date", "git_id"))
    seen = lined_up.select(
        "log_id",
        "date",
        F.last(commit, ignorenulls=True).over(forward).alias("before"),
        F.last(commit, ignorenulls=True).over(backward).alias("after"),
    ).where("log_id IS NOT NULL")
    earlier = F.col("after").isNull() | (_apart("before") <= _apart("after"))
    nearest = seen.select("log_id", "date", F.when(earlier, F.col("before")).otherwise(F.coalesce("after", "before")).alias("git"))
    near = _apart("git") <= F.lit(round(limit_hours * 3600, 6)).cast("decimal(20,6)")
    linked = nearest.select(
        F.col("log_id").alias("id"),
        F.when(near, F.col("git.git_id")).alias("git_commit_id"),
        F.when(near, seconds_between("date", "git.date").cast("double")).alias("seconds_apart"),
    )
    unlinked = log.where(~complete).select("id", none.alias("git_commit_id"), F.lit(None).cast("double").alias("seconds_apart"))
    return linked.unionByName(unlinked)


COMMIT_LOG_NEAREST_GIT_COMMIT_SQL = """
WITH near AS (
    SELECT l.id, g.id AS git_id, g.date AS git_date, epoch_us(g.date) - epoch_us(l.date) AS apart
    FROM commit_log l JOIN (SELECT DISTINCT id, author_id, repository_id, date FROM git_commit) g
      ON g.author_id = l.author_id AND g.repository_id = l.repository_id
     AND abs(epoch_us(g.date) - epoch_us(l.date)) <= 86400000000
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY abs(apart), git_date, git_id) = 1)
SELECT l.id, near.git_id AS git_commit_id, near.apart / 1e6 AS seconds_apart FROM commit_log l LEFT JOIN near ON near.id = l.id
"""


def _apart(commit: str) -> Column:
    return F.abs(seconds_between("date", f"{commit}.date"))


def _commits_of_other_days(events: DataFrame) -> DataFrame:
    """For each day with log rows, the last git commit before that day and the first one after it."""
    at = F.when(F.col("git_id").isNotNull(), F.struct("date", "git_id"))
    # Ids are flipped, so that the latest time comes with its smallest id.
    flipped = F.when(F.col("git_id").isNotNull(), F.struct("date", F.bitwise_not("git_id").alias("git_id")))
    days = events.groupBy(*_PERSON, "day").agg(
        F.min(at).alias("first"), F.max(flipped).alias("last"), F.max(F.col("log_id").isNotNull()).alias("wanted")
    )
    up = Window.partitionBy(*_PERSON).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*_PERSON).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    around = days.select(
        *_PERSON, "day", "wanted", F.last("last", True).over(up).alias("last"), F.last("first", True).over(down).alias("first")
    ).where("wanted")
    before = F.struct(F.col("last.date").alias("date"), F.bitwise_not("last.git_id").alias("git_id"))
    found = around.select(*_PERSON, "day", F.explode(F.array(before, F.col("first"))).alias("git")).where("git.date IS NOT NULL")
    return found.select(*_PERSON, "git.date", "git.git_id", F.lit(None).cast("bigint").alias("log_id"), "day")
