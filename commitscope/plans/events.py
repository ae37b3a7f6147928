"""Reports over event logs: how long pull requests wait, and how long members stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.columns import commit_month, normalised_key, seconds_between

# --- pull requests ---------------------------------------------------------------------------


def pull_request_times(prs: DataFrame, events: DataFrame) -> DataFrame:
    """``pull_request_id, repository_id, opened, reviewed, merged`` for every pull request.

    ``opened`` is the earliest opening, ``merged`` the earliest merge not before it and ``reviewed`` the earliest
    review from then until the merge.  Repeated events and their order change nothing.  One shuffle brings a
    pull request's events together; a task streams over them, so a very long log needs no more memory.
    """
    own = Window.partitionBy("pull_request_id")
    kind, date = normalised_key("kind"), F.col("date")
    dated = events.where(date.isNotNull()).select("pull_request_id", kind.alias("kind"), "date")
    kept = dated.where(F.col("kind").isin("opened", "reviewed", "merged")).distinct()

    def earliest(name: str, allowed: Column) -> Column:
        return F.min(F.when((F.col("kind") == name) & allowed, date)).over(own)

    times = (
        kept.withColumn("opened", earliest("opened", F.lit(True)))
        .withColumn("merged", earliest("merged", date >= F.col("opened")))
        .withColumn("reviewed", earliest("reviewed", (date >= F.col("opened")) & (F.col("merged").isNull() | (date <= F.col("merged")))))
        .groupBy("pull_request_id")
        .agg(*[F.first(name).alias(name) for name in ("opened", "reviewed", "merged")])
    )
    known = prs.select(F.col("id").alias("pull_request_id"), "repository_id")
    return known.join(times, "pull_request_id", "left")


def lead_time_by_month(times: DataFrame) -> DataFrame:
    """Per repository and month of merge: pull requests, those without review, and median hours to review and merge."""
    merged = times.where("merged IS NOT NULL")

    def hours(until: str) -> Column:
        return seconds_between("opened", until).cast("double") / 3600

    return merged.groupBy("repository_id", commit_month("merged").alias("month")).agg(
        F.count(F.lit(1)).alias("merged_pull_requests"),
        F.count_if(F.col("reviewed").isNull()).alias("unreviewed"),
        F.median(hours("merged")).alias("median_hours_to_merge"),
        F.median(hours("reviewed")).alias("median_hours_to_review"),
    )


PULL_REQUEST_LEAD_TIME_REPORT_SQL = """
WITH e AS (
    SELECT pull_request_id AS id, lower(regexp_replace(kind, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS kind, date
    FROM pull_request_event WHERE date IS NOT NULL),
o AS (SELECT id, MIN(date) AS opened FROM e WHERE kind = 'opened' GROUP BY id),
m AS (SELECT o.id, opened, MIN(date) AS merged FROM o LEFT JOIN e ON e.id = o.id AND kind = 'merged' AND date >= opened GROUP BY o.id, opened),
r AS (
    SELECT m.id, opened, merged, MIN(date) AS reviewed FROM m
    LEFT JOIN e ON e.id = m.id AND kind = 'reviewed' AND date >= opened AND date <= merged GROUP BY m.id, opened, merged)
SELECT p.repository_id, CAST(date_trunc('month', merged) AS DATE) AS month, COUNT(*) AS merged_pull_requests,
       COUNT(*) FILTER (WHERE reviewed IS NULL) AS unreviewed,
       MEDIAN((epoch_us(merged) - epoch_us(opened)) / 3.6e9) AS median_hours_to_merge,
       MEDIAN((epoch_us(reviewed) - epoch_us(opened)) / 3.6e9) AS median_hours_to_review
FROM pull_request p JOIN r ON r.id = p.id WHERE merged IS NOT NULL GROUP BY 1, 2
"""

# --- members ---------------------------------------------------------------------------------


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def memberships(events: DataFrame) -> DataFrame:
    """When each contributor was a member of a repository, in whole months.

    Returns ``repository_id, contributor_id, cohort, since, until``: the contributor was a member at the end of the months
    from ``since`` to before ``until`` (NULL: to this day).  ``cohort`` is the month of the first joining.  Months
    are numbered from year 0.  Of events at one time, the larger id is the later.
    """
    pair = ["repository_id", "contributor_id"]
    known = events.where("repository_id IS NOT NULL AND contributor_id IS NOT NULL AND date IS NOT NULL")
    moves = known.select(*pair, "id", "date", normalised_key("kind").alias("kind")).where("kind IN ('joined', 'left')")
    joined = F.col("kind") == "joined"
    monthly = moves.groupBy(*pair, _month_number("date").alias("since")).agg(
        F.max_by(joined, F.struct("date", "id")).alias("member"), F.max(joined).alias("joins")
    )
    in_time = Window.partitionBy(*pair).orderBy("since")
    first = F.min(F.when(F.col("joins"), F.col("since"))).over(Window.partitionBy(*pair))
    spans = monthly.withColumn("until", F.lead("since").over(in_time)).withColumn("cohort", first)
    return spans.where("cohort IS NOT NULL").select(*pair, "cohort", "since", "until", "member")


def membership_cohorts(events: DataFrame, commits: DataFrame) -> DataFrame:
    """Per month of first joining and later month: how many are still members, and how many of these commit.

    Members are counted by adding who comes and taking away who goes, so no row is made for each member and
    month.  Commits are first reduced to one row per repository, author and month.
    """
    last = events.agg(F.max(_month_number("date"))).first()[0]
    spans = memberships(events)
    standing = spans.where("member")
    change = standing.select("cohort", F.col("since").alias("month"), F.lit(1).alias("n")).unionByName(
        standing.where("until IS NOT NULL").select("cohort", F.col("until").alias("month"), F.lit(-1).alias("n"))
    )
    sizes = spans.groupBy("cohort").agg(F.count_distinct("repository_id", "contributor_id").alias("cohort_size"))
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort", F.lit(last))))
    active_months = commits.where("date IS NOT NULL").select(
        "repository_id", F.col("author_id").alias("contributor_id"), _month_number("date").alias("month")
    ).distinct()
    inside = (F.col("month") >= F.col("since")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    active = standing.join(active_months, ["repository_id", "contributor_id"]).where(inside)
    counted = (
        grid.join(change.groupBy("cohort", "month").agg(F.sum("n").alias("n")), ["cohort", "month"], "left")
        .join(active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")), ["cohort", "month"], "left")
        .withColumn("members", F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("cohort").orderBy("month")))
    )
    return counted.select(
        _first_day(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "cohort_size",
        F.col("members").cast("bigint").alias("members"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active_members"),
    )


MEMBERSHIP_COHORTS_SQL = """
WITH e AS (
    SELECT id, repository_id AS r, contributor_id AS c, date,
           lower(regexp_replace(kind, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) = 'joined' AS joined
    FROM membership_event WHERE contributor_id IS NOT NULL AND date IS NOT NULL
      AND lower(regexp_replace(kind, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) IN ('joined', 'left')),
p AS (SELECT r, c, date_trunc('month', MIN(date) FILTER (WHERE joined)) AS cohort FROM e GROUP BY r, c HAVING bool_or(joined)),
months AS (
    SELECT unnest(generate_series(
        (SELECT MIN(cohort) FROM p), (SELECT date_trunc('month', MAX(date)) FROM membership_event), INTERVAL 1 MONTH)) AS month),
states AS (
    SELECT p.r, p.c, cohort, month, arg_max(joined, (date, id)) AS member
    FROM p JOIN months ON month >= cohort JOIN e ON e.r = p.r AND e.c = p.c AND date < month + INTERVAL 1 MONTH
    GROUP BY p.r, p.c, cohort, month),
active AS (SELECT DISTINCT repository_id AS r, author_id AS c, date_trunc('month', date) AS month, true AS active FROM git_commit)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
       COUNT(*) AS cohort_size, COUNT(*) FILTER (WHERE member) AS members, COUNT(*) FILTER (WHERE member AND active) AS active_members
FROM states LEFT JOIN active USING (r, c, month) GROUP BY cohort, month
"""
