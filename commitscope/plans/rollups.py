"""Totals over people who use several author ids, and over every level of a dashboard."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions.columns import commit_month, lines_changed
from commitscope.operators.relations import distinct_commits, materialize

LINE_COLUMNS = ("number_of_inserted_line", "number_of_deleted_line", "number_of_modified_line")
CUBE_DIMENSIONS = ("repository_id", "author_id", "month")
DISTINCT_COUNTS = {"repository_id": "repositories", "author_id": "authors"}


def author_persons(authors: DataFrame) -> DataFrame:
    """Every author id with its name and ``person_id``, the smallest id carrying the same name.

    Names are equal when they match after trimming and lower-casing.  An author without a name is a
    person of its own; those rows pass around the join, so they never meet in one task.
    """
    keyed = authors.select(F.col("id").alias("author_id"), "name", F.lower(F.btrim("name", F.lit(" \t\r\n"))).alias("__key"))
    named = keyed.where(F.col("__key") != "")
    first = named.groupBy("__key").agg(F.min("author_id").alias("person_id"))
    unnamed = keyed.where(F.coalesce("__key", F.lit("")) == "").withColumn("person_id", F.col("author_id"))
    return named.join(first, "__key").unionByName(unnamed).select("author_id", "name", "person_id")


def contributor_identity_merge(persons: DataFrame, commits: DataFrame) -> DataFrame:
    """Per person of :func:`author_persons`: ids, commits, repositories, line and churn totals, first and last commit.

    Commits are totalled per author and repository before they meet the persons.  Persons without
    commits have 0 commits and NULL totals.
    """
    per_pair = (
        distinct_commits(
            commits.where(F.col("author_id").isNotNull()), "author_id", "repository_id", "date", "churn", *LINE_COLUMNS
        )
        .groupBy("author_id", "repository_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            *[F.sum(c).alias(c) for c in ("churn", *LINE_COLUMNS)],
        )
    )
    totals = (
        per_pair.join(persons.select("author_id", "person_id"), "author_id")
        .groupBy("person_id")
        .agg(
            F.sum("n").alias("total_commits"),
            F.count_distinct("repository_id").alias("repositories"),
            lines_changed(*[F.sum(c) for c in LINE_COLUMNS]).alias("code_lines_changed"),
            F.sum("churn").alias("total_churn"),
            F.min("first").alias("first_commit"),
            F.max("last").alias("last_commit"),
        )
    )
    ids = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("author_ids"))
    names = persons.where(F.col("author_id") == F.col("person_id")).select("person_id", "name")
    joined = names.join(ids, "person_id").join(totals, "person_id", "left")
    return joined.fillna(0, subset=["total_commits", "repositories"]).select(
        "person_id",
        "name",
        "author_ids",
        "total_commits",
        "repositories",
        "code_lines_changed",
        "total_churn",
        "first_commit",
        "last_commit",
    )


def commit_activity_cube(commits: DataFrame) -> DataFrame:
    """Commit measures at each of the eight levels of repository, author and month.

    Commits are totalled once, per repository, author and month.  Every other level adds up stored levels with one
    dimension more.  There each row stands for another value of that dimension, so counting rows counts distinct
    values.  ``days`` has a bit for each active day of a month: bits of the same month merge, months add up.
    """
    finest = (
        distinct_commits(commits, "repository_id", "author_id", "date", "churn", *LINE_COLUMNS)
        .groupBy("repository_id", "author_id", commit_month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.bit_or(F.expr("shiftleft(1, day(date) - 1)")).alias("days"),
            *[F.sum(c).alias(c) for c in ("churn", *LINE_COLUMNS)],
        )
        .withColumn("active_days", F.coalesce(F.bit_count("days"), F.lit(0)).cast("bigint"))
    )
    levels = {CUBE_DIMENSIONS: materialize(finest, "cube-level")}

    def finer(kept: tuple[str, ...], added: str) -> DataFrame:
        return levels[tuple(c for c in CUBE_DIMENSIONS if c in kept or c == added)]

    def add_up(kept: tuple[str, ...]) -> DataFrame:
        # One finer level gives the measures, with the months if they fall away; the others only give values to count.
        *others, last = [c for c in CUBE_DIMENSIONS if c not in kept]
        rows = finer(kept, last)
        for column in others:
            rows = rows.unionByName(finer(kept, column).select(*kept, column), allowMissingColumns=True)
        days = F.bit_count(F.bit_or("days")).cast("bigint") if "month" in kept else F.sum("active_days")
        return rows.groupBy(*kept).agg(
            F.coalesce(F.sum("commits"), F.lit(0)).alias("commits"),
            *[F.count(c).alias(DISTINCT_COUNTS[c]) for c in (*others, last) if c in DISTINCT_COUNTS],
            *([F.bit_or("days").alias("days")] if "month" in kept else []),
            F.coalesce(days, F.lit(0)).alias("active_days"),
            *[F.sum(c).alias(c) for c in ("churn", *LINE_COLUMNS)],
        )

    for size in (2, 1, 0):
        for kept in combinations(CUBE_DIMENSIONS, size):
            levels[kept] = materialize(add_up(kept), "cube-level") if kept else add_up(kept)

    def shown(kept: tuple[str, ...]) -> DataFrame:
        types = dict(finest.dtypes)
        return levels[kept].select(
            F.lit("+".join(c.removesuffix("_id") for c in kept) or "all").alias("level"),
            *[F.col(c) if c in kept else F.lit(None).cast(types[c]).alias(c) for c in CUBE_DIMENSIONS],
            "commits",
            *[F.col(c).isNotNull().cast("bigint").alias(n) if c in kept else F.col(n) for c, n in DISTINCT_COUNTS.items()],
            "active_days",
            lines_changed(*LINE_COLUMNS).alias("code_lines_changed"),
            F.col("churn").alias("total_churn"),
        )

    return reduce(DataFrame.unionByName, map(shown, levels))


CONTRIBUTOR_IDENTITY_MERGE_SQL = r"""
WITH person AS (
    SELECT id, name, CASE WHEN folded <> '' THEN MIN(id) OVER (PARTITION BY folded) ELSE id END AS person_id
    FROM (SELECT id, name, COALESCE(lower(trim(name, E' \t\r\n')), '') AS folded FROM git_author)
), work AS (SELECT DISTINCT * FROM git_commit)
SELECT p.person_id, MAX(p.name) FILTER (p.id = p.person_id) AS name, COUNT(DISTINCT p.id) AS author_ids,
       COUNT(w.id) AS total_commits, COUNT(DISTINCT w.repository_id) AS repositories,
       SUM(w.number_of_inserted_line) + SUM(w.number_of_deleted_line) + SUM(w.number_of_modified_line) AS code_lines_changed,
       SUM(w.churn) AS total_churn, MIN(w.date) AS first_commit, MAX(w.date) AS last_commit
FROM person p LEFT JOIN work w ON w.author_id = p.id
GROUP BY p.person_id
"""

COMMIT_ACTIVITY_CUBE_SQL = """
WITH work AS (
    SELECT *, repository_id AS r, author_id AS a, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (SELECT DISTINCT * FROM git_commit)
)
SELECT CASE GROUPING(repository_id, author_id, month)
           WHEN 7 THEN 'all' WHEN 3 THEN 'repository' WHEN 5 THEN 'author' WHEN 6 THEN 'month'
           WHEN 1 THEN 'repository+author' WHEN 2 THEN 'repository+month' WHEN 4 THEN 'author+month'
           ELSE 'repository+author+month' END AS level,
       repository_id, author_id, month, COUNT(*) AS commits, COUNT(DISTINCT r) AS repositories,
       COUNT(DISTINCT a) AS authors, COUNT(DISTINCT CAST(date AS DATE)) AS active_days,
       SUM(number_of_inserted_line) + SUM(number_of_deleted_line) + SUM(number_of_modified_line) AS code_lines_changed,
       SUM(churn) AS total_churn
FROM work
GROUP BY CUBE (repository_id, author_id, month)
"""
