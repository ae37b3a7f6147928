"""Corrected versions of the four metrics whose defining joins change their numbers.

* :func:`author_line_totals_corrected` counts idle authors as 0 and repeated
  commit rows once.
* :func:`contributor_pull_requests_corrected` reaches pull requests through
  the contributor's own commits instead of matching a contributor id against
  a commit id.
* :func:`repository_quality_corrected` drops the member-count multiplier.
* :func:`contributor_activity_corrected` drops the commit x pull-request cross
  product and reports pull requests as repository-level counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions.columns import lines_changed
from commitscope.operators.relations import distinct_commits, flag_matching
from commitscope.plans.metrics import (
    DEFAULT_END,
    DEFAULT_START,
    EFFORT_MEASURES,
    _activity_base,
    repo_author_stats,
    repository_quality,
)


def author_line_totals_corrected(authors: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct commits and inserted/deleted lines per author row; idle authors at 0."""
    per_author = (
        distinct_commits(
            commits.where(F.col("author_id").isNotNull()), "author_id", "number_of_inserted_line", "number_of_deleted_line"
        )
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("number_of_inserted_line").alias("total_lines_inserted"),
            F.sum("number_of_deleted_line").alias("total_lines_deleted"),
        )
    )
    joined = authors.join(per_author, authors["id"] == per_author["author_id"], "left")
    return joined.select(
        authors["id"].alias("author_id"),
        authors["name"].alias("name"),
        F.coalesce(F.col("n"), F.lit(0)).alias("total_commits"),
        "total_lines_inserted",
        "total_lines_deleted",
    )


AUTHOR_LINE_TOTALS_CORRECTED_SQL = """
WITH c AS (SELECT DISTINCT id, author_id, number_of_inserted_line, number_of_deleted_line FROM git_commit)
SELECT ga.id AS author_id, ga.name, CAST(COUNT(c.id) AS BIGINT) AS total_commits,
  CAST(SUM(c.number_of_inserted_line) AS BIGINT) AS total_lines_inserted,
  CAST(SUM(c.number_of_deleted_line) AS BIGINT) AS total_lines_deleted
FROM git_author ga LEFT JOIN c ON ga.id = c.author_id GROUP BY ga.id, ga.name
"""


def contributor_pull_requests_corrected(
    members: DataFrame, log: DataFrame, links: DataFrame, prs: DataFrame
) -> DataFrame:
    """Per contributor: pull requests and linked commits reached through their own commits.

    A contributor's commits are the ``commit_log`` rows they authored; their
    links are the bridge rows pointing at those commits.  ``total_commits``
    counts distinct commits with at least one link; ``total_pull_requests``
    counts distinct existing pull requests among the links.
    """
    contributors = members.where(F.col("contributor_id").isNotNull()).select("contributor_id").distinct()
    own = log.where(F.col("author_id").isNotNull()).select(F.col("id").alias("commit_id"), "author_id")
    flagged = flag_matching(
        links.where(F.col("log_commit_id").isNotNull()).select("pull_request_id", "log_commit_id"),
        "pull_request_id",
        prs,
        "id",
        "pr_known",
    )
    reached = (
        own.join(flagged, own["commit_id"] == flagged["log_commit_id"], "inner")
        .select("author_id", "commit_id", F.when(F.col("pr_known"), F.col("pull_request_id")).alias("known_pull_request"))
        .distinct()
    )
    per_author = reached.groupBy("author_id").agg(
        F.count_distinct("commit_id").alias("total_commits"),
        F.count_distinct("known_pull_request").alias("total_pull_requests"),
    )
    joined = contributors.join(per_author, contributors["contributor_id"] == per_author["author_id"], "left")
    return joined.select(
        "contributor_id",
        F.coalesce(F.col("total_pull_requests"), F.lit(0)).alias("total_pull_requests"),
        F.coalesce(F.col("total_commits"), F.lit(0)).alias("total_commits"),
    )


CONTRIBUTOR_PULL_REQUESTS_CORRECTED_SQL = """
WITH rc AS (SELECT DISTINCT contributor_id FROM repository_contributor WHERE contributor_id IS NOT NULL),
r AS (
  SELECT cl.author_id, cl.id AS commit_id, pr.id AS pr_id
  FROM commit_log cl JOIN pull_commit pc ON pc.log_commit_id = cl.id
  LEFT JOIN pull_request pr ON pr.id = pc.pull_request_id)
SELECT rc.contributor_id, CAST(COUNT(DISTINCT r.pr_id) AS BIGINT) AS total_pull_requests,
  CAST(COUNT(DISTINCT r.commit_id) AS BIGINT) AS total_commits
FROM rc LEFT JOIN r ON r.author_id = rc.contributor_id GROUP BY rc.contributor_id
"""


def repository_quality_corrected(
    log: DataFrame, members: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """:func:`repository_quality` without multiplying line totals by the member count."""
    # With one membership row per repository the multiplier is 1.
    return repository_quality(log, members.select("repository_id").distinct(), start, end)


def contributor_activity_corrected(
    repos: DataFrame, commits: DataFrame, authors: DataFrame, prs: DataFrame
) -> DataFrame:
    """Plain commit measures per repository and author, with repository-level pull-request counts."""
    base = _activity_base(repos, repo_author_stats(commits), authors, prs)
    return base.select(
        "repository_name",
        "author_name",
        F.col("c").alias("total_commits"),
        lines_changed("i", "d", F.coalesce(F.col("m"), F.lit(0))).alias("code_lines_changed"),
        *[F.col(col).alias(out) for out, col in EFFORT_MEASURES.items()],
        F.col("p").alias("total_pull_requests"),
        F.col("pm").alias("total_merged_pull_requests"),
        F.col("pc").alias("total_closed_pull_requests"),
        "repository_id",
        F.col("matched_author_id").alias("author_id"),
    )
