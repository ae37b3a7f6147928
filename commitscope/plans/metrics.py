"""The dashboard and report metrics over commits, authors, repositories and pull requests.

Each metric is a lazy ``DataFrame -> DataFrame`` function.  They return the
numbers the report definitions give, including the places where those
definitions join in a way that multiplies counts (see the docstrings of
:func:`author_line_totals`, :func:`contributor_pull_requests`,
:func:`repository_quality` and :func:`contributor_activity`).  The
``plans.corrected`` module has the versions without those effects.

Scale notes
-----------
Written literally, the report definitions join the commit table to
repositories, authors, members and pull requests and only then aggregate, which fans rows out (a commit is
repeated once per pull request of its repository).  Here the commit table is
aggregated first, per ``(repository_id, author_id)`` (:func:`repo_author_stats`),
with partial aggregation before the shuffle; the joins then run on one row per
pair and the multiplications are applied to the aggregates.  The results are
the same, and no intermediate result grows with ``commits x pull requests``.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
as the sources; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions.columns import (
    UNKNOWN_AUTHOR,
    commit_day,
    commit_month,
    days_between,
    in_half_open_range,
    lines_changed,
    mean_half_up,
    message_contains,
    non_empty,
    ratio_half_up,
)
from commitscope.operators.relations import (
    commits_with_authors,
    keep_matching,
    materialize,
    members_to_pull_requests,
    with_member_counts,
    with_pull_request_counts,
)

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-06-01"

# Measures summed by the scorecard and activity reports, as ``output: column``.
EFFORT_MEASURES = {
    "total_churn": "churn",
    "total_help_others": "help_others",
    "total_legacy_refactor": "legacy_refactor",
    "total_new_work": "new_work",
}


# --- shared pre-aggregation ----------------------------------------------------


def repo_author_stats(commits: DataFrame) -> DataFrame:
    """One row per ``(repository_id, author_id)`` of the commit table.

    ``n`` counts rows (repeats included); the other columns are sums of
    non-NULL values (NULL when none) and the first and last commit time.
    Metrics select what they need and Catalyst drops the rest.
    """
    return commits.groupBy("repository_id", "author_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("number_of_inserted_line").alias("ins"),
        F.sum("number_of_deleted_line").alias("del"),
        F.sum("number_of_modified_line").alias("mod"),
        F.sum("churn").alias("churn"),
        F.sum("help_others").alias("help_others"),
        F.sum("legacy_refactor").alias("legacy_refactor"),
        F.sum("new_work").alias("new_work"),
        F.sum("impact").alias("impact"),
        F.sum("cyclomatic_complexity").alias("cyclomatic_complexity"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


# --- commit_log metrics ----------------------------------------------------------


def commits_by_author(log: DataFrame) -> DataFrame:
    """Commit count per author id; the NULL author is a group of its own."""
    return log.groupBy("author_id").agg(F.count(F.lit(1)).alias("total_commits"))


COMMITS_BY_AUTHOR_SQL = """
SELECT author_id, CAST(COUNT(*) AS BIGINT) AS total_commits FROM commit_log GROUP BY author_id
"""


def top_authors(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` authors with the most commits; ties by author id, NULL first."""
    return (
        commits_by_author(log)
        .orderBy(F.col("total_commits").desc(), F.col("author_id").asc_nulls_first())
        .limit(n)
    )


TOP_AUTHORS_SQL = """
SELECT author_id, CAST(COUNT(*) AS BIGINT) AS total_commits FROM commit_log GROUP BY author_id
ORDER BY total_commits DESC, author_id ASC NULLS FIRST LIMIT 10
"""


def line_change_totals(log: DataFrame) -> DataFrame:
    """Global inserted, deleted and modified totals and the insert/delete ratio.

    One row.  The ratio is 0 when no line was deleted and NULL when a total
    is NULL; an empty table gives one row of NULLs.
    """
    totals = log.agg(
        F.sum("number_of_inserted_line").alias("total_inserted_lines"),
        F.sum("number_of_deleted_line").alias("total_deleted_lines"),
        F.sum("number_of_modified_line").alias("total_modified_lines"),
    )
    return totals.withColumn(
        "insert_delete_ratio", ratio_half_up("total_inserted_lines", "total_deleted_lines", 4, zero=0.0)
    )


LINE_CHANGE_TOTALS_SQL = """
WITH t AS (
  SELECT CAST(SUM(number_of_inserted_line) AS BIGINT) AS i, CAST(SUM(number_of_deleted_line) AS BIGINT) AS d,
         CAST(SUM(number_of_modified_line) AS BIGINT) AS m FROM commit_log)
SELECT i AS total_inserted_lines, d AS total_deleted_lines, m AS total_modified_lines,
       CASE WHEN d = 0 THEN 0.0 ELSE ((20000 * CAST(i AS HUGEINT) + d) // (2 * d)) / 10000.0 END
         AS insert_delete_ratio
FROM t
"""


def commit_type_profile(log: DataFrame) -> DataFrame:
    """Count, sums, averages and churn per commit type, case ignored.

    Rows with a NULL or empty type are left out.  White space and accents stay
    significant.  A group is labelled with its smallest spelling by code
    point (``BUG`` before ``Bug`` before ``bug``).
    """
    return (
        log.where(non_empty("type"))
        .groupBy(F.lower("type").alias("type_key"))
        .agg(
            F.min("type").alias("type"),
            F.count(F.lit(1)).alias("total_commits"),
            F.sum("number_of_inserted_line").alias("total_inserted"),
            F.sum("number_of_deleted_line").alias("total_deleted"),
            mean_half_up("number_of_inserted_line").alias("avg_inserted"),
            mean_half_up("number_of_deleted_line").alias("avg_deleted"),
        )
        .select(
            "type",
            "total_commits",
            "total_inserted",
            "total_deleted",
            "avg_inserted",
            "avg_deleted",
            lines_changed("total_inserted", "total_deleted").alias("total_churn"),
        )
    )


COMMIT_TYPE_PROFILE_SQL = """
SELECT MIN(type) AS type, CAST(COUNT(*) AS BIGINT) AS total_commits,
  CAST(SUM(number_of_inserted_line) AS BIGINT) AS total_inserted,
  CAST(SUM(number_of_deleted_line) AS BIGINT) AS total_deleted,
  ((20000 * SUM(number_of_inserted_line) + COUNT(number_of_inserted_line))
     // (2 * COUNT(number_of_inserted_line))) / 10000.0 AS avg_inserted,
  ((20000 * SUM(number_of_deleted_line) + COUNT(number_of_deleted_line))
     // (2 * COUNT(number_of_deleted_line))) / 10000.0 AS avg_deleted,
  CAST(SUM(number_of_inserted_line) + SUM(number_of_deleted_line) AS BIGINT) AS total_churn
FROM commit_log WHERE type IS NOT NULL AND type <> ''
GROUP BY lower(type)
"""


def daily_fix_feature_trend(
    log: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, fix_word: str = "fix", feature_word: str = "feature"
) -> DataFrame:
    """Per day in ``[start, end)``: commits, and those whose message mentions fix or feature.

    Matching is a case-folded substring test, so ``prefix`` counts as a fix,
    one message can count as both, and a NULL message as neither.  Days
    without commits are absent.
    """
    return (
        log.where(in_half_open_range("date", start, end))
        .groupBy(commit_day("date").alias("commit_date"))
        .agg(
            F.count(F.lit(1)).alias("total_commits"),
            F.count_if(message_contains("msg", fix_word)).alias("total_bug_fixes"),
            F.count_if(message_contains("msg", feature_word)).alias("total_features"),
        )
    )


DAILY_FIX_FEATURE_TREND_SQL = """
SELECT CAST(date AS DATE) AS commit_date, CAST(COUNT(*) AS BIGINT) AS total_commits,
  CAST(COUNT(*) FILTER (WHERE contains(lower(msg), 'fix')) AS BIGINT) AS total_bug_fixes,
  CAST(COUNT(*) FILTER (WHERE contains(lower(msg), 'feature')) AS BIGINT) AS total_features
FROM commit_log WHERE date >= TIMESTAMP '2023-01-01' AND date < TIMESTAMP '2024-06-01'
GROUP BY 1
"""


def monthly_commits(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Commit count per calendar month (its first day); NULL dates form one row."""
    return df.groupBy(commit_month(date_col).alias("commit_month")).agg(F.count(F.lit(1)).alias("total_commits"))


MONTHLY_COMMITS_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS commit_month, CAST(COUNT(*) AS BIGINT) AS total_commits
FROM commit_log GROUP BY 1
"""


def repository_quality(
    log: DataFrame, members: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Per repository with members: commits, line totals, ratio and active days in ``[start, end)``.

    As the report is defined, every in-range commit is joined to every
    membership row of its repository, so the three line totals (and churn) are multiplied
    by the repository's number of membership rows ``m``.  The commit count,
    the ratio (computed from unmultiplied sums) and the active days are not.
    Repositories without members are absent.  ``commit_log`` ids are unique,
    so the row count is the distinct-commit count.
    """
    per_repo = (
        log.where(in_half_open_range("date", start, end))
        .groupBy("repository_id")
        .agg(
            F.count(F.lit(1)).alias("total_commits"),
            F.sum("number_of_inserted_line").alias("i"),
            F.sum("number_of_deleted_line").alias("d"),
            F.sum("number_of_modified_line").alias("m"),
            F.count_distinct(commit_day("date")).alias("commit_frequency"),
        )
    )
    joined = with_member_counts(per_repo, members)
    k = F.col("member_rows")
    return joined.select(
        "repository_id",
        "total_commits",
        (F.col("i") * k).alias("total_inserted_lines"),
        (F.col("d") * k).alias("total_deleted_lines"),
        (F.col("m") * k).alias("total_modified_lines"),
        ((F.col("i") + F.col("d")) * k).alias("total_churn"),
        ratio_half_up("i", "d", 4, zero=0.0).alias("insert_delete_ratio"),
        "commit_frequency",
    )


# --- git_commit metrics ----------------------------------------------------------


def author_line_totals(authors: DataFrame, commits: DataFrame) -> DataFrame:
    """Commits and inserted/deleted lines for every author, idle ones included.

    By the report's definition, rows are counted after a left join, so an
    author without commits shows ``total_commits = 1`` with NULL sums.
    Repeated commit rows count each time; commits of NULL or unknown authors
    appear nowhere.
    """
    per_author = commits.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("number_of_inserted_line").alias("total_lines_inserted"),
        F.sum("number_of_deleted_line").alias("total_lines_deleted"),
    )
    joined = authors.join(per_author, authors["id"] == per_author["author_id"], "left")
    return joined.select(
        authors["id"].alias("author_id"),
        authors["name"].alias("name"),
        F.coalesce(F.col("n"), F.lit(1)).alias("total_commits"),
        "total_lines_inserted",
        "total_lines_deleted",
    )


def contributor_pull_requests(members: DataFrame, links: DataFrame, prs: DataFrame) -> DataFrame:
    """Per contributor id: distinct pull requests and linked commits, as the report defines the match.

    The report joins a *contributor* id to the *commit* id of the
    pull-request bridge, so matches are numeric coincidences.  Each link
    counts once per membership row of the contributor; the distinct
    pull-request count is not multiplied.  Dangling pull-request ids do not
    count.  The NULL contributor and contributors without links get 0 and 0.
    """
    per = members_to_pull_requests(members, links, prs)
    return per.select(
        "contributor_id",
        F.col("pull_requests").alias("total_pull_requests"),
        (F.col("member_rows") * F.col("links")).alias("total_commits"),
    )


def contributor_scorecard(repos: DataFrame, commits: DataFrame, authors: DataFrame) -> DataFrame:
    """Per repository name and author: commits, lines changed and six effort totals.

    Grouping follows the dashboard's definition: by repository *name*, so
    namesakes merge, and by the *matched* author row, so NULL and dangling
    author ids share one group.  An empty repository gives one row with 0
    commits and NULL sums.  Commits of unknown repositories are absent.
    """
    return scorecard_from_stats(repos, materialize(repo_author_stats(commits)), authors)


def scorecard_from_stats(repos: DataFrame, stats: DataFrame, authors: DataFrame) -> DataFrame:
    """:func:`contributor_scorecard` from a :func:`repo_author_stats` result.

    ``stats`` is read twice (matched rows, and the ids of non-empty
    repositories), so it should be materialized.
    """
    # The repository table is joined as the inner side (Spark may broadcast it
    # when its measured size allows), and repositories without commits are
    # added back by an anti-join against the distinct repository ids of the
    # aggregate.  A left join with the repositories preserved would force the
    # aggregate, hot repositories included, through a sort-merge shuffle.
    with_authors = commits_with_authors(stats, authors)
    names = repos.select(F.col("id").alias("__rid"), F.col("name").alias("repo_name"))
    matched = with_authors.join(names, with_authors["repository_id"] == names["__rid"], "inner")
    present = stats.select(F.col("repository_id").alias("__rid")).where(F.col("__rid").isNotNull()).distinct()
    empty = names.join(present, "__rid", "left_anti")
    joined = matched.unionByName(empty, allowMissingColumns=True)
    grouped = joined.groupBy(
        "repo_name",
        F.col("author_name").alias("contributor_name"),
        F.col("matched_author_id").alias("contributor_id"),
    ).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_commits"),
        lines_changed(F.sum("ins"), F.sum("del"), F.sum("mod")).alias("code_lines_changed"),
        *[F.sum(c).alias(out) for out, c in EFFORT_MEASURES.items()],
        F.sum("impact").alias("total_impact"),
        F.sum("cyclomatic_complexity").alias("total_cyclomatic_complexity"),
    )
    return grouped.select(
        "repo_name",
        "contributor_name",
        "total_commits",
        "code_lines_changed",
        *EFFORT_MEASURES,
        "total_impact",
        "total_cyclomatic_complexity",
        "contributor_id",
    )


def contributor_tenure(repos: DataFrame, commits: DataFrame, authors: DataFrame) -> DataFrame:
    """Per repository and matched author: first and last commit and the calendar days between.

    NULL and dangling author ids share one row; the name is ``Inconnu`` for
    them and for authors without a name.  One commit gives 0 days, 23:59 to
    00:01 the next day gives 1.  Tenure is a span, not effort.
    """
    return tenure_from_stats(repos, repo_author_stats(commits), authors)


def tenure_from_stats(repos: DataFrame, stats: DataFrame, authors: DataFrame) -> DataFrame:
    """:func:`contributor_tenure` from a :func:`repo_author_stats` result."""
    known = keep_matching(stats, "repository_id", repos, "id")
    with_authors = commits_with_authors(known, authors)
    grouped = with_authors.groupBy(
        F.col("repository_id").alias("repo_id"), F.col("matched_author_id").alias("author_id"), "author_name"
    ).agg(F.min("first_date").alias("first_commit_date"), F.max("last_date").alias("last_commit_date"))
    return grouped.select(
        "repo_id",
        "author_id",
        F.coalesce(F.col("author_name"), F.lit(UNKNOWN_AUTHOR)).alias("author_name"),
        "first_commit_date",
        "last_commit_date",
        days_between("first_commit_date", "last_commit_date").alias("total_days_spent_contributor"),
    )


def total_tenure_days(tenure: DataFrame) -> DataFrame:
    """One row: the sum of the tenure days, NULLs skipped; 0 when there is nothing."""
    return tenure.agg(
        F.coalesce(F.sum("total_days_spent_contributor"), F.lit(0)).cast("bigint").alias("total_days_spent")
    )


def contributor_activity(repos: DataFrame, commits: DataFrame, authors: DataFrame, prs: DataFrame) -> DataFrame:
    """Per repository and matched author: commit measures and pull-request counts.

    The dashboard's definition joins each commit to every pull request of its
    repository.  With ``c`` commit rows of the author in a repository with
    ``p`` pull requests (``pm`` merged, ``pc`` closed), commit counts and sums
    are multiplied by ``max(p, 1)`` and the pull-request counts are ``c*p``,
    ``c*pm`` and ``c*pc``.  The multiplication is applied to aggregates: no
    row is ever repeated.  Statuses compare case-insensitively with white
    space significant.
    """
    return activity_from_stats(repos, repo_author_stats(commits), authors, prs)


def _activity_base(repos: DataFrame, stats: DataFrame, authors: DataFrame, prs: DataFrame) -> DataFrame:
    known = keep_matching(stats, "repository_id", repos, "id")
    with_authors = commits_with_authors(known, authors)
    per_pair = with_authors.groupBy("repository_id", "matched_author_id", "author_name").agg(
        F.sum("n").alias("c"),
        F.sum("ins").alias("i"),
        F.sum("del").alias("d"),
        F.sum("mod").alias("m"),
        *[F.sum(c).alias(c) for c in EFFORT_MEASURES.values()],
    )
    names = repos.select(F.col("id").alias("repository_id"), F.col("name").alias("repository_name"))
    return with_pull_request_counts(per_pair.join(names, "repository_id", "inner"), prs)


def activity_from_stats(repos: DataFrame, stats: DataFrame, authors: DataFrame, prs: DataFrame) -> DataFrame:
    """:func:`contributor_activity` from a :func:`repo_author_stats` result."""
    base = _activity_base(repos, stats, authors, prs)
    k = F.greatest(F.col("p"), F.lit(1))
    c = F.col("c")
    return base.select(
        "repository_name",
        "author_name",
        (c * k).alias("total_commits"),
        (lines_changed("i", "d", F.coalesce(F.col("m"), F.lit(0))) * k).alias("code_lines_changed"),
        *[(F.col(col) * k).alias(out) for out, col in EFFORT_MEASURES.items()],
        (c * F.col("p")).alias("total_pull_requests"),
        (c * F.col("pm")).alias("total_merged_pull_requests"),
        (c * F.col("pc")).alias("total_closed_pull_requests"),
        "repository_id",
        F.col("matched_author_id").alias("author_id"),
    )


def code_instability(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Per known repository: stored churn summed, commit rows, and churn per commit.

    The divisor counts every commit row, including those with NULL churn, so
    this is not the mean churn.  NULL when the repository has no churn value.
    """
    per_repo = (
        commits.where(F.col("repository_id").isNotNull())
        .groupBy("repository_id")
        .agg(F.sum("churn").alias("churn"), F.count(F.lit(1)).alias("n"))
    )
    return instability_from_stats(per_repo, repos)


def instability_from_stats(stats: DataFrame, repos: DataFrame) -> DataFrame:
    """:func:`code_instability` from pre-aggregated ``churn`` sums and ``n`` row counts."""
    known = keep_matching(stats, "repository_id", repos, "id")
    per_repo = known.groupBy("repository_id").agg(
        F.sum("churn").alias("sum_churn"), F.sum("n").alias("total_commits")
    )
    return per_repo.withColumn("churn_per_commit", ratio_half_up("sum_churn", "total_commits", 4))


def repository_complexity(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Per known repository: summed cyclomatic complexity (NULL when it has no value)."""
    per_repo = (
        commits.where(F.col("repository_id").isNotNull())
        .groupBy("repository_id")
        .agg(F.sum("cyclomatic_complexity").alias("cyclomatic_complexity"))
    )
    return complexity_from_stats(per_repo, repos)


def complexity_from_stats(stats: DataFrame, repos: DataFrame) -> DataFrame:
    """:func:`repository_complexity` from pre-aggregated ``cyclomatic_complexity`` sums."""
    known = keep_matching(stats, "repository_id", repos, "id")
    return known.groupBy("repository_id").agg(F.sum("cyclomatic_complexity").alias("complexity_of_code"))
