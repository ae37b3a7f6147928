"""Chart tables: the dashboard's bar series as long-form DataFrames.

Each chart is a table any plotting tool can read, one row per bar, with the
hover text precomputed as a native string expression.  Labels print integers
without separators, ratios with two decimals rounded half up, and NULL as
``n/a``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.columns import MISSING_LABEL, as_label, row_label, two_decimals
from commitscope.operators.relations import append_total_row, global_row_number, materialize

# Number of distinct colours the commit chart cycles through.
PALETTE_SIZE = 5

TENURE_SERIES = "Time Spent per Contributor"
TENURE_TOTAL = "Total Time Spent"

# Hover captions of the activity chart, in display order, with their columns.
ACTIVITY_LABEL_FIELDS = (
    ("Commits", "total_commits"),
    ("Lines Changed", "code_lines_changed"),
    ("Churn", "total_churn"),
    ("Help Others", "total_help_others"),
    ("Legacy Refactor", "total_legacy_refactor"),
    ("New Work", "total_new_work"),
    ("Pull Requests", "total_pull_requests"),
    ("Merged PRs", "total_merged_pull_requests"),
    ("Closed PRs", "total_closed_pull_requests"),
)

# Extra values shown for each bar of the commit chart, in display order.
COMMIT_DETAIL_FIELDS = (
    "code_lines_changed",
    "total_churn",
    "total_help_others",
    "total_legacy_refactor",
    "total_impact",
    "total_new_work",
    "total_cyclomatic_complexity",
    "contributor_id",
)


def repository_series_rank(scorecard: DataFrame, palette: int = PALETTE_SIZE) -> DataFrame:
    """Number repository names by their top contributor's commits.

    ``series_index`` is the 0-based position when names are ordered by
    ``best_commits`` descending, then name ascending with NULL first;
    ``color_slot`` is that index modulo ``palette``.  The numbering is
    distributed (see :func:`global_row_number`), so no partition has to hold
    every repository.
    """
    best = scorecard.groupBy("repo_name").agg(F.max("total_commits").alias("best_commits"))
    numbered = global_row_number(
        best, [F.col("best_commits").desc_nulls_last(), F.col("repo_name").asc_nulls_first()], "__rn"
    )
    return numbered.select(
        "repo_name",
        "best_commits",
        (F.col("__rn") - 1).cast("int").alias("series_index"),
        F.pmod(F.col("__rn") - 1, F.lit(palette)).cast("int").alias("color_slot"),
    )


def distinct_repository_names(repos: DataFrame) -> DataFrame:
    """Distinct repository names (compared exactly; NULL is one) and how many ids carry each."""
    return repos.groupBy(F.col("name").alias("repo_name")).agg(F.count(F.lit(1)).alias("repository_ids"))


def commit_series(scorecard: DataFrame, palette: int = PALETTE_SIZE) -> DataFrame:
    """One bar per scorecard row, grouped into one series per repository name.

    ``x`` is the contributor name, ``y`` the commits, and the eight detail
    values of the hover text are columns of their own.  The scorecard feeds
    both the ranking and the bars, so it is materialized once first.
    """
    return commit_series_from_table(materialize(scorecard), palette)


def commit_series_from_table(scorecard: DataFrame, palette: int = PALETTE_SIZE) -> DataFrame:
    """:func:`commit_series` from a scorecard that is already stored (cheap to read twice)."""
    rank = repository_series_rank(scorecard, palette).select("repo_name", "series_index", "color_slot")
    joined = scorecard.join(rank, scorecard["repo_name"].eqNullSafe(rank["repo_name"]), "inner").drop(rank["repo_name"])
    return joined.select(
        F.concat(F.lit("Repo name: "), as_label("repo_name"), F.lit(" - Total Commits")).alias("series"),
        "series_index",
        "color_slot",
        "repo_name",
        F.col("contributor_name").alias("x"),
        F.col("total_commits").alias("y"),
        *COMMIT_DETAIL_FIELDS,
    )


def tenure_series(tenure: DataFrame, total: DataFrame | None = None) -> DataFrame:
    """Days between first and last commit per tenure row, plus one total bar.

    The total bar sums the bars (0 when there are none); ``total``, the
    result of :func:`commitscope.plans.metrics.total_tenure_days`, may be
    given instead so that the bar reuses an already computed total.
    """
    if total is None:
        tenure = materialize(tenure)
    bars = tenure.select(
        F.lit(TENURE_SERIES).alias("series"),
        "repo_id",
        "author_id",
        F.col("author_name").alias("x"),
        F.col("total_days_spent_contributor").cast("bigint").alias("y"),
    )
    if total is None:
        return append_total_row(bars, "series", TENURE_TOTAL, "y", x=TENURE_TOTAL)
    total_bar = total.select(
        F.lit(TENURE_TOTAL).alias("series"),
        F.lit(None).cast("bigint").alias("repo_id"),
        F.lit(None).cast("bigint").alias("author_id"),
        F.lit(TENURE_TOTAL).alias("x"),
        F.col("total_days_spent").cast("bigint").alias("y"),
    )
    return bars.unionByName(total_bar)


def activity_series(activity: DataFrame) -> DataFrame:
    """Commits per author and repository, labelled with the nine activity measures."""
    return activity.select(
        "repository_id",
        "author_id",
        F.coalesce(F.col("author_name"), F.lit(MISSING_LABEL)).alias("x"),
        F.col("total_commits").alias("y"),
        row_label([(caption, as_label(col)) for caption, col in ACTIVITY_LABEL_FIELDS]).alias("label"),
    )


def instability_series(instability: DataFrame) -> DataFrame:
    """Churn per commit per repository, labelled with its parts."""
    return instability.select(
        F.col("repository_id").alias("x"),
        F.col("churn_per_commit").alias("y"),
        row_label(
            [
                ("Total Churn", as_label("sum_churn")),
                ("Total Commits", as_label("total_commits")),
                ("Churn per Commit", two_decimals("churn_per_commit")),
            ]
        ).alias("label"),
    )


def complexity_series(complexity: DataFrame) -> DataFrame:
    """Summed cyclomatic complexity per repository, labelled."""
    return complexity.select(
        F.col("repository_id").alias("x"),
        F.col("complexity_of_code").alias("y"),
        row_label([("complexity_of_code", as_label("complexity_of_code"))], trailing=True).alias("label"),
    )


def quality_series(quality: DataFrame) -> DataFrame:
    """Repository quality in long form: commits and insert/delete ratio per repository."""
    wide = quality.select(
        F.col("repository_id").alias("x"),
        F.col("total_commits").cast("double").alias("total_commits"),
        F.col("insert_delete_ratio").cast("double").alias("insert_delete_ratio"),
    )
    return wide.unpivot("x", ["total_commits", "insert_delete_ratio"], "series", "y").select("series", "x", "y")


def pull_request_series(contributor_prs: DataFrame) -> DataFrame:
    """Contributor pull-request report in long form: pull requests and commits per contributor."""
    wide = contributor_prs.select(
        F.col("contributor_id").alias("x"),
        F.col("total_pull_requests").cast("bigint").alias("total_pull_requests"),
        F.col("total_commits").cast("bigint").alias("total_commits"),
    )
    return wide.unpivot("x", ["total_pull_requests", "total_commits"], "series", "y").select("series", "x", "y")


def top_unstable_repositories(instability: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with the highest churn per commit, ranked from 1.

    The ranking window runs over the ``k`` rows the distributed top-k keeps,
    never over the whole table.
    """
    order = [F.col("churn_per_commit").desc_nulls_last(), F.col("repository_id").asc_nulls_first()]
    top = instability.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "repository_id",
        "sum_churn",
        "total_commits",
        "churn_per_commit",
    )


# --- SQL statements of the same results, run by the tests in DuckDB ------------------------

DISTINCT_REPOSITORY_NAMES_SQL = """
SELECT name AS repo_name, CAST(COUNT(*) AS BIGINT) AS repository_ids FROM repository GROUP BY name
"""
