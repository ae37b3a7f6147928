"""One entry point per named query: ``fn(spark, source_dir) -> DataFrame``.

``source_dir`` holds one Parquet dataset per source table
(``<source_dir>/<table>.parquet``).  Each function reads what it needs with
the declared schemas and calls the library; parameters take their documented
defaults.  Jobs that write tables put them under
:func:`commitscope.session.table_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.operators.relations import materialize
from commitscope.plans import analytics, charts, corrected, events, graphs, incremental, jobs, learning, links, metrics, rollups, search, suggestions, trends
from commitscope.session import new_run_dir, table_dir
from commitscope.sources import dump, jdbc
from commitscope.sources.tables import read_table, table_location


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


# --- report metrics ------------------------------------------------------------


def commits_by_author(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.commits_by_author(_t(spark, source_dir, "commit_log"))


def top_authors(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return metrics.top_authors(_t(spark, source_dir, "commit_log"), n)


def line_change_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.line_change_totals(_t(spark, source_dir, "commit_log"))


def commit_type_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.commit_type_profile(_t(spark, source_dir, "commit_log"))


def author_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.author_line_totals(_t(spark, source_dir, "git_author"), _t(spark, source_dir, "git_commit"))


def daily_fix_feature_trend(
    spark: SparkSession, source_dir: str, start: str = metrics.DEFAULT_START, end: str = metrics.DEFAULT_END
) -> DataFrame:
    return metrics.daily_fix_feature_trend(_t(spark, source_dir, "commit_log"), start, end)


def contributor_pull_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.contributor_pull_requests(
        _t(spark, source_dir, "repository_contributor"),
        _t(spark, source_dir, "pull_commit"),
        _t(spark, source_dir, "pull_request"),
    )


def repository_quality(
    spark: SparkSession, source_dir: str, start: str = metrics.DEFAULT_START, end: str = metrics.DEFAULT_END
) -> DataFrame:
    members = _t(spark, source_dir, "repository_contributor")
    return metrics.repository_quality(_t(spark, source_dir, "commit_log"), members, start, end)


def monthly_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.monthly_commits(_t(spark, source_dir, "commit_log"))


def contributor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.contributor_scorecard(
        _t(spark, source_dir, "repository"), _t(spark, source_dir, "git_commit"), _t(spark, source_dir, "git_author")
    )


def contributor_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.contributor_tenure(
        _t(spark, source_dir, "repository"), _t(spark, source_dir, "git_commit"), _t(spark, source_dir, "git_author")
    )


def total_tenure_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.total_tenure_days(contributor_tenure(spark, source_dir))


def contributor_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.contributor_activity(
        _t(spark, source_dir, "repository"),
        _t(spark, source_dir, "git_commit"),
        _t(spark, source_dir, "git_author"),
        _t(spark, source_dir, "pull_request"),
    )


def code_instability(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.code_instability(_t(spark, source_dir, "git_commit"), _t(spark, source_dir, "repository"))


def repository_complexity(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.repository_complexity(_t(spark, source_dir, "git_commit"), _t(spark, source_dir, "repository"))


# --- corrected metrics ----------------------------------------------------------------


def author_line_totals_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return corrected.author_line_totals_corrected(_t(spark, source_dir, "git_author"), _t(spark, source_dir, "git_commit"))


def contributor_pull_requests_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return corrected.contributor_pull_requests_corrected(
        _t(spark, source_dir, "repository_contributor"),
        _t(spark, source_dir, "commit_log"),
        _t(spark, source_dir, "pull_commit"),
        _t(spark, source_dir, "pull_request"),
    )


def repository_quality_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return corrected.repository_quality_corrected(
        _t(spark, source_dir, "commit_log"), _t(spark, source_dir, "repository_contributor")
    )


def contributor_activity_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return corrected.contributor_activity_corrected(
        _t(spark, source_dir, "repository"),
        _t(spark, source_dir, "git_commit"),
        _t(spark, source_dir, "git_author"),
        _t(spark, source_dir, "pull_request"),
    )


# --- chart tables --------------------------------------------------------------------------


def repository_series_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.repository_series_rank(contributor_scorecard(spark, source_dir))


def commit_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.commit_series(contributor_scorecard(spark, source_dir))


def tenure_series(spark: SparkSession, source_dir: str) -> DataFrame:
    tenure = contributor_tenure(spark, source_dir)
    return charts.tenure_series(tenure, metrics.total_tenure_days(tenure))


def activity_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.activity_series(contributor_activity(spark, source_dir))


def instability_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.instability_series(code_instability(spark, source_dir))


def complexity_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.complexity_series(repository_complexity(spark, source_dir))


def quality_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.quality_series(repository_quality(spark, source_dir))


def pull_request_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.pull_request_series(contributor_pull_requests(spark, source_dir))


def top_unstable_repositories(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return charts.top_unstable_repositories(code_instability(spark, source_dir), k)


def distinct_repository_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.distinct_repository_names(_t(spark, source_dir, "repository"))


def repository_scorecard_slice(spark: SparkSession, source_dir: str, name: str = "monorepo") -> DataFrame:
    """Scorecard rows of one repository name; only that name's repositories and commits are read."""
    repos = _t(spark, source_dir, "repository").where(F.col("name") == F.lit(name))
    commits = _t(spark, source_dir, "git_commit").join(
        repos.select(F.col("id").alias("repository_id")), "repository_id", "left_semi"
    )
    return metrics.contributor_scorecard(repos, commits, _t(spark, source_dir, "git_author"))


def repository_scorecard_slice_by_id(spark: SparkSession, source_dir: str, repository_id: int = 1) -> DataFrame:
    """Scorecard rows of one repository id, apart from other repositories of the same name."""
    repos = _t(spark, source_dir, "repository").where(F.col("id") == repository_id)
    commits = _t(spark, source_dir, "git_commit").where(F.col("repository_id") == repository_id)
    scorecard = metrics.contributor_scorecard(repos, commits, _t(spark, source_dir, "git_author"))
    return scorecard.select(F.lit(repository_id).cast("bigint").alias("repository_id"), "*")


# --- filters and data quality ----------------------------------------------------------------


def commit_log_in_date_range(
    spark: SparkSession, source_dir: str, start: str = metrics.DEFAULT_START, end: str = metrics.DEFAULT_END
) -> DataFrame:
    return analytics.commit_log_in_date_range(_t(spark, source_dir, "commit_log"), start, end)


def messages_mentioning(spark: SparkSession, source_dir: str, word: str = "fix") -> DataFrame:
    return analytics.messages_mentioning(_t(spark, source_dir, "commit_log"), word)


def pull_requests_with_status(spark: SparkSession, source_dir: str, status: str = "merged") -> DataFrame:
    return analytics.pull_requests_with_status(_t(spark, source_dir, "pull_request"), status)


def orphan_git_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.orphan_git_commits(_t(spark, source_dir, "git_commit"), _t(spark, source_dir, "repository"))


def git_commits_unknown_author(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.git_commits_unknown_author(_t(spark, source_dir, "git_commit"), _t(spark, source_dir, "git_author"))


def idle_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.idle_authors(_t(spark, source_dir, "git_author"), _t(spark, source_dir, "git_commit"))


def empty_repositories(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.empty_repositories(_t(spark, source_dir, "repository"), _t(spark, source_dir, "git_commit"))


def dangling_pull_commit_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.dangling_pull_commit_links(
        _t(spark, source_dir, "pull_commit"), _t(spark, source_dir, "pull_request"), _t(spark, source_dir, "commit_log")
    )


def duplicate_git_commit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.duplicate_git_commit_rows(_t(spark, source_dir, "git_commit"))


# --- profiles -------------------------------------------------------------------------------------


def commits_per_repository(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.commits_per_repository(_t(spark, source_dir, "git_commit"))


def active_days_per_repository(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.active_days_per_repository(_t(spark, source_dir, "commit_log"))


def git_commit_measure_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.git_commit_measure_totals(_t(spark, source_dir, "git_commit"))


def author_first_last_commit(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.author_first_last_commit(_t(spark, source_dir, "git_commit"))


def repository_member_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repository_member_counts(_t(spark, source_dir, "repository_contributor"))


def repository_pull_request_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repository_pull_request_counts(_t(spark, source_dir, "pull_request"))


def pull_request_status_by_repository(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.pull_request_status_by_repository(_t(spark, source_dir, "pull_request"))


def repository_health_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repository_health_summary(
        _t(spark, source_dir, "repository"),
        _t(spark, source_dir, "git_commit"),
        _t(spark, source_dir, "pull_request"),
        _t(spark, source_dir, "repository_contributor"),
    )


def author_cross_repository_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.author_cross_repository_profile(
        _t(spark, source_dir, "git_author"), _t(spark, source_dir, "git_commit"), _t(spark, source_dir, "repository")
    )


def monthly_repository_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_repository_activity(_t(spark, source_dir, "git_commit"))


def commit_type_monthly_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.commit_type_monthly_mix(_t(spark, source_dir, "commit_log"))


def bus_factor_per_repository(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.bus_factor_per_repository(_t(spark, source_dir, "git_commit"))


def top_contributors_per_repository(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    return analytics.top_contributors_per_repository(_t(spark, source_dir, "git_commit"), n)


def fork_shared_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fork_shared_commits(_t(spark, source_dir, "git_commit"))


def new_contributors_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.new_contributors_per_month(_t(spark, source_dir, "git_commit"))


def contributor_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.contributor_retention_cohorts(_t(spark, source_dir, "git_commit"))


def commit_hour_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.commit_hour_weekday_profile(_t(spark, source_dir, "git_commit"))


def cumulative_lines_per_repository(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cumulative_lines_per_repository(_t(spark, source_dir, "git_commit"))


def author_longest_inactivity_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.author_longest_inactivity_gap(_t(spark, source_dir, "git_commit"))


def coding_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.coding_sessions(_t(spark, source_dir, "git_commit"))


def commit_activity_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.commit_activity_cube(_t(spark, source_dir, "git_commit"))


def contributor_identity_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.contributor_identity_merge(
        spark, _t(spark, source_dir, "git_author"), _t(spark, source_dir, "git_commit"), table_dir(spark)
    )


# --- links and stored indexes ---------------------------------------------------------------------


def commit_log_nearest_git_commit(spark: SparkSession, source_dir: str, limit_hours: float = 24.0) -> DataFrame:
    return links.nearest_git_commit(_t(spark, source_dir, "commit_log"), _t(spark, source_dir, "git_commit"), limit_hours)


def authors_in_any_period(
    spark: SparkSession, source_dir: str, start: str = metrics.DEFAULT_START, end: str = metrics.DEFAULT_END
) -> DataFrame:
    """Store the daily author sketches of ``git_commit`` in a new folder and answer the period from them."""
    root = f"{new_run_dir(spark, 'author-days')}/table"
    incremental.add_author_days(_t(spark, source_dir, "git_commit"), root)
    return incremental.authors_in_period(spark, root, start, end)


def message_search(spark: SparkSession, source_dir: str, words: tuple[str, ...] = ("fix", "feature")) -> DataFrame:
    """Index the messages of ``commit_log`` in a new folder and search them."""
    root = new_run_dir(spark, "message-index")
    search.index_messages(_t(spark, source_dir, "commit_log"), root)
    return search.search_messages(spark, root, words)


# --- sketches -------------------------------------------------------------------------------------


def approx_distinct_authors_per_repository(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_authors_per_repository(_t(spark, source_dir, "git_commit"))


def approx_commit_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_commit_size_quantiles(_t(spark, source_dir, "git_commit"))


def approx_heavy_hitter_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_heavy_hitter_authors(_t(spark, source_dir, "git_commit"))


# --- graphs ----------------------------------------------------------------------------------------


def repository_collaboration_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.repository_collaboration_components(_t(spark, source_dir, "git_commit"))


def fork_families(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.fork_families(_t(spark, source_dir, "git_commit"))


def author_repository_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.author_repository_rank(_t(spark, source_dir, "git_commit"))


def core_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.core_contributors(_t(spark, source_dir, "git_commit"))


# --- trends ----------------------------------------------------------------------------------------


def contributor_survival(
    spark: SparkSession, source_dir: str, as_of: str = metrics.DEFAULT_END, idle_days: int = 90
) -> DataFrame:
    return trends.contributor_survival(_t(spark, source_dir, "git_commit"), as_of, idle_days)


def activity_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.activity_change_points(_t(spark, source_dir, "git_commit"))


def membership_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.membership_cohorts(_t(spark, source_dir, "membership_event"), _t(spark, source_dir, "git_commit"))


# --- SQL dump text -------------------------------------------------------------------------------


def _dump_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir, "dump_line").select("dump_file", "line_no", "text")


def dump_commit_dates(spark: SparkSession, source_dir: str, table: str = "commit_log") -> DataFrame:
    return dump.scan_dump_commit_dates(_dump_lines(spark, source_dir), table)


def dump_commit_rows(spark: SparkSession, source_dir: str, table: str = "commit_log") -> DataFrame:
    return dump.scan_dump_rows(_dump_lines(spark, source_dir), table)


def dump_log_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return dump.dump_log_reconciliation(materialize(dump_commit_rows(spark, source_dir)), _t(spark, source_dir, "commit_log"))


def dump_monthly_commit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.dump_monthly_commit_report(spark, _dump_lines(spark, source_dir), table_dir(spark))


def dump_commit_log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.dump_commit_log_ingest(spark, _dump_lines(spark, source_dir), table_dir(spark))


def commit_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.commit_history_backfill(
        spark, _dump_lines(spark, source_dir), _t(spark, source_dir, "commit_log"), table_dir(spark)
    )


def commit_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.commit_versions(
        spark, _dump_lines(spark, source_dir), _t(spark, source_dir, "commit_log"), table_dir(spark)
    )


# --- sources and written reports ------------------------------------------------------------------


def partitioned_source_read(
    spark: SparkSession, source_dir: str, lower: int = 1, upper: int = 2_000_000, ranges: int = 8
) -> DataFrame:
    """``git_commit`` read as id ranges, as a JDBC read would split it."""
    return jdbc.read_by_id_ranges(_t(spark, source_dir, "git_commit"), "id", lower, upper, ranges)


# Default report for the ad hoc SQL entry point: commits and authors per repository name.
AD_HOC_DEFAULT_SQL = """
SELECT r.name AS repository_name, COUNT(gc.id) AS commit_rows, COUNT(DISTINCT gc.author_id) AS authors
FROM repository r JOIN git_commit gc ON gc.repository_id = r.id
GROUP BY r.name
"""


def ad_hoc_sql_report(spark: SparkSession, source_dir: str, sql: str = AD_HOC_DEFAULT_SQL) -> DataFrame:
    names = ["repository", "git_author", "git_commit", "commit_log", "pull_request", "pull_commit", "repository_contributor"]
    return jdbc.run_sql(spark, {n: _t(spark, source_dir, n) for n in names}, sql)


def top_authors_report(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return jobs.top_authors_report(spark, _t(spark, source_dir, "commit_log"), table_dir(spark), n)


def repository_quality_report(
    spark: SparkSession, source_dir: str, start: str = metrics.DEFAULT_START, end: str = metrics.DEFAULT_END
) -> DataFrame:
    return jobs.repository_quality_report(
        spark,
        _t(spark, source_dir, "commit_log"),
        _t(spark, source_dir, "repository_contributor"),
        table_dir(spark),
        start,
        end,
    )


def contributor_pull_request_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.contributor_pull_request_report(
        spark,
        _t(spark, source_dir, "repository_contributor"),
        _t(spark, source_dir, "pull_commit"),
        _t(spark, source_dir, "pull_request"),
        table_dir(spark),
    )


def pull_request_lead_time_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.pull_request_lead_time_report(
        spark, _t(spark, source_dir, "pull_request"), _t(spark, source_dir, "pull_request_event"), table_dir(spark)
    )


def ordered_report_export(
    spark: SparkSession, source_dir: str, start: str = metrics.DEFAULT_START, end: str = metrics.DEFAULT_END
) -> DataFrame:
    """The sorted reports, each row with its position; quality and trend cover ``start`` to ``end``.

    Five reports share one stored aggregate of ``git_commit``.
    """
    commits, repos, authors, prs = (
        _t(spark, source_dir, name) for name in ("git_commit", "repository", "git_author", "pull_request")
    )
    stats = materialize(metrics.repo_author_stats(commits), "report-commit-stats")
    reports = {
        "contributor_scorecard": metrics.scorecard_from_stats(repos, stats, authors),
        "commits_by_author": commits_by_author(spark, source_dir),
        "commit_type_profile": commit_type_profile(spark, source_dir),
        "author_line_totals": author_line_totals(spark, source_dir),
        "contributor_pull_requests": contributor_pull_requests(spark, source_dir),
        "repository_quality": repository_quality(spark, source_dir, start, end),
        "code_instability": metrics.instability_from_stats(stats, repos),
        "repository_complexity": metrics.complexity_from_stats(stats, repos),
        "contributor_tenure": metrics.tenure_from_stats(repos, stats, authors),
        "contributor_activity": metrics.activity_from_stats(repos, stats, authors, prs),
        "daily_fix_feature_trend": daily_fix_feature_trend(spark, source_dir, start, end),
    }
    return jobs.ordered_report_export(spark, reports, table_dir(spark))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.dashboard_refresh(
        spark,
        _t(spark, source_dir, "repository"),
        _t(spark, source_dir, "git_commit"),
        _t(spark, source_dir, "git_author"),
        _t(spark, source_dir, "pull_request"),
        f"{table_dir(spark)}/dashboard",
    )


def source_snapshot_load(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["repository", "git_author", "git_commit", "commit_log", "pull_request", "pull_commit", "repository_contributor"]
    raw = {n: spark.read.parquet(table_location(source_dir, n)) for n in names}
    return jobs.source_snapshot_load(spark, raw, table_dir(spark))


def git_commit_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge ``git_commit`` into a new, empty target of this run, and return the target."""
    return jobs.git_commit_merge(spark, _t(spark, source_dir, "git_commit"), new_run_dir(spark, "git_commit_merge"))


def commit_log_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge ``commit_log`` into a new, empty target of this run, and return the target."""
    return jobs.commit_log_merge(spark, _t(spark, source_dir, "commit_log"), new_run_dir(spark, "commit_log_merge"))


# --- learned models -----------------------------------------------------------------------------------


def commit_type_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.commit_type_classifier(
        spark, _t(spark, source_dir, "commit_log"), f"{table_dir(spark)}/models/commit_type_classifier"
    )


def pull_request_merge_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.pull_request_merge_model(
        spark,
        _t(spark, source_dir, "pull_request"),
        _t(spark, source_dir, "pull_commit"),
        _t(spark, source_dir, "commit_log"),
        f"{table_dir(spark)}/models/pull_request_merge_model",
    )


def repository_commit_forecast(
    spark: SparkSession, source_dir: str, first_month: str = metrics.DEFAULT_END, months: int = 3
) -> DataFrame:
    return learning.repository_commit_forecast(
        spark,
        _t(spark, source_dir, "repository"),
        _t(spark, source_dir, "commit_log"),
        f"{table_dir(spark)}/models/repository_commit_forecast",
        first_month,
        months,
    )


def repository_suggestions(
    spark: SparkSession, source_dir: str, start: str = metrics.DEFAULT_END, k: int = 10
) -> DataFrame:
    return suggestions.repository_suggestions(
        spark, _t(spark, source_dir, "membership_event"), f"{table_dir(spark)}/models/repository_suggestions", start, k
    )
