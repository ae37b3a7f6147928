"""Physical plans: no Python in the hot path, no pair explosions, pushed filters, bounded windows."""

from __future__ import annotations

import pytest

from commitscope import runs
from tests.compare import same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

# Queries whose plans are fixed DataFrame expressions (the iterative, learned
# and writing jobs run several plans and are checked elsewhere).
PLAN_QUERIES = [
    "commits_by_author",
    "top_authors",
    "line_change_totals",
    "commit_type_profile",
    "author_line_totals",
    "daily_fix_feature_trend",
    "contributor_pull_requests",
    "repository_quality",
    "monthly_commits",
    "contributor_scorecard",
    "contributor_tenure",
    "total_tenure_days",
    "contributor_activity",
    "code_instability",
    "repository_complexity",
    "author_line_totals_corrected",
    "contributor_pull_requests_corrected",
    "repository_quality_corrected",
    "contributor_activity_corrected",
    "tenure_series",
    "activity_series",
    "instability_series",
    "complexity_series",
    "quality_series",
    "pull_request_series",
    "top_unstable_repositories",
    "repository_scorecard_slice",
    "orphan_git_commits",
    "git_commits_unknown_author",
    "idle_authors",
    "empty_repositories",
    "dangling_pull_commit_links",
    "duplicate_git_commit_rows",
    "commits_per_repository",
    "active_days_per_repository",
    "git_commit_measure_totals",
    "author_first_last_commit",
    "repository_health_summary",
    "author_cross_repository_profile",
    "monthly_repository_activity",
    "commit_type_monthly_mix",
    "bus_factor_per_repository",
    "top_contributors_per_repository",
    "fork_shared_commits",
    "new_contributors_per_month",
    "contributor_retention_cohorts",
    "commit_hour_weekday_profile",
    "cumulative_lines_per_repository",
    "author_longest_inactivity_gap",
    "coding_sessions",
    "approx_distinct_authors_per_repository",
    "approx_commit_size_quantiles",
    "approx_heavy_hitter_authors",
    "dump_commit_dates",
    "dump_commit_rows",
    "dump_log_reconciliation",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_and_no_pair_joins(spark, sf001, name):
    plan = plan_of(getattr(runs, name)(spark, sf001))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan, node


def test_date_range_is_pushed_into_the_scan(spark, sf001):
    plan = plan_of(runs.daily_fix_feature_trend(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2023-01-01T00:00)" in plan.replace("\n", " ") or (
        "GreaterThanOrEqual(date" in plan and "LessThan(date" in plan
    )


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(runs.repository_complexity(spark, sf001))
    assert "ReadSchema: struct<repository_id:bigint,cyclomatic_complexity:bigint>" in plan


def test_activity_aggregates_commits_before_joining_pull_requests(spark, sf001):
    optimized = runs.contributor_activity(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join")
    assert "Aggregate" in optimized[join_at:]
    assert optimized.count("Aggregate") >= 3


def test_top_contributors_limit_each_group_before_the_shuffle(spark, sf001):
    plan = plan_of(runs.top_contributors_per_repository(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["contributor_scorecard", "coding_sessions", "bus_factor_per_repository", "repository_series_rank"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return [tuple(r) for r in getattr(runs, name)(spark, sf001).collect()]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    ok, why = same_rows(run(3), run(17))
    assert ok, why
