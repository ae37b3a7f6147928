"""Laws that tie results to their inputs and to each other, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commitscope import runs
from commitscope.plans import analytics
from tests.compare import duckdb_rows, same_rows

FOLDERS = ["sf0.01", "odd"]


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_add_up_to_the_table(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    log_rows = runs._t(spark, source, "commit_log").count()
    commit_rows = runs._t(spark, source, "git_commit").count()
    assert total(runs.commits_by_author(spark, source), "total_commits") == log_rows
    assert total(runs.monthly_commits(spark, source), "total_commits") == log_rows
    assert total(runs.commits_per_repository(spark, source), "commit_rows") == commit_rows
    assert runs.git_commit_measure_totals(spark, source).first().commit_rows == commit_rows
    known = runs._t(spark, source, "git_commit").join(
        runs._t(spark, source, "repository").select(F.col("id").alias("repository_id")), "repository_id", "left_semi"
    )
    assert runs.orphan_git_commits(spark, source).count() + known.count() == commit_rows
    _, ((dated,),) = duckdb_rows(source, "SELECT COUNT(DISTINCT id) FROM git_commit WHERE date IS NOT NULL")
    assert total(runs.commit_hour_weekday_profile(spark, source), "commits") == dated


@pytest.mark.parametrize("folder", FOLDERS)
def test_tenure_total_equals_its_chart_bar(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    series = runs.tenure_series(spark, source)
    bar = series.where("series = 'Total Time Spent'").first().y
    assert bar == total(series.where("series = 'Time Spent per Contributor'"), "y")
    assert bar == runs.total_tenure_days(spark, source).first()[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_series_ranks_are_a_permutation(spark, data_root, folder):
    ranks = [r.series_index for r in runs.repository_series_rank(spark, f"{data_root}/{folder}").collect()]
    assert sorted(ranks) == list(range(len(ranks)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_shares_of_a_month_sum_to_one(spark, data_root, folder):
    mix = runs.commit_type_monthly_mix(spark, f"{data_root}/{folder}")
    for r in mix.groupBy("month").agg(F.sum("share").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-3


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_counts_cover_every_pull_request(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    by_status = runs.pull_request_status_by_repository(spark, source)
    counts = runs.repository_pull_request_counts(spark, source)
    joined = by_status.join(counts, "repository_id")
    assert joined.where("merged + closed + open + other <> total_pull_requests").count() == 0


@pytest.mark.parametrize(
    "name", ["contributor_tenure", "daily_fix_feature_trend", "coding_sessions", "commit_hour_weekday_profile"]
)
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    source = f"{data_root}/sf0.01"

    def run(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            return [tuple(r) for r in getattr(runs, name)(spark, source).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    ok, why = same_rows(run("UTC"), run("Pacific/Chatham"))
    assert ok, why


def test_a_session_of_months_counts_every_repository(spark):
    """One author commits every hour for 100 days, each time to a repository of its own."""
    hours = 2400
    commits = spark.range(hours).select(
        "id",
        F.lit(7).cast("bigint").alias("author_id"),
        F.col("id").alias("repository_id"),
        F.expr("TIMESTAMP_NTZ '2023-01-01 00:30:00' + make_interval(0, 0, 0, 0, CAST(id AS INT))").alias("date"),
    )
    (session,) = analytics.coding_sessions(commits).collect()
    assert (session.commits, session.repositories) == (hours, hours)
    assert (session.session_end - session.session_start).total_seconds() == (hours - 1) * 3600
