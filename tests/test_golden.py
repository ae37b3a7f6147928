"""Metrics on the hand-made tables of ``tests.fixtures``, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from commitscope.plans import charts, corrected, metrics
from tests.compare import same_rows
from tests.fixtures import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def check(df, expected):
    ok, why = same_rows(rows(df), expected)
    assert ok, why


def d(text):
    return dt.date.fromisoformat(text)


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_commits_by_author(t):
    check(metrics.commits_by_author(t["commit_log"]), [(10, 3), (11, 2), (None, 1), (12, 1)])


def test_top_authors_breaks_ties_with_null_first(t):
    assert rows(metrics.top_authors(t["commit_log"], 3)) == [(10, 3), (11, 2), (None, 1)]


def test_line_change_totals(t):
    check(metrics.line_change_totals(t["commit_log"]), [(34, 7, 4, 4.8571)])


def test_line_change_totals_on_empty_input(t):
    check(metrics.line_change_totals(t["commit_log"].limit(0)), [(None, None, None, None)])


def test_commit_type_profile(t):
    check(
        metrics.commit_type_profile(t["commit_log"]),
        [("Bug", 2, 15, 4, 7.5, 4.0, 19), ("feat", 2, 6, 2, 3.0, 1.0, 8), ("chore", 1, 2, None, 2.0, None, None)],
    )


def test_author_line_totals_counts_idle_authors_once(t):
    check(
        metrics.author_line_totals(t["git_author"], t["git_commit"]),
        [(10, "Ana", 3, 19, 9), (11, "Bo", 2, 107, 50), (12, "Idle", 1, None, None), (13, None, 1, 1, 0)],
    )


def test_author_line_totals_corrected(t):
    check(
        corrected.author_line_totals_corrected(t["git_author"], t["git_commit"]),
        [(10, "Ana", 3, 19, 9), (11, "Bo", 2, 107, 50), (12, "Idle", 0, None, None), (13, None, 1, 1, 0)],
    )


def test_daily_fix_feature_trend(t):
    check(
        metrics.daily_fix_feature_trend(t["commit_log"]),
        [(d("2023-01-01"), 2, 2, 1), (d("2023-06-15"), 2, 0, 0), (d("2024-05-31"), 1, 0, 1)],
    )


def test_contributor_pull_requests_match_contributor_to_commit_id(t):
    check(
        metrics.contributor_pull_requests(t["repository_contributor"], t["pull_commit"], t["pull_request"]),
        [(1, 2, 6), (10, 0, 0), (11, 0, 0)],
    )


def test_repository_quality_multiplies_by_member_rows(t):
    check(
        metrics.repository_quality(t["commit_log"], t["repository_contributor"]),
        [(1, 3, 40, 12, 6, 52, 3.3333, 2), (2, 1, 3, 0, None, 3, 0.0, 1)],
    )


def test_repository_quality_corrected(t):
    check(
        corrected.repository_quality_corrected(t["commit_log"], t["repository_contributor"]),
        [(1, 3, 20, 6, 3, 26, 3.3333, 2), (2, 1, 3, 0, None, 3, 0.0, 1)],
    )


def test_contributor_scorecard(t):
    check(
        metrics.contributor_scorecard(t["repository"], t["git_commit"], t["git_author"]),
        [
            ("alpha", "Ana", 3, 33, 6, 1, 3, 15, 3.0, 10, 10),
            ("beta", None, 2, 9, 3, 1, 1, 1, 0.5, None, None),
            ("alpha", None, 1, 1, 1, 0, 0, 1, 0.5, 1, 13),
            ("alpha", "Bo", 1, None, 1, 0, 0, 7, 2.0, 1, 11),
            ("empty", None, 0, None, None, None, None, None, None, None, None),
        ],
    )


def test_contributor_tenure(t):
    check(
        metrics.contributor_tenure(t["repository"], t["git_commit"], t["git_author"]),
        [
            (1, 10, "Ana", ts("2023-01-01 23:59:00"), ts("2023-01-02 00:01:00"), 1),
            (1, 11, "Bo", ts("2023-02-01 12:00:00"), ts("2023-02-01 12:00:00"), 0),
            (2, None, "Inconnu", ts("2023-03-01 08:00:00"), ts("2023-03-11 08:00:00"), 10),
            (4, 10, "Ana", ts("2023-04-01 00:00:00"), ts("2023-04-01 00:00:00"), 0),
            (4, 13, "Inconnu", None, None, None),
        ],
    )


def test_total_tenure_days_and_its_chart_total(t):
    tenure = metrics.contributor_tenure(t["repository"], t["git_commit"], t["git_author"])
    total = metrics.total_tenure_days(tenure)
    check(total, [(11,)])
    series = charts.tenure_series(tenure, total)
    bars = rows(series.where("series = 'Time Spent per Contributor'"))
    total_bar = rows(series.where("series = 'Total Time Spent'"))
    assert total_bar == [("Total Time Spent", None, None, "Total Time Spent", 11)]
    assert sum(r[4] or 0 for r in bars) == 11


def test_total_tenure_days_is_zero_on_empty_input(t):
    tenure = metrics.contributor_tenure(t["repository"].limit(0), t["git_commit"], t["git_author"])
    check(metrics.total_tenure_days(tenure), [(0,)])


def test_contributor_activity_cross_product(t):
    check(
        metrics.contributor_activity(t["repository"], t["git_commit"], t["git_author"], t["pull_request"]),
        [
            ("alpha", "Ana", 6, 63, 18, 3, 6, 36, 6, 2, 2, 1, 10),
            ("alpha", "Bo", 3, 21, 3, 0, 0, 21, 3, 1, 1, 1, 11),
            ("beta", None, 2, 9, 3, 1, 1, 1, 0, 0, 0, 2, None),
            ("alpha", "Ana", 1, 12, 0, 0, 1, 3, 1, 0, 0, 4, 10),
            ("alpha", None, 1, 1, 1, 0, 0, 1, 1, 0, 0, 4, 13),
        ],
    )


def test_contributor_activity_corrected(t):
    check(
        corrected.contributor_activity_corrected(t["repository"], t["git_commit"], t["git_author"], t["pull_request"]),
        [
            ("alpha", "Ana", 2, 21, 6, 1, 2, 12, 3, 1, 1, 1, 10),
            ("alpha", "Bo", 1, 7, 1, 0, 0, 7, 3, 1, 1, 1, 11),
            ("beta", None, 2, 9, 3, 1, 1, 1, 0, 0, 0, 2, None),
            ("alpha", "Ana", 1, 12, 0, 0, 1, 3, 1, 0, 0, 4, 10),
            ("alpha", None, 1, 1, 1, 0, 0, 1, 1, 0, 0, 4, 13),
        ],
    )


def test_code_instability_divides_by_all_commits(t):
    check(
        metrics.code_instability(t["git_commit"], t["repository"]),
        [(1, 7, 3, 2.3333), (2, 3, 2, 1.5), (4, 1, 2, 0.5)],
    )


def test_repository_complexity(t):
    check(metrics.repository_complexity(t["git_commit"], t["repository"]), [(1, 6), (4, 6), (2, None)])


def test_instability_labels(t):
    series = charts.instability_series(metrics.code_instability(t["git_commit"], t["repository"]))
    labels = {r[0]: r[2] for r in rows(series)}
    assert labels[1] == "Total Churn: 7<br>Total Commits: 3<br>Churn per Commit: 2.33"
    assert labels[4] == "Total Churn: 1<br>Total Commits: 2<br>Churn per Commit: 0.50"


def test_activity_labels_print_integers_and_na(t):
    activity = metrics.contributor_activity(t["repository"], t["git_commit"], t["git_author"], t["pull_request"])
    series = {(r[0], r[1]): r for r in rows(charts.activity_series(activity))}
    x, y, label = series[(1, 10)][2:]
    assert (x, y) == ("Ana", 6)
    assert label == (
        "Commits: 6<br>Lines Changed: 63<br>Churn: 18<br>Help Others: 3<br>Legacy Refactor: 6<br>"
        "New Work: 36<br>Pull Requests: 6<br>Merged PRs: 2<br>Closed PRs: 2"
    )
    assert series[(2, None)][2] == "n/a"


def test_complexity_labels(t):
    series = {r[0]: r[2] for r in rows(charts.complexity_series(metrics.repository_complexity(t["git_commit"], t["repository"])))}
    assert series[1] == "complexity_of_code: 6<br>"
    assert series[2] == "complexity_of_code: n/a<br>"


def test_repository_series_rank(t):
    scorecard = metrics.contributor_scorecard(t["repository"], t["git_commit"], t["git_author"])
    check(charts.repository_series_rank(scorecard), [("alpha", 3, 0, 0), ("beta", 2, 1, 1), ("empty", 0, 2, 2)])


def test_monthly_commits(t):
    check(
        metrics.monthly_commits(t["commit_log"]),
        [(d("2023-01-01"), 2), (d("2024-05-01"), 1), (d("2024-06-01"), 1), (d("2023-06-01"), 2), (d("2022-12-01"), 1)],
    )


def test_quality_and_pull_request_series_are_long_form(t):
    quality = metrics.repository_quality(t["commit_log"], t["repository_contributor"])
    check(
        charts.quality_series(quality),
        [("total_commits", 1, 3.0), ("insert_delete_ratio", 1, 3.3333), ("total_commits", 2, 1.0), ("insert_delete_ratio", 2, 0.0)],
    )
    prs = metrics.contributor_pull_requests(t["repository_contributor"], t["pull_commit"], t["pull_request"])
    check(
        charts.pull_request_series(prs),
        [
            ("total_pull_requests", 1, 2),
            ("total_commits", 1, 6),
            ("total_pull_requests", 10, 0),
            ("total_commits", 10, 0),
            ("total_pull_requests", 11, 0),
            ("total_commits", 11, 0),
        ],
    )
