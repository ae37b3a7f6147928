"""Jobs that write tables: reports, the dashboard, snapshots, merges, reads and models."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from commitscope import runs
from commitscope.plans import charts, jobs, learning, metrics
from commitscope.schemas import COMMIT_LOG, GIT_COMMIT, MissingColumnsError
from commitscope.sources import jdbc
from commitscope.sources.sinks import read_current, replace_table
from commitscope.sources.tables import table_location
from tests.compare import duckdb_rows, same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_merge_upserts_and_is_idempotent(spark, scratch):
    root = f"{scratch}/merge-log"
    d = dt.datetime(2023, 5, 1)
    # Made-up commit_log rows: a first batch, then an update of id 2 and a new id 3.
    first = spark.createDataFrame(
        [(1, 1, 1, d, "bug", "  Fix ", 1, 1, 1), (2, 1, 1, d, "Feat", "é 中文", 2, None, 2)], COMMIT_LOG
    )
    second = spark.createDataFrame([(2, 1, 1, d, "feat", "changed", 3, 3, 3), (3, 2, 2, None, None, None, None, None, None)], COMMIT_LOG)
    a = sorted(rows(jobs.commit_log_merge(spark, first, root)))
    assert a == sorted(rows(first))
    b = sorted(rows(jobs.commit_log_merge(spark, second, root)))
    c = sorted(rows(jobs.commit_log_merge(spark, second, root)))
    assert b == c
    assert b == sorted([rows(first)[0], *rows(second)])


def test_git_commit_merge_keeps_one_row_per_id(spark, sf001, scratch):
    commits = runs._t(spark, sf001, "git_commit")
    root = f"{scratch}/merge-commits"
    merged = jobs.git_commit_merge(spark, commits, root)
    again = jobs.git_commit_merge(spark, commits, root)
    expected = rows(commits.dropDuplicates())
    ok, why = same_rows(rows(merged), expected)
    assert ok, why
    ok, why = same_rows(rows(again), expected)
    assert ok, why


def test_partitioned_jdbc_reads_need_both_bounds(spark):
    for bounds, missing in (({}, "lower and upper"), ({"lower": 1}, "upper"), ({"upper": 9}, "lower")):
        with pytest.raises(ValueError, match=f"needs {missing}$"):
            jdbc.read_jdbc_table(spark, "jdbc:none", "git_commit", GIT_COMMIT, num_partitions=4, **bounds)


def test_snapshot_load_counts(spark, sf001, scratch):
    names = ["repository", "git_author", "git_commit", "commit_log", "pull_request", "pull_commit", "repository_contributor"]
    raw = {n: spark.read.parquet(table_location(sf001, n)) for n in names}
    out = {r.source_table: r for r in jobs.source_snapshot_load(spark, raw, f"{scratch}/snap").collect()}
    assert set(out) == set(names)
    for n in names:
        first = "repository_id" if n == "repository_contributor" else "id"
        _, ((total, nulls, distinct),) = duckdb_rows(
            sf001, f"SELECT COUNT(*), COUNT(*) FILTER (WHERE {first} IS NULL), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {n})) FROM {n}"
        )
        r = out[n]
        assert (r.rows_read, r.rows_written, r.null_ids, r.repeated_rows) == (total, total, nulls, total - distinct)
        assert read_current(spark, f"{scratch}/snap/snapshot/{n}").count() == total


def test_snapshot_load_names_a_missing_column(spark, sf001, scratch):
    raw = {n: spark.read.parquet(table_location(sf001, n)) for n in ["repository", "git_author", "git_commit", "commit_log", "pull_request", "pull_commit", "repository_contributor"]}
    raw["pull_request"] = raw["pull_request"].drop("status")
    with pytest.raises(MissingColumnsError, match="status"):
        jobs.source_snapshot_load(spark, raw, f"{scratch}/snap-bad")


def test_dashboard_refresh_writes_eleven_tables(spark, sf001, scratch):
    out = f"{scratch}/dash"
    args = [runs._t(spark, sf001, n) for n in ("repository", "git_commit", "git_author", "pull_request")]
    manifest = {r.report: r.row_count for r in jobs.dashboard_refresh(spark, *args, out).collect()}
    assert set(manifest) == set(jobs.DASHBOARD_REPORTS)
    assert manifest["total_tenure_days"] == 1
    for name in ("contributor_scorecard", "contributor_tenure", "contributor_activity", "code_instability", "commit_series", "tenure_series"):
        expected = getattr(runs, name)(spark, sf001)
        assert manifest[name] == expected.count()
        ok, why = same_rows(rows(read_current(spark, f"{out}/{name}")), rows(expected))
        assert ok, (name, why)
    again = {r.report: r.row_count for r in jobs.dashboard_refresh(spark, *args, out).collect()}
    assert again == manifest


def test_reports_write_their_chart_tables(spark, sf001, scratch):
    out = f"{scratch}/reports"
    log = runs._t(spark, sf001, "commit_log")
    members = runs._t(spark, sf001, "repository_contributor")
    quality = jobs.repository_quality_report(spark, log, members, out)
    ok, why = same_rows(rows(quality), rows(metrics.repository_quality(log, members)))
    assert ok, why
    ok, why = same_rows(rows(read_current(spark, f"{out}/quality_series")), rows(charts.quality_series(quality)))
    assert ok, why
    top = jobs.top_authors_report(spark, log, out)
    assert rows(read_current(spark, f"{out}/top_authors").orderBy("total_commits")) == rows(top.orderBy("total_commits"))
    prs = jobs.contributor_pull_request_report(
        spark, members, runs._t(spark, sf001, "pull_commit"), runs._t(spark, sf001, "pull_request"), out
    )
    assert read_current(spark, f"{out}/pull_request_series").count() == 2 * prs.count()


@pytest.mark.parametrize("lower,upper,ranges", [(1, 2_000_000, 8), (500, 600, 3), (0, 10, 1), (-5, 10**12, 16)])
def test_id_range_read_returns_every_row_once(spark, sf001, lower, upper, ranges):
    got = runs.partitioned_source_read(spark, sf001, lower, upper, ranges)
    assert got.schema == GIT_COMMIT
    expected = rows(runs._t(spark, sf001, "git_commit"))
    ok, why = same_rows(rows(got), expected)
    assert ok, why


def test_id_range_predicates_cover_null_and_edges():
    preds = jdbc.id_range_predicates("id", 0, 100, 4)
    assert preds[0].endswith("IS NULL") and preds[-1] == "id >= 75" and len(preds) == 4


def test_ad_hoc_sql_over_the_sources(spark, sf001):
    got = runs.ad_hoc_sql_report(spark, sf001)
    _, expected = duckdb_rows(sf001, runs.AD_HOC_DEFAULT_SQL)
    ok, why = same_rows(rows(got), expected)
    assert ok, why


def test_commit_type_classifier_quality(spark, sf001, scratch):
    log = runs._t(spark, sf001, "commit_log")
    pred = learning.commit_type_classifier(spark, log, f"{scratch}/models/types")
    assert pred.count() == log.count()
    metric = learning.held_out_metric(spark, f"{scratch}/models/types").first()
    assert metric.metric == "held_out_accuracy" and metric.value >= 0.75


def test_merge_model_quality(spark, sf001, scratch):
    scores = learning.pull_request_merge_model(
        spark,
        runs._t(spark, sf001, "pull_request"),
        runs._t(spark, sf001, "pull_commit"),
        runs._t(spark, sf001, "commit_log"),
        f"{scratch}/models/merge",
    )
    assert scores.count() == runs._t(spark, sf001, "pull_request").count()
    assert scores.where("merge_probability < 0 OR merge_probability > 1 OR merge_probability IS NULL").count() == 0
    metric = learning.held_out_metric(spark, f"{scratch}/models/merge").first()
    assert metric.metric == "held_out_roc_auc" and metric.value >= 0.75


def test_a_rerun_replaces_the_named_table(spark, scratch):
    root = f"{scratch}/tables/rerun_report"
    for n in (3, 2):
        replace_table(spark.range(n), root)
        assert spark.table("rerun_report").columns == ["id"] and spark.table("rerun_report").count() == n
        assert read_current(spark, root).count() == n
    with pytest.raises(AnalysisException):
        spark.read.parquet(root)
    replace_table(spark.range(4).selectExpr("id", "id AS other"), root)
    assert spark.table("rerun_report").columns == ["id", "other"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_keeps_the_log_and_adds_dump_only_commits(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    log = runs._t(spark, source, "commit_log")
    for _ in range(2):
        history = runs.commit_history_backfill(spark, source)
        kept = history.where("source = 'log'").drop("source").select(*log.columns)
        ok, why = same_rows(rows(kept), rows(log))
        assert ok, why
        last = {}
        for r in sorted(runs.dump_commit_rows(spark, source).collect(), key=lambda r: (r.dump_file, r.line_no, r.tuple_no)):
            last[r.id] = tuple(r[c] for c in log.columns)
        known = {r.id for r in log.select("id").collect()} | {None}
        ok, why = same_rows(
            rows(history.where("source = 'dump'").select(*log.columns)), [v for k, v in last.items() if k not in known]
        )
        assert ok, why


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_are_written_in_reading_order(spark, data_root, scratch, folder):
    index = runs.ordered_report_export(spark, f"{data_root}/{folder}").collect()
    places = {}
    for r in index:
        places.setdefault(r.report, []).append(r.position)
    for name in jobs.REPORT_KEYS:
        expected = getattr(runs, name)(spark, f"{data_root}/{folder}")
        assert sorted(places.get(name, [])) == list(range(1, expected.count() + 1)), name
        written = spark.table(f"{name}_ordered")
        assert written.drop("position").columns == expected.columns
        ok, why = same_rows(rows(written.drop("position")), rows(expected))
        assert ok, (name, why)

        ordered = written.orderBy("position").collect()
        order = [_reading_place(name, r) for r in ordered]
        assert order == sorted(order), name
        keys = {r.position: r.row_key for r in index if r.report == name}
        for r in ordered:
            values = [r[key] for key in jobs.REPORT_KEYS[name]]
            assert keys[r.position] == [None if v is None else str(v) for v in values], name


def test_an_ordered_report_is_sorted_once(spark, scratch, monkeypatch):
    plans = []
    write = jobs._write

    def noted(spark, df, *place):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(spark, df, *place)

    monkeypatch.setattr(jobs, "_write", noted)
    # Made-up counts with a tie and a NULL author.
    report = spark.createDataFrame([(2, 5), (None, 5), (1, 7)], "author_id bigint, total_commits bigint")
    index = jobs.ordered_report_export(spark, {"commits_by_author": report}, f"{scratch}/sorted-once")
    assert sorted(rows(index)) == [("commits_by_author", 1, ["1"]), ("commits_by_author", 2, [None]), ("commits_by_author", 3, ["2"])]
    assert len(plans) == 1 and "Sort [position" not in plans[0]


# The measure that each report is sorted by, and the column that groups its rows, if any.
SORTED_BY = {
    "contributor_tenure": ("total_days_spent_contributor", "repo_id"),
    "contributor_activity": ("total_commits", "repository_id"),
    "code_instability": ("churn_per_commit", None),
    "repository_complexity": ("complexity_of_code", None),
}


def _reading_place(report, row):
    """Where ``row`` belongs: by day, or group by group with the largest first and missing measures last."""
    if report == "daily_fix_feature_trend":
        return (row.commit_date is not None, row.commit_date)
    measure, group = SORTED_BY.get(report, ("total_commits", None))
    keys = [(row[key] is not None, row[key] or 0) for key in jobs.REPORT_KEYS[report]]
    first = [(row[group] is not None, row[group] or 0)] if group else []
    return (*first, row[measure] is None, -(row[measure] or 0), *keys)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_repeating_the_last_month(spark, data_root, scratch, folder):
    repos, log = (runs._t(spark, f"{data_root}/{folder}", name) for name in ("repository", "commit_log"))
    root = f"{scratch}/models/forecast-{folder}"
    forecast = learning.repository_commit_forecast(spark, repos, log, root, "2024-06-01")
    assert forecast.count() == 3 * repos.count()
    assert forecast.where("predicted_commits IS NULL OR predicted_commits < 0").count() == 0
    errors = {r.metric: r.value for r in learning.held_out_metric(spark, root).collect()}
    assert errors["absolute_error"] <= errors["absolute_error_of_last_month"], errors
    _, actual = duckdb_rows(
        f"{data_root}/{folder}",
        "SELECT r.id, m.month::DATE, COUNT(c.id) FROM repository r"
        " CROSS JOIN (VALUES (DATE '2024-06-01'), (DATE '2024-07-01'), (DATE '2024-08-01')) m(month)"
        " LEFT JOIN commit_log c ON c.repository_id = r.id AND date_trunc('month', c.date) = m.month GROUP BY ALL",
    )
    ok, why = same_rows(rows(forecast.select("repository_id", "month", "actual_commits")), actual)
    assert ok, why


def test_later_commits_do_not_change_a_forecast(spark, sf001, scratch):
    repos, log = (runs._t(spark, sf001, name) for name in ("repository", "commit_log"))
    args = (f"{scratch}/models/forecast-cut", "2023-06-01", 2)
    whole = learning.repository_commit_forecast(spark, repos, log, *args).drop("actual_commits")
    cut = learning.repository_commit_forecast(spark, repos, log.where("date < '2023-06-01'"), *args).drop("actual_commits")
    ok, why = same_rows(rows(whole), rows(cut))
    assert ok, why
    nothing = learning.repository_commit_forecast(spark, repos, log.limit(0), *args)
    assert nothing.agg({"predicted_commits": "sum"}).first()[0] == 0 and nothing.count() == 2 * repos.count()
