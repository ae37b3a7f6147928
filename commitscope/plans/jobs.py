"""Jobs that compute results and write them as tables.

Every job takes the folder to write into (``out_root``) and writes one
sub-folder per table.  Tables are replaced, never appended: each run
publishes a new version of each table (see :mod:`commitscope.sources.sinks`),
so a rerun after a stop at any point leaves the output of one clean run.  Jobs return the
written rows read back, so callers see exactly what was stored.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitscope.plans import charts, events, history, metrics, rollups
from commitscope.operators.relations import by_measure, by_measure_within, by_time, global_row_number, keep_sorted, materialize
from commitscope.schemas import COMMIT_LOG, GIT_COMMIT, SOURCE_TABLES, conform
from commitscope.sources import dump
from commitscope.sources.sinks import merge_by_key, read_current, replace_table


def _write(spark: SparkSession, df: DataFrame, out_root: str, name: str) -> DataFrame:
    path = replace_table(df, f"{out_root.rstrip('/')}/{name}")
    return spark.read.schema(df.schema).parquet(path)


def _write_all(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """Write tables that do not need each other at the same time, so that small ones share the cluster."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = pool.map(lambda name: _write(spark, tables[name], out_root, name), tables)
        return dict(zip(tables, written, strict=True))


# --- single reports ------------------------------------------------------------------


def top_authors_report(spark: SparkSession, log: DataFrame, out_root: str, n: int = 10) -> DataFrame:
    """Write the ``n`` most active authors as table ``top_authors``."""
    return _write(spark, metrics.top_authors(log, n), out_root, "top_authors")


def repository_quality_report(
    spark: SparkSession,
    log: DataFrame,
    members: DataFrame,
    out_root: str,
    start: str = metrics.DEFAULT_START,
    end: str = metrics.DEFAULT_END,
) -> DataFrame:
    """Write ``repository_quality`` and its chart table ``quality_series``; return the former."""
    quality = _write(spark, metrics.repository_quality(log, members, start, end), out_root, "repository_quality")
    _write(spark, charts.quality_series(quality), out_root, "quality_series")
    return quality


def contributor_pull_request_report(
    spark: SparkSession, members: DataFrame, links: DataFrame, prs: DataFrame, out_root: str
) -> DataFrame:
    """Write ``contributor_pull_requests`` and its chart table ``pull_request_series``."""
    report = _write(
        spark, metrics.contributor_pull_requests(members, links, prs), out_root, "contributor_pull_requests"
    )
    _write(spark, charts.pull_request_series(report), out_root, "pull_request_series")
    return report


def pull_request_lead_time_report(spark: SparkSession, prs: DataFrame, log: DataFrame, out_root: str) -> DataFrame:
    """Write ``pull_request_times``, one row per pull request, and ``pull_request_lead_time``, its monthly report."""
    times = _write(spark, events.pull_request_times(prs, log), out_root, "pull_request_times")
    return _write(spark, events.lead_time_by_month(times), out_root, "pull_request_lead_time")


def dump_monthly_commit_report(spark: SparkSession, lines: DataFrame, out_root: str, table: str = "commit_log") -> DataFrame:
    """Commit ids with date-only dates from dump text, counted per month; written as ``dump_monthly_commits``."""
    pairs = dump.scan_dump_commit_dates(lines, table)
    return _write(spark, metrics.monthly_commits(pairs, "commit_date"), out_root, "dump_monthly_commits")


# --- reports in reading order ------------------------------------------------------------

# Each report's key columns and the order in which it is read.
REPORT_KEYS = {
    "contributor_scorecard": ["repo_name", "contributor_name", "contributor_id"],
    "commits_by_author": ["author_id"],
    "commit_type_profile": ["type"],
    "author_line_totals": ["author_id"],
    "contributor_pull_requests": ["contributor_id"],
    "repository_quality": ["repository_id"],
    "code_instability": ["repository_id"],
    "repository_complexity": ["repository_id"],
    "contributor_tenure": ["repo_id", "author_id"],
    "contributor_activity": ["repository_id", "author_id"],
    "daily_fix_feature_trend": ["commit_date"],
}


def reading_order(report: str) -> list[Column]:
    """The columns that sort ``report``: the busiest first for most, by repository or by day for some."""
    keys = REPORT_KEYS[report]
    if report == "daily_fix_feature_trend":
        return by_time("commit_date")
    if report == "contributor_tenure":
        return by_measure_within("repo_id", "total_days_spent_contributor", keys)
    if report == "contributor_activity":
        return by_measure_within("repository_id", "total_commits", keys)
    measure = {"code_instability": "churn_per_commit", "repository_complexity": "complexity_of_code"}
    return by_measure(measure.get(report, "total_commits"), keys)


def ordered_report_export(spark: SparkSession, reports: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Write each report in its reading order as table ``<report>_ordered``, with the row's ``position``.

    Returns ``report, position, row_key`` for all rows; ``row_key`` holds the key values as text.
    Each report is computed and sorted once, then numbered and written from its sorted rows.
    """
    index = None
    for name, report in reports.items():
        in_order = keep_sorted(report, reading_order(name))
        try:
            written = _write(spark, global_row_number(in_order, (), "position"), out_root, f"{name}_ordered")
        finally:
            in_order.unpersist()
        rows = written.select(
            F.lit(name).alias("report"),
            "position",
            F.array(*[F.col(key).cast("string") for key in REPORT_KEYS[name]]).alias("row_key"),
        )
        index = rows if index is None else index.unionByName(rows)
    return index


# --- the dashboard ---------------------------------------------------------------------

DASHBOARD_REPORTS = (
    "contributor_scorecard",
    "contributor_tenure",
    "total_tenure_days",
    "contributor_activity",
    "code_instability",
    "repository_complexity",
    "commit_series",
    "tenure_series",
    "activity_series",
    "instability_series",
    "complexity_series",
)


def dashboard_refresh(
    spark: SparkSession, repos: DataFrame, commits: DataFrame, authors: DataFrame, prs: DataFrame, out_root: str
) -> DataFrame:
    """Compute and write the eleven dashboard tables from one reading of the sources.

    The commit table is scanned once: its per-(repository, author) aggregate
    and the three small tables are written once to the shared folder, and
    every report is derived from those copies, so all eleven tables describe
    the same state even if the sources change meanwhile.  Chart tables are built from the
    written report tables.  Returns ``report, row_count``, one row per table.
    """
    stats = materialize(metrics.repo_author_stats(commits), "dashboard-commit-stats")
    repos_s = materialize(repos, "dashboard-repository")
    authors_s = materialize(authors, "dashboard-git-author")
    prs_s = materialize(prs.select("id", "repository_id", "status"), "dashboard-pull-request")

    reports = {
        "contributor_scorecard": metrics.scorecard_from_stats(repos_s, stats, authors_s),
        "contributor_tenure": metrics.tenure_from_stats(repos_s, stats, authors_s),
        "contributor_activity": metrics.activity_from_stats(repos_s, stats, authors_s, prs_s),
        "code_instability": metrics.instability_from_stats(stats, repos_s),
        "repository_complexity": metrics.complexity_from_stats(stats, repos_s),
    }
    written = _write_all(spark, reports, out_root)
    tenure = written["contributor_tenure"]
    series = {
        "total_tenure_days": metrics.total_tenure_days(tenure),
        "commit_series": charts.commit_series_from_table(written["contributor_scorecard"]),
        "tenure_series": charts.tenure_series(tenure, metrics.total_tenure_days(tenure)),
        "activity_series": charts.activity_series(written["contributor_activity"]),
        "instability_series": charts.instability_series(written["code_instability"]),
        "complexity_series": charts.complexity_series(written["repository_complexity"]),
    }
    written |= _write_all(spark, series, out_root)

    manifest = None
    for name in DASHBOARD_REPORTS:
        counted = written[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        )
        manifest = counted if manifest is None else manifest.unionByName(counted)
    return manifest


# --- snapshot load ------------------------------------------------------------------------


def source_snapshot_load(
    spark: SparkSession, raw_tables: Mapping[str, DataFrame], out_root: str, schemas: Mapping[str, StructType] = SOURCE_TABLES
) -> DataFrame:
    """Cast each source table to its declared schema and write it as a snapshot table.

    A missing column fails the job naming the column (before anything is
    written).  The snapshot is a copy: repeats and NULLs stay.  Returns per
    table: rows read, rows written, rows with a NULL first column, and rows
    beyond the first in each set of identical rows (NULLs equal).
    """
    typed = {name: conform(raw_tables[name], schema, name) for name, schema in schemas.items()}
    summary = None
    for name, df in typed.items():
        snap = _write(spark, df, f"{out_root.rstrip('/')}/snapshot", name)
        first = schemas[name].fields[0].name
        read = raw_tables[name].agg(F.count(F.lit(1)).alias("rows_read"))
        wrote = snap.agg(
            F.count(F.lit(1)).alias("rows_written"), F.count_if(F.col(first).isNull()).alias("null_ids")
        )
        groups = snap.groupBy(*snap.columns).agg(F.count(F.lit(1)).alias("__n"))
        repeated = groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("repeated_rows"))
        # Each side is a one-row global aggregate, joined on the table name.
        row = (
            read.select(F.lit(name).alias("source_table"), "rows_read")
            .join(wrote.select(F.lit(name).alias("source_table"), "rows_written", "null_ids"), "source_table")
            .join(repeated.select(F.lit(name).alias("source_table"), "repeated_rows"), "source_table")
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary.select(
        "source_table",
        "rows_read",
        "rows_written",
        "null_ids",
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
    )


# --- keyed merges --------------------------------------------------------------------------


def git_commit_merge(spark: SparkSession, incoming: DataFrame, target_root: str) -> DataFrame:
    """Upsert ``git_commit`` rows into the table at ``target_root`` keyed by commit id."""
    return merge_by_key(spark, conform(incoming, GIT_COMMIT, "git_commit"), target_root, ["id"], GIT_COMMIT)


def commit_log_merge(spark: SparkSession, incoming: DataFrame, target_root: str) -> DataFrame:
    """Upsert ``commit_log`` rows into the table at ``target_root`` keyed by id."""
    return merge_by_key(spark, conform(incoming, COMMIT_LOG, "commit_log"), target_root, ["id"], COMMIT_LOG)


# --- dump ingestion ---------------------------------------------------------------------------


def dump_commit_log_ingest(spark: SparkSession, lines: DataFrame, out_root: str, table: str = "commit_log") -> DataFrame:
    """Load every tuple of the dump's INSERT lines for ``table`` into typed and quarantine tables.

    Writes ``<table>_dump_rows`` (tuples of the right width, typed) and
    ``<table>_dump_quarantine`` (the others, with the reason), replacing
    earlier versions.  Returns per dump file: INSERT lines, tuples, rows
    loaded and rows quarantined.
    """
    tuples = materialize(dump.parse_dump_tuples(lines, table))
    rows = _write(spark, dump.typed_dump_rows(tuples), out_root, f"{table}_dump_rows")
    bad = _write(spark, dump.malformed_dump_tuples(tuples), out_root, f"{table}_dump_quarantine")
    prefix = dump.insert_prefix(table)
    per_file = lines.groupBy("dump_file").agg(F.count_if(F.col("text").startswith(prefix)).alias("insert_lines"))
    loaded = rows.groupBy("dump_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
    quarantined = bad.groupBy("dump_file").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    counted = tuples.groupBy("dump_file").agg(F.count(F.lit(1)).alias("tuples"))
    out = per_file
    for part in (counted, loaded, quarantined):
        out = out.join(part, "dump_file", "left")
    out = out.fillna(0, subset=["tuples", "rows_loaded", "rows_quarantined"])
    return out.select(
        "dump_file",
        "insert_lines",
        "tuples",
        "rows_loaded",
        "rows_quarantined",
    )


def commit_history_backfill(
    spark: SparkSession, lines: DataFrame, log: DataFrame, out_root: str, table: str = "commit_log"
) -> DataFrame:
    """Complete ``log`` with the commits that only the dump still holds, and write ``<table>_history``.

    Rows of ``log`` stay as they are (``source`` is ``log``).  Ids found only in the dump take the
    values of their last tuple (``source`` is ``dump``).  The dump's typed and quarantined tuples are
    written as :func:`dump_commit_log_ingest` writes them.
    """
    dump_commit_log_ingest(spark, lines, out_root, table)
    loaded = read_current(spark, f"{out_root.rstrip('/')}/{table}_dump_rows")
    missing = loaded.join(log.select("id"), "id", "left_anti")
    columns = COMMIT_LOG.fieldNames()
    history = log.select(*columns, F.lit("log").alias("source")).unionByName(
        dump.latest_dump_rows(missing).select(*columns, F.lit("dump").alias("source"))
    )
    return _write(spark, history, out_root, f"{table}_history")


def commit_versions(
    spark: SparkSession, lines: DataFrame, log: DataFrame, out_root: str, table: str = "commit_log"
) -> DataFrame:
    """Write ``<table>_versions``: the successive values of every id in the dumps and in ``log``, and return them.

    The dump's typed and quarantined tuples are written as :func:`dump_commit_log_ingest` writes them.
    """
    dump_commit_log_ingest(spark, lines, out_root, table)
    loaded = read_current(spark, f"{out_root.rstrip('/')}/{table}_dump_rows")
    return _write(spark, history.row_versions(loaded, log), out_root, f"{table}_versions")


# --- people ---------------------------------------------------------------------------------------


def contributor_identity_merge(spark: SparkSession, authors: DataFrame, commits: DataFrame, out_root: str) -> DataFrame:
    """Write ``author_persons``, the person of every author id, and return each person's totals."""
    persons = _write(spark, rollups.author_persons(authors), out_root, "author_persons")
    return rollups.contributor_identity_merge(persons, commits)
