"""Helpers of ``functions`` and ``operators``, and the file sources and sinks, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from commitscope.functions import (
    as_label,
    commit_month,
    days_between,
    extract_matches,
    in_half_open_range,
    message_contains,
    normalised_key,
    ratio,
    ratio_or_zero,
    row_label,
    status_is,
    two_decimals,
)
from commitscope.operators import relations as R
from commitscope.sources.sinks import read_current, replace_table, write_report


@pytest.fixture(scope="module")
def small(spark):
    # Made-up measures with NULLs and a repeated group.
    return spark.createDataFrame(
        [("a", 1, 10), ("a", None, 20), ("b", 3, None), (None, 4, 5)], "repo_name string, x bigint, y bigint"
    )


def test_ratios_round_half_up_and_handle_zero(spark):
    df = spark.createDataFrame([(1, 32), (2, 3), (5, 0), (None, 2), (-1, 8)], "a bigint, b bigint")
    got = [tuple(r) for r in df.select(ratio("a", "b"), ratio_or_zero("a", "b")).collect()]
    assert got == [(0.0313, 0.0313), (0.6667, 0.6667), (None, 0.0), (None, None), (-0.125, -0.125)]


def test_predicates_fold_case_but_keep_white_space(spark):
    df = spark.createDataFrame([("prefix",), ("HOTFIX",), ("merged ",), ("Merged",), (None,)], "t string")
    got = [tuple(r) for r in df.select(message_contains("t", "Fix"), status_is("t", "merged"), normalised_key("t")).collect()]
    assert got == [(True, False, "prefix"), (True, False, "hotfix"), (False, False, "merged"), (False, True, "merged"), (None, None, None)]


def test_date_helpers(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1, 23, 59), dt.datetime(2023, 1, 2, 0, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(days_between("a", "b"), commit_month("b"), in_half_open_range("a", "2023-01-01", "2023-01-02")).first()
    assert tuple(r) == (1, dt.date(2023, 1, 1), True)


def test_labels(spark):
    df = spark.createDataFrame([(7, 2.335, None)], "a bigint, b double, c bigint")
    r = df.select(row_label([("A", as_label("a")), ("B", two_decimals("b")), ("C", as_label("c"))])).first()[0]
    assert r == "A: 7<br>B: 2.34<br>C: n/a"


def test_extract_matches(spark):
    df = spark.createDataFrame([("(1,'a'),(2,'b')",)], "t string")
    assert df.select(extract_matches("t", r"\((\d+),", 1)).first()[0] == ["1", "2"]


def test_append_total_row_gives_zero_on_empty_input(small):
    with_total = R.append_total_row(small.select("repo_name", "y"), "repo_name", "Total", "y")
    assert with_total.where("repo_name = 'Total'").first()[1] == 35
    empty = R.append_total_row(small.select("repo_name", "y").limit(0), "repo_name", "Total", "y")
    assert [tuple(r) for r in empty.collect()] == [("Total", 0)]


def test_joins_to_key_sets(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    right = spark.createDataFrame([(1,), (1,), (3,)], "id bigint")
    assert [r[0] for r in R.keep_matching(left, "k", right, "id").collect()] == [1]
    assert sorted(R.drop_matching(left, "k", right, "id").collect(), key=str) == sorted(
        [left.collect()[1], left.collect()[2]], key=str
    )
    flags = {r.k: r.hit for r in R.flag_matching(left, "k", right, "id", "hit").collect()}
    assert flags == {1: True, 2: False, None: False}


def test_report_orders(small):
    assert [r.x for r in small.orderBy(*R.by_measure("y", ["repo_name"])).collect()] == [None, 1, 4, 3]
    assert [r.y for r in small.orderBy(*R.by_measure_within("repo_name", "x", ["y"])).collect()] == [5, 10, 20, None]
    assert [r.y for r in small.orderBy(*R.by_time("y")).collect()] == [None, 5, 10, 20]


@pytest.mark.parametrize("parts", [1, 7])
def test_global_row_number_is_dense_and_ordered(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(parts)
    numbered = R.global_row_number(df, [F.col("v").desc()], "n").collect()
    assert sorted(r.n for r in numbered) == list(range(1, 1001))
    assert all(r.n == 1000 - r.v for r in numbered)


@pytest.mark.parametrize("joined", ["true", "false"])
def test_kept_rows_are_numbered_as_they_lie(spark, joined):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, joined)
    df = spark.range(0, 1000).select(F.when(F.col("id") > 0, F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    kept = R.keep_sorted(df, R.by_measure("v"))
    try:
        numbered = R.global_row_number(kept, (), "n").collect()
        assert kept.rdd.getNumPartitions() == 1 if joined == "true" else kept.rdd.getNumPartitions() > 1
    finally:
        kept.unpersist()
        spark.conf.set(key, before)
    assert [(r.n, r.v) for r in numbered] == [*((i, 1000 - i) for i in range(1, 1000)), (1000, None)]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_reports_round_trip(spark, small, scratch, fmt):
    path = write_report(small, f"{scratch}/report-{fmt}", fmt)
    reader = spark.read.schema(small.schema)
    back = reader.option("header", "true").csv(path) if fmt == "csv" else reader.format(fmt).load(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, small.collect()), key=str)


def test_replace_table_publishes_versions(spark, small, scratch):
    root = f"{scratch}/replaced"
    replace_table(small, root)
    replace_table(small.limit(1), root)
    assert read_current(spark, root).count() == 1


def test_command_line_runs_a_query(spark, sf001, scratch):
    from commitscope.__main__ import main, query_names

    assert "contributor_scorecard" in query_names() and "commit_series" in query_names()
    out = f"{scratch}/cli-instability"
    assert main(["code_instability", sf001, out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    from commitscope import runs

    assert back.count() == runs.code_instability(spark, sf001).count()
