"""Stored totals, sketches, the message index, commit links and row versions against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from commitscope import runs
from commitscope.plans import incremental, links, metrics, search
from commitscope.schemas import GIT_COMMIT
from commitscope.sources.sinks import read_current
from tests import fixtures
from tests.compare import same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_scorecard_equals_a_full_run_after_every_batch(spark, scratch):
    t = fixtures.tables(spark)
    commits = t["git_commit"].unionByName(t["git_commit"].where("id IN (1, 5)"))
    root = f"{scratch}/incremental-scorecard"
    batches = [commits.where("id < 3"), commits.where("id >= 3 AND id < 7"), commits.where("id >= 7"), commits.where("false")]
    # The second repository and an author turn up only after their commits.
    repos, authors = t["repository"].where("id != 2"), t["git_author"].where("id != 11")
    seen = None
    for number, batch in enumerate(batches):
        if number == 2:
            repos, authors = t["repository"], t["git_author"].withColumn("name", F.upper("name"))
        got = incremental.add_commit_batch(spark, f"b{number}", batch, repos, authors, root)
        seen = batch if seen is None else seen.unionByName(batch)
        ok, why = same_rows(rows(got), rows(metrics.contributor_scorecard(repos, seen, authors)))
        assert ok, why
    # A batch that comes again is not read: this table would fail to be.
    unreadable = spark.read.schema(GIT_COMMIT).parquet(root).where(F.raise_error(F.lit("read again")).isNotNull())
    again = incremental.add_commit_batch(spark, "b1", unreadable, repos, authors, root)
    ok, why = same_rows(rows(again), rows(metrics.contributor_scorecard(repos, seen, authors)))
    assert ok, why
    assert len(rows(read_current(spark, f"{root}/contributor_scorecard"))) == again.count()


def test_unfinished_totals_are_ignored(spark, scratch):
    t = fixtures.tables(spark)
    root = f"{scratch}/stopped-scorecard"
    args = (t["repository"], t["git_author"], root)
    first, second = t["git_commit"].where("id < 4"), t["git_commit"].where("id >= 4")
    incremental.add_commit_batch(spark, "a", first, *args)
    # What a run leaves that stops after writing its totals: no completion marker.
    metrics.repo_author_stats(second).write.parquet(f"{root}/scorecard_totals/_versions/v=000002/totals")
    got = incremental.add_commit_batch(spark, "b", second, *args)
    ok, why = same_rows(rows(got), rows(metrics.contributor_scorecard(t["repository"], t["git_commit"], t["git_author"])))
    assert ok, why


def test_author_sketches_answer_any_period(spark, scratch, data_root):
    commits = runs._t(spark, f"{data_root}/sf0.1", "git_commit")
    root = f"{scratch}/author-days"
    late = F.pmod("id", F.lit(3)) == 0
    for part in (commits.where(~late), commits.where(late), commits.where("id < 9000")):
        incremental.add_author_days(part, root)
    for start, end in (("2023-01-01", "2024-06-01"), ("1960-01-01", "2040-01-01"), ("2022-02-02", "2022-02-03")):
        inside = commits.where((F.col("date") >= start) & (F.col("date") < end))
        exact = dict(rows(inside.where("repository_id IS NOT NULL").groupBy("repository_id").agg(F.count_distinct("author_id"))))
        exact[None] = inside.agg(F.count_distinct("author_id")).first()[0]
        found = rows(incremental.authors_in_period(spark, root, start, end))
        assert len(found) == len(exact) and dict(found).keys() == exact.keys()
        assert all(abs(n - exact[repository]) <= 0.05 * exact[repository] for repository, n in found)
    assert rows(incremental.authors_in_period(spark, root, "1900-01-01", "1900-01-02")) == [(None, 0.0)]


def test_nearest_commit_equals_a_full_search(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 3, 30)

    def moment():
        return rng.choice([None] + [start + dt.timedelta(hours=rng.randrange(150), microseconds=rng.choice([0, 0, 250_000]))] * 9)

    def key():
        return rng.choice([None, 1, 1, 1, 2])

    log = [(i, key(), key(), moment()) for i in range(250)]
    git = [(i, key(), key(), moment()) for i in range(300)]
    columns = "id bigint, repository_id bigint, author_id bigint, date timestamp_ntz"
    tables = spark.createDataFrame(log, columns), spark.createDataFrame(git + git[:40], columns).repartition(3)
    for limit in (0, 5, 24, 1000.5):
        expected = []
        for id_, *person, at in log:
            near = [
                (abs(other - at), other, git_id)
                for git_id, *owner, other in git
                if None not in (*person, at, other) and owner == person and abs(other - at) <= dt.timedelta(hours=limit)
            ]
            _, other, git_id = min(near, default=(None, None, None))
            expected.append((id_, git_id, None if other is None else (other - at).total_seconds()))
        ok, why = same_rows(rows(links.nearest_git_commit(*tables, limit_hours=limit)), expected)
        assert ok, why


@pytest.fixture(scope="module")
def messages():
    """Made-up messages: other cases and scripts, signs, ends of text, long, empty and missing ones."""
    texts = [
        "Fix login", "HOTFIX: prefix", "", None, "fi", "x", "a%b_c", "ends with fi", "naïve café 漢字", "İstanbul ΟΔΟΣ",
        "line\nbreak\tfix", "🙂🙂 emoji", "w " * 30_000 + "needle", "aaaa", "fixfixfix", "FEATURE",
    ]
    return list(enumerate(texts))


def test_index_search_equals_a_scan(spark, scratch, messages):
    root = f"{scratch}/message-index"
    table = spark.createDataFrame(messages, "id bigint, msg string")
    words = ["fix", "FIX", "fi", "x", "", "%", "_c", "é 漢", "🙂", "🙂 e", "needle", "aaaa", "aaaaa", "\n", "οδος", "prefixes", "fix"]
    for part in (table.where("id < 9"), table.where("id >= 5"), table):
        search.index_messages(part, root)
    found = search.search_messages(spark, root, words)
    assert found.columns == ["word", "id", "msg"]
    expected = [
        (word, *row) for word in dict.fromkeys(words) for row in rows(table.where(F.lower("msg").contains(F.lower(F.lit(word)))))
    ]
    assert sorted(rows(found)) == sorted(expected)
    assert search.search_messages(spark, root, ["no such words"]).count() == 0


def test_index_stores_a_triple_once_for_a_group_of_messages(spark, scratch):
    root = f"{scratch}/grouped-index"
    search.index_messages(spark.range(20_000).selectExpr("id", "'abcdef' AS msg"), root)
    groups = spark.read.parquet(f"{root}/messages").select("slot", "group").distinct().count()
    assert groups < 2_000
    assert spark.read.parquet(f"{root}/triples").count() == 6 * groups


def test_versions_have_no_gaps(spark, sf001):
    found = runs.commit_versions(spark, sf001).collect()
    for _, versions in groupby(sorted(found, key=lambda r: (r.id, r.version)), key=lambda r: r.id):
        versions = list(versions)
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        assert [v.to_source for v in versions] == [v.from_source for v in versions[1:]] + [None]
    assert sum(r.is_current for r in found) == runs._t(spark, sf001, "commit_log").count()
