"""Queries without a SQL statement, checked against brute-force versions on small data."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from commitscope.operators import graph
from commitscope.operators.graph import bipartite_components
from commitscope import runs
from commitscope.plans import analytics, graphs
from tests.compare import duckdb_rows


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _components(pairs):
    """Components of repositories linked through shared left-hand keys."""
    uf = UnionFind()
    by_key = defaultdict(set)
    for key, repo in pairs:
        by_key[key].add(repo)
        uf.find(repo)
    for repos in by_key.values():
        repos = sorted(repos)
        for r in repos[1:]:
            uf.union(repos[0], r)
    groups = defaultdict(list)
    for r in uf.parent:
        groups[uf.find(r)].append(r)
    return {r: (min(g), len(g)) for g in groups.values() for r in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collaboration_components(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    _, pairs = duckdb_rows(
        source,
        "SELECT DISTINCT author_id, repository_id FROM git_commit WHERE author_id IS NOT NULL AND repository_id IS NOT NULL",
    )
    expected = _components(pairs)
    got = {r.repository_id: (r.component_id, r.component_size) for r in runs.repository_collaboration_components(spark, source).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fork_families(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    _, pairs = duckdb_rows(source, "SELECT DISTINCT sha, repository_id FROM git_commit WHERE repository_id IS NOT NULL")
    expected = {r: v for r, v in _components(pairs).items() if v[1] >= 2}
    got = {r.repository_id: (r.family_id, r.family_size) for r in runs.fork_families(spark, source).collect()}
    assert got == expected


def test_author_repository_rank_solves_the_equation(spark, sf001):
    _, edges = duckdb_rows(
        sf001,
        """SELECT author_id, repository_id, COUNT(*) FROM (SELECT DISTINCT id, author_id, repository_id FROM git_commit
           WHERE author_id IS NOT NULL AND repository_id IS NOT NULL) GROUP BY 1, 2""",
    )
    nodes = sorted({("author", a) for a, _, _ in edges} | {("repository", r) for _, r, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, r, c in edges:
        i, j = index[("author", a)], index[("repository", r)]
        w[i, j] = w[j, i] = c
    step = w / w.sum(axis=1, keepdims=True)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        rank = 0.15 / n + 0.85 * step.T @ rank
    got = {(r.kind, r.node_id): r.score for r in runs.author_repository_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for node, i in index.items():
        assert got[node] == pytest.approx(rank[i], rel=1e-3)


def test_approx_distinct_authors_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(
        sf001,
        "SELECT repository_id, COUNT(*), COUNT(DISTINCT author_id) FROM git_commit WHERE repository_id IS NOT NULL GROUP BY 1",
    )
    got = {r.repository_id: (r.commit_rows, r.approx_authors) for r in runs.approx_distinct_authors_per_repository(spark, sf001).collect()}
    assert set(got) == {r for r, _, _ in exact}
    for repo, rows, authors in exact:
        assert got[repo][0] == rows
        assert abs(got[repo][1] - authors) <= 0.05 * authors


def test_approx_quantiles_meet_the_rank_bound(spark, sf001):
    _, sizes = duckdb_rows(
        sf001,
        """SELECT repository_id, COALESCE(number_of_inserted_line, 0) + COALESCE(number_of_deleted_line, 0)
           + COALESCE(number_of_modified_line, 0) FROM (SELECT DISTINCT * FROM git_commit) WHERE repository_id IS NOT NULL""",
    )
    per_repo = defaultdict(list)
    for repo, size in sizes:
        per_repo[repo].append(size)
    got = runs.approx_commit_size_quantiles(spark, sf001).collect()
    assert {r.repository_id for r in got} == set(per_repo)
    for r in got:
        values = np.array(per_repo[r.repository_id])
        n = len(values)
        assert r.commits == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert (values < v).sum() <= (q + 0.01) * n
            assert (values <= v).sum() >= (q - 0.01) * n


def test_heavy_hitters(spark, sf001):
    _, counts = duckdb_rows(sf001, "SELECT author_id, COUNT(*) FROM git_commit GROUP BY 1")
    total = sum(c for _, c in counts)
    got = {r.author_id: r.est_rows for r in runs.approx_heavy_hitter_authors(spark, sf001).collect()}
    exact = {a: c for a, c in counts if a is not None}
    for a, c in exact.items():
        if c >= 0.01 * total:
            assert a in got
    for a, est in got.items():
        assert exact[a] >= 0.009 * total
        assert abs(est - exact[a]) <= 0.001 * total


def test_coding_sessions_split_at_more_than_two_hours(spark):
    # Made-up commits: one author across midnight, a gap of exactly two hours, and a repeated row.
    t = dt.datetime.fromisoformat
    rows = [
        (1, 1, 5, t("2023-01-01 23:00:00")),
        (2, 2, 5, t("2023-01-02 00:30:00")),
        (3, 1, 5, t("2023-01-02 02:30:00")),
        (3, 1, 5, t("2023-01-02 02:30:00")),
        (4, 1, 5, t("2023-01-02 04:30:01")),
        (5, 3, 6, t("2023-01-02 04:30:01")),
    ]
    commits = spark.createDataFrame(rows, "id bigint, repository_id bigint, author_id bigint, date timestamp_ntz")
    got = sorted(tuple(r) for r in analytics.coding_sessions(commits).collect())
    assert got == [
        (5, t("2023-01-01 23:00:00"), t("2023-01-02 02:30:00"), 3, 2),
        (5, t("2023-01-02 04:30:01"), t("2023-01-02 04:30:01"), 1, 1),
        (6, t("2023-01-02 04:30:01"), t("2023-01-02 04:30:01"), 1, 1),
    ]


def test_coding_sessions_chain_across_many_days(spark):
    # Made-up bot commits every 90 minutes for three days: one session.
    start = dt.datetime(2023, 3, 1)
    rows = [(i, 1, 7, start + dt.timedelta(minutes=90 * i)) for i in range(48)]
    commits = spark.createDataFrame(rows, "id bigint, repository_id bigint, author_id bigint, date timestamp_ntz")
    got = [tuple(r) for r in analytics.coding_sessions(commits).collect()]
    assert got == [(7, start, start + dt.timedelta(minutes=90 * 47), 48, 1)]


def test_graph_edges_never_pair_repositories(spark, sf001):
    plan = graphs.repository_collaboration_components(runs._t(spark, sf001, "git_commit"))._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan


def test_coding_sessions_with_many_commits_at_one_instant(spark):
    # Made-up commits: a bot stamps 500 commits with one unset-clock time, then works normally.
    t0 = dt.datetime(1970, 1, 1)
    rows = [(i, i % 3, 9, t0) for i in range(500)]
    rows += [(1000, 1, 9, dt.datetime(1970, 1, 1, 1, 59, 59)), (1001, 4, 9, dt.datetime(2023, 1, 1, 12, 0))]
    commits = spark.createDataFrame(rows, "id bigint, repository_id bigint, author_id bigint, date timestamp_ntz")
    got = sorted(tuple(r) for r in analytics.coding_sessions(commits).collect())
    assert got == [
        (9, t0, dt.datetime(1970, 1, 1, 1, 59, 59), 501, 3),
        (9, dt.datetime(2023, 1, 1, 12, 0), dt.datetime(2023, 1, 1, 12, 0), 1, 1),
    ]


def test_a_long_chain_is_one_component(spark):
    # Made-up edges: each author links two neighbours of a chain of 200 repositories.
    edges = spark.range(1, 200).selectExpr("explode(array(struct(id AS a, id AS r), struct(id AS a, id + 1 AS r))) AS e")
    labels = bipartite_components(edges.select("e.*"), "a", "r").collect()
    assert len(labels) == 200 and {row.component for row in labels} == {1}


def _plain_cores(pairs):
    """Core numbers by removing the node with the fewest links again and again."""
    links = defaultdict(set)
    for author, repository in pairs:
        links["author", author].add(("repository", repository))
        links["repository", repository].add(("author", author))
    counts, cores, reached = {node: len(near) for node, near in links.items()}, {}, 0
    while counts:
        node = min(counts, key=counts.get)
        reached = max(reached, counts.pop(node))
        cores[node] = reached
        for other in links[node]:
            if other in counts:
                counts[other] -= 1
    return {node: (len(links[node]), core) for node, core in cores.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cores_equal_a_plain_peeling(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    _, pairs = duckdb_rows(
        source,
        "SELECT DISTINCT author_id, repository_id FROM git_commit WHERE author_id IS NOT NULL AND repository_id IS NOT NULL",
    )
    got = {(r.kind, r.node_id): (r.links, r.core) for r in runs.core_contributors(spark, source).collect()}
    assert got == _plain_cores(pairs)


def test_pagerank_needs_damping_below_one(spark, sf001):
    with pytest.raises(ValueError, match="below 1"):
        graphs.author_repository_rank(runs._t(spark, sf001, "git_commit"), damping=1.0)


@pytest.fixture
def moves_per_table(spark, monkeypatch):
    """Runs a graph job on made-up edges without broadcasts; the most shuffles that any of its stored tables takes."""
    put, shuffles = graph._RunTables.put, []

    def counted(tables, df, *args):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return put(tables, df, *args)

    def most(job, *columns):
        edges = spark.range(60).selectExpr("id % 12 AS a", "id % 7 AS r", "id % 3 + 1 AS w").dropDuplicates(["a", "r"])
        job(edges.select(*columns), *columns).collect()
        return max(shuffles)

    monkeypatch.setattr(graph._RunTables, "put", counted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield most
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pagerank_and_components_leave_the_edges_in_place(moves_per_table):
    assert moves_per_table(graph.bipartite_pagerank, "a", "r", "w") <= 3
    assert moves_per_table(graph.bipartite_components, "a", "r") <= 6


def test_cores_leave_the_edges_in_place(moves_per_table):
    assert moves_per_table(graph.bipartite_cores, "a", "r") <= 6
