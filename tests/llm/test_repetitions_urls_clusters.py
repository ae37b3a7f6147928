"""Repetitions, URL verdicts and clusters against plain computations on small odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from commitscope.llm.clustering import CentroidLists, centroid_clusters
from commitscope.llm.grammar import Grammar, common_extensions
from commitscope.llm.periodic_runs import periodic_runs
from commitscope.llm.queries import repetition_digests
from commitscope.llm.url_filter import fit_url_model, judge_urls, labelled_urls


def _plain_runs(words, least_words=6, least_repeats=4):
    """Every period's stretches of equal words, each with its smallest period."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least_words, least_repeats * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def _repetitive_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([0, 3, 6, 40, 150]))]
        if words and rng.random() < 0.6:
            at = rng.randrange(len(words))
            period = 1 + (len(words) - at) // rng.choice([3, 4, 5, 9])
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        yield rng.choice([" ", "  ", "\n"]).join(words)


def test_runs_equal_a_plain_search(make_documents, odd_texts):
    texts = [*odd_texts[:12], "ab " * 4000, "a b c " * 1500 + "x", *_repetitive_texts(3, 300)]
    found = {r["doc_id"]: r for r in periodic_runs(make_documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        words = [word.decode() for word in words]
        expected = _plain_runs(words) if len(words) < 3000 else [(0, len(words) - words.count("x"), 1 if "ab" in words else 3)]
        assert [tuple(run) for run in found[i]["runs"]] == expected, text
        assert found[i]["collapsed"] == _plain_collapsed(words, expected)


def test_run_limits_can_be_changed(make_documents):
    documents = make_documents(["a a a a", "b c b c b c b c b c b c"])
    found = {r["doc_id"]: len(r["runs"]) for r in periodic_runs(documents, least_words=4, least_repeats=7).collect()}
    assert found == {0: 0, 1: 0}
    assert {r["doc_id"]: len(r["runs"]) for r in periodic_runs(documents, least_words=4).collect()} == {0: 1, 1: 1}
    with pytest.raises(ValueError, match="at least 4"):
        periodic_runs(documents, least_repeats=3)
    assert periodic_runs(documents.where("false")).count() == 0


def test_repetition_digests_pick_the_strongest_run(make_documents):
    # The second text has two equally strong runs; the first of them counts.
    texts = ["x y x y x y x y z", "a a a a a a q b b b b b b", None, "plain"]
    rows = {r["doc_id"]: r for r in repetition_digests(make_documents(texts)).collect()}
    assert tuple(rows[0])[1:6] == (1, 0, 8, 2, 4000)
    assert tuple(rows[1])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"0,6,1\n7,6,1\n").hexdigest()
    assert rows[1]["collapsed_sha256"] == hashlib.sha256(b"a q b").hexdigest()
    assert rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_grammar_finds_common_extensions():
    rng = np.random.default_rng(5)
    for letters in (1, 2, 4):
        body = np.tile(rng.integers(0, letters, 60), 5)
        sequence = np.concatenate([[-1], body, [-2]])
        x, y = rng.integers(1, len(body), (2, 400))
        x, y = x[x != y], y[x != y]
        grammar = Grammar(sequence)
        found = common_extensions(grammar.levels, grammar.top, x, y)
        for a, b, length in zip(x, y, found):
            assert (sequence[a : a + length] == sequence[b : b + length]).all() and sequence[a + length] != sequence[b + length]


@pytest.fixture(scope="module")
def url_model(spark):
    return fit_url_model(labelled_urls(spark))


def test_longest_rule_decides(spark, url_model):
    urls = [
        (1, "HTTP://News.Example.NET/en/a?b#c", "news.example.net", "/en/a", "example.net/en/", "allow"),
        (2, "http://example.net/fr", "example.net", "/fr", "net/", "block"),
        (3, "http://notexample.com/de/1", "notexample.com", "/de/1", None, None),
        (4, "https://example.com/de/x", "example.com", "/de/x", "example.com/de/", "block"),
        (5, "x://a://b/fr", "a:", "//b/fr", None, None),
        (6, "http://a.net?q=/", "a.net", "", None, None),
        (7, None, "", "", None, None),
        (8, "no scheme.net/", "", "", None, None),
        (8, "http://É.org/fr/" + "long" * 50_000, "É.org", "/fr/" + "long" * 50_000, "org/fr/", "allow"),
        (None, "", "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u, *_ in urls], "page_id bigint, url string, host string, id string")
    judged = judge_urls(pages, url_model, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"])
    found = {(r["page_id"], r["host"]): r for r in judged.collect()}
    assert len(found) == len(urls)
    for id_, _, host, path, rule, verdict in urls:
        row = found[id_, host]
        assert (row["path"], row["rule"]) == (path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] == ("block" if row["unwanted"] >= 0.5 else "allow")
    assert judge_urls(pages.where("false"), url_model).count() == 0


def test_unseen_hosts_are_told_apart(spark, url_model):
    # Made-up hosts that the labelled table does not hold.
    unwanted = ["mega-casino-club", "poker-night-bonus", "viagra-discount", "xxx-cams-live", "sports-betting24", "popup-ads-media"]
    wanted = ["village-library", "weather-today", "physics-college", "folk-museum", "garden-club", "python-notes"]
    rows = [(i, f"https://www.{host}.example.org/en/{i}") for i, host in enumerate(unwanted + wanted)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), url_model).collect()
    right = sum((r["verdict"] == "block") == (r["page_id"] < len(unwanted)) for r in judged)
    assert right >= 11


def _plain_clusters(vectors, clusters, rounds, seed=3):
    """Clusters by measuring every distance, in whole numbers of any size."""
    points = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    drawn = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [points[i] for i in drawn[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        label = {i: nearest(p)[1] for i, p in points.items()}
        for k in set(label.values()):
            own = [points[i] for i in points if label[i] == k]
            centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: nearest(p)[::-1] for i, p in points.items()}, centroids


def test_clusters_equal_a_plain_computation(spark):
    rng = random.Random(8)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(4)]
    good = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(300)]
    good += [(i, [0.5] * 6) for i in range(300, 340)] + [(400, [0.0] * 6), (401, [-1000.5] + [0.25] * 5)]
    odd = [None, [], [1.0], [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [1e300] * 6]
    rows = [(i, v, 1, 2) for i, v in good] + [(900 + i, v, 1, 2) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cluster int, id int").repartition(4)
    members, centroids = centroid_clusters(vectors, length=6, clusters=5, rounds=4)
    expected, expected_centroids = _plain_clusters(good, 5, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in members.collect()} == expected
    assert centroids == expected_centroids
    few = centroid_clusters(vectors.where("vec_id < 2"), length=6, clusters=5, rounds=2)
    assert few.members.count() == len(few.centroids) == 2
    none = centroid_clusters(vectors.where("false"), length=6)
    assert none.members.count() == 0 and none.centroids == []


def test_list_walk_finds_the_nearest_and_breaks_ties():
    rng = np.random.default_rng(1)
    for dimensions in (1, 2, 9):
        centroids = rng.integers(-5, 5, (12, dimensions))
        points = rng.integers(-6, 6, (500, dimensions))
        distance = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        label, best = CentroidLists(centroids.tolist()).nearest(points)
        assert (label == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()
