"""Mixing, archives, shards, toxicity and vectors against plain computations on small rows."""

from __future__ import annotations

import gzip
import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from commitscope.llm import vectors, warc
from commitscope.llm.hot_keys import look_up
from commitscope.llm.mixing import mix_plan
from commitscope.llm.selection import clean_documents, mixed_documents
from commitscope.llm.sharding import balanced_shards
from commitscope.llm.storage import open_folder
from commitscope.llm.toxicity import fit_ordinal, fit_severity, severity
from commitscope.llm.vectors import similar_vectors


def _plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    """Share by weight, stop full sources at twice their size, and repeat with the rest."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / open_weight for s in sizes}
        more = {s for s in sizes if s not in full and target[s] > 2 * sizes[s]}
        if not more:
            return target
        full |= more


def test_mix_takes_each_sources_target(make_documents):
    rng = random.Random(2)
    sources = [rng.choice(["hot"] * 6 + ["b", "é", "z", None]) for _ in range(600)]
    texts = [None if i % 97 == 0 else " ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(60))) for i in range(600)]
    documents = make_documents(texts, sources=sources)
    plan = {r["doc_id"]: r for r in mix_plan(documents).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text in enumerate(texts):
        assert plan[i]["size"] == len((text or "").split())
        assert plan[i]["taken"] == plan[i]["repeats"] * plan[i]["size"] <= 2 * plan[i]["size"]
        sizes[sources[i]] += plan[i]["size"]
        taken[sources[i]] += plan[i]["taken"]
    target = _plain_targets(sizes)
    for i, source in enumerate(sources):
        assert plan[i]["source_size"] == sizes[source]
        assert math.isclose(plan[i]["target"], target[source])
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    assert {r["doc_id"]: r["repeats"] for r in mix_plan(documents.repartition(5)).collect()} == {i: plan[i]["repeats"] for i in plan}
    assert mixed_documents(documents).count() == sum(r["repeats"] for r in plan.values())
    assert mix_plan(documents.where("false")).count() == 0


def test_better_documents_are_sampled_more_often(make_documents):
    varied = [" ".join(f"v{i}x{k}" for k in range(40)) for i in range(300)]
    texts = varied + [" ".join(["same"] * 40)] * 300
    plan = mix_plan(make_documents(texts), share=0.5).collect()
    good = sum(r["repeats"] for r in plan if r["doc_id"] < 300)
    assert good > 250 and abs(sum(r["taken"] for r in plan) - 12_000) <= 40


def test_archives_return_every_payload(spark):
    rng = random.Random(1)
    noise = "".join(chr(rng.randrange(32, 1200)) for _ in range(9000))
    payloads = [None, "", "short", "short", "r" * 1000, "r" * 1000, "r" * 999, "r" * 999, noise, noise, noise, "\r\n\r\nWARC/1.1\r\n"]
    rows = [(i * 5 - 10, None if i == 3 else f"http://example.org/{i}\r\nX: y", p, "extra") for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(2)
    records = warc.archive_records(pages, "page_id", "url", "html")
    folder, segments = warc.write_archives(records, chunk_bytes=1000, segment_bytes=2000)
    chunks = defaultdict(list)
    for row in warc.read_archives(folder, segments, chunk_bytes=1000).collect():
        chunks[row["record_id"]].append(row)
    largest = {p: rows[i][0] for i, p in enumerate(payloads) if p and len(p.encode()) >= 1000}
    for id_, _, payload, _ in rows:
        found = sorted(chunks[id_], key=lambda r: r["chunk"])
        data = (payload or "").encode()
        refers_to = largest.get(payload, id_)
        assert found[-1]["last"] and found[-1]["payload_bytes"] == len(data)
        assert found[-1]["digest"] == hashlib.sha1(data).digest()
        if refers_to == id_:
            assert found[-1]["record_type"] == "response" and b"".join(r["data"] for r in found) == data
            assert all(len(r["data"]) <= 1000 for r in found)
        else:
            assert (found[-1]["record_type"], found[-1]["refers_to"]) == ("revisit", refers_to)
    file_system, path = open_folder(folder)
    files = file_system.get_file_info(fs.FileSelector(path))
    text = b"".join(gzip.decompress(file_system.open_input_file(f.path).read()) for f in files)
    assert text.count(b"\r\nWARC-Record-ID: ") == len(rows)


def test_shards_are_even_and_numbered(make_documents, odd_texts):
    rng = random.Random(4)
    texts = odd_texts[:12] + ["hot text"] * 900 + ["y" * rng.randrange(400) for _ in range(2000)]
    rows = balanced_shards(make_documents(texts)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1 for r in rows)
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert set(shards) == set(range(16)) and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    assert balanced_shards(make_documents(["a"]).where("false")).count() == 0


def test_equal_texts_share_a_shard_while_there_is_room(make_documents):
    rng = random.Random(5)
    # Made-up sizes: forty copies that fill a ninth of a shard, a group of nine tenths of one, and one of three shards.
    texts = ["c" * 108] * 40 + ["d" * 99] * 350 + ["e" * 49] * 2400 + ["y" * rng.randrange(700) for _ in range(1400)]
    rows = balanced_shards(make_documents(texts)).collect()
    shards, sizes = defaultdict(set), defaultdict(int)
    for row in rows:
        shards[texts[row["doc_id"]]].add(row["shard"])
        sizes[row["shard"]] += row["size"]
    assert len(shards["c" * 108]) == len(shards["d" * 99]) == 1 < len(shards["e" * 49])
    assert max(sizes.values()) < 1.02 * min(sizes.values()) and len(rows) == len(texts)


def _labelled(n, seed):
    """Made-up sentences in which two invented words, 'grobnar' and 'vexilk...', stand for insults."""
    rng = random.Random(seed)
    texts, grades = [], []
    for i in range(n):
        words = [f"plain{rng.randrange(300)}" for _ in range(60)]
        grade = rng.choice([0, 0, 0, 1, 2])
        if grade:
            words[5] = f"vexilk{rng.randrange(50)}"
        if grade == 2:
            words[7] = words[9] = "Grobnar,"
        texts.append(" ".join(words))
        grades.append(grade)
    return texts, grades


def test_severity_is_learned_on_other_documents(spark, make_documents):
    texts, grades = _labelled(900, 1)
    labels = spark.createDataFrame([*enumerate(grades), (None, 1), (3000, None)], "doc_id bigint, grade int")
    model = fit_severity(make_documents(texts), labels, sample_per_grade=150)
    assert model.cuts == sorted(model.cuts, reverse=True) and len(model.cuts) == 2
    unseen, truth = _labelled(300, 2)
    found = {r["doc_id"]: r for r in severity(make_documents(unseen), model).collect()}
    assert np.mean([found[i]["toxic"] == (g > 0) for i, g in enumerate(truth)]) > 0.98
    assert np.mean([abs(found[i]["severity"] - g) < 0.5 for i, g in enumerate(truth)]) > 0.95
    left = clean_documents(make_documents([None, "", *unseen]), model)
    assert left.columns == ["doc_id", "text", "source", "id", "size"] and 150 < left.count() < 200


def test_severity_without_two_grades(spark, make_documents):
    documents = make_documents(["a", None])
    for rows, expected in (([], 0.0), ([(0, 0)], 0.0), ([(0, 2)], 2.0)):
        model = fit_severity(documents, spark.createDataFrame(rows, "doc_id bigint, grade int"))
        assert [r["severity"] for r in severity(documents, model).collect()] == pytest.approx([expected] * 2)


def test_severity_tells_long_words_apart_and_limits_features_on_request(spark, make_documents):
    """Made-up words that differ only in their last letter decide the grade."""
    stem = "q" * 60
    documents = make_documents([f"plain text {stem}{'x' if i % 2 else 'y'}" for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, grade int")
    model = fit_severity(documents, labels, most_features=None)
    assert set(model.weights) == {f"={stem}x", f"={stem}y"}
    assert all(r["toxic"] == (r["doc_id"] % 2 == 1) for r in severity(documents, model).collect())
    assert len(fit_severity(documents, labels, most_features=1).weights) == 1


def test_ordinal_fit_recovers_weights_and_cuts():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2, (20_000, 2)).astype(float)
    latent = x @ [2.0, -1.0] + rng.logistic(size=len(x))
    grades = (latent > 0.5).astype(int) + (latent > 2.0)
    rows, columns = np.nonzero(x)
    weights, cuts = fit_ordinal(grades, np.ones(len(x)), rows, columns, np.ones(len(rows)), 2, steps=800)
    assert np.allclose(weights, [2.0, -1.0], atol=0.12) and np.allclose(cuts, [-0.5, -2.0], atol=0.12)


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 30)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((12, 16))
    good = np.vstack([centres[i % 12] * rng.uniform(0.1, 9) + rng.standard_normal(16) * (0.2 + i % 3 * 0.1) for i in range(200)])
    good = np.vstack([good, np.tile(good[:1], (90, 1)), rng.standard_normal((100, 16))])
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 15 + [None], [1.0] * 5]
    table = spark.createDataFrame([*enumerate(good.tolist()), *((1000 + i, v) for i, v in enumerate(bad))], "vec_id bigint, embedding array<double>")
    units = good / np.linalg.norm(good, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    component = np.arange(len(good))
    for _ in range(len(good)):
        component = np.minimum(component, np.where(near, component[None, :], len(good)).min(axis=1))
    rows = {r["vec_id"]: r for r in similar_vectors(table.repartition(4)).collect()}
    assert len(rows) == len(good) + len(bad) and near.any()
    for i in range(len(good)):
        assert (rows[i]["n_links"], rows[i]["component_id"]) == (near[i].sum(), component[i])
    assert all((rows[1000 + i]["n_links"], rows[1000 + i]["kept"]) == (0, True) for i in range(len(bad)))


def test_links_are_found_among_many_close_vectors(spark, monkeypatch):
    """One topic whose vectors all lie just below the limit hides no pair above it."""
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 1500)
    rng = np.random.default_rng(5)
    pairs, size, parts = 300, 8000, 128
    topic, own, other = (rng.standard_normal(shape) / parts**0.5 for shape in (parts, (size, parts), (pairs, parts)))
    own[-pairs:] = 0.6 * own[:pairs] + 0.8 * other
    table = 0.9**0.5 * topic / np.linalg.norm(topic) + 0.1**0.5 * own
    units = table / np.linalg.norm(table, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    assert near[np.arange(pairs), np.arange(size - pairs, size)].sum() > 0.8 * pairs and near.sum() < size
    rows = similar_vectors(spark.createDataFrame([*enumerate(table.tolist())], "vec_id bigint, embedding array<double>"))
    assert {r["vec_id"]: r["n_links"] for r in rows.collect()} == dict(enumerate(near.sum(axis=1).tolist()))


def test_vectors_of_empty_tables_and_repeated_ids(spark):
    columns = "vec_id bigint, embedding array<float>, id int, component string"
    assert similar_vectors(spark.createDataFrame([], columns)).collect() == []
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [0.0, 1.0]), (2, [2.0, 0.0]), (None, [1.0, 0.0]), (4, [0.0, 1.0])]
    found = similar_vectors(spark.createDataFrame([(*row, 0, "x") for row in rows], columns)).collect()
    assert len(found) == len(rows)
    assert len({tuple(row) for row in found if row["vec_id"] == 2}) == 1
    assert {row["vec_id"]: row["component_id"] for row in found} == {None: None, 1: 1, 2: 1, 4: 1}


def test_frequent_keys_keep_all_their_rows(spark):
    rows = spark.createDataFrame([(i, None if i % 50 == 0 else 0 if i % 3 == 0 else i) for i in range(3000)], "id bigint, key bigint")
    groups = rows.dropna().groupBy("key").agg(F.count("*").alias("n"))
    found = {row["id"]: row["n"] for row in look_up(rows, groups, "key", "n", 3000).collect()}
    assert found == {i: 980 if i % 3 == 0 else 1 for i in range(3000) if i % 50}
