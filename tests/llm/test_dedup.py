"""Exact and near duplicates against direct comparison of all texts."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from commitscope.llm import near_dedup
from commitscope.llm.components import smallest_reachable
from commitscope.llm.exact_dedup import duplicate_groups
from commitscope.llm.near_dedup import link_sets, near_duplicates
from commitscope.llm.selection import dissimilar_documents, distinct_documents

UPPER = {c: c + 32 for c in range(65, 91)}


def _components(ids, linked):
    """Smallest id reachable from each id over all linked pairs."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found


def _shingles(text):
    words = (text or "").encode().translate(bytes(UPPER.get(i, i) for i in range(256))).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _edited_texts(seed=3):
    """Made-up texts with copies that differ in a few words, around the similarity bound."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([6, 40, 120]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_exact_groups_match_direct_grouping(make_documents, odd_texts):
    texts = odd_texts + ["copy"] * 40
    by_text = {}
    for i, t in enumerate(texts):
        by_text.setdefault((t or "").translate(UPPER), []).append(i)
    for row in duplicate_groups(make_documents(texts)).collect():
        text = (texts[row["doc_id"]] or "").translate(UPPER)
        ids = by_text[text]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), row["doc_id"] == max(ids))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_groups_with_null_and_repeated_ids(make_documents):
    rows = duplicate_groups(make_documents(["a", "A", "a", "b"], ids=[None, 5, 5, None])).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in rows) == [
        ("5", "5", 3, True), ("5", "5", 3, True), ("None", "5", 3, False), ("None", "None", 1, True),
    ]
    left = distinct_documents(make_documents(["a", "A", "a", "b"], ids=[1, 5, 5, 6]))
    assert left.columns == ["doc_id", "text", "source", "id", "size"]
    assert {r["doc_id"] for r in left.collect()} == {5, 6}


def test_empty_table(make_documents):
    empty = make_documents(["a"]).where("false")
    assert duplicate_groups(empty).count() == near_duplicates(empty).count() == 0


def test_near_duplicates_match_all_pairs(make_documents, odd_texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 4)
    texts = odd_texts + _edited_texts()
    sets = [_shingles(t) for t in texts]
    linked = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    expected = _components(range(len(texts)), linked)
    assert 20 < len({v for v in expected.values()}) < len(texts)
    for row in near_duplicates(make_documents(texts)).collect():
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), expected[i], expected[i] == i)
    assert {r["doc_id"] for r in dissimilar_documents(make_documents(texts)).collect()} == set(expected.values())


def test_sketching_leaves_no_words_in_memory():
    # Made-up words, all different.
    texts = [" ".join(f"w{i}" for i in range(start, start + 1000)) for start in range(0, 50_000, 1000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    sizes = [n for found in near_dedup._sketches(5, 8)(iter([batch])) for n in found.column("n_shingles").to_pylist()]
    left, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [996] * 50 and left < 1_000_000


def test_links_span_the_same_groups_as_all_pairs():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, rng.integers(0, 50)).astype(np.uint64)) for _ in range(80)]
    whole = [set(s.tolist()) for s in sets]
    pairs = [(i, j) for i in range(80) for j in range(i) if whole[i] and 100 * len(whole[i] & whole[j]) >= 40 * len(whole[i] | whole[j])]
    assert _components(range(80), link_sets(sets, 0.4)) == _components(range(80), pairs)


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (141, 100)]
    found = smallest_reachable(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    expected = _components({x for e in edges[:-2] + edges[-1:] for x in e}, edges[:-2] + edges[-1:])
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)
