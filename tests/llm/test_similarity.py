"""Joins of similar texts and vectors against a comparison of all pairs, and exact copies. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import vector_dedup
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.digest_index import DigestIndex, drop_copies
from ledgerlake.llm.ngram_join import drop_similar, join_similar
from ledgerlake.llm.vector_dedup import hadamard, link_vectors
from ledgerlake.session import new_work_path


def groups(ids, linked):
    """Smallest id reachable from each position."""
    label = list(range(len(ids)))
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if linked(i, j) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return [min((ids[j] for j in range(len(ids)) if label[j] == label[i] and ids[j] is not None), default=None) for i in range(len(ids))]


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    word = lambda: "".join(random.choices("abcdeé", k=3))
    passage = " ".join(word() for _ in range(60))
    out = [None, "", " \t\n", "One two", "one  TWO", "one two three"]
    for _ in range(12):
        base = [word() for _ in range(random.choice([5, 30, 120, 400]))]
        for edits in (0, 0, 1, 2, 6):
            copy = list(base)
            for _ in range(edits):
                copy[random.randrange(len(copy))] = word()
            out.append(" ".join(copy) + (f"\n{passage}" if random.random() < 0.5 else ""))
    return out


def test_shingle_groups_equal_all_pairs(spark, texts):
    ids = [None, *range(100, 99 + len(texts))]
    sets = [shingles(t, 4) for t in texts]
    want = groups(ids, lambda i, j: sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, grams string, set_key int").repartition(3)
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in join_similar(docs).collect()}
    assert got == {(i, len(s), w) for i, s, w in zip(ids, sets, want)}
    kept = drop_similar(docs, percent=85, n=4)
    blank = sum(not s for s in sets)
    assert kept.columns == docs.columns and kept.count() == len({w for w, s in zip(want, sets) if s}) + blank


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert join_similar(docs).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert DigestIndex(spark, new_work_path(spark, "digests")).add(docs).count() == 0


@pytest.mark.parametrize("block", [vector_dedup.ROWS, 4])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "ROWS", block)  # small blocks split the buckets
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 24))
    x = np.concatenate([base, base[:10] + rng.normal(0, 0.15, (10, 24)), base[:5] * 3, base[:20] + rng.normal(0, 0.25, (20, 24))])
    odd = [None, [], [0.0] * 24, [1.0] * 23 + [None], [1.0] * 23 + [float("nan")], [1e300] * 24]
    vectors = [*x.tolist(), *odd]
    ids = list(range(len(vectors)))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = groups(ids, lambda i, j: i < len(x) and j < len(x) and near[i, j])
    df = spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, embedding array<double>").repartition(3)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(df).collect()}
    assert got == {i: (int(near[i].sum()) - 1 if i < len(x) else 0, want[i], want[i] == i) for i in ids}


def test_hadamard_keeps_lengths():
    x = np.random.default_rng(2).normal(size=(5, 16))
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1)) and np.allclose(hadamard(hadamard(x)), x)


def test_components_of_a_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("x"), (F.col("id") + 1).alias("y")).union(spark.createDataFrame([(100, 101)], "x long, y long"))
    got = {r["node"]: r["component"] for r in connected_components(edges, "x", "y").collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_digest_index_over_two_batches(spark):
    path = new_work_path(spark, "digests")
    schema = "doc_id long, text string, digest int"
    first = spark.createDataFrame([(1, "a", 0), (2, "a", 0), (3, None, 0), (4, "", 0), (5, "b", 0), (5, "b", 0)], schema)
    got = sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in DigestIndex(spark, path).add(first).collect())
    assert got == [(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 2, False), (5, 5, 2, True)]
    second = spark.createDataFrame([(9, "a", 1), (8, "c", 1), (8, "c", 1), (None, "d", 1)], schema)
    kept = drop_copies(second, DigestIndex(spark, path))
    assert sorted(map(tuple, kept.collect()), key=str) == [(8, "c", 1), (None, "d", 1)]
    assert DigestIndex(spark, path).read().count() == 5
