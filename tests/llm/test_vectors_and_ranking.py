"""Whitened vectors and ranked documents against plain Python on small, odd rows. All texts here are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import ranked_search, whitening


def test_eigenvectors_are_exact_in_few_passes():
    rng = np.random.default_rng(5)
    for size, twins in ((1, 1), (3, 1), (60, 1), (90, 6)):
        rotation, _ = np.linalg.qr(rng.standard_normal((size, size)))
        values = np.sort(rng.uniform(50, 100, size))[::-1]
        values[:twins] = values[0]
        matrix = rotation * values @ rotation.T
        passes = []
        found, vectors = whitening.largest_components(lambda x: passes.append(1) or matrix @ x, size, 4)
        assert np.allclose(found, values[:4], rtol=1e-12)
        assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-9
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12) and len(passes) < 200


def test_the_inner_solver_solves():
    rng = np.random.default_rng(6)
    matrix = rng.standard_normal((12, 12))
    matrix, right = matrix + matrix.T, rng.standard_normal((12, 3))
    right[:, 1] = 0
    assert np.allclose(matrix @ whitening.minimum_residual(lambda x: matrix @ x, right, 30), right)


def vectors_of(rows):
    return [(i, [float(c) for c in v] if v is not None else None, 1, 2.0) for i, v in rows]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(7)
    sound = list(enumerate(rng.standard_normal((300, 6)) @ np.diag([5, 3, 2, 1.5, 1, 0.5])))
    odd = [(900, None), (901, [1, 2, float("nan"), 0, 0, 0]), (902, [float("inf")] + [0] * 5), (903, [])]
    again = [(904, sound[3][1]), sound[3], (None, sound[5][1])]
    df = spark.createDataFrame(vectors_of(sound + odd + again), "vec_id long, embedding array<double>, n int, component double")
    found = whitening.whiten(df).collect()
    x = np.floor(256 * np.array([v for _, v in sound]))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 4 * 303 and {r["n"] for r in found} == {300}
    assert all(r["identity_error"] < 1e-10 for r in found)
    signs = {}
    for r in found:
        i = {904: 3, None: 5}.get(r["vec_id"], r["vec_id"])
        c = r["component"] - 1
        expected = (x[i] - x.mean(axis=0)) @ vectors[:, c] / np.sqrt(values[c])
        signs.setdefault(c, np.sign(expected * r["whitened"]))
        assert r["whitened"] == pytest.approx(signs[c] * expected, abs=1e-9)
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r["deviation"] == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0), strict=True))


def test_vectors_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 2, schema)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], schema)
    assert {r["component"] for r in whitening.whiten(line).collect()} == {1}
    with pytest.raises(ValueError, match="differ in length"):
        whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], schema))


def best_by_brute_force(docs, items, most=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = {}
    for item, text in items:
        scores = []
        for i, b in bags:
            m = 25 + 75 * b.total() * n_docs // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * b[t] // (1000 * b[t] + 8 * m))
                        for t in terms(text) if t in b)
            if score and i is not None:
                scores.append((-score, i))
        out |= {(item, rank): (i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], start=1)}
    return out


@pytest.mark.parametrize("parts", [1, 5])
def test_ranked_documents(spark, monkeypatch, parts):
    rng = random.Random(8)
    monkeypatch.setattr(ranked_search, "BUCKET_ROWS", 16)
    monkeypatch.setattr(ranked_search, "QUERIES", 12 // parts)
    words = [f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(9000)] + ["Été", "日本", "A-b_c", "It's"] * 20
    rng.shuffle(words)
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 8, 40, 150])))) for i in range(400)]
    docs += [(400, docs[7][1]), (401, docs[7][1].upper()), docs[9], (402, None), (403, ""), (404, "--- !"), (None, docs[3][1]),
             (405, "w1 " * 30_000)]
    items = [(k, docs[k * 9][1][:200]) for k in range(10)] + [(10, None), (11, "nowhere to be found"), (2, docs[18][1][:200])]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, item_id int, score string")
    found = ranked_search.ranked_documents(table.repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found.collect()} == best_by_brute_force(docs, items[:-1])


def test_ranking_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0
