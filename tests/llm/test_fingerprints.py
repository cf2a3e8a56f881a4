"""Document fingerprints on small, odd rows. All texts here are made up."""

import random

import pytest

from riskloom.llm import lexicon_prints


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return {3 * i: " ".join(f"w{int(rng.paretovariate(0.5)) % 90_000}" for _ in range(rng.choice([40, 200, 900]))) for i in range(60)}


@pytest.mark.parametrize("group_rows", [7, 1000])
def test_fingerprints_outlast_a_heavy_edit(spark, monkeypatch, texts, group_rows):
    monkeypatch.setattr(lexicon_prints, "GROUP_ROWS", group_rows)
    texts = texts | {1: None, 2: "", 4: "日本 é", 5: "x", 500: texts[30], 501: texts[30], -7: "!? " * 9}
    rows = [(i, t, 1, "x") for i, t in texts.items()] + [(None, "no id", 2, "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, group int, marks string").repartition(5)
    found = {r["doc_id"]: r for r in lexicon_prints.fingerprint_documents(docs).collect()}
    assert len(found) == len(texts) + 1
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        text, other, r = texts[i] or "", texts[after] or "", found[i]
        half = len(text) // 2
        assert r["n_chars"] == len(text) and r["edited"] == text[:len(text) - half] + other[:half]
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1
        assert (r["near_next"] == 1) == (r["fingerprint"] == found[after]["fingerprint"])
    assert found[500]["fingerprint"] == found[501]["fingerprint"] == found[30]["fingerprint"] != ""
    assert found[500]["near_next"] == 1 and found[1]["fingerprint"] == "" and found[1]["near_edited"] == 1
    apart = [found[i]["near_edited"] - found[i]["near_next"] for i in range(6, 170, 3)]
    assert sum(d > 0.05 for d in apart) > 0.9 * len(apart)
    assert found[None]["fingerprint"] and found[None]["edited"] is None and found[None]["near_next"] is None


def test_one_document_follows_itself_and_none_gives_none(spark):
    docs = spark.createDataFrame([(1, "ab cd")], "doc_id long, text string")
    assert lexicon_prints.fingerprint_documents(docs).first()["edited"] == "ab ab"
    assert lexicon_prints.fingerprint_documents(docs.limit(0)).count() == 0


def test_likeness_follows_the_shared_terms(spark):
    def text(numbers):
        return " ".join(f"t{n}" for n in numbers)

    pairs = [(text(range(n)), text(range(n - shared, 2 * n - shared))) for n in (50, 700, 20_000) for shared in (0, n // 2, n)]
    df = spark.createDataFrame(pairs, "a string, b string")
    every = [-1] * (lexicon_prints.TERM_GROUPS // 64)
    df = lexicon_prints.with_fingerprint(lexicon_prints.with_fingerprint(df, "x", "a", every), "y", "b", every)
    near = [r[0] for r in df.select(lexicon_prints.likeness("x", "y")).collect()]
    for none, half, whole in zip(near[::3], near[1::3], near[2::3], strict=True):
        assert none < 0.05 and 0.1 < half < 0.5 and whole == 1
