"""Gap-free numbering, tiles and running totals equal their single-machine definitions."""

import random

from pyspark.sql import functions as F

from riskloom.functions.sequence import number_rows, running_total, tile_of


def test_number_rows_is_a_gap_free_total_order(spark):
    random.seed(7)
    vals = [(random.randint(0, 20), random.choice(["a", "b", None])) for _ in range(500)]
    df = spark.createDataFrame(vals, "k long, s string").repartition(7)
    out = number_rows(df, [F.col("k").asc(), F.col("s").asc_nulls_first()], "n").collect()
    assert sorted(r["n"] for r in out) == list(range(1, 501))
    ordered = sorted(out, key=lambda r: r["n"])
    keys = [(r["k"], (r["s"] is not None, r["s"] or "")) for r in ordered]
    assert keys == sorted(keys)


def test_tiles_match_ntile(spark):
    for n in (1, 4, 5, 7, 13):
        df = spark.createDataFrame([(i, n) for i in range(1, n + 1)], "pos long, total long")
        got = [r["t"] for r in df.select(tile_of("pos", "total", 5).alias("t")).orderBy("pos").collect()]
        q, m = divmod(n, 5)
        sizes = [q + 1 if i < m else q for i in range(5)]
        want = [t + 1 for t, size in enumerate(sizes) for _ in range(size)]
        assert got == want


def test_running_total(spark):
    df = spark.createDataFrame([(i, i * 3 % 11) for i in range(200)], "k long, v long").repartition(5)
    got = {r["k"]: r["cum"] for r in running_total(df, "k", "v", "cum").collect()}
    acc = 0
    for i in range(200):
        acc += i * 3 % 11
        assert got[i] == acc


def test_auc_per_group_matches_pairwise_count(spark):
    from riskloom.operators.fraud_model import roc_auc_by

    rnd = random.Random(5)
    rows = [(g, float(rnd.randint(0, 9)), rnd.randint(0, 1)) for g in (1, 2, 3) for _ in range(120)]
    got = {r["g"]: r["auc"] for r in roc_auc_by(spark.createDataFrame(rows, "g long, s double, y long"),
                                                 "g", "s", "y").collect()}
    for g in (1, 2, 3):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert abs(got[g] - pairs / (len(pos) * len(neg))) < 1e-12


def test_numbering_with_a_hot_value(spark):
    # A third of the rows carry the same key; numbering stays gap-free and ordered.
    rows = [(5, "x")] * 300 + [(i % 7, "y") for i in range(600)]
    df = spark.createDataFrame(rows, "k long, s string").repartition(6)
    out = number_rows(df, [F.col("k").asc(), F.col("s").asc()], "n").collect()
    assert sorted(r["n"] for r in out) == list(range(1, 901))
    ordered = [(r["k"], r["s"]) for r in sorted(out, key=lambda r: r["n"])]
    assert ordered == sorted(ordered)
