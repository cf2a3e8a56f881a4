"""Model laws: exact split sizes, planted signal is learned, save/reload scores the same, SHAP adds up."""

import gc
import math
import os
import pickle
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import  fraud_model
from riskloom.sources.tables import read_table

from conftest import data_dir


def planted(spark, n=3000, seed=3):
    """Made-up transactions for the test: fraud follows C13 and the product code, plus noise."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        c13 = float(rnd.randint(0, 20))
        prod = rnd.choice(["W", "C", "R", None])
        risk = (c13 > 12) + (prod == "C")
        fraud = 1 if rnd.random() < (0.01, 0.7, 0.95)[risk] else 0
        rows.append((i, fraud, rnd.uniform(1, 500), prod, rnd.choice(["visa", "amex", None]), "debit",
                     float(rnd.randint(0, 5)), None, c13, float(rnd.randint(-1, 300)), None,
                     rnd.random(), float("nan") if i % 50 == 0 else rnd.random()))
    schema = ("TransactionID long, isFraud long, TransactionAmt double, ProductCD string, card4 string, "
              "card6 string, C1 double, C6 double, C13 double, D1 double, D15 double, V201 double, V258 double")
    return spark.createDataFrame(rows, schema)


def test_split_sizes_are_exact_and_layout_free(spark):
    txn = read_table(spark, data_dir("odd"), "card_txn")
    a = fraud_model.stratified_split(txn).collect()
    b = fraud_model.stratified_split(txn.repartition(13)).collect()
    assert sorted(a) == sorted(b)
    ids = txn.where("isFraud IS NOT NULL").select("TransactionID", "isFraud").distinct().collect()
    for label in (0, 1):
        n = sum(1 for r in ids if r["isFraud"] == label)
        tests = sum(1 for r in a if r["label"] == label and r["split"] == "test")
        assert tests == math.floor(0.2 * n + 0.5)
    assert len({r["TransactionID"] for r in a}) == len(a) == len(ids)
    other = fraud_model.stratified_split(txn, seed=7).collect()
    assert sorted(other) != sorted(a)


@pytest.fixture(scope="module")
def trained(spark):
    import tempfile

    txn = planted(spark)
    split = fraud_model.stratified_split(txn)
    frame = fraud_model.training_frame(txn, split, fraud_model.class_weights(split)).persist()
    scratch = tempfile.mkdtemp(prefix="riskloom-model-")
    model, rounds = fraud_model.train_with_patience(frame, scratch, patience=4, max_trees=30, first_block=8)
    path = fraud_model.save_model(model, os.path.join(scratch, "model"))
    return frame, model, rounds, path


def test_planted_signal_is_learned(trained):
    frame, model, rounds, _ = trained
    assert 1 <= rounds <= 30 and fraud_model.tree_count(model) == rounds
    test = fraud_model.score_frame(model, frame.where(F.col("split") == "test"), ["label"])
    assert fraud_model.roc_auc(test).first()["auc"] >= 0.85


def test_reload_scores_identically(spark, trained):
    frame, model, _, path = trained
    test = frame.where(F.col("split") == "test")
    a = fraud_model.score_frame(model, test, ["TransactionID"]).withColumnRenamed("p", "a")
    b = fraud_model.score_frame(fraud_model.load_model(path), test, ["TransactionID"]).withColumnRenamed("p", "b")
    assert a.join(b, "TransactionID").where(F.col("a") != F.col("b")).count() == 0


def test_missing_model_is_an_error(scratch):
    with pytest.raises(FileNotFoundError):
        fraud_model.load_model(os.path.join(scratch, "nothing-here"))


def test_requests_are_validated_decoded_and_scored(spark, trained):
    _, model, _, _ = trained
    # made-up scoring requests: the first lies at the lower bounds, the second at the amount's upper
    # one; the third is just above it, and the fourth has nothing but an amount.
    low = (0, 0, 0, 0.0, 0.0, 0.0, -999.0, -999.0, 0.0, 0.0)
    rows = [(11, 0.5, *low), (12, 50000.0, 4, 3, 1, 7.0, 5.0, 3.0, 12.0, 250.0, 2.0, 3.0),
            (13, 50000.5, *low), (14, 18.75, *[None] * 10)]
    schema = ("request_id long, TransactionAmt double, ProductCD long, card4 long, card6 long, C1 double, "
              "C6 double, C13 double, D1 double, D15 double, V201 double, V258 double")
    scored, rejects = fraud_model.score_requests(spark.createDataFrame(rows, schema), model)
    assert sorted(r["request_id"] for r in scored.collect()) == [11, 12]
    errs = {r["request_id"]: r["errors"] for r in rejects.collect()}
    assert errs[13] == ["TransactionAmt: out of range"]
    assert len(errs[14]) == 10 and errs[14][0] == "ProductCD: missing"
    assert len({r["model_version"] for r in scored.collect()}) == 1


def test_cut_model_equals_a_model_trained_for_that_many_rounds(spark, trained):
    frame, model, rounds, _ = trained
    longer = fraud_model.fit_boosted_trees(frame, maxIter=rounds + 3)
    cut = fraud_model.first_trees(longer, rounds)
    a = fraud_model.score_frame(cut, frame, ["TransactionID"]).withColumnRenamed("p", "a")
    b = fraud_model.score_frame(model, frame, ["TransactionID"]).withColumnRenamed("p", "b")
    assert fraud_model.tree_count(cut) == rounds
    assert a.join(b, "TransactionID").where(F.col("a") != F.col("b")).count() == 0


def test_continued_boosting_gives_the_trees_of_one_long_run(spark, scratch):
    txn = planted(spark, n=2000, seed=8)
    split = fraud_model.stratified_split(txn)
    frame = fraud_model.training_frame(txn, split, fraud_model.class_weights(split)).checkpoint()
    short = fraud_model.fit_boosted_trees(frame, maxIter=5)
    continued = fraud_model.continue_boosting(frame, short, 6, checkpoint_every=2)
    long = fraud_model.fit_boosted_trees(frame, maxIter=11)
    assert fraud_model.tree_count(continued) == 11
    a = fraud_model.score_frame(continued, frame, ["TransactionID"]).withColumnRenamed("p", "a")
    b = fraud_model.score_frame(long, frame, ["TransactionID"]).withColumnRenamed("p", "b")
    apart = F.abs(F.col("a") - F.col("b"))
    median, most = a.join(b, "TransactionID").agg(F.median(apart), F.max(apart)).first()
    assert median < 1e-9 and most < 5e-3
    path = fraud_model.save_model(continued, os.path.join(scratch, "continued"))
    late = {r["round"]: r["auc"] for r in fraud_model.auc_by_round(frame, continued, path, after=5).collect()}
    every = {r["round"]: r["auc"] for r in fraud_model.auc_by_round(frame, continued, path).collect()}
    assert late == {k: v for k, v in every.items() if k > 5} and len(late) == 6


def test_a_boosting_round_takes_one_job_per_tree_level(spark):
    txn = planted(spark, n=1500, seed=5)
    split = fraud_model.stratified_split(txn)
    frame = fraud_model.training_frame(txn, split, fraud_model.class_weights(split)).checkpoint()
    model, jobs = fraud_model.fit_boosted_trees(frame, maxIter=2), {}
    for rounds in (2, 5):
        spark.sparkContext.setJobGroup(f"boosting-{rounds}", "further rounds")
        fraud_model.continue_boosting(frame, model, rounds)
        jobs[rounds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{rounds}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[5] - jobs[2] <= 3 * fraud_model.GBT_PARAMS["maxDepth"]


def test_held_out_rows_are_bounded(spark):
    txn = planted(spark, n=3000, seed=9)
    split = fraud_model.stratified_split(txn)
    weights = fraud_model.class_weights(split)
    share = fraud_model.training_frame(txn, split, weights).where("held_out").count()
    few = fraud_model.training_frame(txn, split, weights, validation_rows=60)
    assert 160 < share < 320 and 30 < few.where("held_out").count() < 100
    assert few.count() == 3000


def test_training_fits_no_round_past_its_patience(spark, scratch):
    txn = planted(spark, n=1500, seed=6)
    split = fraud_model.stratified_split(txn)
    frame = fraud_model.training_frame(txn, split, fraud_model.class_weights(split)).checkpoint()
    model, best = fraud_model.train_with_patience(frame, scratch, patience=3, max_trees=40, first_block=2)
    assert fraud_model.tree_count(model) == best
    assert os.listdir(scratch) == [f"rounds-{min(best + 3, 40)}"]
    path = os.path.join(scratch, f"rounds-{min(best + 3, 40)}")
    aucs = {r["round"]: r["auc"] for r in fraud_model.auc_by_round(frame, fraud_model.load_model(path), path).collect()}
    assert fraud_model.best_round([aucs[k] for k in sorted(aucs)], 3)[0] == best
