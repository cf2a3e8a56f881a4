"""Loads replace rather than add, refuse invalid input, resume after a stop, and read every source shape."""

import json
import os

import pytest
from pyspark.sql import functions as F

from riskloom.sources import batches, ingest
from riskloom.sources.tables import content_sum, overwrite_table, read_table

from conftest import data_dir


def multiset(df, cols):
    return sorted(df.select(*cols).collect(), key=str)


def test_transaction_load_is_idempotent(spark, scratch):
    folder = data_dir("odd")
    txn, identity = read_table(spark, folder, "card_txn"), read_table(spark, folder, "txn_identity")
    target = os.path.join(scratch, "transactions")
    first = ingest.ingest_transactions(txn, identity, target)
    second = ingest.ingest_transactions(txn, identity, target)
    stored = spark.read.parquet(target)
    assert stored.count() == txn.count() == first.rows_loaded == second.rows_loaded
    assert stored.columns == txn.columns + [c for c in identity.columns if c != "TransactionID"]
    matched = txn.join(identity.select("TransactionID"), "TransactionID", "left_semi").count()
    assert second.report.first()["rows_with_identity"] == matched


def test_invalid_contacts_are_not_written(spark, scratch):
    # made-up contacts for the test: one response is not yes/no
    camp = spark.createDataFrame([(30, "yes"), (40, " YES ")], "age long, y string")
    target = os.path.join(scratch, "campaigns")
    outcome = ingest.ingest_campaigns(camp, target)
    assert not outcome.ok and not os.path.exists(target)
    assert outcome.report.first()["invalid_y"] == 1
    valid = spark.createDataFrame([(30, "yes"), (40, "no"), (40, "no")], "age long, y string")
    outcome = ingest.ingest_campaigns(valid, target)
    assert outcome.ok and spark.read.parquet(target).count() == 3
    assert outcome.report.first()["subscription_rate_pct"] == 33.3


def test_batches_resume_without_repeats(spark, scratch):
    txn = read_table(spark, data_dir("odd"), "card_txn")
    target = os.path.join(scratch, "batched")
    # A first call stops after one wave, as if the run had been interrupted.
    batches.append_transaction_batches(txn, target, "odd", batch_size=2000, batches_per_wave=1, max_waves=1)
    partial = spark.read.parquet(target).count()
    assert 0 < partial < txn.count()
    report = batches.append_transaction_batches(txn, target, "odd", batch_size=2000, batches_per_wave=1)
    stored = spark.read.parquet(target).drop("batch_id")
    assert multiset(stored, ["TransactionID", "TransactionDT"]) == multiset(txn, ["TransactionID", "TransactionDT"])
    rep = report.orderBy("batch_id").collect()
    assert rep[-1]["table_rows_after"] == txn.count()
    assert all(b["table_rows_after"] - b["batch_rows"] == a["table_rows_after"] for a, b in zip(rep, rep[1:]))
    # Running it again over a finished load changes nothing.
    batches.append_transaction_batches(txn, target, "odd", batch_size=2000, batches_per_wave=1)
    assert spark.read.parquet(target).count() == txn.count()


def test_fill_sentinels_against_row_by_row(spark):
    from riskloom.operators.staging import fill_sentinels

    txn = read_table(spark, data_dir("odd"), "card_txn")
    filled = fill_sentinels(txn)
    types = dict(txn.dtypes)
    for before, after in zip(txn.orderBy("TransactionID", "TransactionDT").limit(400).collect(),
                             filled.orderBy("TransactionID", "TransactionDT").limit(400).collect()):
        for c in txn.columns:
            v = before[c]
            missing = v is None or (isinstance(v, float) and v != v)
            if not missing:
                assert after[c] == v
            elif types[c] == "string":
                assert after[c] == "unknown"
            else:
                assert after[c] == -999


def test_a_load_that_stores_another_value_fails(spark, scratch, monkeypatch):
    txn, identity = (read_table(spark, data_dir("odd"), t) for t in ("card_txn", "txn_identity"))
    one = txn.where("C1 IS NOT NULL").agg(F.min("TransactionID")).first()[0]

    def store_altered(df, path, partition_by=None):
        overwrite_table(df, path, partition_by)
        stored = spark.read.parquet(path)
        return stored.withColumn("C1", F.when(F.col("TransactionID") == one, F.col("C1") + 1).otherwise(F.col("C1")))

    monkeypatch.setattr(ingest, "overwrite_table", store_altered)
    with pytest.raises(RuntimeError, match="other values"):
        ingest.ingest_transactions(txn, identity, os.path.join(scratch, "transactions"))


def test_content_sum_sees_values_and_gaps_but_no_order(spark):
    def content(*rows):
        return spark.createDataFrame(rows, "a long, b long").repartition(3).agg(content_sum(["a", "b"])).first()[0]

    assert content((1, 2), (3, None)) == content((3, None), (1, 2))
    different = [content((1, 2), (3, None)), content((1, 2), (None, 3)), content((1, 2)), content((1, 2), (1, 2)),
                 content((1, 2), (1, 2), (1, 2)), content((2, 1))]
    assert len(set(different)) == len(different)
