"""The published warehouse and the fixed places of tables: batches, restarts, repeated calls and other sessions."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import models, staging
from riskloom.plans import jobs, published, warehouse
from riskloom.sources.tables import read_table

from conftest import data_dir, duck, rows_of, sql_rows

STARTED = {"n": 0}


@pytest.fixture
def space():
    STARTED["n"] += 1
    return f"published_{STARTED['n']}"


def full_build(txn):
    stg = staging.stg_transactions(txn)
    profile = models.int_customer_risk_profile(stg)
    return {"transactions": txn, "stg_transactions": stg, "int_customer_risk_profile": profile,
            "mart_fraud_dashboard": models.mart_fraud_dashboard(stg, profile), "mart_customer_360": models.mart_customer_360(profile)}


def same_as_full_build(spark, txn, space):
    # A session of its own reads the relations by name.
    other = spark.newSession()
    for name, df in full_build(txn).items():
        assert other.table(f"{space}.{name}").columns == df.columns
        assert rows_of(other.table(f"{space}.{name}")) == rows_of(df), name


def test_each_batch_leaves_what_a_full_build_gives(spark, scratch, space):
    txn = read_table(spark, data_dir("odd"), "card_txn")
    top = txn.agg(F.max("TransactionID")).first()[0]
    for rows in (txn.where(F.col("TransactionID") < top // 1000 * 1000), txn):
        report = published.add_transaction_batch(rows, scratch, "history", space, batch_size=1000)
        same_as_full_build(spark, rows, space)
    newest = top // 1000
    sizes = {r["relation"]: (r["rows_before"], r["rows_after"]) for r in report.collect()}
    assert sizes["transactions"] == (txn.where(F.col("TransactionID") < newest * 1000).count(), txn.count())
    again = published.add_transaction_batch(txn, scratch, "history", space, batch_size=1000)
    assert rows_of(again) == rows_of(report)
    same_as_full_build(spark, txn, space)


@pytest.mark.parametrize("stop", ["publish", "write_wave"])
def test_a_stopped_batch_is_completed_by_the_next_run(spark, scratch, space, monkeypatch, stop):
    txn = read_table(spark, data_dir("odd"), "card_txn")
    expected = published.add_transaction_batch(txn, os.path.join(scratch, "whole"), "h", f"{space}_whole", batch_size=1000)
    calls, where = [], published.TransactionWarehouse if stop == "publish" else published
    real = getattr(where, stop)

    def stopped(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(where, stop, stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        published.add_transaction_batch(txn, os.path.join(scratch, "half"), "h", space, batch_size=1000)
    monkeypatch.undo()
    found = published.add_transaction_batch(txn, os.path.join(scratch, "half"), "h", space, batch_size=1000)
    assert rows_of(found) == rows_of(expected)
    same_as_full_build(spark, txn, space)


def test_report_equals_its_sql(spark, scratch, space):
    folder = data_dir("sf0.01")
    found = jobs.add_transaction_batch(spark, folder, scratch, space)
    assert rows_of(found) == sql_rows(duck(folder), published.BATCH_TAKEN_IN_SQL)


def test_a_repeated_call_leaves_one_table_in_its_fixed_place(spark):
    folder = data_dir("sf0.001")
    root = jobs.published_dir(spark, folder)
    txn = read_table(spark, folder, "card_txn").count()
    for _ in range(2):
        jobs.ingest_transactions(spark, folder)
        jobs.ingest_regulatory(spark, folder)
        listed = jobs.refresh_suppression_list(spark, folder)
        assert spark.read.parquet(os.path.join(root, "raw", "transactions")).count() == txn
        assert spark.read.parquet(os.path.join(root, "raw", "regulatory")).count() == read_table(spark, folder, "call_reports").count()
        assert rows_of(spark.newSession().table("riskloom.suppression_list")) == rows_of(listed)


def test_a_stopped_batch_load_goes_on_at_the_next_call(spark, monkeypatch, tmp_path):
    from riskloom.sources import batches

    monkeypatch.setattr(batches, "WAVE_BATCHES", 1)
    folder = str(tmp_path)
    ids = spark.range(95_000).select(F.col("id").alias("TransactionID"), F.lit(0).cast("long").alias("isFraud"))
    ids.write.parquet(os.path.join(folder, "card_txn.parquet"))
    written = []
    real = batches.write_wave
    monkeypatch.setattr(batches, "write_wave", lambda *a, **k: written.append(a[2]) or real(*a, **k))
    jobs.append_transaction_batches(spark, folder, max_waves=4)
    report = jobs.append_transaction_batches(spark, folder)
    assert written == list(range(10)) and report.agg(F.max("table_rows_after")).first()[0] == 95_000
    table = os.path.join(jobs.published_dir(spark, folder), "batches", "transactions")
    assert spark.read.parquet(table).agg(F.count("TransactionID"), F.countDistinct("TransactionID")).first() == (95_000, 95_000)


def test_a_refresh_builds_models_though_a_load_fails(spark, scratch, monkeypatch):
    def failing(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(jobs.ingest, "ingest_transactions", failing)
    report = {r["stage"]: r["status"] for r in jobs.weekly_refresh(spark, data_dir("sf0.001"), scratch).collect()}
    assert report["load_all_sources"] == "failed" and report["build_warehouse_models"] == "ok"
    assert list(report) == ["load_all_sources", "build_warehouse_models", "run_model_tests", "run_quality_gate"]
    assert spark.table("riskloom.mart_customer_360").count() == warehouse.model_frames(
        read_table(spark, data_dir("sf0.001"), "card_txn"), read_table(spark, data_dir("sf0.001"), "bank_contacts"))[
            "mart_customer_360"].count()


def test_many_batches_are_loaded_in_few_waves(spark, scratch):
    from riskloom.sources import batches

    ids = spark.range(30_000).select(F.col("id").alias("TransactionID"), F.lit(0).cast("long").alias("isFraud"))
    report = batches.append_transaction_batches(ids, scratch, "many", batch_size=10)
    assert report.count() == 3_000
    waves = batches.finished_waves(spark, scratch)
    assert len(waves) <= 16 and sum(w.rows for w in waves) == 30_000


def test_earlier_batches_enter_the_warehouse_in_few_waves(spark, scratch, space):
    from riskloom.sources.batches import finished_waves
    from riskloom.sources.tables import column_types

    names = ("TransactionDT isFraud ProductCD card4 card6 P_emaildomain R_emaildomain TransactionAmt addr1 addr2 "
             "C1 C6 C13 D1 D15 V201 V258").split()
    txn = spark.range(1_000).select(F.col("id").alias("TransactionID"), *(
        F.lit(1).cast(kind).alias(c) for c, kind in column_types("card_txn", names).items()))
    report = published.add_transaction_batch(txn, scratch, "many", space, batch_size=1)
    found = {r["relation"]: (r["rows_before"], r["rows_after"]) for r in report.collect()}
    assert found["transactions"] == found["stg_transactions"] == (999, 1_000)
    assert len(finished_waves(spark, os.path.join(scratch, "transactions"))) == 3


def test_all_earlier_batches_are_read_in_one_pass(spark, scratch, space, monkeypatch):
    from riskloom.sources.tables import column_types

    calls, real = [], published.write_wave
    monkeypatch.setattr(published, "write_wave", lambda *a, **k: calls.append(a[2:4]) or real(*a, **k))
    monkeypatch.setattr(published, "WAVE_BATCHES", 2)
    # Made-up transactions with gaps between their ids; every seventh is a fraud.
    values = {"TransactionID": F.col("id") * 3 + 250, "isFraud": F.when(F.col("id") % 7 == 0, 1).otherwise(0)}
    txn = spark.range(200).select(*(values.get(c, F.lit(1)).cast(kind).alias(c) for c, kind in column_types("card_txn", (
        "TransactionID TransactionDT isFraud ProductCD card4 card6 P_emaildomain R_emaildomain TransactionAmt addr1 addr2 "
        "C1 C6 C13 D1 D15 V201 V258").split()).items()))
    published.add_transaction_batch(txn, scratch, "passes", space, batch_size=100)
    low, high = (x // 100 for x in txn.agg(F.min("TransactionID"), F.max("TransactionID")).first())
    assert calls == [(low, high - 1), (high, high)]
    same_as_full_build(spark, txn, space)
    waves = published.finished_waves(spark, os.path.join(scratch, "transactions"))
    assert len(waves) > 2 and sum(w.rows for w in waves) == txn.count()
    for w in waves:
        inside = txn.where(F.col("TransactionID").between(w.first * 100, w.last * 100 + 99))
        assert (w.rows, w.frauds) == inside.agg(F.count("TransactionID"), F.coalesce(F.sum("isFraud"), F.lit(0))).first()
