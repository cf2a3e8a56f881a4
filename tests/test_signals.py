"""Filings merge, institution trend, card pace, input drift and text loads on small written-out examples."""

import datetime as dt
import os

import pytest

from riskloom.operators import signals
from riskloom.plans import jobs
from riskloom.sources import ingest
from riskloom.sources.tables import read_table

from conftest import data_dir


def test_card_velocity_ends_and_ties(spark):
    # made-up transactions: seconds around the six-hour limit, one copy, one tie, across a stretch's border
    reach, start = 6 * 3600, 8 * 6 * 3600 - 10
    rows = [(1, 7, start, 1.5), (1, 7, start, 1.5), (2, 7, start, 2.0), (3, 7, start + 1, 4.0),
            (4, 7, start + reach, 8.0), (5, 7, start + reach + 1, 16.0), (6, 8, start + 5, 1.0), (7, 7, start + 2, None)]
    txn = spark.createDataFrame(rows, "TransactionID long, card1 long, TransactionDT long, TransactionAmt double")
    got = {r["TransactionID"]: (r["prior_transactions"], r["prior_amount"]) for r in signals.card_velocity(txn).collect()}
    assert got == {1: (0, 0.0), 2: (0, 0.0), 3: (2, 3.5), 4: (3, 7.5), 5: (2, 12.0), 6: (0, 0.0)}


def test_drift_without_requests_is_null(spark):
    txn, requests = (read_table(spark, data_dir("odd"), t) for t in ("card_txn", "score_requests"))
    rows = signals.scoring_input_drift(txn, requests.where("false")).collect()
    assert len(rows) == 11 and all(r["drift"] is None and r["sent_rows"] == 0 < r["known_rows"] for r in rows)


def test_metric_query_names_and_filters(spark):
    folder = data_dir("odd")
    for wrong in ({"metrics": ["assets"]}, {"by": ["bank"]}, {"filters": ["amber"]}, {"metrics": []}):
        with pytest.raises(ValueError):
            jobs.metric_query(spark, folder, **wrong)
    both = jobs.metric_query(spark, folder, by=(), filters=("green_institutions", "high_risk_institutions")).collect()
    assert [tuple(r) for r in both] == [(0, None, None, None, None)]


def test_relationships_keep_their_units_apart(spark):
    for r in jobs.relate_marts(spark, data_dir("sf0.001")).collect():
        other = "total_assets_k" if r["relationship"] == "fraud_band_to_segment_band" else "segment_transaction_value"
        assert r[other] is None


def test_scoring_fails_without_a_saved_model(spark, scratch):
    odd = read_table(spark, data_dir("odd"), "card_txn")
    odd.limit(5).write.parquet(os.path.join(scratch, "card_txn.parquet"))
    with pytest.raises(FileNotFoundError):
        jobs.score_transactions(spark, scratch)
