"""Results follow their inputs: replaced tables, rebuilt catalogs, changed loads, tables of several files."""

import os

from pyspark.sql import functions as F

from riskloom.operators import analytics, fraud_model, models, staging
from riskloom.plans import materialize, warehouse
from riskloom.sources import batches
from riskloom.sources.tables import read_table
from conftest import data_dir


def test_profile_follows_a_replaced_table(spark, scratch):
    path = os.path.join(scratch, "card_txn.parquet")
    txn = read_table(spark, data_dir("sf0.001"), "card_txn")

    def counted():
        profile = models.int_customer_risk_profile(staging.stg_transactions(spark.read.parquet(path)))
        return profile.agg(F.sum("total_transactions")).first()[0]

    txn.where("TransactionID % 2 = 0").write.parquet(path)
    half, version = counted(), materialize.input_version(spark, scratch, ["card_txn"])
    txn.write.mode("overwrite").parquet(path)
    assert counted() > half
    assert materialize.input_version(spark, scratch, ["card_txn"]) != version


def test_rebuild_shows_in_the_catalog(spark, scratch):
    for run, rows in (("first", 3), ("second", 8)):
        warehouse.publish_table(spark.range(rows), os.path.join(scratch, run), "rebuilt", "mart")
        assert spark.table("rebuilt.mart").count() == rows


def test_other_rows_start_a_batch_load_afresh(spark, scratch):
    txn, target = read_table(spark, data_dir("sf0.001"), "card_txn"), os.path.join(scratch, "t")
    batches.append_transaction_batches(txn, target, "all", batch_size=100, batches_per_wave=2)
    fewer = txn.where("TransactionID % 3 = 0")
    batches.append_transaction_batches(fewer, target, "fewer", batch_size=100, batches_per_wave=2)
    assert spark.read.parquet(target).count() == fewer.count()


def test_stream_reads_every_part_file(spark, scratch):
    for name in ("score_requests", "card_txn"):
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    from riskloom.streaming import scoring

    table = os.path.join(scratch, "score_requests.parquet")
    stream = scoring.request_stream(spark, table, None, spark.read.parquet(table).schema)
    query = stream.writeStream.format("memory").queryName("arrived").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("arrived").count() == spark.read.parquet(table).count()


def test_no_listed_segment_is_reported_as_a_gap(spark):
    # 60 made-up zips, each with 30 transactions of which 3 are frauds: all are High or Critical.
    txn = spark.range(60 * 30).select(
        (F.col("id") % 60 + 100).cast("double").alias("addr1"), F.lit("visa").alias("card4"),
        (F.col("id") < 180).cast("long").alias("isFraud"))
    camp = spark.createDataFrame([("cellular", "yes")], "contact string, y string")
    assert analytics.suppression_report(txn, camp).count() == 50
    assert analytics.suppression_report(txn, camp, limit=None).count() == 60
    # The list itself doesn't depend on contacts.
    assert analytics.high_risk_segments(txn).count() == 60


def test_patience_counts_from_the_best_round():
    aucs = [0.5, 0.7, *[0.6] * 50, 0.9, *[0.1] * 75]
    assert fraud_model.best_round(aucs, 50) == (2, True)
    assert fraud_model.best_round(aucs[:40], 50) == (2, False)
    assert fraud_model.best_round([None, 0.5, 0.4], 5) == (2, False)
