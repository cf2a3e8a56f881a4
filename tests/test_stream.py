"""The streaming scorer's final output equals batch scoring, across a restart, with no repeats."""

import os

from pyspark.sql import functions as F

from riskloom.operators import fraud_model
from riskloom.sources.tables import read_table
from riskloom.streaming import scoring

from test_model import planted


def test_stream_equals_batch_across_restart(spark, scratch):
    txn = planted(spark, n=1500)
    split = fraud_model.stratified_split(txn)
    frame = fraud_model.training_frame(txn, split, fraud_model.class_weights(split))
    model = fraud_model.fit_boosted_trees(frame, maxIter=5)
    requests = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "score_requests")
    source = os.path.join(scratch, "incoming")
    first = requests.where(F.col("request_id") % 2 == 0)
    second = requests.where(F.col("request_id") % 2 == 1)
    first.write.mode("append").parquet(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        stream = scoring.request_stream(spark, source, "*.parquet", requests.schema)
        scoring.start_scoring_stream(stream, model, out, ckpt).awaitTermination()

    run()
    # The job stops here; more requests arrive; the job is started again on the same checkpoint.
    second.write.mode("append").parquet(source)
    run()
    run()
    streamed = scoring.read_scored(spark, out)
    batch_scored, batch_rejects = fraud_model.score_requests(requests, model)
    key = ["request_id", "fraud_probability", "risk_band", "recommendation"]
    assert sorted(streamed.select(key).collect()) == sorted(batch_scored.select(key).collect())
    assert sorted(scoring.read_rejected(spark, out).collect()) == sorted(batch_rejects.collect())
    assert streamed.count() + scoring.read_rejected(spark, out).count() == requests.count()
