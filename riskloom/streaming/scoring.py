"""Continuous scoring of arriving requests with exactly-once output across restarts.

The stream is stateless: each micro-batch is validated and scored with the
saved pipeline (the same code path as batch scoring).  Output goes through
``foreachBatch`` into two sinks, scored rows and rejected rows, each written
to a folder named by the micro-batch id with overwrite.  A batch that is
replayed after a restart therefore replaces its own earlier, possibly partial,
output instead of adding to it, and the checkpoint records which batches are
done.  Nothing is dropped for lateness: there is no watermark or window.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.fraud_model import score_requests


def start_scoring_stream(requests: DataFrame, model: PipelineModel, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Start the scoring query; ``requests`` is a streaming DataFrame of scoring requests."""
    scored_dir = os.path.join(out_dir, "scored")
    rejected_dir = os.path.join(out_dir, "rejected")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored, rejects = score_requests(batch, model)
        scored.write.mode("overwrite").parquet(os.path.join(scored_dir, f"batch_id={batch_id}"))
        rejects.write.mode("overwrite").parquet(os.path.join(rejected_dir, f"batch_id={batch_id}"))

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def request_stream(spark: SparkSession, source_dir: str, file_glob: str | None, schema,
                   max_files: int | None = None) -> DataFrame:
    """Requests arriving as Parquet files in ``source_dir`` (matching ``file_glob``, if given), in arrival order."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "scored")).drop("batch_id")


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "rejected")).drop("batch_id")
