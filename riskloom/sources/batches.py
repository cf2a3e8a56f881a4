"""Batch-wise transaction loading that a restart can resume without repeats or gaps.

A batch is every row with the same ``TransactionID div batch_size``.  Batches
load in ascending order; the first replaces the table and later ones add to it.
Consecutive batches are grouped into waves, one Spark write and one folder per
wave, so a large table is loaded in a bounded number of jobs.  Writing a wave
twice leaves it once, as a wave overwrites only its own partition.  A ledger
(kept under ``_ledger``, which table readers skip) names the waves that are
complete, so a restarted run continues after them.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskloom.functions.sequence import running_total
from riskloom.sources.tables import path_exists, reconcile

BATCH_SIZE = 10_000
#: A load has about so many waves at most, as each may read the whole input; a wave has at least WAVE_BATCHES
#: batches, if there are so many, to give all tasks of a cluster work.
MOST_WAVES = 16
WAVE_BATCHES = 512


class Wave(NamedTuple):
    """Batches ``first`` to ``last``, stored together, with the rows and frauds that they hold."""

    first: int
    last: int
    rows: int
    frauds: int
    load: str


def batch_of(transaction_id: str = "TransactionID", batch_size: int = BATCH_SIZE):
    return F.floor(F.col(transaction_id) / F.lit(batch_size)).cast("long")


def finished_waves(spark, target: str, load: str | None = None) -> list[Wave]:
    """Complete waves of the table, of one load only if it is named."""
    ledger = os.path.join(target, "_ledger")
    if not path_exists(spark, ledger):
        return []
    # One row per wave. A stop between two writes can leave a wave listed twice.
    waves = {Wave(*r) for r in spark.read.parquet(ledger).select(*Wave._fields).distinct().collect()}
    return sorted(w for w in waves if load in (None, w.load))


def wave_of(transaction_id: str, first: int, span: int, batch_size: int = BATCH_SIZE) -> Column:
    """First batch of the row's wave, where waves of ``span`` batches begin at batch ``first``."""
    batch = batch_of(transaction_id, batch_size)
    return batch - F.pmod(batch - F.lit(first), F.lit(span))


def write_wave(txn: DataFrame, target: str, first: int, last: int, load: str, replace: bool = False,
               batch_size: int = BATCH_SIZE, span: int | None = None) -> list[Wave]:
    """Store batches ``first`` to ``last`` in their own partition; ``replace`` starts the table anew.

    With ``span`` they become several waves of so many batches each, which one pass over ``txn`` stores.
    """
    span = span or last - first + 1
    starts = range(first, last + 1, span)
    # A range of the id itself reaches the scan.
    part = txn.where(F.col("TransactionID").between(first * batch_size, (last + 1) * batch_size - 1))
    counts = Observation(f"batches_{first}")
    wave = F.lit(first).cast("long") if len(starts) == 1 else wave_of("TransactionID", first, span, batch_size)
    part = part.withColumn("batch_id", batch_of(batch_size=batch_size)).withColumn("wave", wave)
    part = part.observe(counts, *(
        m for s in starts for m in (
            F.count(F.when(F.col("wave") == s, 1)).alias(f"rows_{s}"),
            F.coalesce(F.sum(F.when(F.col("wave") == s, F.col("isFraud"))), F.lit(0)).alias(f"frauds_{s}"))))
    (part.write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if replace else "dynamic").partitionBy("wave").parquet(target))
    found = counts.get
    waves = [Wave(s, min(s + span - 1, last), int(found[f"rows_{s}"]), int(found[f"frauds_{s}"]), load) for s in starts]
    txn.sparkSession.createDataFrame(waves, "first long, last long, rows long, frauds long, load string") \
        .coalesce(1).write.mode("append").parquet(os.path.join(target, "_ledger"))
    return waves


def append_transaction_batches(txn: DataFrame, target: str, load: str, batch_size: int = BATCH_SIZE,
                               batches_per_wave: int | None = None, max_waves: int | None = None) -> DataFrame:
    """Load ``txn`` into ``target`` batch by batch and report each batch's rows and the running table size.

    ``load`` names the rows, for example by the version of their table: a stopped
    run with the same name and batch sizes continues, another name replaces the
    table.  ``max_waves`` bounds the waves written by one call (a later call
    continues).  The returned report is computed from the input, and once every
    wave is in, the stored row count is reconciled against it.
    """
    spark = txn.sparkSession
    report = txn.groupBy(batch_of(batch_size=batch_size).alias("batch_id")).agg(F.count(F.lit(1)).alias("batch_rows"))
    report = running_total(report, "batch_id", "batch_rows", "table_rows_after")
    bounds = report.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi"), F.sum("batch_rows").alias("n")).first()
    if bounds["lo"] is None:
        return report
    span = batches_per_wave or max(WAVE_BATCHES, -(-(bounds["hi"] - bounds["lo"] + 1) // MOST_WAVES))
    load = f"{load}:{batch_size}:{span}"
    finished = {w.first for w in finished_waves(spark, target, load)}
    waiting = [first for first in range(bounds["lo"], bounds["hi"] + 1, span) if first not in finished]
    for first in waiting[:max_waves]:
        write_wave(txn, target, first, first + span - 1, load, replace=not finished, batch_size=batch_size)
        finished.add(first)
    if max_waves is None or len(waiting) <= max_waves:
        reconcile(spark.read.parquet(target), bounds["n"], target)
    return report


BATCH_REPORT_SQL = """
SELECT batch_id, count(*) AS batch_rows,
       CAST(sum(count(*)) OVER (ORDER BY batch_id) AS BIGINT) AS table_rows_after
FROM (SELECT TransactionID // 10000 AS batch_id FROM card_txn) GROUP BY batch_id
"""
