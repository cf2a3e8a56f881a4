"""The published warehouse: transactions and their models under fixed names, brought up to date batch by batch.

Raw transactions are stored once, in waves of batches.  Each wave has its sums per day, product, card type and
segment beside it; sums add up, so a new batch is read alone and the models are built from the sums of all waves.
Relations are registered in the catalog: the raw transactions and their staging as views over the stored files,
which follow every load, the models as tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import models, staging
from riskloom.plans.warehouse import publish_table
from riskloom.sources.batches import (
    BATCH_SIZE, MOST_WAVES, WAVE_BATCHES, Wave, batch_of, finished_waves, wave_of, write_wave)
from riskloom.sources.tables import path_exists

RELATIONS = ["transactions", "stg_transactions", "int_customer_risk_profile", "mart_fraud_dashboard", "mart_customer_360"]
_FRAUDS = {"int_customer_risk_profile": "fraud_count", "mart_fraud_dashboard": "fraud_count",
           "mart_customer_360": "total_fraud_events"}

#: What ``staging.stg_transactions`` returns, as a catalog view has to say it.
STAGED_VIEW_SQL = """
SELECT TransactionID AS transaction_id, TransactionDT AS transaction_dt_seconds,
       timestamp_seconds(1512000000 + TransactionDT) AS transaction_ts, TransactionAmt AS transaction_amt,
       coalesce(ProductCD, 'unknown') AS product_code, coalesce(card4, 'unknown') AS card_network,
       coalesce(card6, 'unknown') AS card_type,
       CAST(try_cast(addr1 AS BIGINT) AS STRING) AS billing_zip, CAST(try_cast(addr2 AS BIGINT) AS STRING) AS billing_country_code,
       P_emaildomain AS purchaser_email_domain, R_emaildomain AS recipient_email_domain,
       coalesce(C1, 0D) AS c1_recipient_count, coalesce(C6, 0D) AS c6_addr_count, coalesce(C13, 0D) AS c13_count,
       coalesce(D1, -999D) AS d1_days_since_last, coalesce(D15, -999D) AS d15_days_feature,
       coalesce(V258, 0D) AS v258_vesta, coalesce(V201, 0D) AS v201_vesta, isFraud AS is_fraud
FROM {transactions}
WHERE TransactionID IS NOT NULL AND isFraud IS NOT NULL AND NOT isnan(TransactionAmt) AND TransactionAmt > 0
"""


def publish_transaction_views(spark: SparkSession, path: str, columns: list[str], namespace: str) -> None:
    """Views ``transactions`` and ``stg_transactions`` over the files at ``path``, which any session can read by name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    names = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.transactions AS SELECT {names} FROM parquet.`{path}`")
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.stg_transactions AS " +
              STAGED_VIEW_SQL.format(transactions=f"{namespace}.transactions"))


class TransactionWarehouse:
    """Transactions and models below ``root``, registered in the catalog as ``namespace``.

    ``load`` names the history that the batches belong to; batches of another history replace the warehouse.
    """

    def __init__(self, txn: DataFrame, root: str, load: str, namespace: str, batch_size: int = BATCH_SIZE):
        self.txn, self.root, self.load, self.namespace, self.batch_size = txn, root, load, namespace, batch_size
        self.spark = txn.sparkSession
        self.raw, self.sums = os.path.join(root, "transactions"), os.path.join(root, "transaction_sums")

    def waves(self) -> list[Wave]:
        return finished_waves(self.spark, self.raw, self.load)

    def take_in(self, first: int, last: int, span: int) -> None:
        """Store the batches ``first`` to ``last`` with their sums, in waves of ``span`` batches.

        The transactions are read once for the sums and once for the rows, however many waves they make.
        """
        part = self.txn.where(F.col("TransactionID").between(first * self.batch_size, (last + 1) * self.batch_size - 1))
        replace = not self.waves()
        staged = staging.stg_transactions(part).withColumn(
            "wave", wave_of("transaction_id", first, span, self.batch_size))
        sums = models.transaction_sums(staged, "wave")
        # Before the waves themselves: once those are in the ledger, nothing of them is missing.
        (sums.write.mode("overwrite").option("partitionOverwriteMode", "static" if replace else "dynamic")
         .partitionBy("wave").parquet(self.sums))
        write_wave(self.txn, self.raw, first, last, self.load, replace, self.batch_size, span)

    def publish(self) -> dict[str, tuple[int, int]]:
        """Bring all relations up to date; rows and frauds of each."""
        waves = self.waves()
        publish_transaction_views(self.spark, self.raw, self.txn.columns, self.namespace)
        # The sums of a wave that a stop left out of the ledger don't count yet.
        sums = self.spark.read.parquet(self.sums).where(F.col("wave").isin([w.first for w in waves]))
        profile = publish_table(models.risk_profile(models.segment_totals_of_sums(sums)),
                                os.path.join(self.root, RELATIONS[2]), self.namespace, RELATIONS[2])
        marts = {"mart_fraud_dashboard": models.mart_fraud_dashboard_of_sums(sums, profile),
                 "mart_customer_360": models.mart_customer_360(profile)}
        stored = {RELATIONS[2]: profile} | {
            name: publish_table(df, os.path.join(self.root, name), self.namespace, name) for name, df in marts.items()}
        staged = sums.agg(F.coalesce(F.sum("transactions"), F.lit(0)), F.coalesce(F.sum("frauds"), F.lit(0))).first()
        found = {"transactions": (sum(w.rows for w in waves), sum(w.frauds for w in waves)), "stg_transactions": tuple(staged)}
        return found | {name: tuple(df.agg(F.count(F.lit(1)), F.coalesce(F.sum(_FRAUDS[name]), F.lit(0))).first())
                        for name, df in stored.items()}


def add_transaction_batch(txn: DataFrame, root: str, load: str, namespace: str = "riskloom",
                          batch_size: int = BATCH_SIZE) -> DataFrame:
    """Take the newest batch of ``txn`` into the published warehouse, after any earlier ones that it lacks.

    Per relation: its rows and frauds before and after the newest batch.  A batch that is in already changes
    nothing, and its report is returned as it was.  A stopped run is completed by the next one.
    """
    spark = txn.sparkSession
    bounds = txn.agg(F.min("TransactionID"), F.max("TransactionID")).select(
        *(batch_of(c, batch_size) for c in ("min(TransactionID)", "max(TransactionID)"))).first()
    schema = "relation string, rows_before bigint, rows_after bigint, frauds_before bigint, frauds_after bigint"
    if bounds[1] is None:
        return spark.createDataFrame([], schema)
    oldest, newest = bounds
    store = TransactionWarehouse(txn, root, load, namespace, batch_size)
    waves = store.waves()
    report = os.path.join(root, "reports", load, f"batch-{newest}")
    if any(w.first <= newest <= w.last for w in waves) and path_exists(spark, os.path.join(report, "_SUCCESS")):
        publish_transaction_views(spark, store.raw, txn.columns, namespace)
        return spark.read.parquet(report)
    if all(w.last < newest for w in waves):
        begin = max((w.last + 1 for w in waves), default=oldest)
        span = max(WAVE_BATCHES, -(-(newest - begin) // MOST_WAVES))
        if begin < newest:
            store.take_in(begin, newest - 1, span)
        before = store.publish() if newest > oldest else dict.fromkeys(RELATIONS, (0, 0))
        # Kept, so that a run after a stop still knows them.
        spark.createDataFrame([(r, *before[r]) for r in RELATIONS], "relation string, rows bigint, frauds bigint") \
            .coalesce(1).write.mode("overwrite").parquet(report + "-before")
        store.take_in(newest, newest, 1)
    before = {r["relation"]: (r["rows"], r["frauds"]) for r in spark.read.parquet(report + "-before").collect()}
    after = store.publish()
    rows = [(r, before[r][0], after[r][0], before[r][1], after[r][1]) for r in RELATIONS]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


def _report_sql() -> str:
    parts = {"transactions": ("card_txn", "isFraud"), "stg_transactions": (f"({staging.STAGED_TRANSACTIONS_SQL})", "is_fraud"),
             "int_customer_risk_profile": (f"({models.RISK_PROFILE_SQL})", "fraud_count"),
             "mart_fraud_dashboard": (f"({models.FRAUD_DASHBOARD_SQL})", "fraud_count"),
             "mart_customer_360": (f"({models.CUSTOMER_360_SQL})", "total_fraud_events")}
    earlier = "(SELECT * FROM card_txn WHERE TransactionID // 10000 < (SELECT max(TransactionID) // 10000 FROM card_txn))"
    return "\nUNION ALL\n".join(f"""
SELECT '{name}' AS relation, b.n AS rows_before, a.n AS rows_after, b.f AS frauds_before, a.f AS frauds_after
FROM (SELECT count(*) AS n, CAST(coalesce(sum({frauds}), 0) AS BIGINT) AS f FROM {source}) a,
     (SELECT count(*) AS n, CAST(coalesce(sum({frauds}), 0) AS BIGINT) AS f
      FROM {source.replace("card_txn", earlier + " AS earlier")}) b""" for name, (source, frauds) in parts.items())


BATCH_TAKEN_IN_SQL = _report_sql()
