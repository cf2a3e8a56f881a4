"""Plan checks: fact-table jobs stay in the JVM, prune their scans and push filters down."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import models
from riskloom.plans import jobs

from conftest import data_dir

FACT_JOBS = [
    "stg_transactions", "int_customer_risk_profile", "rolling_fraud_rate", "mom_volume", "suppression_report",
    "campaign_response_by_segment", "top_product_codes", "transactions_suite", "validate_scoring_input",
    "fraud_decision", "roc_auc", "fraud_features", "stratified_split",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_JOBS)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scans_are_pruned_and_filtered(spark):
    plan = plan_of(jobs.suppression_report(spark, data_dir("sf0.001")))
    card_scan = next(line for line in plan.splitlines() if "FileScan" in line and "card_txn" in line)
    assert "addr1" in card_scan and "V258" not in card_scan and "TransactionDT" not in card_scan
    contact_scan = next(line for line in plan.splitlines() if "FileScan" in line and "bank_contacts" in line)
    assert "(contact#" in contact_scan and "= cellular" in contact_scan
    stg = plan_of(jobs.stg_transactions(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(TransactionID), IsNotNull(isFraud), IsNotNull(TransactionAmt)" in stg


def test_band_join_does_not_shuffle_the_facts(spark):
    plan = plan_of(jobs._built_fraud_mart(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_many_segments_are_joined_without_a_hot_task(spark, monkeypatch):
    # made-up transactions: two of five have no zip, and a third have the same one
    zip_code = F.when(F.col("id") % 5 < 2, None).when(F.col("id") % 3 == 0, 7.0).otherwise(100.0 + F.col("id") % 997)
    network = F.when(F.col("id") % 11 == 0, "unknown").otherwise("visa")
    stg = spark.range(20000).select(
        F.col("id").alias("transaction_id"), zip_code.alias("billing_zip"), network.alias("card_network"),
        (F.col("id") % 7 == 0).cast("long").alias("is_fraud"), F.lit(1.5).alias("transaction_amt"))
    profile = models.int_customer_risk_profile(stg).checkpoint()
    small = models.attach_risk_band(stg, profile)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    monkeypatch.setattr(models, "BAND_BROADCAST_ROWS", 0)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        shuffled = models.attach_risk_band(stg, profile)
        tasks = sorted(r["count"] for r in shuffled.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert shuffled.columns == small.columns
    assert sum(tasks) == 20000 and tasks[-1] < 2 * tasks[len(tasks) // 2]
    assert shuffled.exceptAll(small).count() == 0 and small.exceptAll(shuffled).count() == 0
