"""Layered model build, schema tests, quality gate, loads and the weekly refresh.

Staging and intermediate models are published as views (lazy plans that
Catalyst inlines into whatever reads them); marts are written once as Parquet
tables and registered in the catalog, so dashboards read stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import models, quality, staging
from riskloom.sources.tables import overwrite_table

MODEL_ORDER = [
    "stg_transactions", "stg_campaigns", "int_customer_risk_profile", "int_campaign_response",
    "mart_fraud_dashboard", "mart_campaign_performance", "mart_customer_360",
]

LAYERS = {"stg_": ("staging", "view"), "int_": ("intermediate", "view"), "mart_": ("mart", "table")}


def layer_of(model: str) -> tuple[str, str]:
    for prefix, lm in LAYERS.items():
        if model.startswith(prefix):
            return lm
    raise ValueError(f"model {model} has no layer prefix")


def model_frames(raw_txn: DataFrame, raw_camp: DataFrame) -> dict[str, DataFrame]:
    """All seven models as DataFrames, in dependency order (nothing is written)."""
    stg_t = staging.stg_transactions(raw_txn)
    stg_c = staging.stg_campaigns(raw_camp)
    profile = models.int_customer_risk_profile(stg_t)
    # The surrogate id is not read downstream, so the response model skips the global sort.
    response = models.int_campaign_response(staging.stg_campaigns(raw_camp, with_contact_id=False))
    return {
        "stg_transactions": stg_t,
        "stg_campaigns": stg_c,
        "int_customer_risk_profile": profile,
        "int_campaign_response": response,
        "mart_fraud_dashboard": models.mart_fraud_dashboard(stg_t, profile),
        "mart_campaign_performance": models.mart_campaign_performance(response),
        "mart_customer_360": models.mart_customer_360(profile),
    }


def publish_table(df: DataFrame, path: str, namespace: str, name: str) -> DataFrame:
    """Write a mart as Parquet and register it as ``namespace.name`` (created when missing)."""
    spark = df.sparkSession
    stored = overwrite_table(df, path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} USING parquet LOCATION '{path}'")
    # A table of an earlier build may point elsewhere.
    spark.sql(f"ALTER TABLE {namespace}.{name} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {namespace}.{name}")
    return stored


def build_warehouse_models(raw_txn: DataFrame, raw_camp: DataFrame, warehouse_dir: str,
                           namespace: str = "riskloom") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build the seven models: views for staging and intermediate, stored tables for marts.

    The risk profile feeds two marts; it is persisted for the build so the
    transactions are staged and aggregated once.
    """
    spark = raw_txn.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    frames = model_frames(raw_txn, raw_camp)
    frames["int_customer_risk_profile"].persist()
    published, rows = {}, []
    try:
        for name in MODEL_ORDER:
            layer, materialization = layer_of(name)
            df = frames[name]
            if materialization == "view":
                df.createOrReplaceTempView(name)
            else:
                df = publish_table(df, os.path.join(warehouse_dir, namespace, name), namespace, name)
            published[name] = df
            rows.append((name, layer, materialization, df.count()))
    finally:
        frames["int_customer_risk_profile"].unpersist()
    report = spark.createDataFrame(rows, "model string, layer string, materialization string, row_count bigint")
    return report, published


def run_model_tests(raw_txn: DataFrame, raw_camp: DataFrame,
                    built: dict[str, DataFrame] | None = None) -> DataFrame:
    relations = dict(built or model_frames(raw_txn, raw_camp))
    relations["transactions"] = raw_txn
    relations["campaigns"] = raw_camp
    return quality.run_schema_tests(relations)


def run_quality_gate(txn: DataFrame, camp: DataFrame, report_dir: str | None = None,
                     raise_on_failure: bool = False) -> DataFrame:
    """Run both suites on whole tables, write the per-rule report, and summarise per suite.

    With ``raise_on_failure`` the gate raises after writing, so nothing
    downstream publishes on failed rules.
    """
    report = quality.transactions_suite(txn).unionByName(quality.campaigns_suite(camp))
    if report_dir:
        report = overwrite_table(report.coalesce(1), report_dir)
    summary = quality.gate_summary(report)
    if raise_on_failure:
        quality.enforce_gate(summary.collect())  # one row per suite
    return summary


def refresh_suppression_list(txn: DataFrame, out_dir: str, namespace: str = "riskloom") -> DataFrame:
    """Stage, profile and build the customer-360 mart, then publish the segments to suppress as ``suppression_list``.

    Both replace the ones published before.
    """
    c360 = models.mart_customer_360(models.int_customer_risk_profile(staging.stg_transactions(txn)))
    stored = publish_table(c360, os.path.join(out_dir, "mart_customer_360"), namespace, "mart_customer_360")
    suppress = stored.where(F.col("campaign_eligibility") == "Suppress — High Risk").select(
        "billing_zip", "card_network", "risk_band", "avg_risk_z_score", "total_transactions", "total_fraud_events"
    )
    return publish_table(suppress, os.path.join(out_dir, "suppression_list"), namespace, "suppression_list")


def sample_first(df: DataFrame, order: list, n: int = 1000) -> DataFrame:
    """The first ``n`` rows in a stated order (a bounded top-n)."""
    return df.orderBy(*order).limit(n)


def weekly_refresh(spark: SparkSession, stages: list[tuple[str, callable]]) -> tuple[DataFrame, bool]:
    """Run the stages in order; each returns True when it succeeded, and a failure never stops the rest."""
    rows, all_ok = [], True
    for no, (stage, run) in enumerate(stages, start=1):
        try:
            ok = bool(run())
        except Exception as exc:  # a failed stage is reported; later stages still run
            print(f"stage {stage} failed: {exc}")
            ok = False
        all_ok = all_ok and ok
        rows.append((no, stage, "ok" if ok else "failed"))
    return spark.createDataFrame(rows, "stage_no bigint, stage string, status string"), all_ok


# --- result SQL ---------------------------------------------------------------

def _result_sql() -> dict[str, str]:
    from riskloom.operators.models import (
        CAMPAIGN_PERFORMANCE_SQL,
        CAMPAIGN_RESPONSE_SQL,
        CUSTOMER_360_SQL,
        FRAUD_DASHBOARD_SQL,
        RISK_PROFILE_SQL,
    )
    from riskloom.operators.staging import STAGED_CAMPAIGNS_SQL, STAGED_TRANSACTIONS_SQL

    model_sql = {
        "stg_transactions": STAGED_TRANSACTIONS_SQL,
        "stg_campaigns": STAGED_CAMPAIGNS_SQL,
        "int_customer_risk_profile": RISK_PROFILE_SQL,
        "int_campaign_response": CAMPAIGN_RESPONSE_SQL,
        "mart_fraud_dashboard": FRAUD_DASHBOARD_SQL,
        "mart_campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
        "mart_customer_360": CUSTOMER_360_SQL,
    }
    build = "\nUNION ALL\n".join(
        f"SELECT '{m}' AS model, '{layer_of(m)[0]}' AS layer, '{layer_of(m)[1]}' AS materialization, "
        f"count(*) AS row_count FROM ({model_sql[m]})"
        for m in MODEL_ORDER
    )
    relations = {m: f"({s})" for m, s in model_sql.items()}
    relations.update(transactions="card_txn", campaigns="bank_contacts")
    suppress = f"""
SELECT billing_zip, card_network, risk_band, avg_risk_z_score, total_transactions, total_fraud_events
FROM ({CUSTOMER_360_SQL}) WHERE campaign_eligibility = 'Suppress — High Risk'
"""
    return {
        "build": build,
        "model_tests": quality.schema_tests_sql(relations),
        "suppression_list": suppress,
    }


WAREHOUSE_SQL = _result_sql()
