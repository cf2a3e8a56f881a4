"""One function per job, taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that publish
tables write below ``out_dir``; when it is not given they take the fixed folder
that the data folder has under the cluster's shared work folder
(``spark.checkpoint.dir``), so a later call replaces or continues what an
earlier one published.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import Window
from pyspark.sql import functions as F

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from riskloom.operators import (
    analytics, explain, filings, fraud_model, history, measures, models, quality, regulatory, signals, staging)
from riskloom.plans import materialize, published, warehouse
from riskloom.sources import batches, files, ingest
from riskloom.streaming import scoring
from riskloom.session import configure, published_dir, run_dir, shared_dir
from riskloom.sources.tables import is_folder, overwrite_table, path_exists, read_table, read_typed_table


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "card_txn")


def _camp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "bank_contacts")


def _reg(spark: SparkSession, data_dir: str) -> DataFrame:
    return regulatory.regulatory_table(read_table(configure(spark), data_dir, "call_reports"))


def _stg(spark, data_dir):
    return staging.stg_transactions(_txn(spark, data_dir))


def _profile(spark, data_dir):
    return models.int_customer_risk_profile(_stg(spark, data_dir))


def _built_fraud_mart(spark, data_dir):
    stg = _stg(spark, data_dir)
    return models.mart_fraud_dashboard(stg, models.int_customer_risk_profile(stg))


def _response(spark, data_dir):
    return models.int_campaign_response(staging.stg_campaigns(_camp(spark, data_dir), with_contact_id=False))


def _fraud_mart(spark, data_dir):
    """The stored fraud mart that dashboard measures read."""
    return materialize.stored(spark, data_dir, "mart_fraud_dashboard", ["card_txn"],
                              lambda: _built_fraud_mart(spark, data_dir))


def _perf(spark, data_dir):
    """The stored campaign performance mart."""
    return materialize.stored(spark, data_dir, "mart_campaign_performance", ["bank_contacts"],
                              lambda: models.mart_campaign_performance(_response(spark, data_dir)))


def _c360(spark, data_dir):
    """The stored customer-360 mart."""
    return materialize.stored(spark, data_dir, "mart_customer_360", ["card_txn"],
                              lambda: models.mart_customer_360(_profile(spark, data_dir)))


def _publish(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    return overwrite_table(df, os.path.join(out_dir, "marts", name))


# --- staging and models ----------------------------------------------------------

def stg_transactions(spark, data_dir):
    return _stg(spark, data_dir)


def stg_campaigns(spark, data_dir):
    return staging.stg_campaigns(_camp(spark, data_dir))


def stg_regulatory(spark, data_dir):
    return staging.stg_regulatory(_reg(spark, data_dir))


def int_customer_risk_profile(spark, data_dir):
    return _profile(spark, data_dir)


def int_campaign_response(spark, data_dir):
    return _response(spark, data_dir)


def mart_fraud_dashboard(spark, data_dir, out_dir=None):
    return _publish(_built_fraud_mart(spark, data_dir), _out(spark, out_dir, data_dir), "mart_fraud_dashboard")


def mart_campaign_performance(spark, data_dir, out_dir=None):
    return _publish(models.mart_campaign_performance(_response(spark, data_dir)), _out(spark, out_dir, data_dir),
                    "mart_campaign_performance")


def mart_customer_360(spark, data_dir, out_dir=None):
    return _publish(models.mart_customer_360(_profile(spark, data_dir)), _out(spark, out_dir, data_dir), "mart_customer_360")


def int_customer_360(spark, data_dir):
    return models.int_customer_360(_profile(spark, data_dir), _response(spark, data_dir))


def mart_regulatory_summary(spark, data_dir):
    return regulatory.mart_regulatory_summary(staging.stg_regulatory(_reg(spark, data_dir)))


# --- analytical reports ----------------------------------------------------------

def rolling_fraud_rate(spark, data_dir):
    return analytics.rolling_fraud_rate(_stg(spark, data_dir))


def rfm_segments(spark, data_dir):
    return analytics.rfm_segments(_stg(spark, data_dir))


def mom_volume(spark, data_dir):
    return analytics.mom_volume(_stg(spark, data_dir))


def campaign_response_by_segment(spark, data_dir):
    return analytics.campaign_response_by_segment(_camp(spark, data_dir))


def suppression_report(spark, data_dir):
    return analytics.suppression_report(_txn(spark, data_dir), _camp(spark, data_dir))


def channel_summary(spark, data_dir):
    return analytics.channel_summary(_camp(spark, data_dir))


def subscription_counts(spark, data_dir):
    return analytics.subscription_counts(_camp(spark, data_dir))


def top_product_codes(spark, data_dir):
    return analytics.top_product_codes(_txn(spark, data_dir))


# --- regulatory ----------------------------------------------------------------

def rag_status_counts(spark, data_dir):
    return regulatory.rag_status_counts(_reg(spark, data_dir))


def regulatory_metrics_by_status(spark, data_dir, report_date="20260331"):
    return regulatory.regulatory_metrics_by_status(_reg(spark, data_dir), report_date)


def high_risk_metrics_by_date(spark, data_dir):
    return regulatory.high_risk_metrics_by_date(_reg(spark, data_dir))


def npl_by_rag_status(spark, data_dir, report_date="20260331"):
    return regulatory.npl_by_rag_status(_reg(spark, data_dir), report_date)


def top_institutions(spark, data_dir, report_date="20260331"):
    return regulatory.top_institutions(_reg(spark, data_dir), report_date)


def loss_making_share(spark, data_dir, report_date="20260331"):
    return regulatory.loss_making_share(_reg(spark, data_dir), report_date)


def loss_making_by_state(spark, data_dir, report_date="20260331"):
    return regulatory.loss_making_by_state(read_table(configure(spark), data_dir, "call_reports"), report_date)


def undercapitalized(spark, data_dir, report_date="20260331"):
    return regulatory.undercapitalized(_reg(spark, data_dir), report_date)


def green_metrics_by_date(spark, data_dir):
    return regulatory.green_metrics_by_date(_reg(spark, data_dir))


def fill_sentinels(spark, data_dir):
    """Raw transactions with every missing number as -999 and every missing text as 'unknown'."""
    return staging.fill_sentinels(_txn(spark, data_dir))


def dedup_transactions(spark, data_dir):
    return staging.dedup_transactions(_txn(spark, data_dir))


def regulatory_ratios(spark, data_dir):
    return regulatory.regulatory_ratios(_reg(spark, data_dir))


def metric_query(spark, data_dir, metrics=tuple(regulatory.METRICS), by=("report_date", "rag_status"), filters=()):
    """Named regulatory metrics by named dimensions under named filters."""
    return regulatory.metric_query(_reg(spark, data_dir), metrics, by, filters)


def institution_npl_trend(spark, data_dir):
    return filings.institution_npl_trend(read_table(configure(spark), data_dir, "call_reports"))


def upsert_filings(spark, data_dir, out_dir=None):
    """Merge the fetched pages into the filings on hand; records without a key are written aside."""
    root = _out(spark, out_dir, data_dir)
    stored = regulatory.regulatory_table(read_table(configure(spark), data_dir, "call_reports"), filings.KEYED_RENAMES)
    merged, aside = filings.merge_filings(stored, files.read_filing_pages_table(spark, data_dir))
    overwrite_table(aside, os.path.join(root, "filings", "set_aside"))
    return overwrite_table(merged, os.path.join(root, "filings", "merged"))


# --- dashboard measures and questions ----------------------------------------------

def fraud_kpis(spark, data_dir):
    return measures.fraud_kpis_total(_fraud_mart(spark, data_dir))


def fraud_kpis_by_product(spark, data_dir):
    return measures.fraud_kpis(_fraud_mart(spark, data_dir), ("product_code",))


def fraud_kpis_by_band(spark, data_dir):
    return measures.fraud_kpis(_fraud_mart(spark, data_dir), ("risk_band",))


def monthly_volume(spark, data_dir):
    return measures.monthly_volume(_fraud_mart(spark, data_dir))


def network_band_matrix(spark, data_dir):
    return measures.network_band_matrix(_fraud_mart(spark, data_dir))


def top_fraud_zips(spark, data_dir):
    return measures.top_fraud_zips(_c360(spark, data_dir))


def eligibility_counts(spark, data_dir):
    return measures.eligibility_counts(_c360(spark, data_dir))


def response_by_tier(spark, data_dir):
    return measures.response_by_tier(_perf(spark, data_dir))


def campaign_kpis(spark, data_dir):
    return measures.campaign_kpis(_perf(spark, data_dir))


def yoy_volume_change(spark, data_dir):
    return measures.yoy_volume_change(_fraud_mart(spark, data_dir))


def mom_fraud_rate_change(spark, data_dir):
    return measures.mom_fraud_rate_change(_fraud_mart(spark, data_dir))


def risk_flags(spark, data_dir):
    return measures.risk_flags(_fraud_mart(spark, data_dir))


def overall_fraud_rate(spark, data_dir):
    return measures.overall_fraud_rate(_fraud_mart(spark, data_dir))


def fraud_by_network(spark, data_dir):
    return measures.fraud_by_network(_fraud_mart(spark, data_dir))


def best_age_segment(spark, data_dir):
    return measures.best_age_segment(_perf(spark, data_dir))


def channel_gap(spark, data_dir):
    return measures.channel_gap(_perf(spark, data_dir))


def suppressed_count(spark, data_dir):
    return measures.suppressed_count(_c360(spark, data_dir))


def segments_in_band(spark, data_dir, band="Critical", k=10):
    return measures.segments_in_band(_c360(spark, data_dir), band, k)


def eligibility_history(spark, data_dir):
    return history.eligibility_history(_stg(spark, data_dir))


def risk_control_gap(spark, data_dir):
    """High or Critical segments of the customer-360 mart that the list by raw fraud rates missed."""
    return measures.risk_control_gap(_c360(spark, data_dir), analytics.high_risk_segments(_txn(spark, data_dir)))


def relate_marts(spark, data_dir):
    return measures.relate_marts(
        _fraud_mart(spark, data_dir), mart_regulatory_summary(spark, data_dir), _c360(spark, data_dir)
    )


# --- loads, quality and the warehouse build --------------------------------------------


def _out(spark, out_dir, data_dir):
    return out_dir or published_dir(spark, data_dir)


def ingest_transactions(spark, data_dir, out_dir=None):
    root = _out(spark, out_dir, data_dir)
    txn = read_typed_table(configure(spark), data_dir, "card_txn")
    identity = read_typed_table(spark, data_dir, "txn_identity")
    return ingest.ingest_transactions(txn, identity, os.path.join(root, "raw", "transactions")).report


def ingest_campaigns(spark, data_dir, out_dir=None):
    root = _out(spark, out_dir, data_dir)
    return ingest.ingest_campaigns(_camp(spark, data_dir), os.path.join(root, "raw", "campaigns")).report


def ingest_regulatory(spark, data_dir, out_dir=None):
    root = _out(spark, out_dir, data_dir)
    filings = read_table(configure(spark), data_dir, "call_reports")
    return ingest.ingest_regulatory(filings, os.path.join(root, "raw", "regulatory")).report


def read_filing_pages(spark, data_dir, report_date="20260331", out_dir=None):
    """Unwrap the saved feed pages of one report date and write them as a headed comma CSV."""
    root = _out(spark, out_dir, data_dir)
    flat = files.unwrap_filing_pages(files.read_filing_pages_table(configure(spark), data_dir), report_date)
    files.write_csv(flat, os.path.join(root, f"filings_{report_date}.csv"))
    return flat


def _loads(spark, data_dir, root):
    raw = os.path.join(root, "raw")
    return [
        ("campaigns", lambda: ingest.ingest_campaigns(_camp(spark, data_dir), os.path.join(raw, "campaigns"))),
        ("regulatory", lambda: ingest.ingest_regulatory(read_table(spark, data_dir, "call_reports"),
                                                        os.path.join(raw, "regulatory"))),
        ("transactions", lambda: ingest.ingest_transactions(read_typed_table(spark, data_dir, "card_txn"),
                                                            read_typed_table(spark, data_dir, "txn_identity"),
                                                            os.path.join(raw, "transactions"))),
    ]


def load_all_sources(spark, data_dir, out_dir=None, raise_on_failure=False):
    """Campaigns, filings and transactions loads in that order; the status of each is reported.

    With ``raise_on_failure`` an error follows once all loads were tried.
    """
    root = _out(spark, out_dir, data_dir)
    results, loaded = ingest.load_all_sources(_loads(configure(spark), data_dir, root))
    if raise_on_failure and not loaded:
        raise RuntimeError(f"loads failed: {results}")
    return spark.createDataFrame(results, "source string, status string, rows_loaded bigint")


def append_transaction_batches(spark, data_dir, out_dir=None, max_waves=None):
    """Load the transactions in waves of batches; a call after a stop continues, changed transactions start anew."""
    target = os.path.join(_out(spark, out_dir, data_dir), "batches", "transactions")
    load = materialize.input_version(spark, data_dir, ["card_txn"])
    return batches.append_transaction_batches(_txn(spark, data_dir), target, load, max_waves=max_waves)


def add_transaction_batch(spark, data_dir, out_dir=None, namespace="riskloom_batches", history=None):
    """Take the newest batch into the published warehouse, whose relations other sessions read by name.

    ``history`` names the transactions that the batches come from.  Give it where their table grows, so that
    earlier batches are kept; without it a changed table is taken as a new history.
    """
    root = os.path.join(_out(configure(spark), out_dir, data_dir), "by_batch")
    history = history or materialize.input_version(spark, data_dir, ["card_txn"])
    return published.add_transaction_batch(_txn(spark, data_dir), root, history, namespace)


def build_warehouse_models(spark, data_dir, out_dir=None):
    root = _out(spark, out_dir, data_dir)
    report, _ = warehouse.build_warehouse_models(_txn(spark, data_dir), _camp(spark, data_dir), root)
    return report


def run_model_tests(spark, data_dir):
    return warehouse.run_model_tests(_txn(spark, data_dir), _camp(spark, data_dir))


def transactions_suite(spark, data_dir):
    return quality.transactions_suite(_txn(spark, data_dir))


def campaigns_suite(spark, data_dir):
    return quality.campaigns_suite(_camp(spark, data_dir))


def run_quality_gate(spark, data_dir, out_dir=None, raise_on_failure=False):
    root = _out(spark, out_dir, data_dir)
    return warehouse.run_quality_gate(_txn(spark, data_dir), _camp(spark, data_dir),
                                      os.path.join(root, "quality_report"), raise_on_failure)


def dev_samples(spark, data_dir, out_dir=None, n=1000):
    """First n transactions by id and first n contacts in column order, written as headed CSV."""
    root = _out(spark, out_dir, data_dir)
    txn = _txn(spark, data_dir)
    camp = _camp(spark, data_dir)
    txn_sample = warehouse.sample_first(txn, [F.col("TransactionID").asc()] +
                                        [F.col(c).asc_nulls_first() for c in txn.columns[1:]], n)
    camp_sample = warehouse.sample_first(camp, [F.col(c).asc_nulls_first() for c in camp.columns], n)
    files.write_csv(txn_sample, os.path.join(root, "transactions_sample.csv"), single_file=True)
    files.write_csv(camp_sample, os.path.join(root, "campaigns_sample.csv"), single_file=True)
    # n rows at most, so the ranking window is bounded.
    return txn_sample.select(
        F.row_number().over(Window.orderBy("TransactionID")).cast("long").alias("sample_rank"), "TransactionID"
    )


def refresh_suppression_list(spark, data_dir, out_dir=None):
    return warehouse.refresh_suppression_list(_txn(spark, data_dir), _out(spark, out_dir, data_dir))


def weekly_refresh(spark, data_dir, out_dir=None, raise_on_failure=False):
    """Loads, model build, schema tests and quality gate, in that order, each reported."""
    spark = configure(spark)
    root = _out(spark, out_dir, data_dir)
    raw = os.path.join(root, "raw")
    built = {}

    def loads():
        return ingest.load_all_sources(_loads(spark, data_dir, root))[1]

    def build():
        # A refused or failed load stores nothing; the models then build on the last good load or the rows as they came.
        raw_txn, raw_camp = (
            spark.read.parquet(os.path.join(raw, name)) if path_exists(spark, os.path.join(raw, name, "_SUCCESS"))
            else given(spark, data_dir) for name, given in (("transactions", _txn), ("campaigns", _camp)))
        _, published = warehouse.build_warehouse_models(raw_txn, raw_camp, os.path.join(root, "warehouse"))
        built.update(published, transactions=raw_txn, campaigns=raw_camp)
        return True

    def tests():
        if not built:
            raise RuntimeError("models were not built")
        res = warehouse.run_model_tests(built["transactions"], built["campaigns"], built)
        return res.where(~F.col("passed")).isEmpty()

    def gate():
        summary = warehouse.run_quality_gate(_txn(spark, data_dir), _camp(spark, data_dir),
                                             os.path.join(root, "quality_report"))
        return summary.where(F.col("rules_failed") > 0).isEmpty()

    report, ok = warehouse.weekly_refresh(spark, [
        ("load_all_sources", loads), ("build_warehouse_models", build),
        ("run_model_tests", tests), ("run_quality_gate", gate),
    ])
    if raise_on_failure and not ok:
        raise quality.QualityGateError("weekly refresh had failed stages")
    return report


# --- fraud model ------------------------------------------------------------------

def _model_path(spark, data_dir: str) -> str:
    """Changed transactions get a model and a test split of their own."""
    return fraud_model.model_dir(shared_dir(spark), materialize.input_version(spark, data_dir, ["card_txn"]))


def _split_parts(spark, data_dir):
    txn = _txn(spark, data_dir)
    split = fraud_model.stratified_split(txn)
    weights = fraud_model.class_weights(split)
    return txn, split, weights, fraud_model.training_frame(txn, split, weights)


def train_fraud_model(spark, data_dir, model_path=None):
    """Train on the weighted training split, save the pipeline with its encoders, report trees and test AUC.

    The labelled frame is read by every boosting block, the held-out AUC and the
    test scoring, so it is kept (memory, spilling to disk) while training runs.
    """
    _, split, _, frame = _split_parts(spark, data_dir)
    # Read many times: in few parts, as each part costs a task every time.
    frame = frame.coalesce(3 * spark.sparkContext.defaultParallelism).persist()
    try:
        path = model_path or _model_path(spark, data_dir)
        model, _ = fraud_model.train_with_patience(frame, run_dir(spark, "boosting-rounds"))
        fraud_model.save_model(model, path)
        test = fraud_model.score_frame(model, frame.where(F.col("split") == "test"), ["label"])
        auc = fraud_model.roc_auc(test).first()["auc"]
        fraud_model.warn_if_weak(auc)
        train_rows = frame.where(F.col("split") == "train").count()
        # The test rows travel with the model, so evaluation and explanation use exactly them.
        frame.where(F.col("split") == "test").write.mode("overwrite").parquet(os.path.join(path, "_test_rows"))
    finally:
        frame.unpersist()
    summary = spark.createDataFrame([(fraud_model.tree_count(model), train_rows, auc)],
                                    "trees bigint, train_rows bigint, test_auc double")
    # Written last: a model folder with this marker is complete.
    summary.coalesce(1).write.mode("overwrite").json(os.path.join(path, "_summary"))
    return summary


def has_fraud_model(spark, data_dir) -> bool:
    """Whether ``train_fraud_model`` has saved a model for the folder's transactions."""
    return path_exists(spark, os.path.join(_model_path(spark, data_dir), "_summary", "_SUCCESS"))


def saved_fraud_model(spark, data_dir):
    """The model that ``train_fraud_model`` saved for the folder's transactions; without one this fails."""
    if not has_fraud_model(spark, data_dir):
        raise FileNotFoundError(f"no saved fraud model for {data_dir}; run train_fraud_model first")
    return fraud_model.load_model(_model_path(spark, data_dir))


def fraud_features(spark, data_dir):
    return fraud_model.fraud_features(_txn(spark, data_dir))


def stratified_split(spark, data_dir, test_share=0.2, seed=42):
    return fraud_model.stratified_split(_txn(spark, data_dir), test_share, seed)


def class_weights(spark, data_dir):
    return fraud_model.class_weights(fraud_model.stratified_split(_txn(spark, data_dir)))


def _test_rows(spark, data_dir):
    """The labelled test-split rows stored with the saved model."""
    return spark.read.parquet(os.path.join(_model_path(spark, data_dir), "_test_rows"))


def _test_scores(spark, data_dir, model):
    return fraud_model.score_frame(model, _test_rows(spark, data_dir), ["TransactionID", "label"])


def evaluate_fraud_model(spark, data_dir):
    """Per-class precision, recall, F1 and support at 0.5 on the test split, with the test AUC."""
    # Two results read the scores; the trees run once.
    scored = _test_scores(spark, data_dir, saved_fraud_model(spark, data_dir)).checkpoint()
    auc = fraud_model.roc_auc(scored).first()["auc"]
    fraud_model.warn_if_weak(auc)
    return fraud_model.classification_report(scored).withColumn("auc", F.lit(auc).cast("double"))


def model_roundtrip(spark, data_dir, out_dir=None):
    """Save the model, load it back and compare test-split probabilities row by row."""
    model = saved_fraud_model(spark, data_dir)
    path = os.path.join(_out(spark, out_dir, data_dir), "model_roundtrip", "model")
    fraud_model.save_model(model, path)
    rows = _test_rows(spark, data_dir)
    before = fraud_model.score_frame(model, rows, rows.columns).withColumnRenamed("p", "p0")
    pairs = fraud_model.score_frame(fraud_model.load_model(path), before, ["p0"]).withColumnRenamed("p", "p1")
    return pairs.agg(F.count(F.lit(1)).alias("rows_scored"),
                     F.coalesce(F.max(F.abs(F.col("p0") - F.col("p1"))), F.lit(0.0)).alias("max_abs_diff"))


def _stand_in_scores(spark, data_dir):
    txn = fraud_model.labelled(_txn(spark, data_dir))
    return txn.select(fraud_model.stand_in_probability(txn).alias("p"), F.col("isFraud").cast("long").alias("label"))


def roc_auc(spark, data_dir):
    return fraud_model.roc_auc(_stand_in_scores(spark, data_dir))


def confusion_matrix(spark, data_dir, threshold=0.5):
    return fraud_model.confusion_matrix(_stand_in_scores(spark, data_dir), threshold)


def classification_report(spark, data_dir, threshold=0.5):
    return fraud_model.classification_report(_stand_in_scores(spark, data_dir), threshold)


def fraud_decision(spark, data_dir):
    txn = _txn(spark, data_dir)
    return fraud_model.fraud_decision(txn.select("TransactionID", fraud_model.stand_in_probability(txn).alias("p")))


def validate_scoring_input(spark, data_dir):
    return fraud_model.validate_scoring_input(read_table(configure(spark), data_dir, "score_requests"))


def score_transactions(spark, data_dir, out_dir=None):
    """Score every valid request with the saved model; rejected requests are written aside with their errors."""
    model = saved_fraud_model(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    scored, rejects = fraud_model.score_requests(requests, model)
    rejects.write.mode("overwrite").parquet(os.path.join(_out(spark, out_dir, data_dir), "score_transactions", "rejects"))
    return scored


def _test_features(spark, data_dir, model):
    return PipelineModel(stages=model.stages[:-1]).transform(_test_rows(spark, data_dir)).select(
        "TransactionID", vector_to_array("features").alias("features"))


def explain_predictions(spark, data_dir):
    """Exact tree SHAP contribution of each feature to each test-split prediction (log-odds)."""
    model = saved_fraud_model(spark, data_dir)
    ensemble = explain.load_ensemble(spark, _model_path(spark, data_dir), len(fraud_model.FEATURES))
    return explain.explain_rows(_test_features(spark, data_dir, model), ensemble, fraud_model.FEATURES)


def feature_importance(spark, data_dir):
    return explain.feature_importance(explain_predictions(spark, data_dir))


def scoring_input_drift(spark, data_dir):
    return signals.scoring_input_drift(_txn(spark, data_dir), read_table(spark, data_dir, "score_requests"))


def card_velocity(spark, data_dir, hours=6):
    return signals.card_velocity(_txn(spark, data_dir), hours)


def score_stream(spark, data_dir, out_dir=None):
    """Score requests as a stream (run to completion here) and return the scored sink's rows.

    A later call goes on where the last one stopped; replaced requests or a new model start a sink of their own.
    """
    model = saved_fraud_model(spark, data_dir)
    version = materialize.input_version(spark, data_dir, ["score_requests", "card_txn"])
    root = os.path.join(_out(spark, out_dir, data_dir), "score_stream", version)
    table = os.path.join(data_dir, "score_requests.parquet")
    schema = read_table(spark, data_dir, "score_requests").schema
    source = (table, None) if is_folder(spark, table) else (data_dir, "score_requests.parquet")
    stream = scoring.request_stream(spark, *source, schema)
    query = scoring.start_scoring_stream(stream, model, os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return scoring.read_scored(spark, os.path.join(root, "out"))
