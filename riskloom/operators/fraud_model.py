"""The boosted-tree fraud model: features, split, weights, training, evaluation and scoring.

Everything runs as Spark ML pipeline stages or DataFrame aggregates.  The
category encoders and missing-value fills are stages of the saved pipeline, so
batch scoring, streaming scoring and evaluation apply exactly what training saw.
"""

from __future__ import annotations

import json
import math
import os
import warnings
from collections.abc import Callable

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import count_where, probability_band, probability_recommendation
from riskloom.functions.sequence import broadcast_if_small, running_total
from riskloom.operators import boosting
from riskloom.session import run_dir, shared_dir
from riskloom.sources.tables import path_exists

FEATURES = ["TransactionAmt", "ProductCD", "card4", "card6", "C1", "C6", "C13", "D1", "D15", "V201", "V258"]
CATEGORICAL = ["ProductCD", "card4", "card6"]
NUMERIC = [f for f in FEATURES if f not in CATEGORICAL]
MISSING_CATEGORY = "unknown"
MISSING_NUMBER = -999.0

# Training recipe: at most 500 trees of depth 6, learning rate 0.05, row and feature sampling 0.8, seed 42.
GBT_PARAMS = dict(maxIter=500, maxDepth=6, stepSize=0.05, subsamplingRate=0.8,
                  featureSubsetStrategy="0.8", seed=42)
BIN_SAMPLE = 20_000
AUC_TARGET = 0.85
RECIPE_VERSION = "gbt-v4"

# Category codes used by scoring requests, in code order.
REQUEST_CODES = {
    "ProductCD": ["C", "H", "R", "S", "W"],
    "card4": ["amex", "discover", "mastercard", "visa"],
    "card6": ["credit", "debit"],
}


def _fill_statement() -> str:
    cats = [f"coalesce(`{c}`, '{MISSING_CATEGORY}') AS `{c}__cat`" for c in CATEGORICAL]
    nums = [f"CASE WHEN `{c}` IS NULL OR isnan(CAST(`{c}` AS DOUBLE)) THEN {MISSING_NUMBER} "
            f"ELSE CAST(`{c}` AS DOUBLE) END AS `{c}__num`" for c in NUMERIC]
    return "SELECT *, " + ", ".join(cats + nums) + " FROM __THIS__"


def _vector_inputs() -> list[str]:
    return [f"{f}__idx" if f in CATEGORICAL else f"{f}__num" for f in FEATURES]


def feature_stages() -> list:
    """Missing-value fills, category encoders (codes in code-point order of the text) and the vector."""
    return [
        SQLTransformer(statement=_fill_statement()),
        StringIndexer(inputCols=[f"{c}__cat" for c in CATEGORICAL], outputCols=[f"{c}__idx" for c in CATEGORICAL],
                      stringOrderType="alphabetAsc", handleInvalid="keep"),
        VectorAssembler(inputCols=_vector_inputs(), outputCol="features"),
    ]


def labelled(txn: DataFrame) -> DataFrame:
    return txn.where(F.col("isFraud").isNotNull())


def fraud_features(txn: DataFrame) -> DataFrame:
    """Eleven-feature vectors (as arrays) for every labelled row, repeats kept."""
    rows = labelled(txn)
    encoded = Pipeline(stages=feature_stages()).fit(rows).transform(rows)
    return encoded.select(
        "TransactionID", vector_to_array("features").alias("features"), F.col("isFraud").cast("long").alias("label")
    )


# --- split and weights ----------------------------------------------------------------

def stratified_split(txn: DataFrame, test_share: float = 0.2, seed: int = 42, bucket_bits: int = 16) -> DataFrame:
    """Exactly ``floor(test_share * n + 0.5)`` test transactions per label, chosen by a seeded hash.

    Each distinct transaction gets ``xxhash64(id, seed)``; within a label the
    smallest hashes are the test set.  The top ``bucket_bits`` of the hash make
    at most ``2 ** bucket_bits`` buckets per label, whose counts (a bounded
    table) locate the one bucket that straddles the cut; only that bucket's
    rows are ranked.  The result is the same on any cluster layout.
    """
    ids = labelled(txn).select("TransactionID", F.col("isFraud").cast("long").alias("label")).dropDuplicates(
        ["TransactionID"])
    h = F.xxhash64(F.col("TransactionID"), F.lit(seed))
    shared_dir(txn.sparkSession)
    # Read three times below (bucket counts, clear rows, straddling rows): written once as a checkpoint.
    keyed = (
        ids.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
        .checkpoint(eager=True)
    )
    counts = keyed.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_label = Window.partitionBy("label")
    upto = Window.partitionBy("label").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cuts = counts.select(
        "label", "_b",
        (F.sum("_c").over(upto) - F.col("_c")).alias("_before"),
        F.sum("_c").over(upto).alias("_upto"),
        F.floor(F.sum("_c").over(per_label) * F.lit(test_share) + F.lit(0.5)).cast("long").alias("_k"),
    )
    placed = keyed.join(F.broadcast(cuts), ["label", "_b"])
    boundary = (F.col("_before") < F.col("_k")) & (F.col("_upto") > F.col("_k"))
    clear = placed.where(~boundary).select(
        "TransactionID", "label",
        F.when(F.col("_upto") <= F.col("_k"), "test").otherwise("train").alias("split"),
    )
    in_bucket = Window.partitionBy("label", "_b").orderBy("_h", "TransactionID")
    straddling = placed.where(boundary).select(
        "TransactionID", "label",
        F.when(F.col("_before") + F.row_number().over(in_bucket) <= F.col("_k"), "test")
        .otherwise("train").alias("split"),
    )
    return clear.unionByName(straddling)


def class_weights(split: DataFrame) -> DataFrame:
    """Negatives, positives and the fraud-row weight (negatives over positives) of the training split."""
    train = split.where(F.col("split") == "train")
    return train.agg(
        count_where(F.col("label") == 0).alias("negatives"),
        count_where(F.col("label") == 1).alias("positives"),
    ).withColumn("positive_weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")))


# --- training -------------------------------------------------------------------------

def training_frame(txn: DataFrame, split: DataFrame, weights: DataFrame, validation_share: float = 0.1,
                   seed: int = 42, validation_rows: int = 500_000) -> DataFrame:
    """One row per labelled transaction with its split, weight and early-stopping hold-out flag.

    ``validation_share`` of the training rows are held out, but only about ``validation_rows`` of them on
    large tables: they are scored after every boosting round, and the rest serve better as training rows.
    """
    rows = labelled(txn).select("TransactionID", "isFraud", *FEATURES).dropDuplicates(["TransactionID"])
    trained_on = F.col("negatives") + F.col("positives")
    w = weights.select("positive_weight", (validation_rows / (trained_on * validation_share)).alias("_hold_share"))
    frame = rows.join(split.select("TransactionID", "split"), "TransactionID").crossJoin(F.broadcast(w))

    def part(salt: int, parts: int) -> Column:
        return F.abs(F.xxhash64(F.col("TransactionID"), F.lit(seed + salt))) % parts

    hold = (part(1, 1000) < int(validation_share * 1000)) & (
        part(2, 1_000_000) < F.coalesce(F.col("_hold_share"), F.lit(1.0)) * 1_000_000)
    return frame.select(
        *rows.columns, "split", "positive_weight",
        F.col("isFraud").cast("double").alias("label"),
        F.when(F.col("isFraud") == 1, F.coalesce(F.col("positive_weight"), F.lit(1.0))).otherwise(1.0)
        .alias("weight"),
        ((F.col("split") == "train") & hold).alias("held_out"),
    )


def fit_boosted_trees(frame: DataFrame, more: Callable[[list[float | None]], int] | None = None,
                      **overrides) -> PipelineModel:
    """Fit fills, encoders and boosted trees on the 'train' rows that are not held out.

    After ``maxIter`` rounds ``more`` gets the held-out AUC of every round and says how many further ones to fit.
    """
    train = frame.where((F.col("split") == "train") & ~F.col("held_out"))
    prepared = Pipeline(stages=feature_stages()).fit(train)
    # A split must be able to tell all categories apart, unseen ones being one more.
    most = max(map(len, prepared.stages[1].labelsArray)) + 1
    params = dict(GBT_PARAMS, maxBins=max(32, most), **overrides)
    # One tree on rows of zeros gives a model with these settings; its tree is then replaced.
    gbt = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", **dict(params, maxIter=1))
    zeros = train.sparkSession.range(0, params["maxBins"], 1, 1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES))).alias("features"),
        F.lit(0.0).alias("label"), F.lit(1.0).alias("weight"))
    blank = PipelineModel(stages=prepared.stages + [gbt.fit(zeros)])
    return _grown(frame, blank, params["maxIter"], keep=False, more=more)


def _grown(frame: DataFrame, model: PipelineModel, rounds: int, keep: bool = True,
           checkpoint_every: int = 50, more: Callable[[list[float | None]], int] | None = None) -> PipelineModel:
    """``model`` with ``rounds`` more trees, after those it has or in their place, and as many as ``more`` adds."""
    boosted = model.stages[-1]._java_obj
    old = (list(boosted.trees()), list(boosted.treeWeights())) if keep else ([], [])
    arity = [len(model.stages[1].labelsArray[CATEGORICAL.index(f)]) + 1 if f in CATEGORICAL else 0 for f in FEATURES]
    settings = boosting.Settings(
        depth=boosted.getMaxDepth(), step=boosted.getStepSize(), row_share=boosted.getSubsamplingRate(),
        features_per_node=math.ceil(float(boosted.getFeatureSubsetStrategy()) * len(FEATURES)),
        seed=boosted.getSeed(), bins=boosted.getMaxBins(), arity=arity)
    encode = PipelineModel(stages=model.stages[:-1] if not keep else model.stages)

    def encoded(part: Column) -> DataFrame:
        return encode.transform(frame.where(part)).select(
            F.col("TransactionID").alias("id"), vector_to_array("features").alias("features"), "label", "weight",
            (vector_to_array("rawPrediction")[1] if keep else F.lit(0.0)).alias("margin"))

    rows = encoded((F.col("split") == "train") & ~F.col("held_out"))
    # Bounds of the bins come from a fixed choice of rows, as many as tell apart far more values than there are bins.
    drawn = boosting.first_by_hash(rows, BIN_SAMPLE, settings.seed).select("features").toPandas()
    settings.cuts = boosting.find_cuts(np.stack(drawn["features"].to_numpy()), arity, settings.bins)
    shared_dir(frame.sparkSession)
    blocks, options = boosting.binned_blocks(rows, settings), {}
    if more:
        held, aucs = boosting.binned_blocks(encoded(F.col("held_out")), settings).persist(), []

        def rounds_to_add(grown: list) -> int:
            aucs.extend(boosting.round_aucs(held, grown, settings, len(aucs)))
            return more(aucs)

        options["more"] = rounds_to_add
    trees = boosting.grow_trees(blocks, rounds, settings, len(old[0]), checkpoint_every, **options)
    if more:
        held.unpersist()
    new = _spark_trees(frame.sparkSession, model.stages[-1], trees, settings)
    weights = [settings.step if i else 1.0 for i in range(len(old[0]), len(old[0]) + len(trees))]
    return _with_trees(model, old[0] + new, old[1] + weights)


def _spark_trees(spark: SparkSession, like: GBTClassificationModel, trees: list, settings: boosting.Settings) -> list:
    """The trees as Spark's own, read back from the form in which Spark ML saves the model ``like``."""
    given, path = run_dir(spark, "model-settings"), run_dir(spark, "grown-trees")
    like.write().save(given)
    about = json.loads(spark.read.text(os.path.join(given, "metadata")).first()[0]) | {"numTrees": len(trees)}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(os.path.join(path, "metadata"))
    meta = spark.read.parquet(os.path.join(given, "treesMetadata"))
    first = meta.first()
    spark.createDataFrame([(i, first[1], 1.0) for i in range(len(trees))], meta.schema).write.parquet(
        os.path.join(path, "treesMetadata"))
    nodes = [row for i, tree in enumerate(trees) for row in boosting.tree_nodes(i, tree, settings)]
    spark.createDataFrame(nodes, spark.read.parquet(os.path.join(given, "data")).schema).write.parquet(
        os.path.join(path, "data"))
    return list(GBTClassificationModel.load(path)._java_obj.trees())


def auc_by_round(frame: DataFrame, model: PipelineModel, model_path: str, after: int = 0) -> DataFrame:
    """Exact held-out AUC after each boosting round past ``after`` of ``model`` (saved at ``model_path``)."""
    from riskloom.operators.explain import load_ensemble, round_margins

    held = frame.where(F.col("held_out"))
    feats = PipelineModel(stages=model.stages[:-1]).transform(held).select(
        vector_to_array("features").alias("features"), "label")
    ensemble = load_ensemble(frame.sparkSession, model_path, len(FEATURES))
    return roc_auc_by(round_margins(feats, ensemble, after=after), "round", "margin", "label")


def _with_trees(model: PipelineModel, trees: list, weights: list[float]) -> PipelineModel:
    """The same pipeline and settings with other boosted trees (JVM tree models) in its last stage."""
    from pyspark import SparkContext

    jvm, gateway = SparkContext._jvm, SparkContext._gateway
    old = model.stages[-1]._java_obj
    tree_array = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees))
    weight_array = gateway.new_array(jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights)):
        tree_array[i], weight_array[i] = tree, float(weight)
    new = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        old.uid(), tree_array, weight_array, old.numFeatures(), old.numClasses())
    new = new.copy(old.extractParamMap())
    new.set(new.getParam("maxIter"), len(trees))
    return PipelineModel(stages=model.stages[:-1] + [GBTClassificationModel(new)])


def first_trees(model: PipelineModel, k: int) -> PipelineModel:
    """The same pipeline keeping only the first ``k`` boosting rounds.

    With a fixed seed, boosting is deterministic round by round, so this equals
    a model trained for ``k`` rounds, without training it again.
    """
    if k >= tree_count(model):
        return model
    boosted = model.stages[-1]._java_obj
    return _with_trees(model, list(boosted.trees())[:k], list(boosted.treeWeights())[:k])


def continue_boosting(frame: DataFrame, model: PipelineModel, rounds: int, checkpoint_every: int = 50) -> PipelineModel:
    """``model`` with ``rounds`` further trees; the trees it has are kept and not fitted again.

    Every training row starts with its margin, the weighted sum of all trees so far, and the further trees are
    those that a longer first run would have grown.
    """
    return _grown(frame, model, rounds, checkpoint_every=checkpoint_every)


def best_round(aucs: list[float | None], patience: int) -> tuple[int, bool]:
    """Round (from 1) with the best AUC before ``patience`` rounds without a gain, and whether those came."""
    best, best_auc = 1, None
    for k, auc in enumerate(aucs, 1):
        if auc is not None and (best_auc is None or auc > best_auc):
            best, best_auc = k, auc
        elif k - best >= patience:
            return best, True
    return best, False


def train_with_patience(frame: DataFrame, scratch_dir: str, patience: int = 50, max_trees: int | None = None,
                        first_block: int = 128) -> tuple[PipelineModel, int]:
    """Boost until ``patience`` rounds pass without a gain in held-out AUC; keep the best round count.

    The AUC is first looked at after ``first_block`` rounds, then whenever the best round could be settled.  All
    rounds belong to one run, which stops as soon as it is, and the model is cut back to its best round.  The
    model with all rounds is left in ``scratch_dir``.
    """
    max_trees = max_trees or GBT_PARAMS["maxIter"]
    best = 1

    def more(aucs: list[float | None]) -> int:
        nonlocal best
        best, stopped = best_round(aucs, patience)
        return 0 if stopped else min(max_trees, best + patience) - len(aucs)

    model = fit_boosted_trees(frame, more, maxIter=min(first_block, max_trees))
    save_model(model, os.path.join(scratch_dir, f"rounds-{tree_count(model)}"))
    return first_trees(model, best), best


def score_frame(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Apply the saved pipeline and keep ``keep`` plus the fraud probability ``p``."""
    return model.transform(df).select(*keep, vector_to_array("probability").getItem(1).alias("p"))


def tree_count(model: PipelineModel) -> int:
    return int(model.stages[-1].getNumTrees)


def model_version(model: PipelineModel) -> str:
    return f"{RECIPE_VERSION}-{tree_count(model)}trees-{model.stages[-1].uid}"


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; a path without a model raises instead of returning anything."""
    if not path_exists(SparkSession.active(), os.path.join(path, "metadata")):
        raise FileNotFoundError(f"no saved fraud model at {path}")
    return PipelineModel.load(path)


def warn_if_weak(auc: float | None, target: float = AUC_TARGET) -> None:
    if auc is None or auc < target:
        warnings.warn(f"fraud model test AUC {auc} is below {target}", stacklevel=2)


# --- evaluation -----------------------------------------------------------------------

def roc_auc(scored: DataFrame, score: str = "p", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve with ties counting one half, plus the class counts.

    Rows are grouped by distinct score (partial aggregation); a running count
    of negatives below each score, computed per range partition plus
    per-partition offsets, gives the rank-sum numerator in integers.
    """
    by_score = scored.groupBy(F.col(score).alias("_s")).agg(
        count_where(F.col(label) == 1).alias("_pos"), count_where(F.col(label) == 0).alias("_neg")
    )
    cum = running_total(by_score, "_s", "_neg", "_neg_upto")
    # 2 * sum(pos * neg_below) + sum(pos * neg_at) = twice the number of (fraud, legit) pairs ranked right.
    total = cum.agg(
        F.sum(F.col("_pos").cast("decimal(38,0)")
              * (2 * (F.col("_neg_upto") - F.col("_neg")) + F.col("_neg")).cast("decimal(38,0)")).alias("_num"),
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
    )
    den = F.col("positives").cast("decimal(38,0)") * F.col("negatives").cast("decimal(38,0)") * F.lit(2)
    return total.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               (F.col("_num").cast("double") / den.cast("double"))).alias("auc"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
    )


def roc_auc_by(scored: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Exact AUC per group (ties count one half) without putting any group's rows in one task.

    Distinct (group, score) rows get a running count of negatives in
    (group, score) order from a range-partitioned running total; the negatives
    of earlier groups (one row per group) are subtracted to restart each group.
    """
    by_score = scored.groupBy(group, score).agg(
        count_where(F.col(label) == 1).alias("_pos"), count_where(F.col(label) == 0).alias("_neg"))
    cum = running_total(by_score, [group, score], "_neg", "_neg_upto")
    per_group = by_score.groupBy(group).agg(F.sum("_neg").alias("_gneg"))
    earlier = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_group.select(group, F.coalesce(F.sum("_gneg").over(earlier), F.lit(0)).alias("_start"))
    below = F.col("_neg_upto") - F.col("_neg") - F.col("_start")
    starts, _ = broadcast_if_small(starts)
    total = cum.join(starts, group).groupBy(group).agg(
        F.sum(F.col("_pos").cast("decimal(38,0)") * (2 * below + F.col("_neg")).cast("decimal(38,0)")).alias("_num"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
    )
    return total.select(group, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                      F.col("_num").cast("double") / (F.col("_p") * F.col("_n") * 2.0)).alias("auc"))


def _prediction(score: str, threshold: float) -> Column:
    return F.when(F.col(score) > threshold, 1).otherwise(0)


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, score: str = "p", label: str = "label") -> DataFrame:
    """Rows per (label, prediction), all four pairs present, in one pass."""
    y, yhat = F.col(label), _prediction(score, threshold)
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    counts = scored.agg(*[count_where((y == a) & (yhat == b)).alias(f"_c{a}{b}") for a, b in cells])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(a).cast("long").alias("label"), F.lit(b).cast("long").alias("prediction"),
                 F.col(f"_c{a}{b}").alias("rows")) for a, b in cells
    ])))


def classification_report(scored: DataFrame, threshold: float = 0.5, score: str = "p",
                          label: str = "label") -> DataFrame:
    """Precision, recall, F1 and support per class (0 wherever a denominator is 0)."""
    y, yhat = F.col(label), _prediction(score, threshold)
    c = scored.agg(*[count_where((y == a) & (yhat == b)).alias(f"_c{a}{b}") for a in (0, 1) for b in (0, 1)])

    def zero_div(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    rows = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"_c{k}{k}"), F.col(f"_c{o}{k}"), F.col(f"_c{k}{o}")
        precision, recall = zero_div(tp, tp + fp), zero_div(tp, tp + fn)
        f1 = zero_div(F.lit(2.0) * precision * recall, precision + recall)
        rows.append(F.struct(F.lit(k).cast("long").alias("class"), precision.alias("precision"),
                             recall.alias("recall"), f1.alias("f1"), (tp + fn).cast("long").alias("support")))
    return c.select(F.inline(F.array(*rows)))


def stand_in_probability(txn: DataFrame) -> Column:
    """A score stand-in from the data itself: min(V258 with NULL as 0, 10) / 10."""
    return F.least(F.coalesce(F.col("V258"), F.lit(0.0)), F.lit(10.0)) / F.lit(10.0)


def fraud_decision(df: DataFrame, p: str = "p", keep: tuple[str, ...] = ("TransactionID",)) -> DataFrame:
    """Band and recommended action from the unrounded probability; the probability shown to 4 places."""
    return df.select(
        *keep,
        F.round(F.col(p), 4).alias("fraud_probability"),
        probability_band(p).alias("risk_band"),
        probability_recommendation(p).alias("recommendation"),
    )


# --- scoring requests -----------------------------------------------------------------

# Bounds of the scoring service, checked in this order.
REQUEST_CHECKS = [
    ("TransactionAmt", lambda c: (c > 0) & (c <= 50000)),
    ("ProductCD", lambda c: c.between(0, 4)),
    ("card4", lambda c: c.between(0, 3)),
    ("card6", lambda c: c.between(0, 1)),
    ("C1", lambda c: c >= 0),
    ("C6", lambda c: c >= 0),
    ("C13", lambda c: c >= 0),
    ("D1", None),
    ("D15", None),
    ("V201", None),
    ("V258", None),
]


def request_errors(df: DataFrame) -> Column:
    """Every error of a request, in field order; empty when the request is valid."""
    msgs = []
    for name, check in REQUEST_CHECKS:
        c = F.col(name)
        msg = F.when(c.isNull(), F.lit(f"{name}: missing"))
        if check is not None:
            msg = msg.when(~F.coalesce(check(c), F.lit(False)), F.lit(f"{name}: out of range"))
        msgs.append(msg)
    return F.filter(F.array(*msgs), lambda m: m.isNotNull())


def validate_scoring_input(requests: DataFrame) -> DataFrame:
    errors = request_errors(requests)
    return requests.select("request_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def decode_request_codes(df: DataFrame) -> DataFrame:
    """Turn the integer codes of a request back into the category text the model was trained on."""
    out = df
    for name, labels in REQUEST_CODES.items():
        out = out.withColumn(name, F.element_at(F.array(*[F.lit(v) for v in labels]),
                                                F.col(name).cast("int") + 1))
    return out


def score_requests(requests: DataFrame, model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """Validate, decode and score requests; returns (scored rows, rejected rows with their errors)."""
    checked = requests.withColumn("_errors", request_errors(requests))
    rejects = checked.where(F.size("_errors") > 0).select("request_id", F.col("_errors").alias("errors"))
    valid = decode_request_codes(checked.where(F.size("_errors") == 0).drop("_errors"))
    scored = score_frame(model, valid, ["request_id"])
    out = fraud_decision(scored, "p", ("request_id",)).withColumn("model_version", F.lit(model_version(model)))
    return out, rejects


def model_dir(root: str, data_key: str) -> str:
    return os.path.join(root, "models", f"fraud-{RECIPE_VERSION}-{data_key}")


# --- result SQL ---------------------------------------------------------------

_STAND_IN_SQL = "(SELECT least(coalesce(V258, 0), 10) / 10 AS p, isFraud AS y FROM card_txn WHERE isFraud IS NOT NULL)"

STAND_IN_AUC_SQL = f"""
WITH g AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
           FROM {_STAND_IN_SQL} GROUP BY p),
c AS (SELECT pos, neg, sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - neg AS below FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (2 * below + neg)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg) * 2) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM c
"""

_CELLS_SQL = f"(SELECT y, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS yhat FROM {_STAND_IN_SQL})"

STAND_IN_CONFUSION_SQL = f"""
SELECT CAST(l.label AS BIGINT) AS label, CAST(q.prediction AS BIGINT) AS prediction,
       (SELECT count(*) FROM {_CELLS_SQL} WHERE y = l.label AND yhat = q.prediction) AS rows
FROM (VALUES (0), (1)) l(label), (VALUES (0), (1)) q(prediction)
"""

STAND_IN_REPORT_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE y = 0 AND yhat = 0) AS c00, count(*) FILTER (WHERE y = 0 AND yhat = 1) AS c01,
                  count(*) FILTER (WHERE y = 1 AND yhat = 0) AS c10, count(*) FILTER (WHERE y = 1 AND yhat = 1) AS c11
           FROM {_CELLS_SQL}),
m AS (SELECT 0 AS class, c00 AS tp, c10 AS fp, c01 AS fn FROM c UNION ALL SELECT 1, c11, c01, c10 FROM c),
r AS (SELECT class, tp + fn AS support,
             coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM m)
SELECT CAST(class AS BIGINT) AS class, precision, recall,
       coalesce(2.0 * precision * recall / nullif(precision + recall, 0), 0) AS f1, CAST(support AS BIGINT) AS support
FROM r
"""

STAND_IN_DECISION_SQL = """
SELECT TransactionID, CAST(round(CAST(CAST(p AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS fraud_probability,
       CASE WHEN p > 0.8 THEN 'Critical' WHEN p > 0.5 THEN 'High' WHEN p > 0.2 THEN 'Medium' ELSE 'Low' END AS risk_band,
       CASE WHEN p > 0.8 THEN 'Block transaction immediately -- contact customer'
            WHEN p > 0.5 THEN 'Request step-up authentication (OTP / biometric)'
            WHEN p > 0.2 THEN 'Flag for manual review within 24 hours' ELSE 'Approve' END AS recommendation
FROM (SELECT TransactionID, least(coalesce(V258, 0), 10) / 10 AS p FROM card_txn)
"""


def _request_checks_sql() -> str:
    bounds = {
        "TransactionAmt": "TransactionAmt > 0 AND TransactionAmt <= 50000",
        "ProductCD": "ProductCD BETWEEN 0 AND 4",
        "card4": "card4 BETWEEN 0 AND 3",
        "card6": "card6 BETWEEN 0 AND 1",
        "C1": "C1 >= 0",
        "C6": "C6 >= 0",
        "C13": "C13 >= 0",
    }
    items = []
    for name, _ in REQUEST_CHECKS:
        rng = f" WHEN NOT ({bounds[name]}) THEN '{name}: out of range'" if name in bounds else ""
        items.append(f"CASE WHEN {name} IS NULL THEN '{name}: missing'{rng} END")
    return "[" + ", ".join(items) + "]"


VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, len(e) = 0 AS valid, e AS errors
FROM (SELECT request_id, list_filter({_request_checks_sql()}, lambda x: x IS NOT NULL) AS e FROM score_requests)
"""

CLASS_WEIGHTS_SQL = """
WITH ids AS (SELECT DISTINCT TransactionID, isFraud FROM card_txn WHERE isFraud IS NOT NULL),
n AS (SELECT count(*) FILTER (WHERE isFraud = 0) AS n0, count(*) FILTER (WHERE isFraud = 1) AS n1 FROM ids),
t AS (SELECT CAST(n0 - floor(0.2 * n0 + 0.5) AS BIGINT) AS negatives, CAST(n1 - floor(0.2 * n1 + 0.5) AS BIGINT) AS positives FROM n)
SELECT negatives, positives, CASE WHEN positives = 0 THEN NULL ELSE negatives / positives END AS positive_weight FROM t
"""


def _code_table(col: str) -> str:
    return (f"(SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code FROM "
            f"(SELECT DISTINCT coalesce({col}, 'unknown') AS v FROM card_txn WHERE isFraud IS NOT NULL))")


def _num_sql(col: str) -> str:
    return f"CASE WHEN t.{col} IS NULL OR isnan(t.{col}) THEN -999.0 ELSE t.{col} END"


FRAUD_FEATURES_SQL = f"""
SELECT t.TransactionID,
       [{_num_sql('TransactionAmt')}, pc.code, c4.code, c6.code, {_num_sql('C1')}, {_num_sql('C6')}, {_num_sql('C13')},
        {_num_sql('D1')}, {_num_sql('D15')}, {_num_sql('V201')}, {_num_sql('V258')}] AS features,
       t.isFraud AS label
FROM card_txn t
JOIN {_code_table('ProductCD')} pc ON coalesce(t.ProductCD, 'unknown') = pc.v
JOIN {_code_table('card4')} c4 ON coalesce(t.card4, 'unknown') = c4.v
JOIN {_code_table('card6')} c6 ON coalesce(t.card6, 'unknown') = c6.v
WHERE t.isFraud IS NOT NULL
"""
