"""One function of (spark, folder) for each operator, over the folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    bpe, lexicon_prints, mixing, neighbours, page_text, pii, quality_model, quality_rules, ranked_search, secret_scan,
    simhash, substring_dedup, whitening)
from riskloom.sources.tables import read_table


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people rated good and found nothing toxic in."""
    return read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def vocabulary_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts, likelihood ratio and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.rate_documents(docs, trusted_documents(spark, data_dir)).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the exact formats, and all spans."""
    found = pii.personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    found = found.withColumn("exact", F.filter("spans", lambda s: s["exact"]))
    return found.select("doc_id", *(_count("exact", kind) for kind in ("email", "ip", "card", "phone")),
                        F.sha2(pii.span_list("exact"), 256).alias("base_sha256"), pii.span_list("spans").alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).drop("copies")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), vocabulary_file())
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats of earlier ones, and the digest of the rest."""
    cut = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = page_text.extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the known formats, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs).select("doc_id", "secrets")
    counts = (_count("secrets", kind) for kind in ("assign", "access", "hex"))
    known = pii.span_list(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), pii.span_list("secrets").alias("spans"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 for junk, 1 for sound but toxic text, 2 for good text."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return quality_model.grade_documents(docs, quality_model.fit_ratings(docs, labels.select("doc_id", grade.alias("grade"))))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened principal components of every vector."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    return ranked_search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text after a heavy edit, and how alike they are."""
    found = lexicon_prints.fingerprint_documents(read_table(spark, data_dir, "documents"))
    return found.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")
