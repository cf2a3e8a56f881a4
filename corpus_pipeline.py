"""From raw documents to token ids: filter, drop near duplicates, redact, mix, encode.

Each stage takes (spark, docs, data folder) and works on all that the stage before kept.  An empty table gives
an empty one, null texts count as empty, and columns beside those of documents pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, jobs, mixing, pii, quality_rules, simhash
from riskloom.session import run_dir
from riskloom.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns also as one, so that no result takes the place of a column with its name."""
    return docs.select("doc_id", "text", F.struct("*").alias("_row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rated = quality_rules.rate_documents(_packed(docs), jobs.trusted_documents(spark, sf_dir))
    return rated.where("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHashes differ in two bits at most."""
    return simhash.first_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    found = pii.personal_data(_packed(docs))
    new = {"text": "redacted", "n_chars": "length(redacted)"}
    return found.selectExpr(*(f"{new.get(c, f'_row.`{c}`')} AS `{c}`" for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.take_copies(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return bpe.encode_texts(docs, jobs.vocabulary_file()).drop("decoded")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is stored and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
