"""Reading the raw input tables and publishing results as Parquet tables."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "card_txn",
    "txn_identity",
    "bank_contacts",
    "call_reports",
    "filing_pages",
    "score_requests",
)

#: Declared types of the raw tables' columns; those not named hold doubles.
COLUMN_TYPES = {
    "card_txn": {
        "bigint": "TransactionID isFraud TransactionDT card1",
        "string": "ProductCD card4 card6 P_emaildomain R_emaildomain M4 M6"},
    "txn_identity": {
        "bigint": "TransactionID",
        "string": "id_12 id_15 id_16 id_23 id_27 id_28 id_29 id_30 id_31 id_33 id_34 id_35 id_36 id_37 id_38 DeviceType DeviceInfo"},
    "bank_contacts": {
        "bigint": "age duration campaign pdays previous",
        "string": "job marital education default housing loan contact month day_of_week poutcome y"},
    "call_reports": {
        "bigint": "CERT ASSET DEP NETINC INTINC NONII OFFDOM",
        "string": "ID REPDTE INSTNAME LNLSNET NPERFV STNAME"},
}


def column_types(table: str, columns: list[str]) -> dict[str, str]:
    """Declared type of each column of a raw table."""
    named = {c: kind for kind, names in COLUMN_TYPES[table].items() for c in names.split()}
    return {c: named.get(c, "double") for c in columns}


def read_typed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a raw table under its declared types; stored values that don't fit are an error."""
    df = read_table(spark, data_dir, name)
    return df.select(*(F.col(c).cast(kind).alias(c) for c, kind in column_types(name, df.columns).items()))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern on its file system, sorted."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(x.getPath().toString() for x in found or [])


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of what was stored.

    Callers validate before they overwrite, and never overwrite a path the
    plan of ``df`` itself reads.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def content_sum(columns: list[str]) -> Column:
    """Sum of a hash of every row: the same for the same rows in any order, and other if any value differs.

    Which values are missing is hashed too, as a hash passes over them.  The sum is a decimal, so it neither
    overflows nor lets pairs of equal rows cancel out.
    """
    values = [F.col(f"`{c}`") for c in columns]
    return F.sum(F.xxhash64(*values, F.array(*(v.isNull() for v in values))).cast("decimal(20,0)"))


def reconcile(stored: DataFrame, sent_rows: int, target: str, sent_content: Decimal | None = None) -> int:
    """Fail unless the stored table holds exactly the rows that were sent.

    With ``sent_content``, the ``content_sum`` taken while writing, the stored values are read and compared
    as well; without it only the rows are counted, which reads no values.
    """
    if sent_rows and sent_content is not None:
        stored_rows, content = stored.agg(F.count(F.lit(1)), content_sum(stored.columns)).first()
    else:
        stored_rows, content = stored.count(), sent_content
    if stored_rows != sent_rows:
        raise RuntimeError(
            f"load of {target} stored {stored_rows} rows but {sent_rows} were sent"
        )
    if content != sent_content:
        raise RuntimeError(f"load of {target} stored other values than were sent")
    return stored_rows
