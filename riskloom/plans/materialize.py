"""Stored marts for dashboard reads: built once per input version, then scanned.

Dashboard measures and questions read a mart, not the raw facts.  A mart is
written under the shared work folder in a place keyed by the data folder, the
size and modification time of each raw table it reads, and a hash of the code
that builds it; Spark's ``_SUCCESS`` marker (written when the job commits)
says the copy is complete.  Changed data or changed code therefore lands in a
new place and is built afresh.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import shared_dir
from riskloom.sources.tables import path_exists

_CODE_FILES = [
    os.path.join(os.path.dirname(os.path.dirname(__file__)), *parts)
    for parts in (("operators", "staging.py"), ("operators", "models.py"), ("functions", "expressions.py"),
                  ("functions", "sequence.py"))
]


def _code_hash() -> str:
    h = hashlib.sha1()
    for path in _CODE_FILES:
        with open(path, "rb") as fh:
            h.update(fh.read())
    return h.hexdigest()[:12]


CODE_VERSION = _code_hash()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_version(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """A key for the current content of ``tables`` in ``data_dir`` (each file's path, size and modification time)."""
    h = hashlib.sha1()
    for t in tables:
        p, fs = _hadoop_path(spark, os.path.join(data_dir, f"{t}.parquet"))
        files, seen = fs.listFiles(p, True), []
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
        h.update("\n".join([fs.makeQualified(p).toString(), *sorted(seen)]).encode())
    return h.hexdigest()[:16]


def stored(spark: SparkSession, data_dir: str, name: str, tables: list[str], build) -> DataFrame:
    """Scan the stored copy of mart ``name`` for the current inputs, building it first if needed."""
    key = f"{input_version(spark, data_dir, tables)}-{CODE_VERSION}"
    path = os.path.join(shared_dir(spark), "marts", key, name)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
