"""Session helpers: UTC time zone, sensible defaults and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Private folders of local sessions without the setting, by application.
_PRIVATE: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Dates are derived from epoch seconds, so results do not depend on the zone,
    but timestamps are shown in UTC and adaptive execution handles skewed keys
    (one zip holds a tenth of all transactions, one card a few percent).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared work folder, named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a machine-local folder would be
    lost with its executor).  Only a local session without the setting gets a
    fresh private folder, the same one at every call.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder of the cluster"
            )
        app = spark.sparkContext.applicationId
        path = _PRIVATE[app] = _PRIVATE.get(app) or tempfile.mkdtemp(prefix="riskloom-")
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared work folder for one job run."""
    return os.path.join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def published_dir(spark: SparkSession, data_dir: str) -> str:
    """The fixed folder for tables made from the raw tables in ``data_dir``, the same at every call.

    Later runs find there what earlier ones published, and replace or continue it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return os.path.join(shared_dir(spark), "published", hashlib.sha1(full.encode()).hexdigest()[:16])


def local_session(app: str = "riskloom", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for trials and tests (UI off, UTC, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
