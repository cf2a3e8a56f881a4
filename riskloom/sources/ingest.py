"""Load jobs: validate, write once, reconcile the stored count and report a profile.

Each load is one read-transform-write job.  Validation always runs before the
write, so a failed check never leaves a half-replaced table; counts come from
``observe`` on the write itself rather than from a second scan of the input, and
so does a hash of the rows, which the stored table must give again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import count_where
from riskloom.operators.regulatory import regulatory_table
from riskloom.sources.files import read_csv
from riskloom.sources.tables import column_types, content_sum, overwrite_table, path_exists, reconcile


@dataclass
class LoadOutcome:
    """What a load reports: its one-row summary, whether it wrote its table, and the rows written."""

    report: DataFrame
    ok: bool
    rows_loaded: int | None
    target: str


def half_up(value, places: int):
    if value is None:
        return None
    q = Decimal(1).scaleb(-places)
    return float(Decimal(value).quantize(q, rounding=ROUND_HALF_UP))


def join_identity(txn: DataFrame, identity: DataFrame) -> DataFrame:
    """Left-join device and identity columns on TransactionID.

    No broadcast hint: the identity table grows with the transactions, so
    Spark picks a sort-merge join unless it measures identity as small.
    """
    ident = identity.withColumn("_has_identity", F.lit(True))
    return txn.join(ident, "TransactionID", "left")


def ingest_transactions(txn: DataFrame, identity: DataFrame, target: str) -> LoadOutcome:
    """Load transactions with their identity columns into ``target``, replacing any earlier load."""
    spark = txn.sparkSession
    joined = join_identity(txn, identity)
    out_cols = txn.columns + [c for c in identity.columns if c != "TransactionID"]
    obs = Observation("transactions_load")
    observed = joined.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("_has_identity")).alias("with_identity"),
        F.sum("isFraud").alias("frauds"),
        F.count("isFraud").alias("labelled"),
        content_sum(out_cols).alias("content"),
    )
    stored = overwrite_table(observed.select(*out_cols), target)
    m = obs.get
    rows = reconcile(stored, int(m["rows"]), target, m["content"])
    rate = None
    if m["labelled"]:
        rate = half_up(Decimal(int(m["frauds"])) * 100 / Decimal(int(m["labelled"])), 2)
    print(f"transactions loaded: {rows} rows, fraud rate {rate}%")
    report = spark.createDataFrame(
        [(rows, int(m["with_identity"]), rate)],
        "rows_loaded bigint, rows_with_identity bigint, fraud_rate_pct double",
    )
    return LoadOutcome(report, True, rows, target)


def validate_campaigns(camp: DataFrame) -> DataFrame:
    """One row: contacts, invalid responses, invalid ages and the subscription rate."""
    y, age = F.col("y"), F.col("age")
    return camp.agg(
        F.count(F.lit(1)).alias("contacts"),
        count_where(~F.coalesce(y.isin("yes", "no"), F.lit(False))).alias("invalid_y"),
        count_where(~F.coalesce(age.between(0, 120), F.lit(False))).alias("invalid_age"),
        count_where(y == "yes").alias("_yes"),
    )


def ingest_campaigns(camp: DataFrame, target: str) -> LoadOutcome:
    """Write the contacts to ``target`` only when every response and age is valid."""
    spark = camp.sparkSession
    v = validate_campaigns(camp).first()
    passed = v["invalid_y"] == 0 and v["invalid_age"] == 0
    rate = half_up(Decimal(v["_yes"]) * 100 / Decimal(v["contacts"]), 1) if v["contacts"] else None
    rows = None
    if passed:
        sent = Observation("campaigns_load")
        stored = overwrite_table(camp.observe(sent, content_sum(camp.columns).alias("content")), target)
        rows = reconcile(stored, v["contacts"], target, sent.get["content"])
        print(f"campaigns loaded: {rows} rows, subscription rate {rate}%")
    else:
        print(f"campaigns rejected: {v['invalid_y']} invalid responses, {v['invalid_age']} invalid ages")
    report = spark.createDataFrame(
        [(v["contacts"], v["invalid_y"], v["invalid_age"], passed, rate)],
        "contacts bigint, invalid_y bigint, invalid_age bigint, passed boolean, subscription_rate_pct double",
    )
    return LoadOutcome(report, passed, rows, target)


def ingest_regulatory(filings: DataFrame, target: str) -> LoadOutcome:
    """Replace the regulatory table with the typed filings and print the RAG status counts."""
    obs = Observation("regulatory_load")
    table = regulatory_table(filings)
    stored = overwrite_table(
        table.observe(obs, F.count(F.lit(1)).alias("rows"), content_sum(table.columns).alias("content")), target)
    rows = reconcile(stored, int(obs.get["rows"]), target, obs.get["content"])
    counts = stored.groupBy("RAG_STATUS").count().orderBy("RAG_STATUS").collect()  # at most four rows
    print("RAG status counts: " + ", ".join(f"{r['RAG_STATUS']}={r['count']}" for r in counts))
    return LoadOutcome(stored, True, rows, target)


def load_all_sources(loads: list[tuple[str, callable]]) -> tuple[list[tuple], bool]:
    """Run each ``(source, load)`` in order; a failing load is reported and the rest still run."""
    results, all_ok = [], True
    for source, load in loads:
        try:
            outcome = load()
            ok = outcome.ok
            rows = outcome.rows_loaded if ok else None
        except Exception as exc:  # a failed load must not stop the later ones
            print(f"{source} load failed: {exc}")
            ok, rows = False, None
        all_ok = all_ok and ok
        results.append((source, "ok" if ok else "failed", rows))
    return results, all_ok


def import_text_files(spark: SparkSession, sources: dict[str, tuple[str, str]], target: str) -> DataFrame:
    """Load raw tables from text files and report every loaded column: its type, the table's rows, missing values.

    ``sources`` gives each table's file and separator.  Nothing is loaded if a file is missing.  Each
    table replaces the one stored below ``target`` before.
    """
    absent = [path for path, _ in sources.values() if not path_exists(spark, path)]
    if absent:
        raise FileNotFoundError(f"nothing loaded, as these files are missing: {', '.join(absent)}")
    report = []
    for table, (path, sep) in sources.items():
        columns = read_csv(spark, path, sep=sep).columns
        types = column_types(table, columns)
        df = read_csv(spark, path, types, sep)
        counts = Observation(f"{table}_import")
        observed = df.observe(counts, F.count(F.lit(1)).alias("rows"), content_sum(columns).alias("content"),
                              *(F.count(c).alias(f"in_{c}") for c in columns))
        stored = overwrite_table(observed, os.path.join(target, table))
        rows = reconcile(stored, counts.get["rows"], table, counts.get["content"])
        report += [(table, c, types[c], rows, rows - counts.get[f"in_{c}"]) for c in columns]
    return spark.createDataFrame(
        report, "table_name string, column_name string, column_type string, rows_loaded bigint, missing_values bigint")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


# --- result SQL of the load reports ------------------------------------------------

def _result_sql():
    from riskloom.functions import sqltext as sq

    return {
        "transactions": f"""
SELECT count(*) AS rows_loaded, count(i.TransactionID) AS rows_with_identity,
       {sq.pct('sum(t.isFraud)', 'count(t.isFraud)', 2)} AS fraud_rate_pct
FROM card_txn t LEFT JOIN txn_identity i ON t.TransactionID = i.TransactionID
""",
        "campaigns": f"""
SELECT contacts, invalid_y, invalid_age, invalid_y = 0 AND invalid_age = 0 AS passed,
       {sq.pct('yes', 'contacts', 1)} AS subscription_rate_pct
FROM (SELECT count(*) AS contacts,
             count(*) FILTER (WHERE y IS NULL OR y NOT IN ('yes', 'no')) AS invalid_y,
             count(*) FILTER (WHERE age IS NULL OR age < 0 OR age > 120) AS invalid_age,
             count(*) FILTER (WHERE y = 'yes') AS yes
      FROM bank_contacts)
""",
        "all_sources": """
SELECT 'campaigns' AS source, CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN ok THEN n END AS rows_loaded
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE y IS NULL OR y NOT IN ('yes', 'no') OR age IS NULL OR age < 0 OR age > 120) = 0 AS ok
      FROM bank_contacts)
UNION ALL SELECT 'regulatory', 'ok', count(*) FROM call_reports
UNION ALL SELECT 'transactions', 'ok', count(*) FROM card_txn
""",
    }


LOAD_REPORT_SQL = _result_sql()
