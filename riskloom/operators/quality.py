"""Data-quality rules, expectation suites, schema tests and the quality gate.

A suite is a list of rules over one table.  All row-level rules of a table are
folded into a single aggregate (one scan, partial aggregation on every task);
uniqueness adds one grouped count, whose map-side combine keeps a hot value
from landing whole in one task.  The result is one report row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import count_where

REPORT_SCHEMA = (
    "suite string, rule_no bigint, rule string, column_name string, element_count bigint, "
    "unexpected_count bigint, observed double, success boolean"
)


class QualityGateError(RuntimeError):
    """Raised after a gate or load has reported rows, when any rule failed."""


@dataclass(frozen=True)
class Rule:
    kind: str  # column_exists, not_null, unique, between, in_set, mean_between, unique_proportion_between
    column: str
    low: float | None = None
    high: float | None = None
    values: tuple = field(default_factory=tuple)
    mostly: float | None = None


TRANSACTION_RULES = [
    Rule("column_exists", "TransactionID"),
    Rule("not_null", "TransactionID"),
    Rule("unique", "TransactionID"),
    Rule("not_null", "TransactionAmt"),
    Rule("between", "TransactionAmt", 0.01, 50000),
    Rule("not_null", "isFraud"),
    Rule("in_set", "isFraud", values=(0, 1)),
    Rule("mean_between", "isFraud", 0.01, 0.08),
    Rule("in_set", "ProductCD", values=("W", "C", "R", "H", "S"), mostly=0.95),
]

CAMPAIGN_RULES = [
    Rule("not_null", "y"),
    Rule("not_null", "age"),
    Rule("not_null", "job"),
    Rule("not_null", "contact"),
    Rule("in_set", "y", values=("yes", "no")),
    Rule("unique_proportion_between", "y", 0, 1),
    Rule("in_set", "contact", values=("cellular", "telephone")),
    Rule("between", "age", 17, 100),
]


def distinct_rules(rules: list[Rule]) -> list[Rule]:
    """A rule listed twice runs once, at its first position."""
    seen, out = set(), []
    for r in rules:
        if r not in seen:
            seen.add(r)
            out.append(r)
    return out


def _outside(rule: Rule, c: Column) -> Column:
    """True for non-NULL values that break a range or set rule (NaN is outside)."""
    if rule.kind == "between":
        ok = c.between(F.lit(rule.low), F.lit(rule.high)) & ~F.isnan(c.cast("double"))
    else:
        ok = c.isin(*rule.values)
    return c.isNotNull() & ~F.coalesce(ok, F.lit(False))


def run_suite(df: DataFrame, rules: list[Rule], suite: str) -> DataFrame:
    """Evaluate every rule over the whole table and return one report row per rule."""
    rules = distinct_rules(rules)
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    unique_cols = []
    for i, r in enumerate(rules):
        if r.kind == "column_exists" or r.column not in present:
            continue
        c = F.col(r.column)
        if r.kind == "not_null":
            aggs.append(count_where(c.isNull()).alias(f"_u{i}"))
        elif r.kind in ("between", "in_set"):
            aggs.append(count_where(_outside(r, c)).alias(f"_u{i}"))
            aggs.append(F.count(c).alias(f"_d{i}"))
        elif r.kind == "mean_between":
            aggs.append(F.avg(c).alias(f"_o{i}"))
        elif r.kind == "unique_proportion_between":
            aggs.append(F.try_divide(F.count_distinct(c).cast("double"), F.count(c).cast("double")).alias(f"_o{i}"))
        elif r.kind == "unique":
            unique_cols.append((i, r.column))
    stats = df.agg(*aggs)
    for i, col in unique_cols:
        dup = (
            df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
            .where(F.col("_c") > 1).agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias(f"_u{i}"))
        )
        stats = stats.crossJoin(dup)

    rows = F.col("_rows")
    structs = []
    for i, r in enumerate(rules):
        no_long = F.lit(None).cast("long")
        no_double = F.lit(None).cast("double")
        if r.kind == "column_exists":
            unexpected, observed, success = no_long, no_double, F.lit(r.column in present)
        elif r.column not in present:
            unexpected, observed, success = no_long, no_double, F.lit(False)
        elif r.kind in ("not_null", "unique"):
            unexpected = F.col(f"_u{i}").cast("long")
            observed = F.try_divide(unexpected.cast("double"), rows.cast("double"))
            success = unexpected == 0
        elif r.kind in ("between", "in_set"):
            unexpected = F.col(f"_u{i}").cast("long")
            observed = F.try_divide(unexpected.cast("double"), F.col(f"_d{i}").cast("double"))
            if r.mostly is not None:
                success = F.coalesce((F.lit(1.0) - observed) >= F.lit(r.mostly), unexpected == 0)
            else:
                success = unexpected == 0
        else:  # aggregate rules: an empty table has no mean or proportion and fails
            unexpected = no_long
            observed = F.col(f"_o{i}").cast("double")
            success = F.coalesce(observed.between(F.lit(r.low), F.lit(r.high)), F.lit(False))
        structs.append(F.struct(
            F.lit(suite).alias("suite"),
            F.lit(i + 1).cast("long").alias("rule_no"),
            F.lit(r.kind).alias("rule"),
            F.lit(r.column).alias("column_name"),
            rows.cast("long").alias("element_count"),
            unexpected.alias("unexpected_count"),
            observed.alias("observed"),
            success.alias("success"),
        ))
    return stats.select(F.inline(F.array(*structs)))


def transactions_suite(txn: DataFrame) -> DataFrame:
    return run_suite(txn, TRANSACTION_RULES, "transactions")


def campaigns_suite(camp: DataFrame) -> DataFrame:
    return run_suite(camp, CAMPAIGN_RULES, "campaigns")


def gate_summary(report: DataFrame) -> DataFrame:
    """Total, passed and failed rules per suite."""
    return report.groupBy("suite").agg(
        F.count(F.lit(1)).alias("rules_total"),
        count_where(F.col("success")).alias("rules_passed"),
        count_where(~F.col("success")).alias("rules_failed"),
    )


def enforce_gate(summary_rows: list) -> None:
    failed = {r["suite"]: r["rules_failed"] for r in summary_rows if r["rules_failed"]}
    if failed:
        raise QualityGateError(f"quality gate failed: {failed}")


# --- schema tests of the raw tables and models ----------------------------------------

@dataclass(frozen=True)
class SchemaTest:
    relation: str
    column: str
    test: str  # not_null, unique, accepted_values
    values: tuple = field(default_factory=tuple)


def _not_null(rel, *cols):
    return [SchemaTest(rel, c, "not_null") for c in cols]


SCHEMA_TESTS = (
    _not_null("transactions", "TransactionID", "TransactionAmt", "isFraud")
    + [SchemaTest("transactions", "TransactionID", "unique")]
    + _not_null("campaigns", "y")
    + _not_null("stg_transactions", "transaction_id", "transaction_amt", "is_fraud", "transaction_ts", "card_network")
    + [SchemaTest("stg_transactions", "transaction_id", "unique")]
    + _not_null("stg_campaigns", "campaign_contact_id", "subscribed", "contact_channel")
    + [SchemaTest("stg_campaigns", "campaign_contact_id", "unique"),
       SchemaTest("stg_campaigns", "contact_channel", "accepted_values", ("cellular", "telephone"))]
    + _not_null("int_customer_risk_profile", "billing_zip", "risk_band")
    + [SchemaTest("int_customer_risk_profile", "risk_band", "accepted_values", ("Low", "Medium", "High", "Critical"))]
    + _not_null("mart_fraud_dashboard", "txn_date", "risk_band")
    + _not_null("mart_campaign_performance", "contact_channel", "response_rate_pct", "performance_tier")
    + [SchemaTest("mart_campaign_performance", "performance_tier", "accepted_values",
                  ("High Performer", "Average", "Underperforming"))]
    + _not_null("mart_customer_360", "billing_zip", "campaign_eligibility")
    + [SchemaTest("mart_customer_360", "campaign_eligibility", "accepted_values",
                  ("Suppress — High Risk", "Review Before Contact", "Campaign Eligible"))]
)


def run_schema_tests(relations: dict[str, DataFrame], tests=SCHEMA_TESTS) -> DataFrame:
    """Failures per declared test: one aggregate per relation plus one grouped count per unique test."""
    out = None
    for rel in dict.fromkeys(t.relation for t in tests):
        df = relations[rel]
        mine = [t for t in tests if t.relation == rel]
        aggs = []
        for j, t in enumerate(mine):
            c = F.col(t.column)
            if t.test == "not_null":
                aggs.append(count_where(c.isNull()).alias(f"_t{j}"))
            elif t.test == "accepted_values":
                aggs.append(count_where(c.isNotNull() & ~c.isin(*t.values)).alias(f"_t{j}"))
        stats = df.agg(*aggs) if aggs else None
        for j, t in enumerate(mine):
            if t.test != "unique":
                continue
            dup = (
                df.where(F.col(t.column).isNotNull()).groupBy(t.column).agg(F.count(F.lit(1)).alias("_c"))
                .where(F.col("_c") > 1).agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias(f"_t{j}"))
            )
            stats = dup if stats is None else stats.crossJoin(dup)
        rows = stats.select(F.inline(F.array(*[
            F.struct(F.lit(t.relation).alias("relation"), F.lit(t.column).alias("column_name"),
                     F.lit(t.test).alias("test"), F.col(f"_t{j}").cast("long").alias("failures"))
            for j, t in enumerate(mine)
        ])))
        out = rows if out is None else out.unionByName(rows)
    return out.withColumn("passed", F.col("failures") == 0)


# --- result SQL ---------------------------------------------------------------

def _sql_literal(v) -> str:
    return f"'{v}'" if isinstance(v, str) else repr(v)


def suite_sql(table: str, rules: list[Rule], suite: str) -> str:
    """DuckDB SQL returning the same report rows as :func:`run_suite` for ``table``."""
    parts = []
    for i, r in enumerate(distinct_rules(rules)):
        head = f"'{suite}' AS suite, CAST({i + 1} AS BIGINT) AS rule_no, '{r.kind}' AS rule, '{r.column}' AS column_name"
        c = f'"{r.column}"'
        if r.kind == "column_exists":
            body = "count(*) AS element_count, CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS observed, TRUE AS success"
            parts.append(f"SELECT {head}, {body} FROM {table}")
        elif r.kind == "not_null":
            u = f"count(*) FILTER (WHERE {c} IS NULL)"
            parts.append(f"SELECT {head}, count(*), {u}, {u} / count(*), {u} = 0 FROM {table}")
        elif r.kind == "unique":
            parts.append(
                f"SELECT {head}, (SELECT count(*) FROM {table}), u, u / (SELECT count(*) FROM {table}), u = 0 FROM "
                f"(SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS u FROM (SELECT count(*) AS c FROM {table} "
                f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
            )
        elif r.kind in ("between", "in_set"):
            if r.kind == "between":
                ok = f"({c} BETWEEN {r.low} AND {r.high} AND NOT isnan(CAST({c} AS DOUBLE)))"
            else:
                ok = f"({c} IN ({', '.join(_sql_literal(v) for v in r.values)}))"
            u = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {ok})"
            obs = f"{u} / nullif(count({c}), 0)"
            success = f"coalesce(1 - {obs} >= {r.mostly}, {u} = 0)" if r.mostly is not None else f"{u} = 0"
            parts.append(f"SELECT {head}, count(*), {u}, {obs}, {success} FROM {table}")
        elif r.kind == "mean_between":
            parts.append(f"SELECT {head}, count(*), CAST(NULL AS BIGINT), avg({c}), "
                         f"coalesce(avg({c}) BETWEEN {r.low} AND {r.high}, FALSE) FROM {table}")
        elif r.kind == "unique_proportion_between":
            o = f"count(DISTINCT {c}) / nullif(count({c}), 0)"
            parts.append(f"SELECT {head}, count(*), CAST(NULL AS BIGINT), {o}, "
                         f"coalesce({o} BETWEEN {r.low} AND {r.high}, FALSE) FROM {table}")
    return "\nUNION ALL\n".join(parts)


TRANSACTIONS_SUITE_SQL = suite_sql("card_txn", TRANSACTION_RULES, "transactions")
CAMPAIGNS_SUITE_SQL = suite_sql("bank_contacts", CAMPAIGN_RULES, "campaigns")

QUALITY_GATE_SQL = f"""
SELECT suite, count(*) AS rules_total, count(*) FILTER (WHERE success) AS rules_passed,
       count(*) FILTER (WHERE NOT success) AS rules_failed
FROM ({TRANSACTIONS_SUITE_SQL} UNION ALL {CAMPAIGNS_SUITE_SQL}) GROUP BY suite
"""


def schema_tests_sql(relations: dict[str, str], tests=SCHEMA_TESTS) -> str:
    """DuckDB SQL for the schema tests, given SQL (or a table name) per relation."""
    parts = []
    for t in tests:
        rel = relations[t.relation]
        c = f'"{t.column}"'
        if t.test == "not_null":
            f = f"(SELECT count(*) FROM {rel} WHERE {c} IS NULL)"
        elif t.test == "accepted_values":
            vals = ", ".join(_sql_literal(v) for v in t.values)
            f = f"(SELECT count(*) FROM {rel} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}))"
        else:
            f = (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {rel} WHERE {c} IS NOT NULL "
                 f"GROUP BY {c} HAVING count(*) > 1))")
        parts.append(f"SELECT '{t.relation}' AS relation, '{t.column}' AS column_name, '{t.test}' AS test, "
                     f"CAST({f} AS BIGINT) AS failures, {f} = 0 AS passed")
    return "\nUNION ALL\n".join(parts)
