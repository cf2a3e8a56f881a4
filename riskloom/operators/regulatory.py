"""Bank filings: the loaded regulatory table, named metrics and the verified report queries.

Filings are one narrow table (institutions x report dates).  Every query here
is a single scan with a pushed-down report-date filter followed by a partial
(map-side) aggregate or a top-k, so none of them shuffles more than one row
per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import count_where, finite_or_null, pct_half_up, rag_status, round_half_up
from riskloom.functions import sqltext as sq

# Filing fields the loader keeps, with the names the regulatory table uses.
FILING_RENAMES = {
    "REPDTE": "REPORT_DATE",
    "CERT": "CERT_NUMBER",
    "INSTNAME": "INSTITUTION_NAME",
    "ASSET": "TOTAL_ASSETS_K",
    "DEP": "TOTAL_DEPOSITS_K",
    "NETINC": "NET_INCOME_K",
    "INTINC": "INTEREST_INCOME_K",
    "NONII": "NONINTEREST_INCOME_K",
    "LNLSNET": "NET_LOANS_K",
    "NPERFV": "NONCURRENT_LOANS_K",
    "TIER1RBC": "TIER1_CAPITAL_RATIO",
}

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def select_rename(df: DataFrame, mapping: dict[str, str] = FILING_RENAMES) -> DataFrame:
    """Keep the known fields that are present, under their new names; drop everything else."""
    return df.select(*[F.col(k).alias(v) for k, v in mapping.items() if k in df.columns])


def coerce_numeric(c) -> Column:
    """Decimal text (surrounding spaces ignored) to a double; anything else, NaN included, to NULL."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def npl_ratio(noncurrent, net_loans) -> Column:
    """Non-performing loans as a percent of net loans; NULL when either is missing or loans are 0."""
    return F.try_divide(F.col(noncurrent), F.col(net_loans)) * F.lit(100.0)


def regulatory_table(filings: DataFrame, mapping: dict[str, str] = FILING_RENAMES) -> DataFrame:
    """The regulatory table: eleven renamed fields, numeric loan amounts, NPL ratio and RAG status."""
    renamed = select_rename(filings, mapping)
    types = dict(renamed.dtypes)
    for c in ("NET_LOANS_K", "NONCURRENT_LOANS_K"):
        if c in renamed.columns:
            numeric = coerce_numeric(c) if types[c] == "string" else finite_or_null(F.col(c).cast("double"))
            renamed = renamed.withColumn(c, numeric)
    return renamed.withColumn(
        "NPL_RATIO_PCT", npl_ratio("NONCURRENT_LOANS_K", "NET_LOANS_K")
    ).withColumn("RAG_STATUS", rag_status("NPL_RATIO_PCT"))


_SQL_DECIMAL_TEXT = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"


def _sql_coerce(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, {_SQL_DECIMAL_TEXT}) THEN CAST({t} AS DOUBLE) END)"


REGULATORY_TABLE_SQL = f"""
SELECT REPORT_DATE, CERT_NUMBER, INSTITUTION_NAME, TOTAL_ASSETS_K, TOTAL_DEPOSITS_K, NET_INCOME_K,
       INTEREST_INCOME_K, NONINTEREST_INCOME_K, NET_LOANS_K, NONCURRENT_LOANS_K, TIER1_CAPITAL_RATIO,
       NPL_RATIO_PCT,
       CASE WHEN NPL_RATIO_PCT IS NULL THEN 'Unknown' WHEN NPL_RATIO_PCT > 5 THEN 'Red'
            WHEN NPL_RATIO_PCT > 2 THEN 'Amber' ELSE 'Green' END AS RAG_STATUS
FROM (
  SELECT *, CASE WHEN NET_LOANS_K = 0 THEN NULL ELSE NONCURRENT_LOANS_K / NET_LOANS_K * 100 END AS NPL_RATIO_PCT
  FROM (
    SELECT REPDTE AS REPORT_DATE, CERT AS CERT_NUMBER, INSTNAME AS INSTITUTION_NAME,
           ASSET AS TOTAL_ASSETS_K, DEP AS TOTAL_DEPOSITS_K, NETINC AS NET_INCOME_K,
           INTINC AS INTEREST_INCOME_K, NONII AS NONINTEREST_INCOME_K,
           {_sql_coerce('LNLSNET')} AS NET_LOANS_K, {_sql_coerce('NPERFV')} AS NONCURRENT_LOANS_K,
           TIER1RBC AS TIER1_CAPITAL_RATIO
    FROM call_reports))
"""

METRIC_QUERY_SQL = f"""
SELECT REPORT_DATE AS report_date, RAG_STATUS AS rag_status, count(CERT_NUMBER) AS institution_count,
       avg(NPL_RATIO_PCT) AS average_npl_ratio, avg(TIER1_CAPITAL_RATIO) AS average_tier1_capital_ratio,
       CAST(sum(TOTAL_ASSETS_K) AS BIGINT) AS total_assets_sum, CAST(sum(TOTAL_DEPOSITS_K) AS BIGINT) AS total_deposits_sum
FROM ({REGULATORY_TABLE_SQL}) GROUP BY ALL
"""

# --- named metrics ------------------------------------------------------------

# Facts of the loaded table under their semantic names.
LOADED_FACTS = {
    "cert_number": "CERT_NUMBER",
    "rag_status": "RAG_STATUS",
    "report_date": "REPORT_DATE",
    "total_assets": "TOTAL_ASSETS_K",
    "total_deposits": "TOTAL_DEPOSITS_K",
    "net_income": "NET_INCOME_K",
    "net_loans": "NET_LOANS_K",
    "npl_ratio": "NPL_RATIO_PCT",
    "tier1_capital_ratio": "TIER1_CAPITAL_RATIO",
}

# The same facts in the typed (staged) table.
STAGED_FACTS = {
    "cert_number": "cert_number",
    "rag_status": "rag_status",
    "report_date": "report_date",
    "total_assets": "total_assets_k",
    "total_deposits": "total_deposits_k",
    "net_income": "net_income_k",
    "net_loans": "net_loans_k",
    "npl_ratio": "npl_ratio_pct",
    "tier1_capital_ratio": "tier1_capital_ratio",
}

METRICS = {
    "institution_count": lambda f: F.count(F.col(f["cert_number"])),
    "average_npl_ratio": lambda f: F.avg(F.col(f["npl_ratio"])),
    "average_tier1_capital_ratio": lambda f: F.avg(F.col(f["tier1_capital_ratio"])),
    "total_assets_sum": lambda f: F.sum(F.col(f["total_assets"])),
    "total_deposits_sum": lambda f: F.sum(F.col(f["total_deposits"])),
}

DIMENSIONS = ("cert_number", "rag_status", "report_date")

FILTERS = {
    "green_institutions": lambda f: F.col(f["rag_status"]) == "Green",
    "high_risk_institutions": lambda f: F.col(f["rag_status"]) == "Red",
}


def metric_query(reg: DataFrame, metrics=tuple(METRICS), by=(), filters=(), facts=LOADED_FACTS,
                 by_names: dict[str, str] | None = None) -> DataFrame:
    """Aggregate named metrics by named dimensions after named filters, all in one pass.

    Filters must all hold.  A name that isn't known is an error.
    """
    for kind, names, known in (("metric", metrics, METRICS), ("dimension", by, DIMENSIONS), ("filter", filters, FILTERS)):
        unknown = [n for n in names if n not in known]
        if unknown:
            raise ValueError(f"unknown {kind} {', '.join(map(repr, unknown))}; known are {', '.join(known)}")
    if not metrics:
        raise ValueError("name at least one metric")
    df = reg
    for name in filters:
        df = df.where(FILTERS[name](facts))
    by_names = by_names or {}
    keys = [(F.col(facts[d]).cast("string") if d == "cert_number" else F.col(facts[d])).alias(by_names.get(d, d))
            for d in by]
    aggs = [METRICS[m](facts).alias(m) for m in metrics]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def for_report_date(reg: DataFrame, report_date: str) -> DataFrame:
    return reg.where(F.col("REPORT_DATE") == report_date)


def regulatory_metrics_by_status(reg: DataFrame, report_date: str = "20260331") -> DataFrame:
    """The five named metrics per RAG status for one report date."""
    return metric_query(for_report_date(reg, report_date), by=("rag_status",))


def high_risk_metrics_by_date(reg: DataFrame) -> DataFrame:
    """The five named metrics per report-date text, for Red institutions only."""
    return metric_query(reg, by=("report_date",), filters=("high_risk_institutions",))


def green_metrics_by_date(reg: DataFrame) -> DataFrame:
    """The five named metrics per report-date text, for Green institutions only."""
    return metric_query(reg, by=("report_date",), filters=("green_institutions",))


def mart_regulatory_summary(stg_reg: DataFrame) -> DataFrame:
    """Per typed report date: the five metrics plus a row count per RAG status."""
    status = F.col("rag_status")
    return stg_reg.groupBy("report_date").agg(
        *[METRICS[m](STAGED_FACTS).alias(m) for m in METRICS],
        count_where(status == "Green").alias("green_count"),
        count_where(status == "Amber").alias("amber_count"),
        count_where(status == "Red").alias("red_count"),
        count_where(status == "Unknown").alias("unknown_count"),
    ).select(
        "report_date", "institution_count", "average_npl_ratio", "average_tier1_capital_ratio",
        F.col("total_assets_sum").cast("double"), F.col("total_deposits_sum").cast("double"),
        "green_count", "amber_count", "red_count", "unknown_count",
    )


def rag_status_counts(reg: DataFrame) -> DataFrame:
    return reg.groupBy("RAG_STATUS").agg(F.count(F.lit(1)).alias("row_count"))


def npl_by_rag_status(reg: DataFrame, report_date: str = "20260331") -> DataFrame:
    """Mean NPL ratio (2 decimals) and row count per RAG status, highest mean first."""
    return (
        for_report_date(reg, report_date)
        .groupBy("RAG_STATUS")
        .agg(F.avg("NPL_RATIO_PCT").alias("_avg"), F.count(F.lit(1)).alias("INSTITUTION_COUNT"))
        .select("RAG_STATUS", round_half_up("_avg", 2).alias("AVG_NPL_RATIO"), "INSTITUTION_COUNT")
        .orderBy(F.col("AVG_NPL_RATIO").desc_nulls_last(), F.col("RAG_STATUS").asc())
    )


def top_institutions(reg: DataFrame, report_date: str = "20260331", k: int = 10) -> DataFrame:
    """The k largest filings by assets for one date (a top-k, planned as TakeOrderedAndProject)."""
    top = (
        for_report_date(reg, report_date)
        .select("CERT_NUMBER", "TOTAL_ASSETS_K", "TOTAL_DEPOSITS_K", "RAG_STATUS")
        .orderBy(F.col("TOTAL_ASSETS_K").desc_nulls_last(), F.col("CERT_NUMBER").asc_nulls_first(),
                 F.col("TOTAL_DEPOSITS_K").asc_nulls_first(), F.col("RAG_STATUS").asc_nulls_first())
        .limit(k)
    )
    # k rows at most, so this window runs over a bounded input.
    w = Window.orderBy(F.col("TOTAL_ASSETS_K").desc_nulls_last(), F.col("CERT_NUMBER").asc_nulls_first(),
                       F.col("TOTAL_DEPOSITS_K").asc_nulls_first(), F.col("RAG_STATUS").asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("long").alias("rank"),
        "CERT_NUMBER",
        F.round(F.col("TOTAL_ASSETS_K").cast("decimal(24,0)") / F.lit(1000000).cast("decimal(7,0)"), 2)
        .cast("double").alias("TOTAL_ASSETS_BILLIONS"),
        "TOTAL_DEPOSITS_K",
        "RAG_STATUS",
    )


def loss_making_share(reg: DataFrame, report_date: str = "20260331") -> DataFrame:
    """Loss-making filings for one date and their percent of all that date's rows."""
    return for_report_date(reg, report_date).agg(
        count_where(F.col("NET_INCOME_K") < 0).alias("LOSS_MAKING_INSTITUTIONS"),
        F.count(F.lit(1)).alias("_n"),
    ).select(
        "LOSS_MAKING_INSTITUTIONS",
        pct_half_up("LOSS_MAKING_INSTITUTIONS", "_n", 2).alias("PCT_OF_TOTAL"),
    )


def loss_making_by_state(filings: DataFrame, report_date: str = "20260331") -> DataFrame:
    """States by their institutions with negative net income on one report date, most first.

    ``filings`` are the raw ones, as the loaded table has no state.  Repeated rows count once; an institution that
    files in two states counts in each.
    """
    per = filings.where(F.col("REPDTE") == report_date).groupBy(F.col("STNAME").alias("state"), "CERT").agg(
        F.max(F.coalesce(F.col("NETINC") < 0, F.lit(False))).alias("lost"))
    return per.groupBy("state").agg(
        F.count("CERT").alias("institutions"), F.count_if("lost").alias("loss_making_institutions"),
    ).orderBy(F.desc("loss_making_institutions"), "state")


def undercapitalized(reg: DataFrame, report_date: str = "20260331", threshold: float = 10.0) -> DataFrame:
    return for_report_date(reg, report_date).where(F.col("TIER1_CAPITAL_RATIO") < threshold).select(
        "CERT_NUMBER", "INSTITUTION_NAME", "TIER1_CAPITAL_RATIO", "RAG_STATUS"
    )


def regulatory_ratios(reg: DataFrame) -> DataFrame:
    """Return on assets percent and capital adequacy per filing row."""
    return reg.select(
        "CERT_NUMBER",
        "REPORT_DATE",
        (F.try_divide(F.col("NET_INCOME_K").cast("double"), F.col("TOTAL_ASSETS_K").cast("double"))
         * F.lit(100.0)).alias("ROA_PCT"),
        F.col("TIER1_CAPITAL_RATIO").alias("CAPITAL_ADEQUACY_PCT"),
    )


# --- result SQL ---------------------------------------------------------------

_REG = f"({REGULATORY_TABLE_SQL})"

_METRICS_SQL = """count(CERT_NUMBER) AS institution_count, avg(NPL_RATIO_PCT) AS average_npl_ratio,
  avg(TIER1_CAPITAL_RATIO) AS average_tier1_capital_ratio,
  CAST(sum(TOTAL_ASSETS_K) AS BIGINT) AS total_assets_sum,
  CAST(sum(TOTAL_DEPOSITS_K) AS BIGINT) AS total_deposits_sum"""

METRICS_BY_STATUS_SQL = f"""
SELECT RAG_STATUS AS rag_status, {_METRICS_SQL}
FROM {_REG} WHERE REPORT_DATE = '20260331' GROUP BY RAG_STATUS
"""

HIGH_RISK_BY_DATE_SQL = f"""
SELECT REPORT_DATE AS report_date, {_METRICS_SQL}
FROM {_REG} WHERE RAG_STATUS = 'Red' GROUP BY REPORT_DATE
"""

GREEN_BY_DATE_SQL = f"""
SELECT REPORT_DATE AS report_date, {_METRICS_SQL}
FROM {_REG} WHERE RAG_STATUS = 'Green' GROUP BY REPORT_DATE
"""

RAG_STATUS_COUNTS_SQL = f"SELECT RAG_STATUS, count(*) AS row_count FROM {_REG} GROUP BY RAG_STATUS"

NPL_BY_STATUS_SQL = f"""
SELECT RAG_STATUS, CAST(round(avg(NPL_RATIO_PCT), 2) AS DOUBLE) AS AVG_NPL_RATIO, count(*) AS INSTITUTION_COUNT
FROM {_REG} WHERE REPORT_DATE = '20260331' GROUP BY RAG_STATUS
ORDER BY AVG_NPL_RATIO DESC NULLS LAST
"""

TOP_INSTITUTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY TOTAL_ASSETS_K DESC NULLS LAST, CERT_NUMBER ASC NULLS FIRST,
                          TOTAL_DEPOSITS_K ASC NULLS FIRST, RAG_STATUS ASC NULLS FIRST) AS rank,
       CERT_NUMBER,
       CAST(round(CAST(TOTAL_ASSETS_K AS DECIMAL(24,0)) / 1000000, 2) AS DOUBLE) AS TOTAL_ASSETS_BILLIONS,
       TOTAL_DEPOSITS_K, RAG_STATUS
FROM {_REG} WHERE REPORT_DATE = '20260331'
ORDER BY rank LIMIT 10
"""

LOSS_MAKING_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE NET_INCOME_K < 0) AS LOSS_MAKING_INSTITUTIONS,
       {sq.pct('count(*) FILTER (WHERE NET_INCOME_K < 0)', 'count(*)', 2)} AS PCT_OF_TOTAL
FROM {_REG} WHERE REPORT_DATE = '20260331'
"""

UNDERCAPITALIZED_SQL = f"""
SELECT CERT_NUMBER, INSTITUTION_NAME, TIER1_CAPITAL_RATIO, RAG_STATUS
FROM {_REG} WHERE REPORT_DATE = '20260331' AND TIER1_CAPITAL_RATIO < 10
"""

REGULATORY_RATIOS_SQL = f"""
SELECT CERT_NUMBER, REPORT_DATE,
       CASE WHEN TOTAL_ASSETS_K = 0 THEN NULL ELSE CAST(NET_INCOME_K AS DOUBLE) / TOTAL_ASSETS_K * 100 END AS ROA_PCT,
       TIER1_CAPITAL_RATIO AS CAPITAL_ADEQUACY_PCT
FROM {_REG}
"""

STAGED_REGULATORY_SQL = f"""
SELECT CASE WHEN regexp_matches(REPORT_DATE, '^[0-9]{{8}}$') THEN try_strptime(REPORT_DATE, '%Y%m%d')::DATE END AS report_date,
       CAST(CERT_NUMBER AS VARCHAR) AS cert_number, INSTITUTION_NAME AS institution_name,
       CAST(TOTAL_ASSETS_K AS DOUBLE) AS total_assets_k, CAST(TOTAL_DEPOSITS_K AS DOUBLE) AS total_deposits_k,
       CAST(NET_INCOME_K AS DOUBLE) AS net_income_k, NET_LOANS_K AS net_loans_k,
       NONCURRENT_LOANS_K AS noncurrent_loans_k, TIER1_CAPITAL_RATIO AS tier1_capital_ratio,
       NPL_RATIO_PCT AS npl_ratio_pct, RAG_STATUS AS rag_status
FROM {_REG}
"""

REGULATORY_SUMMARY_SQL = f"""
SELECT report_date, count(cert_number) AS institution_count, avg(npl_ratio_pct) AS average_npl_ratio,
       avg(tier1_capital_ratio) AS average_tier1_capital_ratio,
       sum(total_assets_k) AS total_assets_sum, sum(total_deposits_k) AS total_deposits_sum,
       count(*) FILTER (WHERE rag_status = 'Green') AS green_count,
       count(*) FILTER (WHERE rag_status = 'Amber') AS amber_count,
       count(*) FILTER (WHERE rag_status = 'Red') AS red_count,
       count(*) FILTER (WHERE rag_status = 'Unknown') AS unknown_count
FROM ({STAGED_REGULATORY_SQL}) GROUP BY report_date
"""

LOSS_MAKING_BY_STATE_SQL = """
SELECT STNAME AS state, count(DISTINCT CERT) AS institutions,
       count(DISTINCT CASE WHEN NETINC < 0 THEN CERT END) AS loss_making_institutions
FROM call_reports WHERE REPDTE = '20260331' GROUP BY STNAME ORDER BY 3 DESC, 1
"""
