"""Analytical reports over transactions and contacts: rolling rate, RFM, month over month,
segment response, the suppression report and raw value counts.

Each report aggregates first and windows second, so windows and sorts run
over daily, monthly or per-zip rows, never over the raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import (
    age_segment,
    count_where,
    exact_mean,
    money_sum,
    pct_half_up,
    rate_risk_band,
    whole_number_text,
)
from riskloom.functions import sqltext as sq
from riskloom.functions.sequence import number_rows, tile_of
from riskloom.operators.staging import STAGED_TRANSACTIONS_SQL, txn_date


def rolling_fraud_rate(stg: DataFrame, days: int = 30, limit: int = 100) -> DataFrame:
    """Fraud rate per network over its last ``days`` days with data; the latest ``limit`` network-days."""
    daily = (
        stg.withColumn("txn_date", txn_date())
        .groupBy("txn_date", "card_network")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("is_fraud").alias("_f"))
    )
    # Partitioned by network over daily rows: each task holds one network's days.
    w = Window.partitionBy("card_network").orderBy("txn_date").rowsBetween(-(days - 1), 0)
    rolled = daily.select(
        "txn_date",
        "card_network",
        F.sum("_n").over(w).cast("long").alias("rolling_30d_txns"),
        F.sum("_f").over(w).cast("long").alias("rolling_30d_frauds"),
    ).withColumn(
        "rolling_30d_fraud_rate_pct",
        pct_half_up("rolling_30d_frauds", "rolling_30d_txns", 4),
    )
    return rolled.orderBy(F.col("txn_date").desc(), F.col("card_network").asc()).limit(limit)


def rfm_segments(stg: DataFrame, as_of: str = "2019-12-01", limit: int = 200) -> DataFrame:
    """Recency, frequency and monetary quintiles per billing zip, with a segment label."""
    base = (
        stg.where(F.col("billing_zip").isNotNull())
        .withColumn("txn_date", txn_date())
        .groupBy(F.col("billing_zip").alias("customer_proxy"))
        .agg(
            F.datediff(F.lit(as_of).cast("date"), F.max("txn_date")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.round(money_sum("transaction_amt"), 2).alias("monetary"),
        )
    )
    n = base.agg(F.count(F.lit(1)).alias("_zips"))
    ranked = number_rows(base, [F.col("recency_days").desc(), F.col("customer_proxy").asc()], "_r")
    ranked = number_rows(ranked, [F.col("frequency").asc(), F.col("customer_proxy").asc()], "_f")
    ranked = number_rows(ranked, [F.col("monetary").asc(), F.col("customer_proxy").asc()], "_m")
    scored = ranked.crossJoin(F.broadcast(n)).select(
        "customer_proxy",
        tile_of("_r", "_zips", 5).alias("r_score"),
        tile_of("_f", "_zips", 5).alias("f_score"),
        tile_of("_m", "_zips", 5).alias("m_score"),
    ).withColumn("rfm_total", F.col("r_score") + F.col("f_score") + F.col("m_score"))
    r, f = F.col("r_score"), F.col("f_score")
    label = (
        F.when((r >= 4) & (f >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when(r >= 4, "Recent Customers")
        .when(f >= 4, "Potential Loyalists")
        .when((r <= 2) & (f <= 2), "At Risk")
        .otherwise("Needs Attention")
    )
    return (
        scored.withColumn("rfm_segment", label)
        .orderBy(F.col("rfm_total").desc(), F.col("customer_proxy").asc())
        .limit(limit)
    )


def mom_volume(stg: DataFrame) -> DataFrame:
    """Monthly count, volume and frauds per network with the previous observed month's volume."""
    monthly = (
        stg.withColumn("month_key", F.date_format(txn_date(), "yyyy-MM"))
        .groupBy("month_key", "card_network")
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            F.round(money_sum("transaction_amt"), 2).cast("decimal(20,2)").alias("_vol"),
            F.sum("is_fraud").cast("long").alias("fraud_count"),
        )
    )
    w = Window.partitionBy("card_network").orderBy("month_key")
    with_prev = monthly.withColumn("_prev", F.lag("_vol").over(w))
    change = F.try_divide((F.col("_vol") - F.col("_prev")) * F.lit(100).cast("decimal(3,0)"), F.col("_prev"))
    return with_prev.select(
        "month_key",
        "card_network",
        "total_txns",
        F.col("_vol").cast("double").alias("total_volume"),
        "fraud_count",
        F.col("_prev").cast("double").alias("prev_month_volume"),
        F.round(change, 2).cast("double").alias("mom_volume_change_pct"),
    )


def campaign_response_by_segment(camp: DataFrame, min_contacts: int = 50) -> DataFrame:
    """Raw-contact response by age segment and raw channel, for groups of at least ``min_contacts``."""
    return (
        camp.groupBy(age_segment("age").alias("age_segment"), F.col("contact").alias("contact_channel"))
        .agg(
            F.count(F.lit(1)).alias("total_contacts"),
            count_where(F.col("y") == "yes").alias("total_subscribed"),
            F.sum("duration").alias("_dur"),
            F.count("duration").alias("_ndur"),
        )
        .where(F.col("total_contacts") >= min_contacts)
        .select(
            "age_segment",
            "contact_channel",
            "total_contacts",
            "total_subscribed",
            pct_half_up("total_subscribed", "total_contacts", 2).alias("response_rate_pct"),
            exact_mean("_dur", "_ndur", 0).alias("avg_call_duration_s"),
        )
        .orderBy(F.col("response_rate_pct").desc(), "age_segment", "contact_channel")
    )


def channel_summary(camp: DataFrame) -> DataFrame:
    """Per raw contact channel: contacts and response rate."""
    return camp.groupBy(F.col("contact").alias("channel")).agg(
        F.count(F.lit(1)).alias("contacts"),
        count_where(F.col("y") == "yes").alias("_yes"),
    ).select("channel", "contacts", pct_half_up("_yes", "contacts", 2).alias("response_rate_pct"))


def high_risk_segments(txn: DataFrame, min_txns: int = 30) -> DataFrame:
    """Raw zip and network segments of at least ``min_txns`` transactions whose fraud rate is High or Critical."""
    return (
        txn.where(F.col("addr1").isNotNull())
        .groupBy(whole_number_text("addr1").alias("billing_zip"), F.col("card4").alias("card_network"))
        .agg(F.count(F.lit(1)).alias("total_transactions"),
             F.coalesce(F.sum("isFraud"), F.lit(0)).cast("long").alias("total_frauds"))
        .withColumn("_rate", F.col("total_frauds") / F.col("total_transactions"))
        .withColumn("risk_band", rate_risk_band("_rate"))
        .where((F.col("total_transactions") >= min_txns) & F.col("risk_band").isin("High", "Critical"))
    )


def suppression_report(txn: DataFrame, camp: DataFrame, min_txns: int = 30, channel: str = "cellular",
                       limit: int | None = 50) -> DataFrame:
    """High-risk raw segments paired with one channel's response rate: who should have been kept off campaigns.

    The channel summary is a single aggregated row, so pairing it with the
    segments is a broadcast of one row; with no such channel the report is empty.
    ``limit=None`` gives the whole list.
    """
    segs = high_risk_segments(txn, min_txns)
    chan = (
        camp.where(F.col("contact") == channel)
        .agg(F.count(F.lit(1)).alias("_n"), count_where(F.col("y") == "yes").alias("_yes"))
        .where(F.col("_n") > 0)
        .select(pct_half_up("_yes", "_n", 2).alias("channel_response_rate"))
    )
    listed = (
        segs.crossJoin(F.broadcast(chan))
        .select(
            "billing_zip",
            "card_network",
            pct_half_up("total_frauds", "total_transactions", 4).alias("fraud_rate_pct"),
            "risk_band",
            "total_transactions",
            "total_frauds",
            F.lit(channel).alias("best_campaign_channel"),
            "channel_response_rate",
            F.lit("SHOULD HAVE BEEN SUPPRESSED").alias("suppression_flag"),
        )
        .orderBy(F.col("fraud_rate_pct").desc(), F.col("billing_zip").asc_nulls_first(),
                 F.col("card_network").asc_nulls_first())
    )
    return listed if limit is None else listed.limit(limit)


def value_counts(df: DataFrame, column: str, name: str = "cnt", top: int | None = None) -> DataFrame:
    """Frequencies of one column's exact values (NULL is a value); optionally only the ``top`` most frequent."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    if top is None:
        return counts
    return counts.orderBy(F.col(name).desc(), F.col(column).asc_nulls_first()).limit(top)


def subscription_counts(camp: DataFrame) -> DataFrame:
    return value_counts(camp, "y")


def top_product_codes(txn: DataFrame, k: int = 5) -> DataFrame:
    return value_counts(txn, "ProductCD", top=k)


# --- result SQL ---------------------------------------------------------------

_DAY_SQL = "CAST(DATE '2017-11-30' + CAST(floor(transaction_dt_seconds / 86400) AS INTEGER) AS DATE)"

ROLLING_FRAUD_RATE_SQL = f"""
WITH daily AS (
  SELECT {_DAY_SQL} AS txn_date, card_network, count(*) AS n, sum(is_fraud) AS f
  FROM ({STAGED_TRANSACTIONS_SQL}) GROUP BY 1, 2),
r AS (
  SELECT txn_date, card_network,
         CAST(sum(n) OVER w AS BIGINT) AS rolling_30d_txns, CAST(sum(f) OVER w AS BIGINT) AS rolling_30d_frauds
  FROM daily WINDOW w AS (PARTITION BY card_network ORDER BY txn_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT *, {sq.pct('rolling_30d_frauds', 'rolling_30d_txns', 4)} AS rolling_30d_fraud_rate_pct
FROM r ORDER BY txn_date DESC, card_network LIMIT 100
"""

RFM_SEGMENTS_SQL = f"""
WITH base AS (
  SELECT billing_zip AS customer_proxy, date_diff('day', max({_DAY_SQL}), DATE '2019-12-01') AS recency_days,
         count(*) AS frequency, round(sum(CAST(transaction_amt AS DECIMAL(28,6))), 2) AS monetary
  FROM ({STAGED_TRANSACTIONS_SQL}) WHERE billing_zip IS NOT NULL GROUP BY 1),
s AS (
  SELECT customer_proxy,
         CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_proxy) AS BIGINT) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency, customer_proxy) AS BIGINT) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary, customer_proxy) AS BIGINT) AS m_score
  FROM base)
SELECT customer_proxy, r_score, f_score, m_score, r_score + f_score + m_score AS rfm_total,
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 THEN 'Recent Customers'
            WHEN f_score >= 4 THEN 'Potential Loyalists'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'At Risk'
            ELSE 'Needs Attention' END AS rfm_segment
FROM s ORDER BY rfm_total DESC, customer_proxy LIMIT 200
"""

MOM_VOLUME_SQL = f"""
WITH m AS (
  SELECT strftime({_DAY_SQL}, '%Y-%m') AS month_key, card_network, count(*) AS total_txns,
         CAST(round(sum(CAST(transaction_amt AS DECIMAL(28,6))) * 100) AS HUGEINT) AS cents,
         CAST(sum(is_fraud) AS BIGINT) AS fraud_count
  FROM ({STAGED_TRANSACTIONS_SQL}) GROUP BY 1, 2),
p AS (SELECT *, lag(cents) OVER (PARTITION BY card_network ORDER BY month_key) AS prev_cents FROM m)
SELECT month_key, card_network, total_txns, CAST(cents AS DOUBLE) / 100 AS total_volume, fraud_count,
       CAST(prev_cents AS DOUBLE) / 100 AS prev_month_volume,
       CASE WHEN prev_cents IS NULL OR prev_cents = 0 THEN NULL
            ELSE sign((cents - prev_cents) * prev_cents)
                 * CAST((2 * abs(cents - prev_cents) * 10000 + abs(prev_cents)) // (2 * abs(prev_cents)) AS DOUBLE) / 100
       END AS mom_volume_change_pct
FROM p
"""

_RAW_AGE_SEGMENT_SQL = """CASE WHEN age < 25 THEN 'Youth (<25)' WHEN age < 35 THEN 'Young Adult (25-34)'
  WHEN age < 50 THEN 'Middle-Aged (35-49)' WHEN age < 65 THEN 'Senior (50-64)' ELSE 'Retired (65+)' END"""

RESPONSE_BY_SEGMENT_SQL = f"""
SELECT {_RAW_AGE_SEGMENT_SQL} AS age_segment, contact AS contact_channel, count(*) AS total_contacts,
       count(*) FILTER (WHERE y = 'yes') AS total_subscribed,
       {sq.pct("count(*) FILTER (WHERE y = 'yes')", 'count(*)', 2)} AS response_rate_pct,
       {sq.mean_int('sum(duration)', 'count(duration)', 0)} AS avg_call_duration_s
FROM bank_contacts GROUP BY 1, 2 HAVING count(*) >= 50
"""

CHANNEL_SUMMARY_SQL = f"""
SELECT contact AS channel, count(*) AS contacts,
       {sq.pct("count(*) FILTER (WHERE y = 'yes')", 'count(*)', 2)} AS response_rate_pct
FROM bank_contacts GROUP BY contact
"""

SUPPRESSION_REPORT_SQL = f"""
WITH seg AS (
  SELECT {sq.zip_text('addr1')} AS billing_zip, card4 AS card_network, count(*) AS total_transactions,
         CAST(coalesce(sum(isFraud), 0) AS BIGINT) AS total_frauds
  FROM card_txn WHERE addr1 IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT *, CASE WHEN total_frauds / total_transactions > 0.10 THEN 'Critical'
                 WHEN total_frauds / total_transactions > 0.05 THEN 'High'
                 WHEN total_frauds / total_transactions > 0.02 THEN 'Medium' ELSE 'Low' END AS risk_band
  FROM seg),
ch AS (
  SELECT {sq.pct("count(*) FILTER (WHERE y = 'yes')", 'count(*)', 2)} AS channel_response_rate
  FROM bank_contacts WHERE contact = 'cellular' HAVING count(*) > 0)
SELECT billing_zip, card_network, {sq.pct('total_frauds', 'total_transactions', 4)} AS fraud_rate_pct,
       risk_band, total_transactions, total_frauds, 'cellular' AS best_campaign_channel,
       channel_response_rate, 'SHOULD HAVE BEEN SUPPRESSED' AS suppression_flag
FROM b, ch
WHERE total_transactions >= 30 AND risk_band IN ('High', 'Critical')
ORDER BY fraud_rate_pct DESC, billing_zip ASC NULLS FIRST, card_network ASC NULLS FIRST
LIMIT 50
"""

SUBSCRIPTION_COUNTS_SQL = "SELECT y, count(*) AS cnt FROM bank_contacts GROUP BY y"

TOP_PRODUCT_CODES_SQL = """
SELECT ProductCD, count(*) AS cnt FROM card_txn GROUP BY ProductCD
ORDER BY cnt DESC, ProductCD ASC NULLS FIRST LIMIT 5
"""
