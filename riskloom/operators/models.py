"""Intermediate and mart models: risk profile, campaign response and the three marts.

A "customer" is a (billing zip, card network) segment.  Every model aggregates
before it joins: the profile is one row per segment, so attaching its band to
the daily mart is a join against an aggregate whose size is bounded by the
number of segments, and the z-score statistics are a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import (
    age_segment,
    band_from_rank,
    band_rank,
    eligibility_from_rank,
    exact_mean,
    money_sum,
    pct_half_up,
    performance_tier,
    round_half_up,
    z_risk_band,
)
from riskloom.functions import sqltext as sq
from riskloom.functions.sequence import broadcast_if_small
from riskloom.operators.staging import STAGED_CAMPAIGNS_SQL, STAGED_TRANSACTIONS_SQL, txn_date

SEGMENT = ["billing_zip", "card_network"]


def in_segment() -> Column:
    """Whether a transaction belongs to a segment: its zip and network are known."""
    return F.col("billing_zip").isNotNull() & ~F.col("card_network").isin("unknown", "nan")


def segment_totals(stg: DataFrame) -> DataFrame:
    """Per segment: rows, frauds, exact amount sum and the unrounded fraud rate."""
    return (
        stg.where(in_segment())
        .groupBy(*SEGMENT)
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("is_fraud").cast("long").alias("fraud_count"),
            money_sum("transaction_amt").alias("_amt"),
        )
        .withColumn("_rate", F.col("fraud_count") / F.col("total_transactions"))
    )


SUM_KEYS = ["txn_date", "product_code", "card_type", *SEGMENT]


def transaction_sums(stg: DataFrame, *also: str) -> DataFrame:
    """Rows, frauds and exact amounts per day, product, card type and segment, and per columns ``also``.

    Sums of separate batches add up to those of all rows, so models can be brought up to date without
    reading earlier batches again.
    """
    return stg.withColumn("txn_date", txn_date()).groupBy(*SUM_KEYS, *also).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("is_fraud").cast("long").alias("frauds"),
        money_sum("transaction_amt").alias("amount"))


def segment_totals_of_sums(sums: DataFrame) -> DataFrame:
    """``segment_totals`` of all transactions behind the sums."""
    return sums.where(in_segment()).groupBy(*SEGMENT).agg(
        F.sum("transactions").alias("total_transactions"), F.sum("frauds").alias("fraud_count"),
        F.sum("amount").cast("decimal(30,6)").alias("_amt"),
    ).withColumn("_rate", F.col("fraud_count") / F.col("total_transactions"))


def with_zscore(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add the z-score of ``value`` across all rows (sample deviation); NULL when it is undefined.

    The statistics are one row, broadcast to every task, so the rows never move.
    A constant column has no meaningful deviation even if rounding leaves a tiny one.
    """
    stats = df.agg(
        F.avg(value).alias("_mu"),
        F.stddev_samp(value).alias("_sd"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    )
    joined = df.crossJoin(F.broadcast(stats))
    defined = (F.col("_sd") > 0) & (F.col("_lo") < F.col("_hi"))
    z = F.when(defined, (F.col(value) - F.col("_mu")) / F.col("_sd"))
    return joined.withColumn(out, z).drop("_mu", "_sd", "_lo", "_hi")


def int_customer_risk_profile(stg: DataFrame) -> DataFrame:
    """Per segment: transactions, frauds, rate %, amounts, z-score of the rate and its risk band.

    Nothing is cached here, so the profile always follows its input; a job that
    reads it several times persists and releases it.
    """
    return risk_profile(segment_totals(stg))


def risk_profile(totals: DataFrame) -> DataFrame:
    """The profile of segments with these totals."""
    seg = with_zscore(totals, "_rate", "_z")
    return seg.select(
        *SEGMENT,
        "total_transactions",
        "fraud_count",
        pct_half_up("fraud_count", "total_transactions", 4).alias("fraud_rate_pct"),
        round_half_up(F.col("_amt"), 2).alias("total_amt"),
        exact_mean("_amt", "total_transactions", 2).alias("avg_amt"),
        round_half_up("_z", 4).alias("risk_z_score"),
        z_risk_band("_z").alias("risk_band"),
    )


CAMPAIGN_GROUP = [
    "contact_channel", "contact_month", "contact_day", "age_segment", "job_category",
    "marital_status", "education_level", "prev_campaign_outcome",
]


def int_campaign_response(stg_camp: DataFrame) -> DataFrame:
    """Response per channel, month, weekday, age segment, job, marital status, education and outcome."""
    return (
        stg_camp.withColumn("age_segment", age_segment("customer_age"))
        .groupBy(*CAMPAIGN_GROUP)
        .agg(
            F.count(F.lit(1)).alias("total_contacts"),
            F.sum("subscribed").cast("long").alias("total_subscribed"),
            F.sum("call_duration_seconds").alias("_dur"),
            F.count("call_duration_seconds").alias("_ndur"),
            F.sum("num_contacts_this_campaign").alias("_camp"),
            F.count("num_contacts_this_campaign").alias("_ncamp"),
            money_sum("euribor_3m_rate").alias("_eur"),
            F.count("euribor_3m_rate").alias("_neur"),
            money_sum("consumer_price_idx").alias("_cpi"),
            F.count("consumer_price_idx").alias("_ncpi"),
        )
        .select(
            *CAMPAIGN_GROUP,
            "total_contacts",
            "total_subscribed",
            pct_half_up("total_subscribed", "total_contacts", 4).alias("response_rate_pct"),
            exact_mean("_dur", "_ndur", 0).alias("avg_call_duration_s"),
            exact_mean("_camp", "_ncamp", 2).alias("avg_contacts"),
            exact_mean("_eur", "_neur", 4).alias("avg_euribor_rate"),
            exact_mean("_cpi", "_ncpi", 4).alias("avg_cpi"),
        )
    )


BAND_BROADCAST_ROWS = 1_000_000


def attach_risk_band(stg: DataFrame, profile: DataFrame) -> DataFrame:
    """Give each staged row its segment's band; rows with no segment get ``Unknown``.

    The band table has one row per segment (zip x network, far fewer than the
    facts).  Up to ``BAND_BROADCAST_ROWS`` segments it is broadcast, so the
    facts never shuffle for this join and the hot zip cannot skew it; beyond
    that ``band_by_shuffle`` joins them.
    """
    bands, segments = broadcast_if_small(profile.select(*SEGMENT, "risk_band"), BAND_BROADCAST_ROWS)
    banded = stg.join(bands, SEGMENT, "left") if segments <= BAND_BROADCAST_ROWS else band_by_shuffle(stg, profile)
    return banded.withColumn("risk_band", F.coalesce(F.col("risk_band"), F.lit("Unknown")))


def band_by_shuffle(stg: DataFrame, profile: DataFrame, hot_share: float = 0.001) -> DataFrame:
    """Left-join the bands of any number of segments without a task that gets a hot one.

    Segments with over ``hot_share`` of all transactions are at most ``1 / hot_share``, so their bands are
    broadcast.  Rows settled that way, and rows without a segment, are dealt evenly by their hash; only the
    others meet in the shuffle by segment.
    """
    every = profile.agg(F.sum("total_transactions").alias("_every"))
    weighed = profile.crossJoin(F.broadcast(every)).withColumn(
        "_hot", F.col("total_transactions") > F.col("_every") * hot_share)
    hot = weighed.where("_hot").select(*SEGMENT, "_hot", F.col("risk_band").alias("_hot_band"))
    # Lane 0, said through a column: the optimizer would take a literal out of the join's keys.
    others = weighed.where("NOT _hot").select(*SEGMENT, F.col("_hot").cast("long").alias("_lane"), "risk_band")
    open_row = F.col("_hot").isNull() & F.coalesce(in_segment(), F.lit(False))
    lane = F.when(open_row, F.lit(0)).otherwise(F.xxhash64(*stg.columns).bitwiseOR(F.lit(1)))  # odd, so never 0
    dealt = stg.join(F.broadcast(hot), SEGMENT, "left").withColumn("_lane", lane)
    return (dealt.join(others, [*SEGMENT, "_lane"], "left")
            .withColumn("risk_band", F.coalesce("_hot_band", "risk_band")).drop("_hot", "_hot_band", "_lane"))


MART_FRAUD_KEYS = ["txn_date", "product_code", "card_network", "card_type", "risk_band"]


def mart_fraud_dashboard(stg: DataFrame, profile: DataFrame) -> DataFrame:
    """Daily fraud mart per product, network, card type and segment risk band."""
    banded = attach_risk_band(stg, profile).withColumn("txn_date", txn_date())
    return _fraud_mart(banded.groupBy(*MART_FRAUD_KEYS).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_fraud").cast("long").alias("fraud_count"),
        money_sum("transaction_amt").alias("_vol"),
    ))


def mart_fraud_dashboard_of_sums(sums: DataFrame, profile: DataFrame) -> DataFrame:
    """The same mart from sums; bands are attached last, as new batches may move a segment to another one."""
    return _fraud_mart(attach_risk_band(sums, profile).groupBy(*MART_FRAUD_KEYS).agg(
        F.sum("transactions").alias("total_transactions"), F.sum("frauds").alias("fraud_count"),
        F.sum("amount").cast("decimal(30,6)").alias("_vol"),
    ))


def _fraud_mart(totals: DataFrame) -> DataFrame:
    return totals.select(
        *MART_FRAUD_KEYS,
        "total_transactions",
        "fraud_count",
        pct_half_up("fraud_count", "total_transactions", 4).alias("fraud_rate_pct"),
        round_half_up("_vol", 2).alias("total_volume"),
        exact_mean("_vol", "total_transactions", 2).alias("avg_transaction_amt"),
    )


def mart_campaign_performance(response: DataFrame) -> DataFrame:
    """Response groups with a performance tier; weekday, marital status and education are hidden, not merged."""
    return response.select(
        "contact_channel", "contact_month", "age_segment", "job_category", "prev_campaign_outcome",
        "total_contacts", "total_subscribed", "response_rate_pct", "avg_call_duration_s",
        "avg_contacts", "avg_euribor_rate", "avg_cpi",
        performance_tier("response_rate_pct").alias("performance_tier"),
    )


def mart_customer_360(profile: DataFrame) -> DataFrame:
    """Per segment: risk figures, worst band and campaign eligibility."""
    agg = profile.groupBy(*SEGMENT).agg(
        F.avg("risk_z_score").alias("_z"),
        F.sum("fraud_count").cast("long").alias("total_fraud_events"),
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        F.sum(F.col("total_amt").cast("decimal(28,6)")).alias("_value"),
        F.max(band_rank("risk_band")).alias("_rank"),
    )
    return agg.select(
        *SEGMENT,
        round_half_up("_z", 4).alias("avg_risk_z_score"),
        "total_fraud_events",
        "total_transactions",
        round_half_up("_value", 2).alias("total_transaction_value"),
        band_from_rank("_rank").alias("risk_band"),
        eligibility_from_rank("_rank").alias("campaign_eligibility"),
    )


def int_customer_360(profile: DataFrame, response: DataFrame,
                     age_group: str = "Young Adult (25-34)", label: str = "young_adult") -> DataFrame:
    """Every risk segment paired with each channel that one age segment was contacted on.

    The channel list is a distinct over an aggregate (a handful of values); a
    segment keeps one row with no channel when the age segment has none.
    """
    segs = profile.groupBy(*SEGMENT).agg(
        F.avg("risk_z_score").alias("_z"),
        F.max(band_rank("risk_band")).alias("_rank"),
        F.sum("fraud_count").cast("long").alias("total_fraud_events"),
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        F.sum("total_amt").alias("total_transaction_value"),
    )
    channels = (
        response.where(F.col("age_segment") == age_group)
        .select(F.col("contact_channel").alias("preferred_campaign_channel"))
        .distinct()
    )
    # Every segment pairs with every channel; the channel list is a handful of
    # values, broadcast after a size check (a plain cartesian product beyond it).
    small, n = broadcast_if_small(channels)
    if n == 0:
        paired = segs.withColumn("preferred_campaign_channel", F.lit(None).cast("string"))
    else:
        paired = segs.crossJoin(small)
    return paired.select(
        *SEGMENT,
        round_half_up("_z", 4).alias("avg_risk_z_score"),
        band_from_rank("_rank").alias("max_risk_band"),
        "total_fraud_events",
        "total_transactions",
        "total_transaction_value",
        eligibility_from_rank("_rank").alias("campaign_eligibility"),
        F.lit(label).alias("age_segment"),
        "preferred_campaign_channel",
    )


# --- result SQL ---------------------------------------------------------------

RISK_PROFILE_SQL = f"""
WITH stg AS ({STAGED_TRANSACTIONS_SQL}),
seg AS (
  SELECT billing_zip, card_network, count(*) AS total_transactions,
         CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
         sum(CAST(transaction_amt AS DECIMAL(28,6))) AS amt,
         sum({sq.micros('transaction_amt')}) AS amt_micros,
         sum(is_fraud) / count(*) AS rate
  FROM stg WHERE billing_zip IS NOT NULL AND card_network NOT IN ('unknown', 'nan')
  GROUP BY billing_zip, card_network),
stats AS (SELECT avg(rate) AS mu, stddev_samp(rate) AS sd, min(rate) AS lo, max(rate) AS hi FROM seg),
z AS (SELECT seg.*, CASE WHEN sd > 0 AND lo < hi THEN (rate - mu) / sd END AS z FROM seg, stats)
SELECT billing_zip, card_network, total_transactions, fraud_count,
       {sq.pct('fraud_count', 'total_transactions', 4)} AS fraud_rate_pct,
       CAST(round(amt, 2) AS DOUBLE) AS total_amt,
       {sq.mean('amt_micros', 'total_transactions', 2)} AS avg_amt,
       round(z, 4) AS risk_z_score,
       CASE WHEN z > 3 THEN 'Critical' WHEN z > 2 THEN 'High' WHEN z > 1 THEN 'Medium' ELSE 'Low' END AS risk_band
FROM z
"""

_AGE_SEGMENT_SQL = """CASE WHEN {a} < 25 THEN 'Youth (<25)' WHEN {a} < 35 THEN 'Young Adult (25-34)'
  WHEN {a} < 50 THEN 'Middle-Aged (35-49)' WHEN {a} < 65 THEN 'Senior (50-64)' ELSE 'Retired (65+)' END"""

_GROUP_SQL = ", ".join(CAMPAIGN_GROUP)

CAMPAIGN_RESPONSE_SQL = f"""
WITH stg AS ({STAGED_CAMPAIGNS_SQL}),
seg AS (SELECT *, {_AGE_SEGMENT_SQL.format(a='customer_age')} AS age_segment FROM stg)
SELECT {_GROUP_SQL}, count(*) AS total_contacts, CAST(sum(subscribed) AS BIGINT) AS total_subscribed,
       {sq.pct('sum(subscribed)', 'count(*)', 4)} AS response_rate_pct,
       {sq.mean_int('sum(call_duration_seconds)', 'count(call_duration_seconds)', 0)} AS avg_call_duration_s,
       {sq.mean_int('sum(num_contacts_this_campaign)', 'count(num_contacts_this_campaign)', 2)} AS avg_contacts,
       {sq.mean(f"sum({sq.micros('euribor_3m_rate')})", 'count(euribor_3m_rate)', 4)} AS avg_euribor_rate,
       {sq.mean(f"sum({sq.micros('consumer_price_idx')})", 'count(consumer_price_idx)', 4)} AS avg_cpi
FROM seg GROUP BY {_GROUP_SQL}
"""

FRAUD_DASHBOARD_SQL = f"""
WITH stg AS ({STAGED_TRANSACTIONS_SQL}), profile AS ({RISK_PROFILE_SQL}),
banded AS (
  SELECT CAST(DATE '2017-11-30' + CAST(floor(s.transaction_dt_seconds / 86400) AS INTEGER) AS DATE) AS txn_date,
         s.product_code, s.card_network, s.card_type, coalesce(p.risk_band, 'Unknown') AS risk_band,
         s.is_fraud, s.transaction_amt
  FROM stg s LEFT JOIN profile p ON s.billing_zip = p.billing_zip AND s.card_network = p.card_network)
SELECT txn_date, product_code, card_network, card_type, risk_band,
       count(*) AS total_transactions, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       {sq.pct('sum(is_fraud)', 'count(*)', 4)} AS fraud_rate_pct,
       {sq.money_total('transaction_amt')} AS total_volume,
       {sq.mean(f"sum({sq.micros('transaction_amt')})", 'count(*)', 2)} AS avg_transaction_amt
FROM banded GROUP BY txn_date, product_code, card_network, card_type, risk_band
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
SELECT contact_channel, contact_month, age_segment, job_category, prev_campaign_outcome,
       total_contacts, total_subscribed, response_rate_pct, avg_call_duration_s, avg_contacts,
       avg_euribor_rate, avg_cpi,
       CASE WHEN response_rate_pct >= 20 THEN 'High Performer' WHEN response_rate_pct >= 10 THEN 'Average'
            ELSE 'Underperforming' END AS performance_tier
FROM ({CAMPAIGN_RESPONSE_SQL})
"""

_RANK_SQL = "CASE risk_band WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END"
_BAND_OF_RANK_SQL = "CASE {r} WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High' WHEN 4 THEN 'Critical' END"
_ELIGIBILITY_SQL = ("CASE WHEN {r} >= 3 THEN 'Suppress — High Risk' WHEN {r} = 2 THEN 'Review Before Contact' "
                    "ELSE 'Campaign Eligible' END")

CUSTOMER_360_SQL = f"""
SELECT billing_zip, card_network, round(avg(risk_z_score), 4) AS avg_risk_z_score,
       CAST(sum(fraud_count) AS BIGINT) AS total_fraud_events,
       CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
       CAST(round(sum(CAST(total_amt AS DECIMAL(28,6))), 2) AS DOUBLE) AS total_transaction_value,
       {_BAND_OF_RANK_SQL.format(r=f'max({_RANK_SQL})')} AS risk_band,
       {_ELIGIBILITY_SQL.format(r=f'max({_RANK_SQL})')} AS campaign_eligibility
FROM ({RISK_PROFILE_SQL}) GROUP BY billing_zip, card_network
"""

DOCUMENTED_CUSTOMER_360_SQL = f"""
WITH segs AS (
  SELECT billing_zip, card_network, round(avg(risk_z_score), 4) AS avg_risk_z_score,
         max({_RANK_SQL}) AS rk, CAST(sum(fraud_count) AS BIGINT) AS total_fraud_events,
         CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
         sum(total_amt) AS total_transaction_value
  FROM ({RISK_PROFILE_SQL}) GROUP BY billing_zip, card_network),
ch AS (SELECT DISTINCT contact_channel FROM ({CAMPAIGN_RESPONSE_SQL}) WHERE age_segment = 'Young Adult (25-34)')
SELECT billing_zip, card_network, avg_risk_z_score, {_BAND_OF_RANK_SQL.format(r='rk')} AS max_risk_band,
       total_fraud_events, total_transactions, total_transaction_value,
       {_ELIGIBILITY_SQL.format(r='rk')} AS campaign_eligibility,
       'young_adult' AS age_segment, ch.contact_channel AS preferred_campaign_channel
FROM segs LEFT JOIN ch ON TRUE
"""
