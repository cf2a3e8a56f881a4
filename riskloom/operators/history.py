"""History of campaign eligibility: which segments were kept off campaigns on any past day.

The list is refreshed weekly.  A refresh sees all transactions before it and measures each segment against all
others, so a segment can change without transactions of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import EPOCH_OF_DT, band_rank, eligibility_from_rank, z_risk_band
from riskloom.operators.models import SEGMENT
from riskloom.operators.staging import STAGED_TRANSACTIONS_SQL

#: First refresh after the first transactions: Monday, 2017-12-04 06:00 UTC, in seconds of TransactionDT.
FIRST_REFRESH = 367_200
WEEK = 604_800


def eligibility_history(stg: DataFrame) -> DataFrame:
    """Per segment and unbroken run of refreshes with the same eligibility: ``valid_from`` and ``valid_to``.

    Transactions are summed per segment and week first, so what follows grows with segments and weeks alone.
    ``valid_to`` is NULL where the eligibility still holds at the last refresh, the first one after all transactions.
    """
    # The first refresh that is later than the transaction.
    refresh = (F.floor((F.col("transaction_dt_seconds") - FIRST_REFRESH) / WEEK) + 1).cast("long")
    last = stg.agg(F.max(refresh)).first()[0]
    weekly = stg.where(F.col("billing_zip").isNotNull() & ~F.col("card_network").isin("unknown", "nan")).groupBy(
        *SEGMENT, refresh.alias("seen")).agg(F.count(F.lit(1)).alias("n"), F.sum("is_fraud").alias("frauds"))
    in_time = Window.partitionBy(*SEGMENT).orderBy("seen")
    until = F.coalesce(F.lead("seen").over(in_time) - 1, F.lit(last).cast("long"))
    rates = weekly.select(*SEGMENT, "seen", until.alias("until"), (F.sum("frauds").over(in_time) / F.sum("n").over(in_time)).alias("rate"))
    rates = rates.select(*SEGMENT, "rate", F.explode(F.sequence("seen", "until")).alias("refresh"))
    # One row per refresh.
    every = rates.groupBy("refresh").agg(
        F.avg("rate").alias("mean"), F.stddev_samp("rate").alias("deviation"), F.min("rate").alias("lo"), F.max("rate").alias("hi"))
    z = F.when((F.col("deviation") > 0) & (F.col("lo") < F.col("hi")), (F.col("rate") - F.col("mean")) / F.col("deviation"))
    rated = rates.join(every, "refresh").select(
        *SEGMENT, "refresh", eligibility_from_rank(band_rank(z_risk_band(z))).alias("campaign_eligibility"))
    by_refresh = Window.partitionBy(*SEGMENT).orderBy("refresh")
    before = F.lag("campaign_eligibility").over(by_refresh)
    changes = rated.withColumn("before", before).where("before IS NULL OR before != campaign_eligibility")

    def time(number):
        return F.timestamp_seconds(F.lit(EPOCH_OF_DT + FIRST_REFRESH) + number * WEEK)

    return changes.select(*SEGMENT, time(F.col("refresh")).alias("valid_from"),
                          time(F.lead("refresh").over(by_refresh)).alias("valid_to"), "campaign_eligibility")


ELIGIBILITY_HISTORY_SQL = f"""
WITH stg AS (SELECT *, CAST(floor((transaction_dt_seconds - {FIRST_REFRESH}) / {WEEK}.0) AS BIGINT) + 1 AS seen
             FROM ({STAGED_TRANSACTIONS_SQL})),
refreshes AS (SELECT unnest(range(min(seen), max(seen) + 1)) AS refresh FROM stg),
weekly AS (SELECT billing_zip, card_network, seen, count(*) AS n, sum(is_fraud) AS frauds FROM stg
           WHERE billing_zip IS NOT NULL AND card_network NOT IN ('unknown', 'nan') GROUP BY ALL),
rates AS (SELECT billing_zip, card_network, refresh, sum(frauds) / sum(n) AS rate
          FROM weekly JOIN refreshes ON seen <= refresh GROUP BY ALL),
rated AS (SELECT *, CASE WHEN stddev_samp(rate) OVER w > 0 AND min(rate) OVER w < max(rate) OVER w
                         THEN (rate - avg(rate) OVER w) / stddev_samp(rate) OVER w END AS z
          FROM rates WINDOW w AS (PARTITION BY refresh)),
named AS (SELECT *, CASE WHEN z > 2 THEN 'Suppress — High Risk' WHEN z > 1 THEN 'Review Before Contact'
                         ELSE 'Campaign Eligible' END AS campaign_eligibility FROM rated),
changes AS (SELECT *, lag(campaign_eligibility) OVER (PARTITION BY billing_zip, card_network ORDER BY refresh) AS before
            FROM named QUALIFY before IS NULL OR before <> campaign_eligibility)
SELECT billing_zip, card_network,
       TIMESTAMP '2017-12-04 06:00:00' + refresh * INTERVAL 7 DAY AS valid_from,
       TIMESTAMP '2017-12-04 06:00:00'
         + lead(refresh) OVER (PARTITION BY billing_zip, card_network ORDER BY refresh) * INTERVAL 7 DAY AS valid_to,
       campaign_eligibility
FROM changes
"""
