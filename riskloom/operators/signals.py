"""Fraud signals for analysts: how busy a card was, and whether requests still look like known transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sequence import running_total
from riskloom.operators.fraud_model import (
    CATEGORICAL, FEATURES, MISSING_CATEGORY, MISSING_NUMBER, NUMERIC, REQUEST_CODES, VALIDATE_REQUESTS_SQL,
    decode_request_codes, labelled, request_errors)
from riskloom.session import shared_dir

#: A card's time is cut into stretches of so many times the hours looked back on.
STRETCH = 8


def card_velocity(txn: DataFrame, hours: float = 6) -> DataFrame:
    """Per transaction: number and amount of the card's transactions in the hours before it.

    Transactions of the same second don't count for each other, and copies count once.  A card's time
    is cut into stretches, each with the hours before it, so a busy card is spread over many tasks.
    Within a stretch two running sums are subtracted, which takes one pass whatever the card's pace.
    """
    reach = int(hours * 3600)
    amount, time = F.col("TransactionAmt"), F.col("TransactionDT")
    own = F.floor(time / (STRETCH * reach))
    rows = txn.where((amount > 0) & ~F.isnan(amount)).select(
        "TransactionID", "card1", time.alias("time"), amount.cast("decimal(38,10)").alias("amount"), own.alias("own"),
        F.explode(F.sequence(own, F.floor((time + reach) / (STRETCH * reach)))).alias("stretch"))
    # Copies are equal, so they meet in the same stretch and need no shuffle of their own.
    once = rows.repartition("card1", "stretch").dropDuplicates(["card1", "stretch", "TransactionID"])
    by_time = Window.partitionBy("card1", "stretch").orderBy("time")
    before = by_time.rangeBetween(Window.unboundedPreceding, -1)
    too_early = by_time.rangeBetween(Window.unboundedPreceding, -reach - 1)
    zero = F.lit(0).cast("decimal(38,10)")
    amounts = F.coalesce(F.sum("amount").over(before), zero) - F.coalesce(F.sum("amount").over(too_early), zero)
    counted = once.select(
        "TransactionID", "card1", "own", "stretch",
        (F.count("time").over(before) - F.count("time").over(too_early)).alias("prior_transactions"),
        amounts.cast("double").alias("prior_amount"))
    return counted.where("own = stretch").drop("own", "stretch")


def _values(rows: DataFrame, side: str) -> DataFrame:
    """One row per feature and value with the number of ``rows`` that have it, in the column ``side``."""
    number = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(MISSING_NUMBER)), F.lit(MISSING_NUMBER))
    none = {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
    pairs = [F.struct(F.lit(c).alias("feature"), number(c).alias("number"), none["text"].alias("text")) for c in NUMERIC]
    pairs += [F.struct(F.lit(c).alias("feature"), none["number"].alias("number"),
                       F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias("text")) for c in CATEGORICAL]
    other = "sent" if side == "known" else "known"
    return rows.select(F.inline(F.array(*pairs))).groupBy("feature", "number", "text").agg(
        F.count(F.lit(1)).alias(side)).withColumn(other, F.lit(0).cast("long"))


def scoring_input_drift(txn: DataFrame, requests: DataFrame) -> DataFrame:
    """Per model input how far valid requests are from labelled transactions: 0 alike, 1 nothing in common.

    Numbers: the largest gap between the shares of rows up to any value.  Categories: half the sum of the
    gaps between their shares.  Copies count once; without rows on either side the drift is null.
    """
    shared_dir(txn.sparkSession)
    known = labelled(txn).select("TransactionID", *FEATURES).dropDuplicates(["TransactionID"])
    valid = requests.where(F.size(request_errors(requests)) == 0).select("request_id", *FEATURES)
    sent = decode_request_codes(valid.dropDuplicates(["request_id"]))
    values = _values(known, "known").unionByName(_values(sent, "sent")).groupBy("feature", "number", "text").agg(
        F.sum("known").alias("known"), F.sum("sent").alias("sent")).checkpoint()
    # Every row has one value of each feature.
    sizes = values.where(F.col("feature") == CATEGORICAL[0]).agg(
        F.coalesce(F.sum("known"), F.lit(0)).alias("known_rows"), F.coalesce(F.sum("sent"), F.lit(0)).alias("sent_rows"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    gap = (whole("known") * whole("sent_rows") - whole("sent") * whole("known_rows")).cast("decimal(38,0)")
    gaps = values.crossJoin(F.broadcast(sizes)).select("feature", "number", "text", gap.alias("gap"))
    # The gaps of a feature add up to zero, so one running sum over all features starts each of them afresh.
    ahead = running_total(gaps.where("number IS NOT NULL"), ["feature", "number"], "gap", "ahead", "decimal(38,0)")
    widest = ahead.groupBy("feature").agg(F.max(F.abs("ahead")).cast("double").alias("gap"))
    apart = gaps.where("text IS NOT NULL").groupBy("feature").agg((F.sum(F.abs("gap")).cast("double") / 2).alias("gap"))
    named = sizes.select(F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"), "known_rows", "sent_rows")
    pairs = F.col("known_rows").cast("double") * F.col("sent_rows")
    return named.join(widest.unionByName(apart), "feature", "left").select(
        "feature", "known_rows", "sent_rows", F.try_divide("gap", pairs).alias("drift"))


# --- result SQL ---------------------------------------------------------------

CARD_VELOCITY_SQL = """
SELECT TransactionID, card1, count(*) OVER w AS prior_transactions, coalesce(sum(TransactionAmt) OVER w, 0) AS prior_amount
FROM (SELECT DISTINCT TransactionID, card1, TransactionDT, TransactionAmt FROM card_txn
      WHERE TransactionAmt > 0 AND NOT isnan(TransactionAmt))
WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN 21600 PRECEDING AND 1 PRECEDING)
"""


def _drift_sql() -> str:
    columns = ", ".join(FEATURES)
    codes = ", ".join([*(f"{list(labels)}[{c} + 1] AS {c}" for c, labels in REQUEST_CODES.items()), *NUMERIC])
    sides = f"""
WITH k AS (SELECT DISTINCT TransactionID, {columns} FROM card_txn WHERE isFraud IS NOT NULL),
s AS (SELECT DISTINCT request_id, {codes} FROM score_requests
      WHERE request_id IN (SELECT request_id FROM ({VALIDATE_REQUESTS_SQL}) WHERE valid)),
n AS (SELECT (SELECT count(*) FROM k) AS known_rows, (SELECT count(*) FROM s) AS sent_rows)"""
    parts = []
    for c in FEATURES:
        value = (f"coalesce({c}, 'unknown')" if c in CATEGORICAL
                 else f"CASE WHEN {c} IS NULL OR isnan({c}) THEN -999 ELSE {c} END")
        shares = (f"SELECT v, sum(a) / nullif(any_value(known_rows), 0) - sum(b) / nullif(any_value(sent_rows), 0) AS d FROM ("
                  f"SELECT {value} AS v, 1 AS a, 0 AS b FROM k UNION ALL SELECT {value}, 0, 1 FROM s), n GROUP BY v")
        drift = (f"SELECT sum(abs(d)) / 2 FROM ({shares})" if c in CATEGORICAL
                 else f"SELECT max(abs(t)) FROM (SELECT sum(d) OVER (ORDER BY v) AS t FROM ({shares}))")
        parts.append(f"SELECT '{c}' AS feature, known_rows, sent_rows, ({drift}) AS drift FROM n")
    return sides + "\n" + "\nUNION ALL\n".join(parts)


INPUT_DRIFT_SQL = _drift_sql()
