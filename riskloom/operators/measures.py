"""Dashboard measures and the answers to the standing business questions.

All of these read a mart (already aggregated) and reduce it further.  Rates
are always ratios of sums, never means of group rates; money totals are summed
as exact decimals so they do not depend on row order.  Windows and rankings
here run over a handful of groups (networks, bands, months, tiers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import count_where

BANDS = ["Critical", "High", "Medium", "Low", "Unknown"]

# Dashboard colours of the risk bands; any other band is grey.
BAND_COLORS = {
    "Critical": "#E24B4A",
    "High": "#EF9F27",
    "Medium": "#378ADD",
    "Low": "#1D9E75",
}
OTHER_BAND_COLOR = "#888780"
ABOVE_THRESHOLD = "⚠️ Above Threshold"
WITHIN_LIMIT = "✓ Within Limit"
SUPPRESS = "Suppress — High Risk"


def _rate_or_zero(num, den) -> Column:
    return F.coalesce(F.try_divide(F.col(num).cast("double") * F.lit(100.0), F.col(den).cast("double")),
                      F.lit(0.0))


def _exact_total(c: str) -> Column:
    return F.sum(F.col(c).cast("decimal(28,2)")).cast("double")


def fraud_kpis(mart: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Transactions, frauds, volume and the weighted fraud rate, overall or per ``by``."""
    aggs = [
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        F.sum("fraud_count").cast("long").alias("fraud_count"),
        _exact_total("total_volume").alias("total_volume"),
    ]
    out = mart.groupBy(*by).agg(*aggs) if by else mart.agg(*aggs)
    return out.withColumn("fraud_rate_pct", _rate_or_zero("fraud_count", "total_transactions"))


def fraud_kpis_total(mart: DataFrame) -> DataFrame:
    """Whole-mart KPIs; an empty mart still yields one row of zeros."""
    return fraud_kpis(mart).select(
        F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count"),
        F.coalesce("total_volume", F.lit(0.0)).alias("total_volume"),
        "fraud_rate_pct",
    )


def monthly_volume(mart: DataFrame) -> DataFrame:
    return fraud_kpis(mart.withColumn("month_start", F.trunc("txn_date", "month")), ("month_start",))


def campaign_kpis(perf: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    aggs = [
        F.sum("total_contacts").cast("long").alias("total_contacts"),
        F.sum("total_subscribed").cast("long").alias("total_subscribed"),
    ]
    out = perf.groupBy(*by).agg(*aggs) if by else perf.agg(*aggs)
    return out.select(
        *by,
        F.coalesce("total_contacts", F.lit(0)).cast("long").alias("total_contacts"),
        F.coalesce("total_subscribed", F.lit(0)).cast("long").alias("total_subscribed"),
        _rate_or_zero("total_subscribed", "total_contacts").alias("campaign_response_rate_pct"),
    )


def _monthly(mart: DataFrame) -> DataFrame:
    return mart.groupBy(F.trunc("txn_date", "month").alias("month_start")).agg(
        _exact_total("total_volume").alias("volume"),
        F.sum("fraud_count").alias("_f"),
        F.sum("total_transactions").alias("_n"),
    ).withColumn("fraud_rate_pct", _rate_or_zero("_f", "_n"))


def yoy_volume_change(mart: DataFrame) -> DataFrame:
    """Monthly volume against the same calendar month a year earlier (a gap gives 0 change)."""
    m = _monthly(mart)
    prior = m.select(F.add_months("month_start", 12).alias("month_start"),
                     F.col("volume").alias("prior_year_volume"))
    joined = m.join(prior, "month_start", "left")
    change = F.try_divide(F.col("volume") - F.col("prior_year_volume"), F.col("prior_year_volume")) * F.lit(100.0)
    return joined.select(
        "month_start", "volume", "prior_year_volume",
        F.coalesce(change, F.lit(0.0)).alias("yoy_volume_change_pct"),
    )


def mom_fraud_rate_change(mart: DataFrame) -> DataFrame:
    """Monthly fraud rate and its change in points against the previous calendar month (gaps not bridged)."""
    m = _monthly(mart)
    prev = m.select(F.add_months("month_start", 1).alias("month_start"),
                    F.col("fraud_rate_pct").alias("prev_fraud_rate_pct"))
    return m.join(prev, "month_start", "left").select(
        "month_start", "fraud_rate_pct", "prev_fraud_rate_pct",
        (F.col("fraud_rate_pct") - F.col("prev_fraud_rate_pct")).alias("mom_change_pts"),
    )


def risk_flags(mart: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Per band: fraud rate, threshold flag and display colour."""
    kpis = fraud_kpis(mart, ("risk_band",))
    color = None
    for band, hex_ in BAND_COLORS.items():
        cond = F.col("risk_band") == band
        color = F.when(cond, hex_) if color is None else color.when(cond, hex_)
    return kpis.select(
        "risk_band",
        "fraud_rate_pct",
        F.when(F.col("fraud_rate_pct") > threshold, ABOVE_THRESHOLD).otherwise(WITHIN_LIMIT)
        .alias("high_risk_flag"),
        color.otherwise(OTHER_BAND_COLOR).alias("band_color"),
    )


def network_band_matrix(mart: DataFrame) -> DataFrame:
    """Fraud counts per network (rows) and band (one column per fixed band)."""
    pivoted = mart.groupBy("card_network").pivot("risk_band", BANDS).agg(F.sum("fraud_count"))
    cols = [F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b.lower()) for b in BANDS]
    out = pivoted.select("card_network", *cols)
    return out.withColumn("total", sum((F.col(b.lower()) for b in BANDS), F.lit(0)).cast("long"))


def _ranked(df: DataFrame, order: list[Column], k: int | None = None) -> DataFrame:
    """Rank a small aggregate (a handful of groups); with ``k`` only the top rows are kept first."""
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "*")


def top_fraud_zips(c360: DataFrame, k: int = 10) -> DataFrame:
    per_zip = c360.groupBy("billing_zip").agg(
        F.sum("total_fraud_events").cast("long").alias("total_fraud_events"),
        F.sum("total_transactions").cast("long").alias("total_transactions"),
    ).withColumn(
        "fraud_rate_pct",
        F.try_divide(F.col("total_fraud_events") * F.lit(100.0), F.col("total_transactions").cast("double")),
    )
    return _ranked(per_zip, [F.col("total_fraud_events").desc(), F.col("billing_zip").asc()], k)


def eligibility_counts(c360: DataFrame) -> DataFrame:
    return c360.groupBy("campaign_eligibility").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        F.sum("total_fraud_events").cast("long").alias("total_fraud_events"),
    )


def response_by_tier(perf: DataFrame) -> DataFrame:
    return perf.groupBy("performance_tier").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("total_contacts").cast("long").alias("total_contacts"),
        F.sum("total_subscribed").cast("long").alias("total_subscribed"),
    ).withColumn("response_rate_pct", _rate_or_zero("total_subscribed", "total_contacts"))


def overall_fraud_rate(mart: DataFrame) -> DataFrame:
    """The weighted rate (the true one) beside the plain mean of group rates, to show the difference."""
    return mart.agg(
        F.sum("fraud_count").alias("_f"), F.sum("total_transactions").alias("_n"),
        F.avg("fraud_rate_pct").alias("mean_group_fraud_rate_pct"),
    ).select(_rate_or_zero("_f", "_n").alias("weighted_fraud_rate_pct"), "mean_group_fraud_rate_pct")


def fraud_by_network(mart: DataFrame) -> DataFrame:
    per = mart.groupBy("card_network").agg(
        F.sum("fraud_count").cast("long").alias("fraud_count"),
        F.sum("total_transactions").cast("long").alias("total_transactions"),
    )
    return _ranked(per, [F.col("fraud_count").desc(), F.col("card_network").asc()])


def best_age_segment(perf: DataFrame) -> DataFrame:
    per = perf.groupBy("age_segment").agg(
        F.sum("total_contacts").cast("long").alias("total_contacts"),
        F.sum("total_subscribed").cast("long").alias("total_subscribed"),
    ).withColumn("response_rate_pct", _rate_or_zero("total_subscribed", "total_contacts"))
    return _ranked(per, [F.col("response_rate_pct").desc(), F.col("age_segment").asc()])


def channel_gap(perf: DataFrame, better: str = "cellular", other: str = "telephone") -> DataFrame:
    def rate(channel: str) -> Column:
        is_ch = F.col("contact_channel") == channel
        return F.try_divide(
            F.sum(F.when(is_ch, F.col("total_subscribed"))).cast("double") * F.lit(100.0),
            F.sum(F.when(is_ch, F.col("total_contacts"))).cast("double"),
        )

    return perf.agg(rate(better).alias(f"{better}_rate_pct"), rate(other).alias(f"{other}_rate_pct")).withColumn(
        "gap_pts", F.col(f"{better}_rate_pct") - F.col(f"{other}_rate_pct")
    )


def suppressed_count(c360: DataFrame) -> DataFrame:
    return c360.agg(
        count_where(F.col("campaign_eligibility") == SUPPRESS).alias("suppressed_segments"),
        F.count(F.lit(1)).alias("total_segments"),
    )


def segments_in_band(c360: DataFrame, band: str = "Critical", k: int = 10) -> DataFrame:
    rows = c360.where(F.col("risk_band") == band).select("billing_zip", "card_network", "total_fraud_events")
    order = [F.col("total_fraud_events").desc(), F.col("billing_zip").asc(), F.col("card_network").asc()]
    return _ranked(rows, order, k)


def risk_control_gap(c360: DataFrame, suppression_list: DataFrame) -> DataFrame:
    """High or Critical segments missing from a published suppression list, highest z first.

    An anti-join on the segment key: only the key columns of the list are
    shuffled (or broadcast, when Spark measures the list as small).
    """
    listed = suppression_list.select("billing_zip", "card_network").distinct()
    return (
        c360.where(F.col("risk_band").isin("High", "Critical"))
        .join(listed, ["billing_zip", "card_network"], "left_anti")
        .select("billing_zip", "card_network", "risk_band", "avg_risk_z_score",
                "total_transactions", "total_fraud_events")
        .orderBy(F.col("avg_risk_z_score").desc_nulls_last(), "billing_zip", "card_network")
    )


def relate_marts(fraud_mart: DataFrame, reg_summary: DataFrame, c360: DataFrame) -> DataFrame:
    """Dashboard relationships without fan-out: each side is reduced to the shared key before joining.

    ``date``: fraud mart days against regulatory report dates (many days to one
    report date in a dashboard filter); ``band``: fraud mart bands against
    customer-360 bands (many to many).  Measures of either side are summed once
    per key, so no row of one side multiplies the other's totals.
    """
    by_day = fraud_mart.groupBy(F.col("txn_date").alias("_k")).agg(
        F.sum("total_transactions").cast("long").alias("fraud_transactions"),
        F.sum("fraud_count").cast("long").alias("fraud_count"),
    )
    reg_by_day = reg_summary.groupBy(F.col("report_date").alias("_k")).agg(
        F.sum("institution_count").cast("long").alias("related_rows"),
        F.sum("total_assets_sum").cast("double").alias("total_assets_k"),
    )
    by_band = fraud_mart.groupBy(F.col("risk_band").alias("_k")).agg(
        F.sum("total_transactions").cast("long").alias("fraud_transactions"),
        F.sum("fraud_count").cast("long").alias("fraud_count"),
    )
    seg_by_band = c360.groupBy(F.col("risk_band").alias("_k")).agg(
        F.count(F.lit(1)).cast("long").alias("related_rows"),
        F.sum("total_transaction_value").cast("double").alias("segment_transaction_value"),
    )
    dates = by_day.join(reg_by_day, "_k", "full").select(
        F.lit("fraud_date_to_report_date").alias("relationship"), F.col("_k").cast("string").alias("key"),
        "fraud_transactions", "fraud_count", "related_rows", "total_assets_k")
    bands = by_band.join(seg_by_band, "_k", "full").select(
        F.lit("fraud_band_to_segment_band").alias("relationship"), F.col("_k").alias("key"),
        "fraud_transactions", "fraud_count", "related_rows", "segment_transaction_value")
    # Each relationship has its own measure, in its own unit.
    return dates.unionByName(bands, allowMissingColumns=True)


# --- result SQL ---------------------------------------------------------------

def _result_sql() -> dict[str, str]:
    from riskloom.operators.models import (
        CAMPAIGN_PERFORMANCE_SQL,
        CUSTOMER_360_SQL,
        FRAUD_DASHBOARD_SQL,
    )

    mart = f"({FRAUD_DASHBOARD_SQL})"
    perf = f"({CAMPAIGN_PERFORMANCE_SQL})"
    c360 = f"({CUSTOMER_360_SQL})"
    rate = "coalesce(100.0 * sum(fraud_count) / nullif(sum(total_transactions), 0), 0)"
    vol = "CAST(sum(CAST(total_volume AS DECIMAL(28,2))) AS DOUBLE)"
    kpis = f"CAST(sum(total_transactions) AS BIGINT) AS total_transactions, CAST(sum(fraud_count) AS BIGINT) AS fraud_count, {vol} AS total_volume, {rate} AS fraud_rate_pct"
    monthly = f"""(SELECT date_trunc('month', txn_date)::DATE AS month_start, {vol} AS volume,
        {rate} AS fraud_rate_pct FROM {mart} GROUP BY 1)"""
    resp = "coalesce(100.0 * sum(total_subscribed) / nullif(sum(total_contacts), 0), 0)"
    return {
        "fraud_kpis": f"SELECT coalesce(CAST(sum(total_transactions) AS BIGINT), 0) AS total_transactions, coalesce(CAST(sum(fraud_count) AS BIGINT), 0) AS fraud_count, coalesce({vol}, 0) AS total_volume, {rate} AS fraud_rate_pct FROM {mart}",
        "fraud_kpis_by_product": f"SELECT product_code, {kpis} FROM {mart} GROUP BY product_code",
        "fraud_kpis_by_band": f"SELECT risk_band, {kpis} FROM {mart} GROUP BY risk_band",
        "monthly_volume": f"SELECT date_trunc('month', txn_date)::DATE AS month_start, {kpis} FROM {mart} GROUP BY 1",
        "network_band_matrix": f"""SELECT card_network,
            CAST(coalesce(sum(fraud_count) FILTER (WHERE risk_band = 'Critical'), 0) AS BIGINT) AS critical,
            CAST(coalesce(sum(fraud_count) FILTER (WHERE risk_band = 'High'), 0) AS BIGINT) AS high,
            CAST(coalesce(sum(fraud_count) FILTER (WHERE risk_band = 'Medium'), 0) AS BIGINT) AS medium,
            CAST(coalesce(sum(fraud_count) FILTER (WHERE risk_band = 'Low'), 0) AS BIGINT) AS low,
            CAST(coalesce(sum(fraud_count) FILTER (WHERE risk_band = 'Unknown'), 0) AS BIGINT) AS unknown,
            CAST(coalesce(sum(fraud_count) FILTER (WHERE risk_band IN ('Critical','High','Medium','Low','Unknown')), 0) AS BIGINT) AS total
            FROM {mart} GROUP BY card_network""",
        "top_fraud_zips": f"""SELECT row_number() OVER (ORDER BY total_fraud_events DESC, billing_zip) AS rank, *
            FROM (SELECT billing_zip, CAST(sum(total_fraud_events) AS BIGINT) AS total_fraud_events,
                         CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
                         100.0 * sum(total_fraud_events) / sum(total_transactions) AS fraud_rate_pct
                  FROM {c360} GROUP BY billing_zip)
            ORDER BY rank LIMIT 10""",
        "eligibility_counts": f"""SELECT campaign_eligibility, count(*) AS segments,
            CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
            CAST(sum(total_fraud_events) AS BIGINT) AS total_fraud_events FROM {c360} GROUP BY 1""",
        "response_by_tier": f"""SELECT performance_tier, count(*) AS groups,
            CAST(sum(total_contacts) AS BIGINT) AS total_contacts, CAST(sum(total_subscribed) AS BIGINT) AS total_subscribed,
            {resp} AS response_rate_pct FROM {perf} GROUP BY 1""",
        "campaign_kpis": f"""SELECT coalesce(CAST(sum(total_contacts) AS BIGINT), 0) AS total_contacts,
            coalesce(CAST(sum(total_subscribed) AS BIGINT), 0) AS total_subscribed,
            {resp} AS campaign_response_rate_pct FROM {perf}""",
        "yoy_volume_change": f"""SELECT m.month_start, m.volume, p.volume AS prior_year_volume,
            coalesce((m.volume - p.volume) / nullif(p.volume, 0) * 100, 0) AS yoy_volume_change_pct
            FROM {monthly} m LEFT JOIN {monthly} p ON p.month_start = m.month_start - INTERVAL 12 MONTH""",
        "mom_fraud_rate_change": f"""SELECT m.month_start, m.fraud_rate_pct, p.fraud_rate_pct AS prev_fraud_rate_pct,
            m.fraud_rate_pct - p.fraud_rate_pct AS mom_change_pts
            FROM {monthly} m LEFT JOIN {monthly} p ON p.month_start = m.month_start - INTERVAL 1 MONTH""",
        "risk_flags": f"""SELECT risk_band, {rate} AS fraud_rate_pct,
            CASE WHEN {rate} > 5 THEN '{ABOVE_THRESHOLD}' ELSE '{WITHIN_LIMIT}' END AS high_risk_flag,
            CASE risk_band WHEN 'Critical' THEN '#E24B4A' WHEN 'High' THEN '#EF9F27' WHEN 'Medium' THEN '#378ADD'
                 WHEN 'Low' THEN '#1D9E75' ELSE '#888780' END AS band_color
            FROM {mart} GROUP BY risk_band""",
        "overall_fraud_rate": f"SELECT {rate} AS weighted_fraud_rate_pct, avg(fraud_rate_pct) AS mean_group_fraud_rate_pct FROM {mart}",
        "fraud_by_network": f"""SELECT row_number() OVER (ORDER BY fraud_count DESC, card_network) AS rank, *
            FROM (SELECT card_network, CAST(sum(fraud_count) AS BIGINT) AS fraud_count,
                  CAST(sum(total_transactions) AS BIGINT) AS total_transactions FROM {mart} GROUP BY 1)""",
        "best_age_segment": f"""SELECT row_number() OVER (ORDER BY response_rate_pct DESC, age_segment) AS rank, *
            FROM (SELECT age_segment, CAST(sum(total_contacts) AS BIGINT) AS total_contacts,
                  CAST(sum(total_subscribed) AS BIGINT) AS total_subscribed, {resp} AS response_rate_pct
                  FROM {perf} GROUP BY 1)""",
        "channel_gap": f"""SELECT c, t, c - t AS gap_pts FROM (
            SELECT 100.0 * sum(total_subscribed) FILTER (WHERE contact_channel = 'cellular')
                   / sum(total_contacts) FILTER (WHERE contact_channel = 'cellular') AS c,
                   100.0 * sum(total_subscribed) FILTER (WHERE contact_channel = 'telephone')
                   / sum(total_contacts) FILTER (WHERE contact_channel = 'telephone') AS t FROM {perf})""".replace(
            "SELECT c, t,", "SELECT c AS cellular_rate_pct, t AS telephone_rate_pct,"),
        "suppressed_count": f"""SELECT count(*) FILTER (WHERE campaign_eligibility = '{SUPPRESS}') AS suppressed_segments,
            count(*) AS total_segments FROM {c360}""",
        "segments_in_band": f"""SELECT row_number() OVER (ORDER BY total_fraud_events DESC, billing_zip, card_network) AS rank,
            billing_zip, card_network, total_fraud_events FROM {c360} WHERE risk_band = 'Critical'
            ORDER BY rank LIMIT 10""",
    }


MEASURES_SQL = _result_sql()
