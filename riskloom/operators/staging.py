"""Staging models: typed, renamed and sentinel-filled copies of the raw tables.

Staging is a narrow projection with a filter, so Catalyst pushes the filter and
the column list into the Parquet scan; only ``stg_campaigns`` needs a global
order, for its gap-free surrogate id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import EPOCH_OF_DT, clean_text, whole_number_text
from riskloom.functions import sqltext as sq
from riskloom.functions.sequence import number_rows

STG_TRANSACTION_COLUMNS = [
    "transaction_id", "transaction_dt_seconds", "transaction_ts", "transaction_amt",
    "product_code", "card_network", "card_type", "billing_zip", "billing_country_code",
    "purchaser_email_domain", "recipient_email_domain", "c1_recipient_count", "c6_addr_count",
    "c13_count", "d1_days_since_last", "d15_days_feature", "v258_vesta", "v201_vesta", "is_fraud",
]


def stg_transactions(txn: DataFrame) -> DataFrame:
    """Keep rows with an id, a label and a positive amount; rename, type and fill nineteen columns.

    NaN amounts compare above every number in Spark, so they are excluded
    explicitly.  Repeated raw rows stay repeated.
    """
    amt = F.col("TransactionAmt")
    kept = txn.where(
        F.col("TransactionID").isNotNull()
        & F.col("isFraud").isNotNull()
        & amt.isNotNull() & ~F.isnan(amt) & (amt > 0)
    )
    return kept.select(
        F.col("TransactionID").cast("long").alias("transaction_id"),
        F.col("TransactionDT").cast("long").alias("transaction_dt_seconds"),
        F.timestamp_seconds(F.lit(EPOCH_OF_DT) + F.col("TransactionDT")).alias("transaction_ts"),
        amt.cast("double").alias("transaction_amt"),
        F.coalesce(F.col("ProductCD"), F.lit("unknown")).alias("product_code"),
        F.coalesce(F.col("card4"), F.lit("unknown")).alias("card_network"),
        F.coalesce(F.col("card6"), F.lit("unknown")).alias("card_type"),
        whole_number_text("addr1").alias("billing_zip"),
        whole_number_text("addr2").alias("billing_country_code"),
        F.col("P_emaildomain").alias("purchaser_email_domain"),
        F.col("R_emaildomain").alias("recipient_email_domain"),
        F.coalesce(F.col("C1").cast("double"), F.lit(0.0)).alias("c1_recipient_count"),
        F.coalesce(F.col("C6").cast("double"), F.lit(0.0)).alias("c6_addr_count"),
        F.coalesce(F.col("C13").cast("double"), F.lit(0.0)).alias("c13_count"),
        F.coalesce(F.col("D1").cast("double"), F.lit(-999.0)).alias("d1_days_since_last"),
        F.coalesce(F.col("D15").cast("double"), F.lit(-999.0)).alias("d15_days_feature"),
        F.coalesce(F.col("V258").cast("double"), F.lit(0.0)).alias("v258_vesta"),
        F.coalesce(F.col("V201").cast("double"), F.lit(0.0)).alias("v201_vesta"),
        F.col("isFraud").cast("long").alias("is_fraud"),
    )


def dedup_transactions(txn: DataFrame) -> DataFrame:
    """One row per TransactionID (opt-in; staging itself keeps repeated rows).

    Copies of a transaction are identical rows appended later, so any copy
    serves.  The shuffle is on the transaction id, which has no hot values.
    """
    return txn.dropDuplicates(["TransactionID"])


def fill_sentinels(df: DataFrame, number: float = -999, text: str = "unknown") -> DataFrame:
    """Opt-in: every missing (NULL or NaN) number becomes ``number`` and every missing text ``text``.

    Staging does not do this; it fills only the columns it keeps, with their own sentinels.
    """
    return df.na.fill(number).na.fill(text)


def txn_date(ts_seconds_col: str = "transaction_dt_seconds"):
    """UTC calendar date of a transaction, computed from its epoch offset (no session zone involved)."""
    return F.date_add(F.lit("2017-11-30").cast("date"),
                      F.floor(F.col(ts_seconds_col) / 86400).cast("int"))


STAGED_TRANSACTIONS_SQL = f"""
SELECT TransactionID AS transaction_id,
       TransactionDT AS transaction_dt_seconds,
       TIMESTAMP '2017-11-30 00:00:00' + TransactionDT * INTERVAL 1 SECOND AS transaction_ts,
       TransactionAmt AS transaction_amt,
       coalesce(ProductCD, 'unknown') AS product_code,
       coalesce(card4, 'unknown') AS card_network,
       coalesce(card6, 'unknown') AS card_type,
       {sq.zip_text('addr1')} AS billing_zip,
       {sq.zip_text('addr2')} AS billing_country_code,
       P_emaildomain AS purchaser_email_domain,
       R_emaildomain AS recipient_email_domain,
       coalesce(C1, 0) AS c1_recipient_count,
       coalesce(C6, 0) AS c6_addr_count,
       coalesce(C13, 0) AS c13_count,
       coalesce(D1, -999) AS d1_days_since_last,
       coalesce(D15, -999) AS d15_days_feature,
       coalesce(V258, 0) AS v258_vesta,
       coalesce(V201, 0) AS v201_vesta,
       isFraud AS is_fraud
FROM card_txn
WHERE TransactionID IS NOT NULL AND isFraud IS NOT NULL
  AND TransactionAmt IS NOT NULL AND NOT isnan(TransactionAmt) AND TransactionAmt > 0
"""

DISTINCT_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM card_txn"

# --- campaigns ---------------------------------------------------------------

RAW_CONTACT_COLUMNS = [
    "age", "job", "marital", "education", "default", "housing", "loan", "contact", "month",
    "day_of_week", "duration", "campaign", "pdays", "previous", "poutcome", "emp_var_rate",
    "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed", "y",
]

STG_CAMPAIGN_COLUMNS = [
    "campaign_contact_id", "customer_age", "job_category", "marital_status", "education_level",
    "contact_channel", "contact_month", "contact_day", "call_duration_seconds",
    "num_contacts_this_campaign", "days_since_prev_contact", "num_prev_contacts",
    "prev_campaign_outcome", "emp_var_rate", "consumer_price_idx", "consumer_conf_idx",
    "euribor_3m_rate", "num_employed", "subscribed",
]


def _campaign_projection() -> list:
    return [
        F.col("age").cast("long").alias("customer_age"),
        clean_text("job").alias("job_category"),
        clean_text("marital").alias("marital_status"),
        clean_text("education").alias("education_level"),
        clean_text("contact").alias("contact_channel"),
        clean_text("month").alias("contact_month"),
        clean_text("day_of_week").alias("contact_day"),
        F.col("duration").cast("long").alias("call_duration_seconds"),
        F.col("campaign").cast("long").alias("num_contacts_this_campaign"),
        F.col("pdays").cast("long").alias("days_since_prev_contact"),
        F.col("previous").cast("long").alias("num_prev_contacts"),
        clean_text("poutcome").alias("prev_campaign_outcome"),
        F.col("emp_var_rate").cast("double").alias("emp_var_rate"),
        F.col("cons_price_idx").cast("double").alias("consumer_price_idx"),
        F.col("cons_conf_idx").cast("double").alias("consumer_conf_idx"),
        F.col("euribor3m").cast("double").alias("euribor_3m_rate"),
        F.col("nr_employed").cast("double").alias("num_employed"),
        F.when(clean_text("y") == "yes", 1).otherwise(0).cast("long").alias("subscribed"),
    ]


def stg_campaigns(camp: DataFrame, with_contact_id: bool = True) -> DataFrame:
    """Drop contacts without a response, clean the categories and number the rows.

    The surrogate id follows raw age, raw job and then the other raw columns
    (NULLs first), so it is reproducible; identical rows are interchangeable.
    Models that never read the id pass ``with_contact_id=False`` and skip the
    global sort.
    """
    kept = camp.where(F.col("y").isNotNull())
    if not with_contact_id:
        return kept.select(*_campaign_projection())
    order = [F.col(c).asc_nulls_first() for c in RAW_CONTACT_COLUMNS if c in camp.columns]
    numbered = number_rows(kept.select(*RAW_CONTACT_COLUMNS), order, "campaign_contact_id")
    return numbered.select(F.col("campaign_contact_id"), *_campaign_projection())


_CONTACT_ORDER_SQL = ", ".join(f'"{c}" ASC NULLS FIRST' for c in RAW_CONTACT_COLUMNS)

STAGED_CAMPAIGNS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_CONTACT_ORDER_SQL}) AS campaign_contact_id,
       age AS customer_age,
       {sq.clean('job')} AS job_category,
       {sq.clean('marital')} AS marital_status,
       {sq.clean('education')} AS education_level,
       {sq.clean('contact')} AS contact_channel,
       {sq.clean('month')} AS contact_month,
       {sq.clean('day_of_week')} AS contact_day,
       duration AS call_duration_seconds,
       campaign AS num_contacts_this_campaign,
       pdays AS days_since_prev_contact,
       previous AS num_prev_contacts,
       {sq.clean('poutcome')} AS prev_campaign_outcome,
       emp_var_rate, cons_price_idx AS consumer_price_idx, cons_conf_idx AS consumer_conf_idx,
       euribor3m AS euribor_3m_rate, nr_employed AS num_employed,
       CASE WHEN {sq.clean('y')} = 'yes' THEN 1 ELSE 0 END AS subscribed
FROM bank_contacts
WHERE y IS NOT NULL
"""

# --- regulatory --------------------------------------------------------------


def stg_regulatory(reg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the loaded filings: report date to a date, certificate to text, amounts to doubles; ``keep`` stays as it is."""
    date_text = F.col("REPORT_DATE")
    good = date_text.rlike(r"^[0-9]{8}$")
    return reg.select(
        *keep,
        F.when(good, F.try_to_date(date_text, "yyyyMMdd")).alias("report_date"),
        F.col("CERT_NUMBER").cast("long").cast("string").alias("cert_number"),
        F.col("INSTITUTION_NAME").alias("institution_name"),
        F.col("TOTAL_ASSETS_K").cast("double").alias("total_assets_k"),
        F.col("TOTAL_DEPOSITS_K").cast("double").alias("total_deposits_k"),
        F.col("NET_INCOME_K").cast("double").alias("net_income_k"),
        F.col("NET_LOANS_K").cast("double").alias("net_loans_k"),
        F.col("NONCURRENT_LOANS_K").cast("double").alias("noncurrent_loans_k"),
        F.col("TIER1_CAPITAL_RATIO").cast("double").alias("tier1_capital_ratio"),
        F.col("NPL_RATIO_PCT").cast("double").alias("npl_ratio_pct"),
        F.col("RAG_STATUS").alias("rag_status"),
    )
