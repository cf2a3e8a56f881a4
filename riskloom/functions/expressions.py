"""Column expressions shared by the staging, mart and report jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Rounding is "half away from zero" everywhere; ratios and
means are formed in exact decimal arithmetic first so that a value that lands
exactly on a half rounds the same way on every engine and row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "EPOCH_OF_DT",
    "BAND_RANK",
    "as_col",
    "round_half_up",
    "pct_half_up",
    "ratio_pct",
    "money",
    "money_sum",
    "exact_mean",
    "whole_number_text",
    "clean_text",
    "finite_or_null",
    "age_segment",
    "z_risk_band",
    "rate_risk_band",
    "performance_tier",
    "band_rank",
    "band_from_rank",
    "eligibility_from_rank",
    "rag_status",
    "probability_band",
    "probability_recommendation",
    "count_where",
]

# TransactionDT counts seconds after 2017-11-30 00:00:00 UTC; this is that instant.
EPOCH_OF_DT = 1512000000

# Severity order of the segment risk bands (worst band wins when merging).
BAND_RANK = {"Low": 1, "Medium": 2, "High": 3, "Critical": 4}


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, scale: int) -> Column:
    """Round half away from zero; decimals keep their exact digits, doubles their printed digits."""
    return F.round(as_col(c), scale).cast("double")


def ratio_pct(num, den) -> Column:
    """Unrounded ``100 * num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(as_col(num).cast("double") * F.lit(100.0), as_col(den).cast("double"))


def pct_half_up(num, den, scale: int) -> Column:
    """``100 * num / den`` for integer counts, rounded half away from zero from the exact quotient.

    ``decimal(20,0) * decimal(3,0) / decimal(20,0)`` keeps 14 fractional digits,
    so the final rounding sees the true digits of the quotient.
    """
    q = F.try_divide(
        as_col(num).cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"),
        as_col(den).cast("decimal(20,0)"),
    )
    return F.round(q, scale).cast("double")


def money(c) -> Column:
    """A currency double as an exact decimal with six places (NaN and infinities become NULL)."""
    return as_col(c).try_cast("decimal(28,6)")


def money_sum(c) -> Column:
    """Exact sum of a currency column, independent of row order."""
    return F.sum(money(c)).cast("decimal(30,6)")


def exact_mean(sum_col, count_col, scale: int) -> Column:
    """Mean from an exact sum and a count, rounded half away from zero."""
    q = F.try_divide(as_col(sum_col).cast("decimal(30,6)"), as_col(count_col).cast("decimal(20,0)"))
    return F.round(q, scale).cast("double")


def whole_number_text(c) -> Column:
    """A numeric code stored as a double ("204.0") as the text of its whole number ("204")."""
    return as_col(c).try_cast("long").cast("string")


def clean_text(c) -> Column:
    """Lower case with surrounding white space (spaces, tabs, newlines) removed; NULL stays NULL."""
    return F.lower(F.regexp_replace(as_col(c), r"^\s+|\s+$", ""))


def finite_or_null(c) -> Column:
    """NaN becomes NULL so that comparisons behave as the data means them."""
    c = as_col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def age_segment(age) -> Column:
    """Campaign age bands; a missing age falls into the last band."""
    a = as_col(age)
    return (
        F.when(a < 25, "Youth (<25)")
        .when(a < 35, "Young Adult (25-34)")
        .when(a < 50, "Middle-Aged (35-49)")
        .when(a < 65, "Senior (50-64)")
        .otherwise("Retired (65+)")
    )


def z_risk_band(z) -> Column:
    """Risk band of a segment from the z-score of its fraud rate (NULL z is Low)."""
    z = as_col(z)
    return (
        F.when(z > 3, "Critical").when(z > 2, "High").when(z > 1, "Medium").otherwise("Low")
    )


def rate_risk_band(rate) -> Column:
    """Risk band from an absolute fraud rate (a fraction, not a percent)."""
    r = as_col(rate)
    return (
        F.when(r > 0.10, "Critical")
        .when(r > 0.05, "High")
        .when(r > 0.02, "Medium")
        .otherwise("Low")
    )


def performance_tier(pct) -> Column:
    """Campaign performance tier from a response rate in percent."""
    p = as_col(pct)
    return (
        F.when(p >= 20, "High Performer").when(p >= 10, "Average").otherwise("Underperforming")
    )


def band_rank(band) -> Column:
    b = as_col(band)
    expr = None
    for name, rank in BAND_RANK.items():
        expr = (F.when(b == name, rank) if expr is None else expr.when(b == name, rank))
    return expr


def band_from_rank(rank) -> Column:
    r = as_col(rank)
    expr = None
    for name, value in BAND_RANK.items():
        expr = (F.when(r == value, name) if expr is None else expr.when(r == value, name))
    return expr


def eligibility_from_rank(rank) -> Column:
    """Campaign eligibility of a segment from the rank of its worst band (em dash intended)."""
    r = as_col(rank)
    return (
        F.when(r >= 3, "Suppress — High Risk")
        .when(r == 2, "Review Before Contact")
        .otherwise("Campaign Eligible")
    )


def rag_status(npl) -> Column:
    """Red / Amber / Green status of a non-performing-loan ratio in percent; missing is Unknown."""
    n = as_col(npl)
    return (
        F.when(n.isNull(), "Unknown")
        .when(n > 5, "Red")
        .when(n > 2, "Amber")
        .otherwise("Green")
    )


# Model-probability bands and the action the scoring service recommends for each.
PROBABILITY_BANDS = [
    (0.8, "Critical", "Block transaction immediately -- contact customer"),
    (0.5, "High", "Request step-up authentication (OTP / biometric)"),
    (0.2, "Medium", "Flag for manual review within 24 hours"),
]
PROBABILITY_FLOOR = ("Low", "Approve")


def probability_band(p) -> Column:
    p = as_col(p)
    expr = None
    for cut, band, _ in PROBABILITY_BANDS:
        expr = F.when(p > cut, band) if expr is None else expr.when(p > cut, band)
    return expr.otherwise(PROBABILITY_FLOOR[0])


def probability_recommendation(p) -> Column:
    p = as_col(p)
    expr = None
    for cut, _, action in PROBABILITY_BANDS:
        expr = F.when(p > cut, action) if expr is None else expr.when(p > cut, action)
    return expr.otherwise(PROBABILITY_FLOOR[1])


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false), as a long."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")
