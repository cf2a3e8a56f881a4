"""Column expressions shared by every job: exact rounding, keys, bands and labels."""

from riskloom.functions import expressions
from riskloom.functions.expressions import (
    BAND_RANK,
    EPOCH_OF_DT,
    age_segment,
    band_from_rank,
    band_rank,
    clean_text,
    count_where,
    eligibility_from_rank,
    exact_mean,
    finite_or_null,
    money,
    money_sum,
    pct_half_up,
    performance_tier,
    probability_band,
    probability_recommendation,
    rag_status,
    rate_risk_band,
    ratio_pct,
    round_half_up,
    whole_number_text,
    z_risk_band,
)

__all__ = list(expressions.__all__)
