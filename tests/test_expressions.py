"""Hand-computed cases for thresholds, rounding, keys and missing values."""

import pytest
from pyspark.sql import functions as F

from riskloom.functions import (
    age_segment,
    clean_text,
    pct_half_up,
    performance_tier,
    probability_band,
    rag_status,
    rate_risk_band,
    round_half_up,
    whole_number_text,
    z_risk_band,
)
from riskloom.operators.regulatory import coerce_numeric


def one(spark, col, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("num,den,scale,expected", [
    (1, 8, 2, 12.5), (1, 3, 4, 33.3333), (2, 3, 4, 66.6667), (1, 16, 3, 6.25), (1, 1600, 4, 0.0625),
    (1, 80000, 4, 0.0013), (0, 5, 4, 0.0), (3, 0, 4, None),
])
def test_pct_rounds_half_away_from_zero(spark, num, den, scale, expected):
    # 1/80000 * 100 = 0.00125 exactly, a half at the fourth decimal
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(pct_half_up("n", "d", scale).alias("p")).first()["p"] == expected


def test_round_of_printed_double(spark):
    assert one(spark, lambda c: round_half_up(c, 2), 1.005, "double") == 1.01
    assert one(spark, lambda c: round_half_up(c, 4), 0.12345, "double") == 0.1235
    assert one(spark, lambda c: round_half_up(c, 0), -2.5, "double") == -3.0


@pytest.mark.parametrize("value,expected", [(204.0, "204"), (87.0, "87"), (None, None)])
def test_zip_text(spark, value, expected):
    assert one(spark, whole_number_text, value, "double") == expected


@pytest.mark.parametrize("value,expected", [
    (" Technician ", "technician"), ("ADMIN.", "admin."), ("services\t", "services"), ("\n YES \t", "yes"),
    (None, None),
])
def test_clean_text_strips_tabs_and_newlines(spark, value, expected):
    assert one(spark, clean_text, value, "string") == expected


@pytest.mark.parametrize("age,segment", [
    (24, "Youth (<25)"), (25, "Young Adult (25-34)"), (34, "Young Adult (25-34)"), (35, "Middle-Aged (35-49)"),
    (49, "Middle-Aged (35-49)"), (50, "Senior (50-64)"), (64, "Senior (50-64)"), (65, "Retired (65+)"),
    (None, "Retired (65+)"),
])
def test_age_segments(spark, age, segment):
    assert one(spark, age_segment, age, "long") == segment


@pytest.mark.parametrize("npl,status", [
    (None, "Unknown"), (0.0, "Green"), (2.0, "Green"), (2.0001, "Amber"), (5.0, "Amber"), (5.0001, "Red"),
])
def test_rag_status_boundaries(spark, npl, status):
    assert one(spark, rag_status, npl, "double") == status


@pytest.mark.parametrize("z,band", [(None, "Low"), (1.0, "Low"), (1.01, "Medium"), (2.0, "Medium"),
                                    (2.5, "High"), (3.0, "High"), (3.1, "Critical")])
def test_z_band(spark, z, band):
    assert one(spark, z_risk_band, z, "double") == band


@pytest.mark.parametrize("rate,band", [(0.02, "Low"), (0.021, "Medium"), (0.05, "Medium"), (0.06, "High"),
                                       (0.10, "High"), (0.11, "Critical")])
def test_rate_band(spark, rate, band):
    assert one(spark, rate_risk_band, rate, "double") == band


@pytest.mark.parametrize("pct,tier", [(20.0, "High Performer"), (19.99, "Average"), (10.0, "Average"),
                                      (9.99, "Underperforming")])
def test_performance_tier(spark, pct, tier):
    assert one(spark, performance_tier, pct, "double") == tier


@pytest.mark.parametrize("p,band", [(0.2, "Low"), (0.2001, "Medium"), (0.5, "Medium"), (0.80001, "Critical"),
                                    (0.8, "High")])
def test_probability_band_uses_unrounded_value(spark, p, band):
    assert one(spark, probability_band, p, "double") == band


@pytest.mark.parametrize("text,expected", [
    (" 1234.5 ", 1234.5), ("0", 0.0), ("", None), ("n/a", None), ("NaN", None), ("12abc", None), (None, None),
    ("-3", -3.0),
])
def test_loan_text_coercion(spark, text, expected):
    assert one(spark, coerce_numeric, text, "string") == expected
