"""Exact half-away-from-zero arithmetic spelled in DuckDB SQL.

The plain SQL kept beside each job states what the job returns in plain
SQL.  DuckDB divides decimals in floating point, so these helpers form rounded
ratios and means from integer parts instead, the same way the Spark jobs do
with decimals.
"""

from __future__ import annotations


def pct(num: str, den: str, scale: int) -> str:
    """``100 * num / den`` for non-negative integers, rounded half away from zero; NULL if den is 0."""
    k = 10 ** (scale + 2)
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL ELSE "
        f"CAST((2 * CAST({num} AS HUGEINT) * {k} + ({den})) // (2 * CAST({den} AS HUGEINT)) AS DOUBLE)"
        f" / {10 ** scale} END)"
    )


def micros(x: str) -> str:
    """A double with at most six decimals as an exact integer count of millionths."""
    return f"CAST(round(CAST({x} AS DECIMAL(28,6)) * 1000000) AS HUGEINT)"


def mean(sum_micros: str, n: str, scale: int) -> str:
    """Mean from a sum of millionths and a count, rounded half away from zero."""
    unit = 10 ** 6
    return (
        f"(CASE WHEN ({n}) = 0 THEN NULL ELSE sign({sum_micros}) * "
        f"CAST((2 * abs({sum_micros}) * {10 ** scale} + {unit} * ({n})) // (2 * {unit} * CAST({n} AS HUGEINT)) AS DOUBLE)"
        f" / {10 ** scale} END)"
    )


def mean_int(sum_int: str, n: str, scale: int) -> str:
    """Mean of integers from their sum and count, rounded half away from zero."""
    return (
        f"(CASE WHEN ({n}) = 0 THEN NULL ELSE sign({sum_int}) * "
        f"CAST((2 * abs(CAST({sum_int} AS HUGEINT)) * {10 ** scale} + ({n})) // (2 * CAST({n} AS HUGEINT)) AS DOUBLE)"
        f" / {10 ** scale} END)"
    )


def money_total(x: str, scale: int = 2) -> str:
    """Exact sum of a currency column, rounded half away from zero."""
    return f"CAST(round(sum(CAST({x} AS DECIMAL(28,6))), {scale}) AS DOUBLE)"


def clean(x: str) -> str:
    return f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


def zip_text(x: str) -> str:
    return f"CAST(CAST({x} AS BIGINT) AS VARCHAR)"
