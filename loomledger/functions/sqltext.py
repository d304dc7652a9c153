"""Text fragments for the reference SQL (DuckDB dialect) kept beside the queries.

Money is handled in whole cents so that rounding is exact integer
arithmetic, never a double.
"""

from __future__ import annotations


def mean_half_up_sql(x: str, dtype: str = "DECIMAL(12,2)") -> str:
    """Mean of non-NULL ``x`` (at most 2 decimals) rounded half away from zero to 2 places."""
    cents = f"CAST(round({x} * 100) AS HUGEINT)"
    s, n = f"sum({cents})", f"count({x})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) "
            f"AS DECIMAL(38,0)) * 0.01 AS {dtype}) END")


def pct_sql(num: str, den: str, dtype: str = "DECIMAL(18,2)") -> str:
    """100 * num / den rounded half away from zero to 2 places; NULL when den is NULL or 0."""
    a, b = f"abs(CAST(round(({num}) * 100) AS HUGEINT))", f"abs(CAST(round(({den}) * 100) AS HUGEINT))"
    q = f"((20000 * {a} + {b}) // (2 * {b}))"
    sign = f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END)"
    return f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE CAST(CAST({sign} * {q} AS DECIMAL(38,0)) * 0.01 AS {dtype}) END"


def round2_sql(x: str, dtype: str) -> str:
    """Exact decimal rounded half away from zero to 2 places."""
    return f"CAST(round({x}, 2) AS {dtype})"
