"""Helpers that write the DuckDB reference SQL used by the tests.

DuckDB rounds doubles on their binary value; these helpers round the shortest decimal
text of the double instead, halves away from zero, which is what Spark's ``round``
does. Wei is converted to double through its decimal text for the same reason.
"""

from __future__ import annotations


def r(expr: str, n: int) -> str:
    """``expr`` rounded to ``n`` decimals, halves away from zero, as DOUBLE."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {n}) AS DOUBLE)"


def dbl(expr: str) -> str:
    """An exact integer or decimal as the nearest DOUBLE."""
    return f"CAST(CAST(({expr}) AS VARCHAR) AS DOUBLE)"


def eth(wei_expr: str) -> str:
    """Wei to ETH as DOUBLE."""
    return f"({dbl(wei_expr)} / 1e18)"


def fee_wei(gas_used: str = "receipt_gas_used", price: str = "receipt_effective_gas_price") -> str:
    """Exact fee in wei."""
    return f"(CAST({gas_used} AS HUGEINT) * {price})"


def div0(num: str, den: str) -> str:
    """num / den as DOUBLE; 0 for a zero den with a known num; NULL if either is NULL."""
    return f"(CASE WHEN ({den}) = 0 AND ({num}) IS NOT NULL THEN 0.0 ELSE CAST({num} AS DOUBLE) / NULLIF({den}, 0) END)"


def interpolated(value: str, idx: str, pos: str) -> str:
    """Aggregate: linear interpolation at fractional position ``pos`` over rows numbered ``idx`` (0-based).

    The position is a DOUBLE, as in Spark (a decimal literal would make it exact)."""
    pos = f"CAST(({pos}) AS DOUBLE)"
    lo = f"floor({pos})"
    hi = f"ceil({pos})"
    lo_v = f"max({value}) FILTER (WHERE {idx} = {lo})"
    hi_v = f"max({value}) FILTER (WHERE {idx} = {hi})"
    return (
        f"(CASE WHEN max({hi}) = max({lo}) OR {lo_v} = {hi_v} THEN {lo_v} "
        f"ELSE (max({hi}) - max({pos})) * {lo_v} + (max({pos}) - max({lo})) * {hi_v} END)"
    )
