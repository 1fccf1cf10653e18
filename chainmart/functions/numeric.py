"""Numeric helpers for wei amounts, guarded division and rounding.

Wei values exceed the 64-bit range, so they stay ``decimal(38,0)`` until the last
step, where they are converted to double once. Sums of wei are exact, so totals and
means do not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETH = 1e18
WEI_PER_GWEI = 1e9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """A boolean that is never NULL: an unknown condition counts as false."""
    return F.coalesce(cond, F.lit(False))


def wei_to_eth(wei: Column | str) -> Column:
    """Wei (any numeric type) to ETH as double: one conversion, then a division."""
    return _col(wei).cast("double") / WEI_PER_ETH


def wei_to_gwei(wei: Column | str) -> Column:
    """Wei (any numeric type) to gwei as double."""
    return _col(wei).cast("double") / WEI_PER_GWEI


def gas_fee_wei(gas_used: Column | str, price: Column | str) -> Column:
    """Exact fee in wei: gas used times price per gas, without 64-bit overflow."""
    return _col(gas_used).cast("decimal(19,0)") * _col(price).cast("decimal(19,0)")


def div0(num: Column, den: Column) -> Column:
    """num / den as double; 0 when den is 0 (and num is known); NULL when either is NULL."""
    return F.when((den == 0) & num.isNotNull(), F.lit(0.0)).otherwise(
        F.try_divide(num.cast("double"), den)
    )


def divide_or_null(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den)


def round_half_up(c: Column, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero (not banker's rounding)."""
    return F.round(c, scale)


def exact_sum(c: Column | str) -> Column:
    """Exact sum of an integral or wei column as ``decimal(38,0)`` (aggregate)."""
    return F.sum(_col(c).cast("decimal(38,0)"))


def exact_mean(c: Column | str) -> Column:
    """Mean of an integral column from its exact sum: sum, then one division (aggregate)."""
    return exact_sum(c).cast("double") / F.count(_col(c))
