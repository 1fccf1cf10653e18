"""Block reports on a few hand-worked rows."""

from __future__ import annotations

from datetime import date
from chainmart.plans import headers

DAY = date(2024, 3, 1)
GWEI = 10**9


def tables(spark):
    staged = spark.createDataFrame(
        [(1, DAY, 21_000, 30 * GWEI), (1, DAY, 79_000, 10 * GWEI), (2, DAY, 50_000, 20 * GWEI), (None, DAY, 1, GWEI), (3, None, 7, GWEI)],
        "block_number long, tx_date date, receipt_gas_used long, receipt_effective_gas_price long",
    )
    blocks = spark.createDataFrame(
        [(1, 300_000, 20 * GWEI), (1, 300_000, 20 * GWEI), (3, 0, GWEI), (9, 5, 5)],
        "block_number long, gas_limit long, base_fee_per_gas long",
    )
    return staged, blocks


def test_gas_utilization(spark):
    rows = sorted(map(tuple, headers.block_gas_utilization(*tables(spark)).collect()))
    assert rows == [(1, 2, 100_000, 300_000, 33.33), (2, 1, 50_000, None, None), (3, 1, 7, 0, None)]


def test_burned_fees(spark):
    rows = {r.tx_date: tuple(r)[1:] for r in headers.daily_burned_fees(*tables(spark)).collect()}
    # burned 100,000 x 20 gwei; paid 21,000 x 30 + 79,000 x 10 gwei, so the tips are negative
    assert rows[DAY] == (4, 2, 0.002, -0.00058, 140.85)
    assert rows[None] == (1, 0, 0.00000001, 0.0, 100.0)
