"""Different wallets per day, week and month, from stored daily sketches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from chainmart.plans import wallet_reach
from chainmart.plans.staging import STG_ETH_SQL

EXACT_SQL = f"""
WITH stg AS ({STG_ETH_SQL}),
sides AS (
  SELECT tx_date, from_address AS wallet, 1 AS tx FROM stg
  UNION ALL SELECT tx_date, to_address, 0 FROM stg),
periods AS (SELECT unnest(['day', 'week', 'month']) AS period)
SELECT period, CAST(date_trunc(period, tx_date) AS DATE) AS period_start, sum(tx), count(DISTINCT wallet)
FROM sides, periods WHERE tx_date IS NOT NULL GROUP BY ALL"""


def test_days_are_added_and_replaced(spark):
    path = tempfile.mkdtemp(prefix="reach-", dir="/tmp") + "/days"
    ddl = "tx_date date, from_address string, to_address string"
    sunday, monday = dt.date(2024, 3, 3), dt.date(2024, 3, 4)

    def store(rows):
        return wallet_reach.store_days(spark.createDataFrame(rows, ddl), path)

    store([(sunday, "a", "b"), (sunday, "b", "a"), (monday, "a", None), (None, "x", "y")])
    days = store([(monday, "a", "c"), (monday, None, None), (monday, "d", "d")])
    assert set(map(tuple, wallet_reach.reach_by_period(days).collect())) == {
        ("day", sunday, 2, 2), ("day", monday, 3, 3),
        ("week", dt.date(2024, 2, 26), 2, 2), ("week", monday, 3, 3),
        ("month", dt.date(2024, 3, 1), 5, 4),
    }
