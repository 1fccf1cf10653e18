"""Money traced along transfers, and balance changes."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from chainmart.operators.graph import earliest_arrivals
from chainmart.plans import flows
from chainmart.schema import STAGED_DDL


@pytest.mark.parametrize("seed", range(4))
def test_earliest_arrivals_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(25), rng.randrange(25), rng.randrange(60)) for _ in range(rng.choice([20, 60, 150]))]
    edges += [(100 + i, 101 + i, 5 + i) for i in range(12)] + [(100, 112, 90), (112, 113, 17), (112, 114, 95)]
    sources = [(rng.randrange(25), rng.randrange(40)) for _ in range(3)] + [(100, 1), (100, 4)]
    first = {}
    todo = list(sources)
    while todo:
        node, at = todo.pop()
        if at < first.get(node, 1 << 30):
            first[node] = at
            todo += [(d, t) for s, d, t in edges if s == node and t > at]
    got = earliest_arrivals(
        spark.createDataFrame(edges + edges[:5], "src long, dst long, at long"), spark.createDataFrame(sources, "node long, at long")
    )
    assert dict(map(tuple, got.collect())) == first


def test_balance_changes_by_hand(spark):
    day = dt.date(2024, 2, 1)
    eth, gwei = Decimal(10**18), 10**9
    columns = ["tx_date", "from_address", "to_address", "receipt_contract_address", "value_wei", "receipt_gas_used", "receipt_effective_gas_price", "receipt_status"]
    rows = [
        (day, "a", "b", None, 5 * eth, 10**6, gwei, 1),
        (day, "a", "b", None, 7 * eth, 10**6, gwei, 0),  # failed: only its fee
        (day, "a", "a", None, 3 * eth, 10**6, gwei, 1),  # to itself: only its fee
        (day + dt.timedelta(1), "b", None, "c", 2 * eth, 0, gwei, 1),  # a creation with an endowment
        (day + dt.timedelta(1), "b", "a", None, 0 * eth, 0, gwei, None),  # unknown status: no value moves
        (None, "b", None, None, eth, 0, gwei, 1),
    ]
    staged = spark.createDataFrame([], STAGED_DDL).unionByName(
        spark.createDataFrame(rows, "tx_date date, from_address string, to_address string, receipt_contract_address string, value_wei decimal(38,0), receipt_gas_used long, receipt_effective_gas_price long, receipt_status long").select(*columns),
        allowMissingColumns=True,
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in flows.wallet_balance_changes(staged).collect()}
    assert got == {
        ("a", day): (-5.003, -5.003),
        ("b", None): (-1.0, -1.0),
        ("b", day): (5.0, 4.0),
        ("b", day + dt.timedelta(1)): (-2.0, 2.0),
        ("c", day + dt.timedelta(1)): (2.0, 2.0),
    }


def test_a_busy_wallet_brings_one_row_per_day(spark):
    """The running sum is taken over daily sums, which are added up before the shuffle."""
    staged = spark.createDataFrame([], STAGED_DDL)
    plan = flows.wallet_balance_changes(staged)._jdf.queryExecution().executedPlan().toString()
    below_window = plan[plan.index("Window") :]
    assert below_window.count("HashAggregate") == 2
