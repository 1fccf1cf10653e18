"""Operators against brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from chainmart.operators.quantiles import exact_quantiles
from chainmart.operators.ranking import ranked


def _brute(values, p):
    vals = sorted(values)
    pos = p * (len(vals) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or vals[lo] == vals[hi]:
        return vals[lo]
    return (hi - pos) * vals[lo] + (pos - lo) * vals[hi]


@pytest.mark.parametrize("method", ["bracket", "rank"])
def test_exact_quantiles_with_long_runs_of_one_value(spark, method):
    # Made-up values: one group is a long run of a single value, one has a single value.
    rows = [("a", i, 5.0) for i in range(3000)] + [("a", 3000 + i, float(i)) for i in range(10)]
    rows += [("b", 0, 1.5)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", {"m": 0.5, "t": 0.999}, ["g"], spread_by="id", method=method).collect()}
    a = [5.0] * 3000 + [float(i) for i in range(10)]
    assert got["a"].m == _brute(a, 0.5) and got["a"].t == pytest.approx(_brute(a, 0.999))
    assert got["b"].m == 1.5 and got["b"]._n == 1


def test_ranked_numbers_each_group_like_a_window(spark):
    # Made-up rows: three groups of very different sizes, with ties broken by id.
    rows = [("x", i, i % 7) for i in range(500)] + [("y", i, 1) for i in range(3)] + [(None, i, i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    from pyspark.sql import functions as F

    out = ranked(df, [F.col("v").desc(), F.col("id").asc()], ["g"], name="r", num_partitions=5).collect()
    by_group = defaultdict(list)
    for r in out:
        by_group[r.g].append(r)
    for g, rs in by_group.items():
        want = sorted(rs, key=lambda r: (-r.v, r.id))
        assert [r.r for r in want] == list(range(1, len(rs) + 1))
