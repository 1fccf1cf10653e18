"""Physical-plan properties that matter at scale, and cross-model invariants."""

from __future__ import annotations

import contextlib
import io

import pytest
from chainmart.plans import marts
from chainmart.sources import landing
from chainmart.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _single_partition_inputs(plan: str) -> list[set[str]]:
    """Input columns of every exchange that gathers all rows into one partition."""
    out = []
    for block in plan.split("\n\n"):
        lines = block.strip().splitlines()
        if lines and "Exchange" in lines[0] and any("SinglePartition" in x for x in lines):
            inputs = [x for x in lines if x.startswith("Input")][0]
            out.append({c.split("#")[0].strip() for c in inputs.split("[", 2)[2].rstrip("]").split(",")})
    return out


def test_daily_load_pushes_date_and_value_filters(spark, sf0001):
    df = landing.load_daily_high_value(read_table(spark, sf0001, "eth_transactions"), "2024-03-01")
    plan = _plan(df)
    assert "EqualTo(date,2024-02-29)" in plan
    assert "GreaterThan(value,10000000000000000000)" in plan


def test_dedup_limits_versions_before_the_shuffle(spark, sf0001):
    from chainmart.plans import staged_table, staging

    typed = staging.typed_from_source(read_table(spark, sf0001, "eth_transactions"))
    for df in (staging.stg_eth(read_table(spark, sf0001, "eth_transactions")), staged_table._dedup_by_bucket(typed, 8)):
        tree = _plan(df).split("\n\n")[0]
        assert tree.count("WindowGroupLimit") == 2


def test_repartitioning_the_input_changes_nothing(spark, sf001):
    from chainmart.plans import enrich, staging
    from chainmart.sources import prices as price_src

    src = read_table(spark, sf001, "eth_transactions")
    price = price_src.latest_price_value(price_src.load_prices(read_table(spark, sf001, "eth_usd_prices")))

    def blocks(source):
        return sorted(tuple(r) for r in marts.block_activity(staging.stg_eth(source)).collect())

    def trends(source):
        return sorted(
            tuple(r) for r in marts.gas_price_trends(enrich.int_eth_gas(staging.stg_eth(source), price), price).collect()
        )

    shuffled = src.repartition(13, "nonce")
    assert blocks(src) == blocks(shuffled)
    assert trends(src) == trends(shuffled)


def test_recommended_conf_scales_shuffle_width():
    from chainmart.session import recommended_conf

    assert recommended_conf(0)["spark.sql.shuffle.partitions"] == "8"
    assert int(recommended_conf(100 * 2**40)["spark.sql.shuffle.partitions"]) == 409600
    assert recommended_conf(1)["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_no_shuffle_width_gives_few_buckets():
    from chainmart.plans.staged_table import bucket_count

    assert bucket_count(8) == 8
    assert bucket_count(409600) == 4096
    assert bucket_count(200) == 200
    for width in (7, 96, 5000, 7451, 10007, 12288, 37253, 372530):
        assert min(width, 4096) // 2 < bucket_count(width) <= 4096
