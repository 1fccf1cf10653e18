"""Transactions and prices that stream in, in any order."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from chainmart.sources.prices import load_prices
from chainmart.sources.tables import read_table
from chainmart.streaming import maintain, valuation
from tests.reference import assert_matches


@pytest.mark.parametrize("stop", [None, "merge_batch", "valued_at_block_time"])
def test_late_prices_late_versions_and_stops(spark, odd_dir, stop, monkeypatch):
    root = tempfile.mkdtemp(prefix="valued-", dir="/tmp")
    tables = {"tx": read_table(spark, odd_dir, "eth_transactions"), "price": read_table(spark, odd_dir, "eth_usd_prices")}

    def arrive(name: str, part: int) -> None:
        rows = tables[name]
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{root}/{name}")

    def run() -> None:
        streams = {n: maintain.source_stream(spark, f"{root}/{n}", t.schema) for n, t in tables.items()}
        valuation.value_streams(streams["tx"], load_prices(streams["price"]), f"{root}/out")

    tables["price"].limit(0).write.parquet(f"{root}/price")
    one_by_one = [[("tx", 0)], [("price", 1)], [("tx", 1)], [("price", 0)]]
    for arrivals in one_by_one if stop is None else [one_by_one[0], sum(one_by_one[1:], [])]:
        for name, part in arrivals:
            arrive(name, part)
        if len(arrivals) > 1:
            with monkeypatch.context() as m:
                done = getattr(valuation, stop)

                def fails_after(*args):
                    done(*args)
                    raise RuntimeError("stopped for the test")

                m.setattr(valuation, stop, fails_after)
                with pytest.raises(Exception, match="stopped for the test"):
                    run()
        run()
    assert_matches(valuation.read_valued(spark, f"{root}/out"), odd_dir, valuation.STREAM_PRICED_TRANSFERS_SQL)
