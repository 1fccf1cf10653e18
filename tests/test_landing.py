"""Landing payloads, daily loads, restartable backfills and JSON payload staging."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from chainmart.plans import staging
from chainmart.sources import landing
from chainmart.sources.tables import read_table
from tests.reference import normalized


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_daily_load_keeps_floor_strictly_and_reload_leaves_staging_unchanged(spark, sf001):
    source = read_table(spark, sf001, "eth_transactions")
    day = dt.date(2024, 2, 29)
    expected = source.where(
        (F.col("date") == F.lit(day)) & (F.col("value") > F.lit(Decimal(10**19)).cast("decimal(38,0)"))
    )
    path = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    first = landing.append_to_landing(landing.load_daily_high_value(source, "2024-03-01"), path, "2024-03-01")
    assert first.count() == expected.count()
    once = _rows(staging.stg_eth_from_landing(landing.read_landing(spark, path)))
    landing.append_to_landing(landing.load_daily_high_value(source, "2024-03-01"), path, "2024-03-01")
    assert landing.read_landing(spark, path).count() == 2 * expected.count()
    twice = _rows(staging.stg_eth_from_landing(landing.read_landing(spark, path)))
    assert once == twice


def test_load_floor_is_strict(spark):
    # Made-up rows: one at exactly 10 ETH and one a wei above it.
    base = dict(
        hash="0x01", block_hash="0xb1", block_number=100, block_timestamp=dt.datetime(2024, 1, 1, 10),
        date=dt.date(2024, 1, 1), transaction_index=0, transaction_type=2, from_address="0xaa",
        to_address="0xbb", receipt_contract_address="", gas=21000, gas_price=1, max_fee_per_gas=None,
        max_priority_fee_per_gas=None, receipt_cumulative_gas_used=21000, receipt_effective_gas_price=1,
        receipt_gas_used=21000, nonce=0, value=Decimal(10**19), input="0x", receipt_status=1,
        last_modified=dt.datetime(2024, 1, 2),
    )
    ddl = (
        "hash string, block_hash string, block_number bigint, block_timestamp timestamp_ntz, date date, "
        "transaction_index bigint, transaction_type bigint, from_address string, to_address string, "
        "receipt_contract_address string, gas bigint, gas_price bigint, max_fee_per_gas bigint, "
        "max_priority_fee_per_gas bigint, receipt_cumulative_gas_used bigint, receipt_effective_gas_price bigint, "
        "receipt_gas_used bigint, nonce bigint, value decimal(38,0), input string, receipt_status bigint, "
        "last_modified timestamp_ntz"
    )
    above = dict(base, hash="0x02", value=Decimal(10**19 + 1))
    cols = ddl_names(ddl)
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in (base, above)], ddl)
    loaded = landing.daily_high_value_rows(df, "2024-01-02").collect()
    assert [r.hash for r in loaded] == ["0x02"]


def ddl_names(ddl: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in ddl.split(", ")]


def test_backfill_restarts_without_skipping_or_repeating(spark, sf001):
    source = read_table(spark, sf001, "eth_transactions")
    root = tempfile.mkdtemp(prefix="backfill-", dir="/tmp")
    land, progress = os.path.join(root, "landing"), os.path.join(root, "_progress")
    landing.backfill_daily_loads(source, "2024-02-02", "2024-02-20", land, progress)
    # A stop after rows of 2024-02-25 were appended but before the day was recorded.
    stray = landing.load_daily_high_value(source, "2024-02-25")
    landing.append_to_landing(stray, land, "2024-02-25")
    result = landing.backfill_daily_loads(source, "2024-02-02", "2024-04-01", land, progress)
    landed = spark.read.parquet(land).groupBy(landing.LOAD_DATE).count().collect()
    landed = {r[landing.LOAD_DATE]: r["count"] for r in landed}
    for r in result.collect():
        want = landing.daily_high_value_rows(source, r.run_date).count()
        assert r.rows_loaded == want
        assert landed.get(r.run_date, 0) == want
    assert result.count() == 60


def test_quarantine_reasons_and_lenient_casts(spark):
    # Made-up payload texts covering each rejection reason and the accepted dirt.
    good = (
        '{"hash":"0x01","block_number":"7","gas":"21000","value":123456789012345678901234,'
        '"block_timestamp":"2024-02-22T03:16:00Z","date":"2024-02-22","from_address":"0xAA",'
        '"to_address":"","input":"0x","receipt_status":1,"last_modified":"2024-02-22 04:00:00","extra":[1]}'
    )
    rows = [
        (None,),
        ("[1, 2]",),
        ("not json",),
        ('{"hash":"0x02","gas":"abc"}',),
        ('{"hash":"0x03","block_timestamp":"yesterday"}',),
        (good,),
    ]
    parsed = staging.parse_payload_text(spark.createDataFrame(rows, "payload string"))
    reasons = {r.payload: r.reason for r in staging.quarantine(parsed).collect()}
    assert reasons == {
        None: "null_payload",
        "[1, 2]": "not_an_object",
        "not json": "not_an_object",
        '{"hash":"0x02","gas":"abc"}': "bad_value",
        '{"hash":"0x03","block_timestamp":"yesterday"}': "bad_value",
    }
    staged = staging.stg_eth_payloads(parsed).collect()
    assert len(staged) == 1
    row = staged[0]
    assert row.block_number == 7 and row.gas == 21000
    assert row.value_wei == Decimal("123456789012345678901234")
    assert row.block_timestamp == dt.datetime(2024, 2, 22, 3, 16)
    assert row.from_address == "0xAA" and row.to_address is None
    assert row.receipt_contract_address is None
