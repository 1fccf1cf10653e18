"""Hand-worked edge cases on small made-up transactions (none of them are real).

Each case changes one base row: a 20 ETH plain transfer from 0xaa to 0xbb in block
100, priced at a latest price of 2000 USD per ETH.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chainmart.plans import enrich, marts, reports, staging
from chainmart.sources import prices as price_src

ETH = 10**18
GWEI = 10**9
SOURCE_DDL = (
    "hash string, block_hash string, block_number bigint, block_timestamp timestamp_ntz, date date, "
    "transaction_index bigint, transaction_type bigint, from_address string, to_address string, "
    "receipt_contract_address string, gas bigint, gas_price bigint, max_fee_per_gas bigint, "
    "max_priority_fee_per_gas bigint, receipt_cumulative_gas_used bigint, receipt_effective_gas_price bigint, "
    "receipt_gas_used bigint, nonce bigint, value decimal(38,0), input string, receipt_status bigint, "
    "last_modified timestamp_ntz"
)
COLUMNS = [part.split(" ")[0] for part in SOURCE_DDL.split(", ")]
BASE = dict(
    hash="0x01", block_hash="0xb1", block_number=100, block_timestamp=dt.datetime(2024, 1, 1, 10),
    date=dt.date(2024, 1, 1), transaction_index=0, transaction_type=2, from_address="0xaa",
    to_address="0xbb", receipt_contract_address="", gas=21000, gas_price=20 * GWEI,
    max_fee_per_gas=30 * GWEI, max_priority_fee_per_gas=2 * GWEI, receipt_cumulative_gas_used=21000,
    receipt_effective_gas_price=20 * GWEI, receipt_gas_used=21000, nonce=0, value=Decimal(20 * ETH),
    input="0x", receipt_status=1, last_modified=dt.datetime(2024, 1, 2),
)


def row(i: int = 1, **changes):
    r = dict(BASE, hash=f"0x{i:02x}")
    r.update(changes)
    return tuple(r[c] for c in COLUMNS)


class Models:
    def __init__(self, spark, rows, price=2000.0):
        src = spark.createDataFrame(rows, SOURCE_DDL)
        price_rows = [] if price is None else [(dt.datetime(2024, 1, 5), float(price))]
        prices = spark.createDataFrame(price_rows, "snapped_at timestamp_ntz, price double")
        self.price = price_src.latest_price_value(prices)
        self.staged = staging.stg_eth(src)
        self.gas = enrich.int_eth_gas(self.staged, self.price)
        self.transfers = enrich.int_eth_transfers(self.staged, self.price)
        self.activity = enrich.int_eth_contract_activity(self.transfers)

    def whales(self):
        return marts.whale_alert(self.transfers)

    def wallets(self):
        return {r.wallet_address: r for r in marts.active_wallets(self.transfers, self.whales(), self.price).collect()}

    def board(self):
        return marts.contract_leaderboard(self.activity, self.price)

    def blocks(self):
        return {r.block_number: r for r in marts.block_activity(self.staged).collect()}

    def failed(self):
        return {r.hashkey: r for r in marts.failed_tx_analysis(self.staged, self.price).collect()}


def test_base_row(spark):
    m = Models(spark, [row()])
    t = m.transfers.first()
    assert (t.value_eth, t.value_usd, t.transfer_type) == (20.0, 40000.0, "eth_transfer")
    w = m.whales().first()
    assert (w.whale_tier, w.usd_rank) == ("whale", 1)
    g = m.gas.first()
    assert g.gas_cost_eth == pytest.approx(0.00042) and g.gas_cost_usd == pytest.approx(0.84)
    assert (g.gas_utilization_pct, g.base_fee_per_gas) == (100.0, 18 * GWEI)
    wallets = m.wallets()
    assert wallets["0xaa"].wallet_type == "whale" and wallets["0xbb"].wallet_type == "accumulator"


def test_correction_and_null_version(spark):
    m = Models(spark, [row(), row(receipt_status=0, last_modified=dt.datetime(2024, 1, 3))])
    assert m.staged.count() == 1
    assert m.whales().count() == 0 and list(m.failed()) == ["0x01"]
    m = Models(spark, [row(last_modified=dt.datetime(2024, 1, 9)), row(nonce=7, last_modified=None)])
    assert m.staged.first().nonce == 7


def test_null_hashes_collapse_to_one_row(spark):
    m = Models(spark, [row(hash=None), row(hash=None, nonce=3)])
    assert m.staged.count() == 1


def test_tier_edges(spark):
    values = {1: "0.4999", 2: "0.5", 3: "50", 4: "500"}
    m = Models(spark, [row(i, value=Decimal(v) * ETH) for i, v in values.items()])
    tiers = {r.hashkey: r.whale_tier for r in m.whales().collect()}
    assert tiers == {"0x02": "whale", "0x03": "large_whale", "0x04": "mega_whale"}


def test_zero_value_and_self_transfer(spark):
    m = Models(spark, [row(value=Decimal(0))])
    assert m.transfers.first().has_value is False
    assert {w.wallet_type for w in m.wallets().values()} == {"regular"}
    m = Models(spark, [row(to_address="0xaa")])
    assert m.whales().first().is_self_transfer is True
    w = m.wallets()["0xaa"]
    assert (w.total_tx_count, w.unique_counterparties) == (2, 1)


def test_creations_and_missing_input(spark):
    m = Models(spark, [row(input="0x6080", to_address="", receipt_contract_address="0xcc")])
    a = m.activity.first()
    assert (a.contract_address, a.input_data_length, a.transfer_type) == ("0xcc", 6, "contract_creation")
    assert m.whales().count() == 1 and m.board().count() == 0
    m = Models(spark, [row(receipt_contract_address="0xcc")])
    assert m.transfers.first().transfer_type == "eth_transfer"
    b = m.blocks()[100]
    assert (b.eth_transfer_count, b.contract_creation_count) == (1, 1)
    m = Models(spark, [row(input=None)])
    assert m.transfers.first().transfer_type == "contract_interaction"
    assert m.activity.first().input_data_length is None
    b = m.blocks()[100]
    assert (b.eth_transfer_count, b.contract_interaction_count, b.contract_creation_count) == (0, 0, 0)


@pytest.mark.parametrize("status", [None, 2])
def test_unknown_status(spark, status):
    m = Models(spark, [row(receipt_status=status)])
    assert m.transfers.first().is_successful is None
    assert m.whales().count() == 0 and m.wallets() == {} and m.failed() == {}


def test_fee_models_and_overflow(spark):
    m = Models(spark, [row(max_priority_fee_per_gas=None)])
    g = m.gas.first()
    assert (g.is_eip1559, g.base_fee_per_gas) == (False, None)
    trend = marts.gas_price_trends(m.gas, m.price).first()
    assert trend.eip1559_adoption_pct == 0.0
    m = Models(spark, [row(max_priority_fee_per_gas=25 * GWEI)])
    assert m.gas.first().base_fee_per_gas == -5 * GWEI
    m = Models(spark, [row(receipt_gas_used=30_000_000, gas=30_000_000, receipt_effective_gas_price=400 * GWEI)])
    assert m.gas.first().gas_cost_eth == pytest.approx(12.0)


def test_gas_edges(spark):
    m = Models(
        spark,
        [
            row(1, receipt_status=0, gas=100_000, receipt_gas_used=95_000),
            row(2, receipt_status=0, gas=100_000, receipt_gas_used=94_996),
            row(3, receipt_status=0, gas=0, receipt_gas_used=21000, block_number=101),
        ],
    )
    f = m.failed()
    assert (f["0x01"].gas_used_pct, f["0x01"].failure_reason) == (95.0, "out_of_gas")
    assert (f["0x02"].gas_used_pct, f["0x02"].failure_reason) == (95.0, "reverted")
    assert (f["0x03"].gas_used_pct, f["0x03"].failure_reason) == (0.0, "reverted")
    assert m.blocks()[101].block_gas_utilization_pct is None


def test_block_utilisation_and_types(spark):
    m = Models(spark, [row(1), row(2)])
    assert m.blocks()[100].block_gas_utilization_pct == 200.0
    for calls, want in ((7, "mixed"), (8, "contract_heavy")):
        rows = [row(i, input="0xabcd" if i <= calls else "0x") for i in range(1, 11)]
        assert Models(spark, rows).blocks()[100].block_type == want


def test_even_median_mean_and_max(spark):
    rows = [row(i, receipt_effective_gas_price=g * GWEI) for i, g in enumerate((10, 20, 40, 90), start=1)]
    t = marts.gas_price_trends(Models(spark, rows).gas, Models(spark, rows).price).first()
    assert (t.median_gas_cost_usd, t.avg_gas_cost_usd, t.max_gas_cost_usd) == (1.26, 1.68, 3.78)


def test_contract_success_rate_and_value(spark):
    rows = [row(i, input="0xabcd", to_address="0xcc", receipt_status=1 if i < 3 else 0) for i in range(1, 4)]
    b = Models(spark, rows).board().first()
    assert (b.success_rate_pct, b.total_eth_received) == (0.67, 60.0)


@pytest.mark.parametrize("sends,want", [(100, "distributor"), (101, "high_frequency")])
def test_frequency_edge(spark, sends, want):
    rows = [row(i, value=Decimal(ETH // 10), to_address=f"0x{i:04x}") for i in range(1, sends + 1)]
    assert Models(spark, rows).wallets()["0xaa"].wallet_type == want


def test_ratio_edge(spark):
    rows = [
        row(1, from_address="0xdd", to_address="0xee", value=Decimal(ETH // 10)),
        row(2, from_address="0xff", to_address="0xdd", value=Decimal(ETH // 5)),
    ]
    assert Models(spark, rows).wallets()["0xdd"].wallet_type == "regular"


def test_rank_ties_decide_tiers_in_address_order(spark):
    rows = [row(i, input="0xabcd", to_address=f"0xc{i:04d}", value=Decimal(0)) for i in range(1, 1002)]
    board = Models(spark, rows).board().orderBy("activity_rank").collect()
    assert [r.contract_address for r in board] == sorted(r.contract_address for r in board)
    tiers = [r.contract_tier for r in board]
    assert [tiers.count(t) for t in ("tier_1", "tier_2", "tier_3", "long_tail")] == [10, 90, 900, 1]
    assert [r.eth_rank for r in board] == list(range(1, 1002))


def test_no_prices(spark):
    m = Models(spark, [row()], price=None)
    t = m.transfers.first()
    assert t.value_usd is None and m.gas.first().gas_cost_usd is None
    assert m.whales().count() == 0
    w = m.wallets()
    assert w["0xaa"].total_usd_sent is None and w["0xaa"].total_usd_received == 0.0


def test_daily_whale_summary_counts(spark):
    m = Models(spark, [row(1), row(2, value=Decimal(60 * ETH), to_address="0xaa")])
    s = reports.daily_whale_summary(m.whales(), m.price).collect()
    by_tier = {r.whale_tier: r for r in s}
    assert by_tier["whale"].alert_count == 1 and by_tier["large_whale"].self_transfer_count == 1


def test_superseded_versions_of_a_heap_of_copies(spark):
    from chainmart.plans import audits

    copies = [row(1) for _ in range(40)]
    newer = [row(1, receipt_status=0, last_modified=dt.datetime(2024, 1, 5))]
    only_copies = [row(2) for _ in range(10)]
    out = audits.superseded_versions(spark.createDataFrame(copies + newer + only_copies, SOURCE_DDL)).collect()
    by_hash = {}
    for r in out:
        by_hash.setdefault(r.hashkey, []).append(r)
    assert len(by_hash["0x01"]) == 40 and all(r.status_changed for r in by_hash["0x01"])
    assert {r.kept_last_modified for r in by_hash["0x01"]} == {dt.datetime(2024, 1, 5)}
    assert len(by_hash["0x02"]) == 9 and not any(r.status_changed or r.block_changed for r in by_hash["0x02"])
