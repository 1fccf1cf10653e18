"""Classifier and flag expressions.

Chains take the first matching branch; a NULL condition falls through to the next.
Flags documented as "never NULL" are wrapped in :func:`flag`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainmart import config
from chainmart.config import WhaleThresholds
from chainmart.functions.numeric import div0, flag

ETH_TRANSFER = "eth_transfer"
CONTRACT_CREATION = "contract_creation"
CONTRACT_INTERACTION = "contract_interaction"

# Accepted labels of every classifier, as the data checks declare them.
TRANSFER_TYPES = (ETH_TRANSFER, CONTRACT_CREATION, CONTRACT_INTERACTION)
CONTRACT_TYPES = (CONTRACT_CREATION, CONTRACT_INTERACTION)
WHALE_TIERS = ("whale", "large_whale", "mega_whale")
WALLET_TYPES = ("whale", "high_frequency", "accumulator", "distributor", "regular")
CONTRACT_TIERS = ("tier_1", "tier_2", "tier_3", "long_tail")
BLOCK_TYPES = ("contract_heavy", "transfer_heavy", "mixed")
FAILURE_REASONS = ("out_of_gas", "reverted")

PLAIN_INPUT = "0x"


def transfer_type(input_col: Column, receipt_contract_address: Column) -> Column:
    """'0x' input is a plain transfer; else a receipt address means a creation; else a call.

    A NULL input falls through to ``contract_interaction``.
    """
    return (
        F.when(input_col == PLAIN_INPUT, F.lit(ETH_TRANSFER))
        .when(receipt_contract_address.isNotNull(), F.lit(CONTRACT_CREATION))
        .otherwise(F.lit(CONTRACT_INTERACTION))
    )


def is_successful(receipt_status: Column) -> Column:
    """1 -> true, 0 -> false, anything else (NULL included) -> NULL."""
    return F.when(receipt_status == 1, F.lit(True)).when(receipt_status == 0, F.lit(False))


def has_value(value_wei: Column) -> Column:
    """Positive value; false when unknown."""
    return flag(value_wei > 0)


def is_eip1559(max_fee: Column, max_priority_fee: Column) -> Column:
    """Fee-market transaction: both fee caps present, whatever the declared type."""
    return max_fee.isNotNull() & max_priority_fee.isNotNull()


def whale_tier(value_usd: Column, thresholds: WhaleThresholds = config.DEFAULT_THRESHOLDS) -> Column:
    """Tier by USD value; NULL below the whale threshold."""
    return (
        F.when(value_usd >= thresholds.mega_whale_usd, F.lit("mega_whale"))
        .when(value_usd >= thresholds.large_whale_usd, F.lit("large_whale"))
        .when(value_usd >= thresholds.whale_usd, F.lit("whale"))
    )


def is_self_transfer(from_address: Column, to_address: Column) -> Column:
    """Sender equals recipient; false when either is NULL."""
    return flag(from_address == to_address)


def wallet_type(is_whale: Column, total_tx_count: Column, eth_sent: Column, eth_received: Column) -> Column:
    """Behaviour class of a wallet, from its (rounded) ETH totals."""
    return (
        F.when(is_whale, F.lit("whale"))
        .when(total_tx_count > config.HIGH_FREQUENCY_TX_COUNT, F.lit("high_frequency"))
        .when(eth_received > eth_sent * config.FLOW_RATIO, F.lit("accumulator"))
        .when(eth_sent > eth_received * config.FLOW_RATIO, F.lit("distributor"))
        .otherwise(F.lit("regular"))
    )


def contract_tier(activity_rank: Column) -> Column:
    """Tier of a contract by its activity rank."""
    return (
        F.when(activity_rank <= config.TIER_1_MAX_RANK, F.lit("tier_1"))
        .when(activity_rank <= config.TIER_2_MAX_RANK, F.lit("tier_2"))
        .when(activity_rank <= config.TIER_3_MAX_RANK, F.lit("tier_3"))
        .otherwise(F.lit("long_tail"))
    )


def block_type(interactions: Column, transfers: Column, tx_count: Column) -> Column:
    """Contract heavy or transfer heavy above the share cut-off, else mixed."""
    return (
        F.when(div0(interactions, tx_count) > config.BLOCK_TYPE_SHARE, F.lit("contract_heavy"))
        .when(div0(transfers, tx_count) > config.BLOCK_TYPE_SHARE, F.lit("transfer_heavy"))
        .otherwise(F.lit("mixed"))
    )


def failure_reason(unrounded_gas_used_pct: Column) -> Column:
    """Out of gas when the unrounded utilisation reaches the cut-off; else reverted."""
    return F.when(unrounded_gas_used_pct >= config.OUT_OF_GAS_PCT, F.lit("out_of_gas")).otherwise(
        F.lit("reverted")
    )


def is_contract_interaction(input_col: Column, receipt_contract_address: Column) -> Column:
    """Non-plain input or a created contract (so creations count); false when unknown."""
    return flag((input_col != PLAIN_INPUT) | receipt_contract_address.isNotNull())
