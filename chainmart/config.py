"""Parameters and fixed cut-offs of the models.

The three USD thresholds are user parameters; the other cut-offs are fixed by the
model definitions and exposed here with their defaults.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WhaleThresholds:
    """USD thresholds of the three whale tiers (inclusive lower bounds)."""

    whale_usd: float = 1_000.0
    large_whale_usd: float = 100_000.0
    mega_whale_usd: float = 1_000_000.0


DEFAULT_THRESHOLDS = WhaleThresholds()

# Daily loader: only values strictly above 10 ETH (in wei) are landed.
HIGH_VALUE_FLOOR_WEI = 10**19

# Wallet classes: more ledger rows than this is high frequency; a role holding more
# than this multiple of the other role's ETH makes an accumulator or distributor.
HIGH_FREQUENCY_TX_COUNT = 100
FLOW_RATIO = 2.0

# Contract tiers by activity rank (inclusive upper bounds).
TIER_1_MAX_RANK = 10
TIER_2_MAX_RANK = 100
TIER_3_MAX_RANK = 1000

# A block is contract heavy / transfer heavy above this share of its transactions.
BLOCK_TYPE_SHARE = 0.7

# A failed transaction that used at least this percent of its gas limit ran out of gas.
OUT_OF_GAS_PCT = 95.0
