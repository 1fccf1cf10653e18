"""Column-level helpers: numeric conversions and classifiers (JVM-side, codegen'd)."""

from chainmart.functions.numeric import (
    div0,
    divide_or_null,
    flag,
    gas_fee_wei,
    round_half_up,
    wei_to_eth,
    wei_to_gwei,
    exact_sum,
    exact_mean,
)
from chainmart.functions.classify import (
    block_type,
    contract_tier,
    failure_reason,
    has_value,
    is_contract_interaction,
    is_eip1559,
    is_self_transfer,
    is_successful,
    transfer_type,
    wallet_type,
    whale_tier,
)
