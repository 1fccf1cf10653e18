"""Enrichment at transaction grain: fees, values in ETH and USD, types and flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.functions import classify as C
from chainmart.functions.numeric import div0, gas_fee_wei, wei_to_eth
from chainmart.sources.prices import convert_to_usd


def gas_used_pct(gas_used: Column, gas_limit: Column) -> Column:
    """100 x gas used / gas limit, 0 for a zero limit, not capped."""
    return div0(gas_used.cast("double") * 100.0, gas_limit)


def int_eth_gas(staged: DataFrame, price: Column) -> DataFrame:
    """Per-transaction fee (exact product of gas used and effective price), its USD value,
    utilisation, fee model and implied base fee. Nothing is rounded."""
    fee_eth = wei_to_eth(gas_fee_wei("receipt_gas_used", "receipt_effective_gas_price"))
    eip1559 = C.is_eip1559(F.col("max_fee_per_gas"), F.col("max_priority_fee_per_gas"))
    return staged.select(
        "hashkey",
        "block_number",
        "block_timestamp",
        "tx_date",
        "from_address",
        F.col("gas").alias("gas_limit"),
        "gas_price",
        "receipt_gas_used",
        "receipt_effective_gas_price",
        "max_fee_per_gas",
        "max_priority_fee_per_gas",
        fee_eth.alias("gas_cost_eth"),
        convert_to_usd(fee_eth, price).alias("gas_cost_usd"),
        gas_used_pct(F.col("receipt_gas_used"), F.col("gas")).alias("gas_utilization_pct"),
        eip1559.alias("is_eip1559"),
        F.when(
            eip1559, F.col("receipt_effective_gas_price") - F.col("max_priority_fee_per_gas")
        ).alias("base_fee_per_gas"),
    )


def int_eth_transfers(staged: DataFrame, price: Column) -> DataFrame:
    """Per-transaction value in ETH and USD, transfer type, success and value flags."""
    value_eth = wei_to_eth("value_wei")
    return staged.select(
        "hashkey",
        "block_number",
        "block_timestamp",
        "tx_date",
        "from_address",
        "to_address",
        "receipt_contract_address",
        "input",
        "value_wei",
        value_eth.alias("value_eth"),
        convert_to_usd(value_eth, price).alias("value_usd"),
        C.transfer_type(F.col("input"), F.col("receipt_contract_address")).alias("transfer_type"),
        C.is_successful(F.col("receipt_status")).alias("is_successful"),
        C.has_value(F.col("value_wei")).alias("has_value"),
    )


def int_eth_contract_activity(transfers: DataFrame, keep_input: bool = False) -> DataFrame:
    """Contract calls and creations with one contract address column.

    ``keep_input`` also carries the call data, for reports that read it.
    """
    return transfers.where(F.col("transfer_type").isin(*C.CONTRACT_TYPES)).select(
        "hashkey",
        "block_number",
        "block_timestamp",
        "tx_date",
        "from_address",
        "to_address",
        "receipt_contract_address",
        F.coalesce("receipt_contract_address", "to_address").alias("contract_address"),
        "transfer_type",
        "value_eth",
        "value_usd",
        "value_wei",
        "is_successful",
        (F.col("transfer_type") == C.CONTRACT_CREATION).alias("is_contract_creation"),
        F.length("input").alias("input_data_length"),
        F.col("has_value").alias("has_eth_value"),
        *(["input"] if keep_input else []),
    )


def enriched_ctes(staged_body: str) -> str:
    """Reference SQL: the WITH list of the staged set, the latest price and the three
    enriched sets, for any staged-set query body."""
    from chainmart.plans.sqltext import div0 as sdiv0, eth, fee_wei

    return f"""
WITH stg AS ({staged_body}),
price AS (SELECT price FROM eth_usd_prices ORDER BY snapped_at DESC NULLS FIRST, price DESC LIMIT 1),
gas AS (
  SELECT hashkey, block_number, block_timestamp, tx_date, from_address, gas AS gas_limit, gas_price,
         receipt_gas_used, receipt_effective_gas_price, max_fee_per_gas, max_priority_fee_per_gas,
         {eth(fee_wei())} AS gas_cost_eth,
         {eth(fee_wei())} * (SELECT price FROM price) AS gas_cost_usd,
         {sdiv0("CAST(receipt_gas_used AS DOUBLE) * 100.0", "gas")} AS gas_utilization_pct,
         (max_fee_per_gas IS NOT NULL AND max_priority_fee_per_gas IS NOT NULL) AS is_eip1559,
         CASE WHEN max_fee_per_gas IS NOT NULL AND max_priority_fee_per_gas IS NOT NULL
              THEN receipt_effective_gas_price - max_priority_fee_per_gas END AS base_fee_per_gas,
         {fee_wei()} AS fee_wei, gas_price AS gp
  FROM stg),
transfers AS (
  SELECT hashkey, block_number, block_timestamp, tx_date, from_address, to_address,
         receipt_contract_address, input, value_wei,
         {eth("value_wei")} AS value_eth,
         {eth("value_wei")} * (SELECT price FROM price) AS value_usd,
         CASE WHEN input = '0x' THEN 'eth_transfer'
              WHEN receipt_contract_address IS NOT NULL THEN 'contract_creation'
              ELSE 'contract_interaction' END AS transfer_type,
         CASE WHEN receipt_status = 1 THEN true WHEN receipt_status = 0 THEN false END AS is_successful,
         coalesce(value_wei > 0, false) AS has_value
  FROM stg),
activity AS (
  SELECT hashkey, block_number, block_timestamp, tx_date, from_address, to_address,
         receipt_contract_address, coalesce(receipt_contract_address, to_address) AS contract_address,
         transfer_type, value_eth, value_usd, value_wei, is_successful,
         transfer_type = 'contract_creation' AS is_contract_creation,
         CAST(length(input) AS INTEGER) AS input_data_length, has_value AS has_eth_value, input
  FROM transfers WHERE transfer_type IN ('contract_creation', 'contract_interaction'))
"""


def _enriched_sql() -> dict[str, str]:
    from chainmart.plans.staging import STG_ETH_SQL

    ctes = enriched_ctes(STG_ETH_SQL)
    return {
        "gas": ctes
        + """SELECT hashkey, block_number, block_timestamp, tx_date, from_address, gas_limit, gas_price,
       receipt_gas_used, receipt_effective_gas_price, max_fee_per_gas, max_priority_fee_per_gas,
       gas_cost_eth, gas_cost_usd, gas_utilization_pct, is_eip1559, base_fee_per_gas FROM gas""",
        "transfers": ctes + "SELECT * FROM transfers",
        "activity": ctes
        + """SELECT hashkey, block_number, block_timestamp, tx_date, from_address, to_address,
       receipt_contract_address, contract_address, transfer_type, value_eth, value_usd, value_wei,
       is_successful, is_contract_creation, input_data_length, has_eth_value FROM activity""",
    }


# Reference SQL of the three enriched sets over the source tables.
INT_ETH_GAS_SQL = _enriched_sql()["gas"]
INT_ETH_TRANSFERS_SQL = _enriched_sql()["transfers"]
INT_ETH_CONTRACT_ACTIVITY_SQL = _enriched_sql()["activity"]
