"""The staged transaction: 22 typed columns, in order.

Each entry is (staged column, source key, Spark SQL type). Three keys are renamed on
staging: ``date`` -> ``tx_date``, ``hash`` -> ``hashkey``, ``value`` -> ``value_wei``.
"""

from __future__ import annotations

STAGED_FIELDS: list[tuple[str, str, str]] = [
    ("block_hash", "block_hash", "string"),
    ("block_number", "block_number", "bigint"),
    ("block_timestamp", "block_timestamp", "timestamp_ntz"),
    ("tx_date", "date", "date"),
    ("hashkey", "hash", "string"),
    ("transaction_index", "transaction_index", "bigint"),
    ("transaction_type", "transaction_type", "bigint"),
    ("from_address", "from_address", "string"),
    ("to_address", "to_address", "string"),
    ("receipt_contract_address", "receipt_contract_address", "string"),
    ("gas", "gas", "bigint"),
    ("gas_price", "gas_price", "bigint"),
    ("max_fee_per_gas", "max_fee_per_gas", "bigint"),
    ("max_priority_fee_per_gas", "max_priority_fee_per_gas", "bigint"),
    ("receipt_cumulative_gas_used", "receipt_cumulative_gas_used", "bigint"),
    ("receipt_effective_gas_price", "receipt_effective_gas_price", "bigint"),
    ("receipt_gas_used", "receipt_gas_used", "bigint"),
    ("nonce", "nonce", "bigint"),
    ("value_wei", "value", "decimal(38,0)"),
    ("input", "input", "string"),
    ("receipt_status", "receipt_status", "bigint"),
    ("last_modified", "last_modified", "timestamp_ntz"),
]

STAGED_COLUMNS: list[str] = [name for name, _, _ in STAGED_FIELDS]

# The three address columns whose exact empty string means "absent".
BLANKABLE_ADDRESSES = ("from_address", "to_address", "receipt_contract_address")

# Columns of the flat source tables, in the source's own names.
SOURCE_COLUMNS: list[str] = [key for _, key, _ in STAGED_FIELDS]

STAGED_DDL = ", ".join(f"{name} {typ}" for name, _, typ in STAGED_FIELDS)
