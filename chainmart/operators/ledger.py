"""Two-sided wallet ledger: one sender entry and one receiver entry per transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = [
    "wallet_address",
    "role",
    "hashkey",
    "block_timestamp",
    "counterparty",
    "value_wei",
    "value_eth",
    "value_usd",
]


def two_sided_ledger(transfers: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Expand each transfer into a sender row and, when the recipient is known, a
    receiver row, in one scan (no union of two reads).

    The sender row is kept even for a NULL sender, which forms one NULL wallet.
    ``carry`` lists extra transfer columns to keep on both rows.
    """
    sender = F.struct(
        F.col("from_address").alias("wallet_address"),
        F.lit("sender").alias("role"),
        F.col("to_address").alias("counterparty"),
    )
    receiver = F.when(
        F.col("to_address").isNotNull(),
        F.struct(
            F.col("to_address").alias("wallet_address"),
            F.lit("receiver").alias("role"),
            F.col("from_address").alias("counterparty"),
        ),
    )
    entries = F.filter(F.array(sender, receiver), lambda e: e.isNotNull())
    extra = list(carry or [])
    exploded = transfers.select(
        F.inline(entries), "hashkey", "block_timestamp", "value_wei", "value_eth", "value_usd", *extra
    )
    return exploded.select(*LEDGER_COLUMNS, *extra)
