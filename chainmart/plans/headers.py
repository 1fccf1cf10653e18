"""Reports that need the blocks' own headers: the gas limit and the base fee of each block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.functions.numeric import divide_or_null, round_half_up, wei_to_eth


def block_headers(blocks: DataFrame) -> DataFrame:
    """One header per block; repeated headers are copies."""
    return blocks.groupBy("block_number").agg(
        F.max("gas_limit").alias("gas_limit"), F.max("base_fee_per_gas").alias("base_fee")
    )


def block_gas_utilization(staged: DataFrame, blocks: DataFrame) -> DataFrame:
    """Gas used by each block's transactions as a percentage of the block's gas limit; null
    for blocks without a header."""
    used = staged.where("block_number IS NOT NULL").groupBy("block_number").agg(
        F.count("*").alias("tx_count"), F.sum("receipt_gas_used").alias("total_gas_used")
    )
    pct = divide_or_null(100 * F.col("total_gas_used").cast("double"), F.col("gas_limit").cast("double"))
    return used.join(block_headers(blocks), "block_number", "left").select(
        "block_number", "tx_count", "total_gas_used", "gas_limit", round_half_up(pct, 2).alias("block_gas_utilization_pct")
    )


def daily_burned_fees(staged: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each day's fees split into the burned base fee and the tips, over the transactions
    whose block has a header; the others are counted.

    Rows are first added up by day and block, so a header joins one row per day.
    """
    gas, price = F.col("receipt_gas_used").cast("decimal(20,0)"), F.col("receipt_effective_gas_price").cast("decimal(20,0)")
    per_block = staged.groupBy("tx_date", "block_number").agg(
        F.count("*").alias("n"),
        F.sum(F.when(price.isNotNull(), gas)).cast("decimal(20,0)").alias("gas"),
        F.sum(gas * price).cast("decimal(38,0)").alias("paid"),
    )
    known = F.col("base_fee").isNotNull()
    burned = (F.col("gas") * F.col("base_fee").cast("decimal(18,0)")).cast("decimal(38,0)")
    days = per_block.join(block_headers(blocks), "block_number", "left").groupBy("tx_date").agg(
        F.sum("n").alias("tx_count"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("no_header_count"),
        F.sum(burned).cast("decimal(38,0)").alias("burned"),
        F.sum(F.when(known, F.col("paid"))).cast("decimal(38,0)").alias("paid"),
    )

    def eth(wei: Column) -> Column:
        return round_half_up(wei_to_eth(wei), 8)

    share = divide_or_null(100 * F.col("burned").cast("double"), F.col("paid").cast("double"))
    return days.select(
        "tx_date",
        "tx_count",
        "no_header_count",
        eth(F.col("burned")).alias("burned_eth"),
        eth((F.col("paid") - F.col("burned")).cast("decimal(38,0)")).alias("tip_eth"),
        round_half_up(share, 2).alias("burned_share_pct"),
    )


def with_success_percentage(leaderboard: DataFrame) -> DataFrame:
    """The contract leaderboard with its success rate from 0 to 100 beside the fraction."""
    ratio = F.col("successful_interactions").cast("double") / F.col("total_interactions")
    percent = F.col("successful_interactions").cast("double") * 100 / F.col("total_interactions")
    columns: list[str | Column] = []
    for name in leaderboard.columns:
        if name == "success_rate_pct":
            columns += [round_half_up(percent, 2).alias(name), round_half_up(ratio, 2).alias("success_rate_fraction")]
        else:
            columns.append(name)
    return leaderboard.select(columns)
