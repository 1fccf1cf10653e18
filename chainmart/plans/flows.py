"""Where ETH goes: money followed from wallet to wallet, and the change of each balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions.numeric import exact_sum, gas_fee_wei, round_half_up, wei_to_eth
from chainmart.operators.graph import earliest_arrivals
from chainmart.plans.marts import plain_transfers

FOLLOWED_TIERS = ("large_whale", "mega_whale")


def trace_whale_funds(transfers: DataFrame, whales: DataFrame) -> DataFrame:
    """(wallet_address, first_reached, is_origin): every wallet that money from large whale
    alerts can have reached, and when at the earliest.

    The alerts' recipients are reached at the alert's time. A wallet that has been reached
    passes money on with each of its later plain transfers of any value, over any number of
    steps; transfers within the same block time don't follow one another.
    """
    moves = (
        plain_transfers(transfers)
        .where("value_wei > 0 AND from_address IS NOT NULL AND to_address IS NOT NULL AND block_timestamp IS NOT NULL")
        .select("hashkey", F.col("from_address").alias("src"), F.col("to_address").alias("dst"), F.col("block_timestamp").alias("at"))
    )
    alerts = whales.where(F.col("whale_tier").isin(*FOLLOWED_TIERS)).select(F.col("hashkey").alias("alert"))
    origins = moves.join(alerts, F.col("hashkey").eqNullSafe(F.col("alert")), "left_semi").select(F.col("dst").alias("node"), "at")
    reached = earliest_arrivals(moves, origins)
    is_origin = origins.select("node").distinct().withColumn("is_origin", F.lit(True))
    return reached.join(is_origin, "node", "left").select(
        F.col("node").alias("wallet_address"),
        F.col("at").alias("first_reached"),
        F.coalesce("is_origin", F.lit(False)).alias("is_origin"),
    )


def wallet_balance_changes(staged: DataFrame) -> DataFrame:
    """(wallet_address, tx_date, change_eth, running_change_eth): what each day's transactions
    change about each wallet's balance, and the sum of its changes so far.

    A successful transaction takes its value from the sender and gives it to the contract it
    creates or else to its recipient. Every transaction costs the sender its fee. Balances
    before the first day are unknown, so running changes can be negative.

    Each transaction adds to its wallets' daily sums before any shuffle, so a wallet that is
    in a large share of all transactions still brings one row per day and task, and its
    running sum covers as many rows as there are days.
    """
    value = F.when(F.col("receipt_status") == 1, F.col("value_wei")).cast("decimal(38,0)")
    fee = gas_fee_wei("receipt_gas_used", "receipt_effective_gas_price").cast("decimal(38,0)")
    nothing = F.lit(0).cast("decimal(38,0)")
    taken = F.struct(
        F.col("from_address").alias("wallet_address"), (-F.coalesce(value, nothing) - F.coalesce(fee, nothing)).cast("decimal(38,0)").alias("wei")
    )
    given = F.struct(
        F.coalesce("receipt_contract_address", "to_address").alias("wallet_address"), F.coalesce(value, nothing).alias("wei")
    )
    entries = F.when(F.col("receipt_status") == 1, F.array(taken, given)).otherwise(F.array(taken))
    daily = (
        staged.select("tx_date", F.inline(entries))
        .where("wallet_address IS NOT NULL")
        .groupBy("wallet_address", "tx_date")
        .agg(exact_sum("wei").alias("wei"))
    )
    so_far = Window.partitionBy("wallet_address").orderBy(F.asc_nulls_first("tx_date")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "wallet_address",
        "tx_date",
        round_half_up(wei_to_eth("wei"), 6).alias("change_eth"),
        round_half_up(wei_to_eth(exact_sum("wei").over(so_far)), 6).alias("running_change_eth"),
    )


def _flows_sql() -> dict[str, str]:
    from chainmart.plans.enrich import enriched_ctes
    from chainmart.plans.sqltext import eth, fee_wei, r
    from chainmart.plans.staging import STG_ETH_SQL

    ctes = enriched_ctes(STG_ETH_SQL).replace("WITH ", "WITH RECURSIVE ", 1)
    return {
        "trace": f"""{ctes},
moves AS (
  SELECT from_address AS src, to_address AS dst, block_timestamp AS seen, value_usd >= 100000 AS large
  FROM transfers
  WHERE is_successful AND transfer_type = 'eth_transfer' AND value_wei > 0
    AND from_address IS NOT NULL AND to_address IS NOT NULL AND block_timestamp IS NOT NULL),
visits AS (
  SELECT dst AS wallet, seen FROM moves WHERE large
  UNION
  SELECT m.dst, m.seen FROM visits v JOIN moves m ON m.src = v.wallet AND m.seen > v.seen)
SELECT wallet AS wallet_address, min(seen) AS first_reached,
       wallet IN (SELECT dst FROM moves WHERE large) AS is_origin
FROM visits GROUP BY wallet""",
        "balances": f"""
WITH stg AS ({STG_ETH_SQL}),
entries AS (
  SELECT from_address AS wallet_address, tx_date, -{fee_wei()} AS wei FROM stg
  UNION ALL SELECT from_address, tx_date, -CAST(value_wei AS HUGEINT) FROM stg WHERE receipt_status = 1
  UNION ALL SELECT coalesce(receipt_contract_address, to_address), tx_date, CAST(value_wei AS HUGEINT)
            FROM stg WHERE receipt_status = 1),
daily AS (
  SELECT wallet_address, tx_date, sum(wei) AS wei
  FROM entries WHERE wallet_address IS NOT NULL GROUP BY wallet_address, tx_date),
running AS (
  SELECT *, sum(wei) OVER (PARTITION BY wallet_address ORDER BY tx_date NULLS FIRST ROWS UNBOUNDED PRECEDING) AS so_far
  FROM daily)
SELECT wallet_address, tx_date, {r(eth("wei"), 6)} AS change_eth, {r(eth("so_far"), 6)} AS running_change_eth
FROM running""",
    }


# Reference SQL over the source tables. The trace lists every visit, so it suits small tables.
TRACE_WHALE_FUNDS_SQL = _flows_sql()["trace"]
WALLET_BALANCE_CHANGES_SQL = _flows_sql()["balances"]
