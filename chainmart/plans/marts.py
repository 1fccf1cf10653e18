"""The six marts: whale alerts, daily fee trends, wallet profiles, contract leaderboard,
per-block activity and failed-transaction analysis.

Value totals and means are computed from exact wei sums and converted once, so they
do not depend on partitioning. USD totals use the single latest price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart import config
from chainmart.config import WhaleThresholds
from chainmart.functions import classify as C
from chainmart.functions.numeric import (
    divide_or_null,
    exact_mean,
    exact_sum,
    gas_fee_wei,
    round_half_up as rnd,
    wei_to_eth,
    WEI_PER_ETH,
    WEI_PER_GWEI,
)
from chainmart.operators.ledger import two_sided_ledger
from chainmart.operators.quantiles import exact_quantiles
from chainmart.operators.ranking import ranked
from chainmart.plans.enrich import gas_used_pct

WHALE_ALERT_COLUMNS = [
    "hashkey",
    "block_number",
    "block_timestamp",
    "tx_date",
    "from_address",
    "to_address",
    "value_wei",
    "value_eth_rounded",
    "value_usd",
    "whale_tier",
    "usd_rank",
    "is_self_transfer",
    "is_successful",
    "transfer_type",
]


def whale_candidates(transfers: DataFrame, thresholds: WhaleThresholds = config.DEFAULT_THRESHOLDS) -> DataFrame:
    """Successful transactions of any type worth at least the whale threshold in USD."""
    return transfers.where(F.col("is_successful") & (F.col("value_usd") >= thresholds.whale_usd))


def rank_whales(
    candidates: DataFrame, thresholds: WhaleThresholds = config.DEFAULT_THRESHOLDS
) -> DataFrame:
    """Tier the candidates and rank them within their day by USD value (ties by hash)."""
    rows = candidates.select(
        "hashkey",
        "block_number",
        "block_timestamp",
        "tx_date",
        "from_address",
        "to_address",
        "value_wei",
        rnd(F.col("value_eth"), 6).alias("value_eth_rounded"),
        "value_usd",
        C.whale_tier(F.col("value_usd"), thresholds).alias("whale_tier"),
        C.is_self_transfer(F.col("from_address"), F.col("to_address")).alias("is_self_transfer"),
        "is_successful",
        "transfer_type",
    )
    out = ranked(
        rows,
        [F.col("value_usd").desc_nulls_first(), F.col("hashkey").asc_nulls_first()],
        ["tx_date"],
        name="usd_rank",
    )
    return out.select(*WHALE_ALERT_COLUMNS)


def whale_alert(transfers: DataFrame, thresholds: WhaleThresholds = config.DEFAULT_THRESHOLDS) -> DataFrame:
    """Large successful transactions, tiered and ranked per day."""
    return rank_whales(whale_candidates(transfers, thresholds), thresholds)


# Rank accuracy of the approximate median: rank error at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def gas_price_trends(gas: DataFrame, price: Column, exact_median: bool = True) -> DataFrame:
    """Daily fee statistics per fee model over all transactions, failures included.

    The exact median numbers each group's values across many tasks; with
    ``exact_median=False`` a quantile sketch (rank error n / MEDIAN_ACCURACY) is used.
    """
    keys = ["tx_date", "is_eip1559"]
    fee = gas_fee_wei("receipt_gas_used", "receipt_effective_gas_price")
    mean_fee_eth = exact_sum(fee).cast("double") / F.count(fee) / WEI_PER_ETH
    stats = gas.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tx_count"),
        rnd(exact_mean("gas_price") / WEI_PER_GWEI, 4).alias("avg_gas_price_gwei"),
        rnd(mean_fee_eth, 8).alias("avg_gas_cost_eth"),
        rnd(mean_fee_eth * price, 4).alias("avg_gas_cost_usd"),
        rnd(F.max("gas_cost_usd"), 4).alias("max_gas_cost_usd"),
        rnd(wei_to_eth(exact_sum(fee)), 6).alias("total_gas_spent_eth"),
        rnd(F.avg("gas_utilization_pct"), 2).alias("avg_gas_utilization_pct"),
        rnd(F.count_if(F.col("is_eip1559")) * 100.0 / F.count(F.lit(1)), 2).alias(
            "eip1559_adoption_pct"
        ),
    )
    if exact_median:
        medians = exact_quantiles(gas, "gas_cost_usd", {"median_gas_cost_usd": 0.5}, keys, spread_by="hashkey")
    else:
        medians = gas.groupBy(*keys).agg(
            F.percentile_approx("gas_cost_usd", 0.5, MEDIAN_ACCURACY).alias("median_gas_cost_usd")
        )
    s, m = stats.alias("s"), medians.alias("m")
    cond = F.col("s.tx_date").eqNullSafe(F.col("m.tx_date")) & F.col("s.is_eip1559").eqNullSafe(
        F.col("m.is_eip1559")
    )
    joined = s.join(m, cond, "left").select("s.*", F.col("m.median_gas_cost_usd"))
    return joined.select(
        "tx_date",
        "is_eip1559",
        "tx_count",
        "avg_gas_price_gwei",
        "avg_gas_cost_eth",
        "avg_gas_cost_usd",
        rnd(F.col("median_gas_cost_usd"), 4).alias("median_gas_cost_usd"),
        "max_gas_cost_usd",
        "total_gas_spent_eth",
        "avg_gas_utilization_pct",
        "eip1559_adoption_pct",
    ).orderBy(F.col("tx_date").desc_nulls_first(), F.col("is_eip1559").desc_nulls_first())


def plain_transfers(transfers: DataFrame) -> DataFrame:
    """Successful plain ETH transfers."""
    return transfers.where(F.col("is_successful") & (F.col("transfer_type") == C.ETH_TRANSFER))


def wallet_ledger(transfers: DataFrame) -> DataFrame:
    """Two-sided ledger of successful plain ETH transfers."""
    return two_sided_ledger(plain_transfers(transfers))


def whale_senders(whales: DataFrame) -> DataFrame:
    """Distinct senders of whale alerts (NULL included once)."""
    return whales.select(F.col("from_address").alias("wallet_address")).distinct()


def active_wallets(transfers: DataFrame, whales: DataFrame, price: Column) -> DataFrame:
    """Two-sided profile and behaviour class of every wallet in successful plain transfers."""
    return wallet_profiles(wallet_ledger(transfers), whales, price)


def wallet_profiles(ledger: DataFrame, whales: DataFrame, price: Column) -> DataFrame:
    """Profile and class of every wallet in a two-sided ledger that has all of its entries."""
    is_send = F.col("role") == "sender"
    is_recv = F.col("role") == "receiver"
    profile = ledger.groupBy("wallet_address").agg(
        F.count_if(is_send).alias("send_count"),
        F.count_if(is_recv).alias("receive_count"),
        F.count(F.lit(1)).alias("total_tx_count"),
        F.sum(F.when(is_send, F.col("value_wei").cast("decimal(38,0)")).otherwise(F.lit(0))).alias("_sent_wei"),
        F.sum(F.when(is_recv, F.col("value_wei").cast("decimal(38,0)")).otherwise(F.lit(0))).alias("_recv_wei"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
        F.count_distinct("counterparty").alias("unique_counterparties"),
    )
    senders = whale_senders(whales).where(F.col("wallet_address").isNotNull()).select(
        "wallet_address", F.lit(True).alias("_whale")
    )
    joined = profile.join(senders, "wallet_address", "left")
    sent_eth = wei_to_eth("_sent_wei")
    recv_eth = wei_to_eth("_recv_wei")

    def usd(eth: Column, other_count: Column) -> Column:
        # Without a price, a role's USD total is 0 when the wallet has other-role rows.
        return F.when(price.isNull(), F.when(other_count > 0, F.lit(0.0))).otherwise(rnd(eth * price, 2))

    is_whale = F.col("_whale").isNotNull()
    total_eth_sent = rnd(sent_eth, 6)
    total_eth_received = rnd(recv_eth, 6)
    return joined.select(
        "wallet_address",
        "send_count",
        "receive_count",
        "total_tx_count",
        total_eth_sent.alias("total_eth_sent"),
        total_eth_received.alias("total_eth_received"),
        usd(sent_eth, F.col("receive_count")).alias("total_usd_sent"),
        usd(recv_eth, F.col("send_count")).alias("total_usd_received"),
        "first_seen",
        "last_seen",
        "unique_counterparties",
        is_whale.alias("is_whale"),
        C.wallet_type(is_whale, F.col("total_tx_count"), total_eth_sent, total_eth_received).alias(
            "wallet_type"
        ),
    )


def contract_calls(activity: DataFrame) -> DataFrame:
    """Interactions with a known contract address, failures included."""
    return activity.where(
        (F.col("transfer_type") == C.CONTRACT_INTERACTION) & F.col("contract_address").isNotNull()
    )


def contract_leaderboard(activity: DataFrame, price: Column) -> DataFrame:
    """Usage, success, value, two global ranks and a tier per called contract."""
    return rank_contracts(contract_usage(activity, price))


def contract_usage(activity: DataFrame, price: Column) -> DataFrame:
    """Usage, success and value per called contract."""
    stats = contract_calls(activity).groupBy("contract_address").agg(
        F.count(F.lit(1)).alias("total_interactions"),
        F.count_if(F.col("is_successful")).alias("successful_interactions"),
        F.count_distinct("from_address").alias("unique_callers"),
        exact_sum("value_wei").alias("_wei"),
        F.count("value_wei").alias("_wei_n"),
        exact_sum("input_data_length").alias("_len"),
        F.count("input_data_length").alias("_len_n"),
        F.min("block_timestamp").alias("first_interaction"),
        F.max("block_timestamp").alias("last_interaction"),
    )
    eth = wei_to_eth("_wei")
    return stats.select(
        "contract_address",
        "total_interactions",
        "successful_interactions",
        rnd(divide_or_null(F.col("successful_interactions"), F.col("total_interactions")), 2).alias(
            "success_rate_pct"
        ),
        "unique_callers",
        rnd(eth, 6).alias("total_eth_received"),
        rnd(F.try_divide(eth, F.col("_wei_n")), 6).alias("avg_eth_per_interaction"),
        rnd(eth * price, 2).alias("total_usd_received"),
        rnd(F.try_divide(F.col("_len").cast("double"), F.col("_len_n")), 0).alias("avg_input_data_length"),
        "first_interaction",
        "last_interaction",
    )


# What the leaderboard adds to a contract's usage.
CONTRACT_RANKS = ("activity_rank", "eth_rank", "contract_tier")


def rank_contracts(board: DataFrame) -> DataFrame:
    """Rank all contracts by calls and by value, and tier them."""
    by_activity = ranked(
        board,
        [F.col("total_interactions").desc_nulls_first(), F.col("contract_address").asc_nulls_first()],
        name="activity_rank",
    )
    by_eth = ranked(
        by_activity,
        [F.col("total_eth_received").desc_nulls_first(), F.col("contract_address").asc_nulls_first()],
        name="eth_rank",
    )
    return by_eth.select(
        *board.columns,
        "activity_rank",
        "eth_rank",
        C.contract_tier(F.col("activity_rank")).alias("contract_tier"),
    )


def block_activity(staged: DataFrame) -> DataFrame:
    """Throughput, failures, value, gas and type mix per block (NULL block one group)."""
    rca = F.col("receipt_contract_address")
    inp = F.col("input")
    stats = staged.groupBy("block_number").agg(
        F.min("block_timestamp").alias("block_timestamp"),
        F.min("tx_date").alias("tx_date"),
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(F.col("receipt_status") == 1).alias("successful_tx_count"),
        F.count_if(F.col("receipt_status") == 0).alias("failed_tx_count"),
        F.count_distinct("from_address").alias("unique_senders"),
        F.count_distinct("to_address").alias("unique_receivers"),
        exact_sum("value_wei").alias("_wei"),
        F.sum("receipt_gas_used").alias("total_gas_used"),
        F.max("gas").alias("_max_gas"),
        exact_mean("gas_price").alias("_avg_gas_price"),
        F.count_if(inp == C.PLAIN_INPUT).alias("eth_transfer_count"),
        F.count_if(inp.isNotNull() & (inp != C.PLAIN_INPUT) & rca.isNull()).alias(
            "contract_interaction_count"
        ),
        F.count_if(rca.isNotNull()).alias("contract_creation_count"),
    )
    return stats.select(
        "block_number",
        "block_timestamp",
        "tx_date",
        "tx_count",
        "successful_tx_count",
        "failed_tx_count",
        rnd(F.col("failed_tx_count") * 100.0 / F.col("tx_count"), 2).alias("failure_rate_pct"),
        "unique_senders",
        "unique_receivers",
        rnd(wei_to_eth("_wei"), 6).alias("total_eth_transferred"),
        "total_gas_used",
        rnd(divide_or_null(F.col("total_gas_used") * 100.0, F.col("_max_gas")), 2).alias(
            "block_gas_utilization_pct"
        ),
        rnd(F.col("_avg_gas_price") / WEI_PER_GWEI, 4).alias("avg_gas_price_gwei"),
        "eth_transfer_count",
        "contract_interaction_count",
        "contract_creation_count",
        C.block_type(
            F.col("contract_interaction_count"), F.col("eth_transfer_count"), F.col("tx_count")
        ).alias("block_type"),
    )


def failed_transactions(staged: DataFrame) -> DataFrame:
    """Rows whose status is exactly 0 (an unknown status is not a failure)."""
    return staged.where(F.col("receipt_status") == 0)


def failed_tx_analysis(staged: DataFrame, price: Column) -> DataFrame:
    """Wasted fee and inferred cause of every failed transaction."""
    fee_eth = wei_to_eth(gas_fee_wei("receipt_gas_used", "receipt_effective_gas_price"))
    pct = gas_used_pct(F.col("receipt_gas_used"), F.col("gas"))
    return failed_transactions(staged).select(
        "hashkey",
        "block_number",
        "block_timestamp",
        F.col("tx_date").alias("failure_date"),
        "from_address",
        "to_address",
        "receipt_contract_address",
        F.col("gas").alias("gas_limit"),
        "receipt_gas_used",
        rnd(fee_eth, 8).alias("gas_cost_eth"),
        rnd(fee_eth * price, 4).alias("wasted_usd"),
        rnd(pct, 2).alias("gas_used_pct"),
        C.failure_reason(pct).alias("failure_reason"),
        C.is_contract_interaction(F.col("input"), F.col("receipt_contract_address")).alias(
            "is_contract_interaction"
        ),
        "gas_price",
        "receipt_effective_gas_price",
        "input",
        "transaction_type",
    )


def mart_order(name: str) -> list[Column]:
    """Final order of a sorted mart, applied before it is written (empty if unordered)."""
    orders = {
        "gas_price_trends": [F.col("tx_date").desc_nulls_first(), F.col("is_eip1559").desc_nulls_first()],
        "contract_leaderboard": [F.col("activity_rank").asc()],
        "block_activity": [F.col("block_number").desc_nulls_first()],
        "failed_tx_analysis": [F.col("block_timestamp").desc_nulls_first()],
    }
    return orders.get(name, [])


def marts_sql(ctes: str) -> dict[str, str]:
    """Reference SQL of the six marts (plus the ledger and whale senders), given the
    WITH list of :func:`chainmart.plans.enrich.enriched_ctes`."""
    from chainmart.plans.sqltext import div0 as sdiv0, dbl, eth, interpolated, r

    whales = f"""whales AS (
  SELECT hashkey, block_number, block_timestamp, tx_date, from_address, to_address, value_wei,
         {r("value_eth", 6)} AS value_eth_rounded, value_usd,
         CASE WHEN value_usd >= 1000000 THEN 'mega_whale' WHEN value_usd >= 100000 THEN 'large_whale'
              WHEN value_usd >= 1000 THEN 'whale' END AS whale_tier,
         CAST(row_number() OVER (PARTITION BY tx_date ORDER BY value_usd DESC NULLS FIRST, hashkey ASC NULLS FIRST)
              AS INTEGER) AS usd_rank,
         coalesce(from_address = to_address, false) AS is_self_transfer, is_successful, transfer_type
  FROM transfers WHERE is_successful AND value_usd >= 1000)"""
    ledger = """plain AS (SELECT * FROM transfers WHERE is_successful AND transfer_type = 'eth_transfer'),
ledger AS (
  SELECT from_address AS wallet_address, 'sender' AS role, hashkey, block_timestamp,
         to_address AS counterparty, value_wei, value_eth, value_usd FROM plain
  UNION ALL
  SELECT to_address, 'receiver', hashkey, block_timestamp, from_address, value_wei, value_eth, value_usd
  FROM plain WHERE to_address IS NOT NULL)"""
    p = "(SELECT price FROM price)"
    med_pos = "0.5 * (n - 1)"
    sql = {}
    sql["whale_alert"] = ctes + f", {whales} SELECT * FROM whales"
    sql["whale_senders"] = ctes + f", {whales} SELECT DISTINCT from_address AS wallet_address FROM whales"
    sql["wallet_ledger"] = ctes + f", {ledger} SELECT * FROM ledger"
    sql["gas_price_trends"] = ctes + f""",
ordered AS (
  SELECT tx_date, is_eip1559, gas_cost_usd AS v,
         row_number() OVER (PARTITION BY tx_date, is_eip1559 ORDER BY gas_cost_usd) - 1 AS i,
         count(*) OVER (PARTITION BY tx_date, is_eip1559) AS n
  FROM gas WHERE gas_cost_usd IS NOT NULL),
med AS (SELECT tx_date, is_eip1559, {interpolated("v", "i", med_pos)} AS median FROM ordered GROUP BY ALL),
stats AS (
  SELECT tx_date, is_eip1559, count(*) AS tx_count,
         {r(f"{dbl('sum(CAST(gp AS HUGEINT))')} / count(gp) / 1e9", 4)} AS avg_gas_price_gwei,
         {r(f"{dbl('sum(fee_wei)')} / count(fee_wei) / 1e18", 8)} AS avg_gas_cost_eth,
         {r(f"{dbl('sum(fee_wei)')} / count(fee_wei) / 1e18 * {p}", 4)} AS avg_gas_cost_usd,
         {r("max(gas_cost_usd)", 4)} AS max_gas_cost_usd,
         {r(eth("sum(fee_wei)"), 6)} AS total_gas_spent_eth,
         {r("avg(gas_utilization_pct)", 2)} AS avg_gas_utilization_pct,
         {r("CAST(count(*) FILTER (WHERE is_eip1559) AS DOUBLE) * 100.0 / count(*)", 2)} AS eip1559_adoption_pct
  FROM gas GROUP BY tx_date, is_eip1559)
SELECT s.tx_date, s.is_eip1559, s.tx_count, s.avg_gas_price_gwei, s.avg_gas_cost_eth, s.avg_gas_cost_usd,
       {r("m.median", 4)} AS median_gas_cost_usd, s.max_gas_cost_usd, s.total_gas_spent_eth,
       s.avg_gas_utilization_pct, s.eip1559_adoption_pct
FROM stats s LEFT JOIN med m
  ON s.tx_date IS NOT DISTINCT FROM m.tx_date AND s.is_eip1559 IS NOT DISTINCT FROM m.is_eip1559
ORDER BY s.tx_date DESC NULLS FIRST, s.is_eip1559 DESC NULLS FIRST"""
    sent = eth("sent_wei")
    recv = eth("recv_wei")
    sql["active_wallets"] = ctes + f", {whales}, {ledger}" + f""",
prof AS (
  SELECT wallet_address,
         count(*) FILTER (WHERE role = 'sender') AS send_count,
         count(*) FILTER (WHERE role = 'receiver') AS receive_count,
         count(*) AS total_tx_count,
         sum(CASE WHEN role = 'sender' THEN value_wei ELSE 0 END) AS sent_wei,
         sum(CASE WHEN role = 'receiver' THEN value_wei ELSE 0 END) AS recv_wei,
         min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
         count(DISTINCT counterparty) AS unique_counterparties
  FROM ledger GROUP BY wallet_address),
ws AS (SELECT DISTINCT from_address AS w FROM whales WHERE from_address IS NOT NULL),
j AS (SELECT prof.*, ws.w IS NOT NULL AS is_whale,
             {r(sent, 6)} AS total_eth_sent, {r(recv, 6)} AS total_eth_received,
             {sent} AS sent_eth, {recv} AS recv_eth
      FROM prof LEFT JOIN ws ON prof.wallet_address = ws.w)
SELECT wallet_address, send_count, receive_count, total_tx_count, total_eth_sent, total_eth_received,
       CASE WHEN {p} IS NULL THEN (CASE WHEN receive_count > 0 THEN 0.0 END) ELSE {r(f"sent_eth * {p}", 2)} END AS total_usd_sent,
       CASE WHEN {p} IS NULL THEN (CASE WHEN send_count > 0 THEN 0.0 END) ELSE {r(f"recv_eth * {p}", 2)} END AS total_usd_received,
       first_seen, last_seen, unique_counterparties, is_whale,
       CASE WHEN is_whale THEN 'whale' WHEN total_tx_count > 100 THEN 'high_frequency'
            WHEN total_eth_received > total_eth_sent * 2.0 THEN 'accumulator'
            WHEN total_eth_sent > total_eth_received * 2.0 THEN 'distributor' ELSE 'regular' END AS wallet_type
FROM j"""
    sql["contract_leaderboard"] = ctes + f""",
st AS (
  SELECT contract_address, count(*) AS total_interactions,
         count(*) FILTER (WHERE is_successful) AS successful_interactions,
         count(DISTINCT from_address) AS unique_callers,
         sum(value_wei) AS wei, count(value_wei) AS wei_n,
         sum(input_data_length) AS len, count(input_data_length) AS len_n,
         min(block_timestamp) AS first_interaction, max(block_timestamp) AS last_interaction
  FROM activity WHERE transfer_type = 'contract_interaction' AND contract_address IS NOT NULL
  GROUP BY contract_address),
b AS (
  SELECT contract_address, total_interactions, successful_interactions,
         {r("CAST(successful_interactions AS DOUBLE) / total_interactions", 2)} AS success_rate_pct,
         unique_callers, {r(eth("wei"), 6)} AS total_eth_received,
         {r(f"{eth('wei')} / NULLIF(wei_n, 0)", 6)} AS avg_eth_per_interaction,
         {r(f"{eth('wei')} * {p}", 2)} AS total_usd_received,
         {r("CAST(len AS DOUBLE) / NULLIF(len_n, 0)", 0)} AS avg_input_data_length,
         first_interaction, last_interaction
  FROM st),
rk AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_interactions DESC NULLS FIRST, contract_address) AS INTEGER) AS activity_rank,
            CAST(row_number() OVER (ORDER BY total_eth_received DESC NULLS FIRST, contract_address) AS INTEGER) AS eth_rank
  FROM b)
SELECT *, CASE WHEN activity_rank <= 10 THEN 'tier_1' WHEN activity_rank <= 100 THEN 'tier_2'
               WHEN activity_rank <= 1000 THEN 'tier_3' ELSE 'long_tail' END AS contract_tier
FROM rk ORDER BY activity_rank"""
    sql["block_activity"] = ctes + f""",
st AS (
  SELECT block_number, min(block_timestamp) AS block_timestamp, min(tx_date) AS tx_date,
         count(*) AS tx_count,
         count(*) FILTER (WHERE receipt_status = 1) AS successful_tx_count,
         count(*) FILTER (WHERE receipt_status = 0) AS failed_tx_count,
         count(DISTINCT from_address) AS unique_senders, count(DISTINCT to_address) AS unique_receivers,
         sum(value_wei) AS wei, CAST(sum(receipt_gas_used) AS BIGINT) AS total_gas_used, max(gas) AS max_gas,
         {dbl("sum(CAST(gas_price AS HUGEINT))")} / count(gas_price) AS avg_gp,
         count(*) FILTER (WHERE input = '0x') AS eth_transfer_count,
         count(*) FILTER (WHERE input IS NOT NULL AND input <> '0x' AND receipt_contract_address IS NULL)
           AS contract_interaction_count,
         count(*) FILTER (WHERE receipt_contract_address IS NOT NULL) AS contract_creation_count
  FROM stg GROUP BY block_number)
SELECT block_number, block_timestamp, tx_date, tx_count, successful_tx_count, failed_tx_count,
       {r("CAST(failed_tx_count AS DOUBLE) * 100.0 / tx_count", 2)} AS failure_rate_pct,
       unique_senders, unique_receivers, {r(eth("wei"), 6)} AS total_eth_transferred, total_gas_used,
       {r("CAST(total_gas_used AS DOUBLE) * 100.0 / NULLIF(max_gas, 0)", 2)} AS block_gas_utilization_pct,
       {r("avg_gp / 1e9", 4)} AS avg_gas_price_gwei,
       eth_transfer_count, contract_interaction_count, contract_creation_count,
       CASE WHEN {sdiv0("contract_interaction_count", "tx_count")} > 0.7 THEN 'contract_heavy'
            WHEN {sdiv0("eth_transfer_count", "tx_count")} > 0.7 THEN 'transfer_heavy' ELSE 'mixed' END AS block_type
FROM st ORDER BY block_number DESC NULLS FIRST"""
    pct = sdiv0("CAST(receipt_gas_used AS DOUBLE) * 100.0", "gas")
    fee = eth("CAST(receipt_gas_used AS HUGEINT) * receipt_effective_gas_price")
    sql["failed_tx_analysis"] = ctes + f"""
SELECT hashkey, block_number, block_timestamp, tx_date AS failure_date, from_address, to_address,
       receipt_contract_address, gas AS gas_limit, receipt_gas_used,
       {r(fee, 8)} AS gas_cost_eth, {r(f"{fee} * {p}", 4)} AS wasted_usd,
       {r(pct, 2)} AS gas_used_pct,
       CASE WHEN {pct} >= 95 THEN 'out_of_gas' ELSE 'reverted' END AS failure_reason,
       coalesce(input <> '0x' OR receipt_contract_address IS NOT NULL, false) AS is_contract_interaction,
       gas_price, receipt_effective_gas_price, input, transaction_type
FROM stg WHERE receipt_status = 0 ORDER BY block_timestamp DESC NULLS FIRST"""
    return sql


def _source_marts_sql() -> dict[str, str]:
    from chainmart.plans.enrich import enriched_ctes
    from chainmart.plans.staging import STG_ETH_SQL

    return marts_sql(enriched_ctes(STG_ETH_SQL))


# Reference SQL of each mart over the source tables.
WHALE_ALERT_SQL = _source_marts_sql()["whale_alert"]
WHALE_SENDERS_SQL = _source_marts_sql()["whale_senders"]
WALLET_LEDGER_SQL = _source_marts_sql()["wallet_ledger"]
GAS_PRICE_TRENDS_SQL = _source_marts_sql()["gas_price_trends"]
ACTIVE_WALLETS_SQL = _source_marts_sql()["active_wallets"]
CONTRACT_LEADERBOARD_SQL = _source_marts_sql()["contract_leaderboard"]
BLOCK_ACTIVITY_SQL = _source_marts_sql()["block_activity"]
FAILED_TX_ANALYSIS_SQL = _source_marts_sql()["failed_tx_analysis"]
