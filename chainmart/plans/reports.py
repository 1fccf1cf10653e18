"""Analytical reports built on the staged and enriched sets.

Totals of ETH are exact wei sums converted once; rankings break ties on a key so
results are deterministic. Top-k per group uses Spark's per-task group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.config import WhaleThresholds, DEFAULT_THRESHOLDS
from chainmart.functions import classify as C
from chainmart.functions.numeric import (
    WEI_PER_GWEI,
    exact_mean,
    exact_sum,
    gas_fee_wei,
    round_half_up as rnd,
    wei_to_eth,
)
from chainmart.functions.timeparts import hour_start, week_start
from chainmart.operators.ledger import two_sided_ledger
from chainmart.operators.quantiles import exact_quantiles
from chainmart.operators.ranking import global_top, top_per_group
from chainmart.plans.marts import contract_calls, plain_transfers, rank_whales, whale_candidates


def _sum_wei_when(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("value_wei").cast("decimal(38,0)")).otherwise(F.lit(0)))


def daily_whale_summary(whales: DataFrame, price: Column) -> DataFrame:
    """Per day and tier: alert count, ETH and USD totals, largest alert, senders, self-transfers."""
    return whales.groupBy("tx_date", "whale_tier").agg(
        F.count(F.lit(1)).alias("alert_count"),
        rnd(wei_to_eth(exact_sum("value_wei")), 6).alias("total_value_eth"),
        rnd(wei_to_eth(exact_sum("value_wei")) * price, 2).alias("total_value_usd"),
        rnd(F.max("value_usd"), 2).alias("max_value_usd"),
        F.count_distinct("from_address").alias("distinct_senders"),
        F.count_if(F.col("is_self_transfer")).alias("self_transfer_count"),
    )


def whale_alert_plain_transfers(
    transfers: DataFrame, thresholds: WhaleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Whale alerts over plain ETH transfers only, ranked among them per day."""
    candidates = whale_candidates(transfers, thresholds).where(F.col("transfer_type") == C.ETH_TRANSFER)
    return rank_whales(candidates, thresholds)


def daily_eip1559_adoption(staged: DataFrame) -> DataFrame:
    """True daily share of fee-market transactions, and the legacy-type count."""
    eip = C.is_eip1559(F.col("max_fee_per_gas"), F.col("max_priority_fee_per_gas"))
    return staged.groupBy("tx_date").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(eip).alias("eip1559_count"),
        rnd(F.count_if(eip) * 100.0 / F.count(F.lit(1)), 2).alias("adoption_pct"),
        F.count_if(F.col("transaction_type") == 0).alias("legacy_count"),
    )


def top_gas_spenders_daily(gas: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` senders who paid the most in fees (exact wei totals)."""
    fee = gas_fee_wei("receipt_gas_used", "receipt_effective_gas_price")
    per_sender = (
        gas.where(F.col("from_address").isNotNull() & F.col("tx_date").isNotNull())
        .groupBy("tx_date", "from_address")
        .agg(exact_sum(fee).alias("_fee_wei"), F.count(F.lit(1)).alias("tx_count"))
    )
    top = top_per_group(
        per_sender,
        ["tx_date"],
        [F.col("_fee_wei").desc_nulls_last(), F.col("from_address").asc()],
        k,
        name="spend_rank",
    )
    return top.select(
        "tx_date",
        "spend_rank",
        "from_address",
        rnd(wei_to_eth("_fee_wei"), 8).alias("total_gas_cost_eth"),
        "tx_count",
    )


def wallet_daily_activity(transfers: DataFrame) -> DataFrame:
    """Per wallet and day: sends, receipts and ETH moved in successful plain transfers."""
    ledger = two_sided_ledger(plain_transfers(transfers), carry=["tx_date"])
    send, recv = F.col("role") == "sender", F.col("role") == "receiver"
    return ledger.groupBy("wallet_address", "tx_date").agg(
        F.count_if(send).alias("send_count"),
        F.count_if(recv).alias("receive_count"),
        rnd(wei_to_eth(_sum_wei_when(send)), 6).alias("eth_sent"),
        rnd(wei_to_eth(_sum_wei_when(recv)), 6).alias("eth_received"),
    )


def counterparty_edges(transfers: DataFrame) -> DataFrame:
    """Directed edges of successful plain transfers with exact wei totals (``_wei``)."""
    return (
        plain_transfers(transfers)
        .where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
        .groupBy("from_address", "to_address")
        .agg(
            F.count(F.lit(1)).alias("transfer_count"),
            exact_sum("value_wei").alias("_wei"),
            F.min("block_timestamp").alias("first_ts"),
            F.max("block_timestamp").alias("last_ts"),
        )
    )


def wallet_counterparty_edges(transfers: DataFrame) -> DataFrame:
    """Directed wallet-to-wallet edge list of successful plain transfers."""
    return counterparty_edges(transfers).select(
        "from_address",
        "to_address",
        "transfer_count",
        rnd(wei_to_eth("_wei"), 6).alias("total_eth"),
        "first_ts",
        "last_ts",
    )


def top_wallet_flows(transfers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest wallet-to-wallet flows by exact wei total."""
    edges = counterparty_edges(transfers)
    top = global_top(
        edges,
        [F.col("_wei").desc_nulls_last(), F.col("from_address").asc(), F.col("to_address").asc()],
        k,
        name="flow_rank",
    )
    return top.select(
        "flow_rank",
        "from_address",
        "to_address",
        rnd(wei_to_eth("_wei"), 6).alias("total_eth"),
        "transfer_count",
    )


def contract_top_callers(activity: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent callers of every called contract."""
    per_caller = (
        contract_calls(activity)
        .where(F.col("from_address").isNotNull())
        .groupBy("contract_address", "from_address")
        .agg(
            F.count(F.lit(1)).alias("call_count"),
            F.count_if(F.col("is_successful") == F.lit(False)).alias("failed_count"),
        )
    )
    top = top_per_group(
        per_caller,
        ["contract_address"],
        [F.col("call_count").desc(), F.col("from_address").asc()],
        k,
        name="caller_rank",
    )
    return top.select("contract_address", "caller_rank", "from_address", "call_count", "failed_count")


def failed_tx_by_contract(failed: DataFrame, price: Column) -> DataFrame:
    """Failures, causes and wasted fees per target contract or recipient."""
    fee = gas_fee_wei("receipt_gas_used", "receipt_effective_gas_price")
    wasted = wei_to_eth(exact_sum(fee))
    return failed.groupBy(F.coalesce("receipt_contract_address", "to_address").alias("target")).agg(
        F.count(F.lit(1)).alias("failure_count"),
        F.count_if(F.col("failure_reason") == "out_of_gas").alias("out_of_gas_count"),
        F.count_if(F.col("failure_reason") == "reverted").alias("reverted_count"),
        rnd(wasted, 8).alias("wasted_eth"),
        rnd(wasted * price, 4).alias("wasted_usd"),
    )


def daily_failure_rates(staged: DataFrame) -> DataFrame:
    """Daily failure rate by transaction type; unknown statuses counted apart."""
    st = F.col("receipt_status")
    return staged.groupBy("tx_date", "transaction_type").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(st == 0).alias("failed_count"),
        F.count_if(st.isNull() | ~st.isin(0, 1)).alias("unknown_count"),
        rnd(F.count_if(st == 0) * 100.0 / F.count(F.lit(1)), 2).alias("failure_rate_pct"),
    )


def hourly_network_activity(staged: DataFrame) -> DataFrame:
    """Hourly throughput, gas, value and fee level."""
    return staged.groupBy(hour_start("block_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("receipt_gas_used").alias("total_gas_used"),
        rnd(wei_to_eth(exact_sum("value_wei")), 6).alias("total_eth"),
        rnd(exact_mean("gas_price") / WEI_PER_GWEI, 4).alias("avg_gas_price_gwei"),
        F.count_distinct("from_address").alias("distinct_senders"),
    )


def daily_contract_creations(activity: DataFrame) -> DataFrame:
    """Contract deployments per day and deployer."""
    return (
        activity.where(F.col("is_contract_creation"))
        .groupBy("tx_date", "from_address")
        .agg(
            F.count(F.lit(1)).alias("creation_count"),
            F.count_if(F.col("is_successful") == F.lit(False)).alias("failed_count"),
            F.max("input_data_length").alias("max_input_length"),
        )
    )


def _known_ledger(transfers: DataFrame) -> DataFrame:
    return two_sided_ledger(plain_transfers(transfers)).where(
        F.col("wallet_address").isNotNull() & F.col("block_timestamp").isNotNull()
    )


def wallet_first_seen_cohorts(transfers: DataFrame) -> DataFrame:
    """Number of wallets first seen on each day (over both ledger roles)."""
    first = _known_ledger(transfers).groupBy("wallet_address").agg(F.min("block_timestamp").alias("_first"))
    return first.groupBy(F.to_date("_first").alias("first_day")).agg(F.count(F.lit(1)).alias("new_wallets"))


def wallet_weekly_retention(transfers: DataFrame) -> DataFrame:
    """Weekly cohort retention: wallets of each first-active week active N weeks later.

    A wallet's active weeks are collected per wallet; their number is bounded by the
    calendar span, not by the wallet's activity, and partial aggregation keeps a busy
    wallet's set small on every task.
    """
    weeks = _known_ledger(transfers).select(
        "wallet_address", week_start("block_timestamp").alias("_week")
    )
    per_wallet = weeks.groupBy("wallet_address").agg(F.collect_set("_week").alias("_weeks"))
    exploded = per_wallet.select(
        F.array_min("_weeks").alias("cohort_week"), F.explode("_weeks").alias("_week")
    )
    return exploded.groupBy(
        "cohort_week", (F.datediff("_week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_wallets"))


def daily_sender_concentration(transfers: DataFrame, k: int = 10) -> DataFrame:
    """Share of each day's plain-transfer ETH sent by its ``k`` largest senders."""
    per_sender = (
        plain_transfers(transfers)
        .where(F.col("from_address").isNotNull() & F.col("tx_date").isNotNull())
        .groupBy("tx_date", "from_address")
        .agg(exact_sum("value_wei").alias("_wei"))
    )
    totals = per_sender.groupBy("tx_date").agg(
        F.count(F.lit(1)).alias("sender_count"), F.sum("_wei").alias("_total")
    )
    top = (
        top_per_group(per_sender, ["tx_date"], [F.col("_wei").desc_nulls_last(), F.col("from_address")], k, "_r")
        .groupBy("tx_date")
        .agg(F.sum("_wei").alias("_top"))
    )
    out = totals.join(top, "tx_date", "left")
    total_eth = wei_to_eth("_total")
    top_eth = wei_to_eth("_top")
    return out.select(
        "tx_date",
        "sender_count",
        total_eth.alias("total_eth"),
        top_eth.alias("top10_eth"),
        F.when(total_eth != 0, top_eth / total_eth).alias("top10_share"),
    )


def gas_utilization_histogram(gas: DataFrame) -> DataFrame:
    """Transactions per 10-point utilisation band (100 and above in band 100), with shares."""
    bucket = F.least(F.floor(F.col("gas_utilization_pct") / 10) * 10, F.lit(100)).cast("int")
    counts = (
        gas.where(F.col("gas_utilization_pct").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )
    # At most eleven bands, so the share's total is taken over a tiny frame.
    return counts.select(
        "bucket", "tx_count", (F.col("tx_count") / F.sum("tx_count").over(Window.partitionBy())).alias("share")
    )


def transfer_value_histogram(transfers: DataFrame) -> DataFrame:
    """Per day, transactions and ETH per power of ten of ETH (decided on exact wei)."""
    decade = (F.length(F.col("value_wei").cast("string")) - 19).cast("int")
    return (
        transfers.where(F.col("value_wei") > 0)
        .groupBy("tx_date", decade.alias("decade"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            rnd(wei_to_eth(exact_sum("value_wei")), 6).alias("total_eth"),
        )
    )


def contract_method_usage(activity_with_input: DataFrame) -> DataFrame:
    """Calls per contract and four-byte method selector, with failures and distinct callers.

    Takes the contract activity with its call data (``int_eth_contract_activity(...,
    keep_input=True)``).
    """
    return (
        contract_calls(activity_with_input)
        .where(F.length("input") >= 10)
        .groupBy("contract_address", F.lower(F.substring("input", 1, 10)).alias("selector"))
        .agg(
            F.count(F.lit(1)).alias("call_count"),
            F.count_if(F.col("is_successful") == F.lit(False)).alias("failed_count"),
            F.count_distinct("from_address").alias("distinct_callers"),
        )
    )


def self_transfer_report(transfers: DataFrame) -> DataFrame:
    """Wallets that send to themselves: transactions, successes and ETH."""
    return (
        transfers.where(F.col("from_address") == F.col("to_address"))
        .groupBy(F.col("from_address").alias("wallet_address"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count_if(F.col("is_successful")).alias("successful_count"),
            rnd(wei_to_eth(exact_sum("value_wei")), 6).alias("total_eth"),
        )
    )


def rolling_7day_gas_trend(gas: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day transaction count and fee total for each day with rows.

    Each day's totals are sent to the ``days`` days whose window contains it and summed
    there, so no window runs over the whole calendar in one task.
    """
    fee = gas_fee_wei("receipt_gas_used", "receipt_effective_gas_price")
    daily = (
        gas.where(F.col("tx_date").isNotNull())
        .groupBy("tx_date")
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum(fee).alias("_fee"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("tx_date"), F.date_add("tx_date", days - 1))).alias("_day"), "_n", "_fee"
    )
    rolled = spread.groupBy("_day").agg(F.sum("_n").alias("tx_count_7d"), F.sum("_fee").alias("_fee_7d"))
    present = daily.select(F.col("tx_date").alias("_day"))
    return rolled.join(present, "_day", "left_semi").select(
        F.col("_day").alias("tx_date"),
        "tx_count_7d",
        rnd(wei_to_eth("_fee_7d"), 8).alias("gas_cost_eth_7d"),
        (F.col("tx_count_7d") / float(days)).alias("avg_daily_tx_7d"),
    )


def top_contracts_daily(activity: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` most-called contracts."""
    per_day = (
        contract_calls(activity)
        .where(F.col("tx_date").isNotNull())
        .groupBy("tx_date", "contract_address")
        .agg(F.count(F.lit(1)).alias("interactions"), F.count_distinct("from_address").alias("unique_callers"))
    )
    top = top_per_group(
        per_day, ["tx_date"], [F.col("interactions").desc(), F.col("contract_address").asc()], k, "day_rank"
    )
    return top.select("tx_date", "day_rank", "contract_address", "interactions", "unique_callers")


def block_fee_percentiles(staged: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the effective gas price per block, in gwei."""
    q = exact_quantiles(
        staged,
        "receipt_effective_gas_price",
        {"_p50": 0.5, "_p90": 0.9},
        ["block_number"],
        spread_by="hashkey",
        # Blocks are many small groups: a sketch bracket is wider than such a group.
        method="rank",
    )
    ext = (
        staged.where(F.col("receipt_effective_gas_price").isNotNull())
        .groupBy("block_number")
        .agg(
            F.min("receipt_effective_gas_price").alias("_min"),
            F.max("receipt_effective_gas_price").alias("_max"),
        )
    )
    a, b = q.alias("a"), ext.alias("b")
    joined = a.join(b, F.col("a.block_number").eqNullSafe(F.col("b.block_number")))
    return joined.select(
        F.col("a.block_number").alias("block_number"),
        F.col("a._n").alias("tx_count"),
        (F.col("b._min") / WEI_PER_GWEI).alias("min_gwei"),
        (F.col("a._p50") / WEI_PER_GWEI).alias("p50_gwei"),
        (F.col("a._p90") / WEI_PER_GWEI).alias("p90_gwei"),
        (F.col("b._max") / WEI_PER_GWEI).alias("max_gwei"),
    )


def daily_active_wallets(staged: DataFrame) -> DataFrame:
    """Exact daily distinct senders, receivers and wallets (either side)."""
    sides = F.array(
        F.struct(F.col("from_address").alias("address"), F.lit(True).alias("sent")),
        F.struct(F.col("to_address").alias("address"), F.lit(False).alias("sent")),
    )
    wallets = (
        staged.select("tx_date", F.inline(sides))
        .groupBy("tx_date", "address")
        .agg(F.bool_or("sent").alias("sender"), F.bool_or(~F.col("sent")).alias("receiver"))
    )
    known = F.col("address").isNotNull()
    return wallets.groupBy("tx_date").agg(
        F.count_if(known & F.col("sender")).alias("distinct_senders"),
        F.count_if(known & F.col("receiver")).alias("distinct_receivers"),
        F.count_if(known).alias("distinct_wallets"),
    )


def reports_sql(ctes: str) -> dict[str, str]:
    """Reference SQL of the reports, given the WITH list of the enriched sets."""
    from chainmart.plans.marts import marts_sql
    from chainmart.plans.sqltext import dbl, eth, fee_wei, interpolated, r

    p = "(SELECT price FROM price)"
    whale_body = marts_sql(ctes)["whale_alert"][len(ctes):]
    whales_cte = whale_body[2 : whale_body.rindex(" SELECT * FROM whales")]
    plain = "plain AS (SELECT * FROM transfers WHERE is_successful AND transfer_type = 'eth_transfer')"
    ledger = f"""{plain},
ledger AS (
  SELECT from_address AS wallet_address, 'sender' AS role, to_address AS counterparty, tx_date,
         block_timestamp, value_wei FROM plain
  UNION ALL
  SELECT to_address, 'receiver', from_address, tx_date, block_timestamp, value_wei FROM plain
  WHERE to_address IS NOT NULL)"""
    calls = "calls AS (SELECT * FROM activity WHERE transfer_type = 'contract_interaction' AND contract_address IS NOT NULL)"
    edges = f"""{plain},
edges AS (
  SELECT from_address, to_address, count(*) AS transfer_count, sum(value_wei) AS wei,
         min(block_timestamp) AS first_ts, max(block_timestamp) AS last_ts
  FROM plain WHERE from_address IS NOT NULL AND to_address IS NOT NULL GROUP BY ALL)"""
    sql: dict[str, str] = {}
    sql["daily_whale_summary"] = ctes + f""", {whales_cte}
SELECT tx_date, whale_tier, count(*) AS alert_count, {r(eth("sum(value_wei)"), 6)} AS total_value_eth,
       {r(f"{eth('sum(value_wei)')} * {p}", 2)} AS total_value_usd, {r("max(value_usd)", 2)} AS max_value_usd,
       count(DISTINCT from_address) AS distinct_senders,
       count(*) FILTER (WHERE is_self_transfer) AS self_transfer_count
FROM whales GROUP BY tx_date, whale_tier"""
    plain_whales = whales_cte.replace(
        "FROM transfers WHERE is_successful AND value_usd >= 1000",
        "FROM transfers WHERE is_successful AND value_usd >= 1000 AND transfer_type = 'eth_transfer'",
    )
    sql["whale_alert_plain_transfers"] = ctes + f", {plain_whales} SELECT * FROM whales"
    sql["daily_eip1559_adoption"] = ctes + f"""
SELECT tx_date, count(*) AS tx_count,
       count(*) FILTER (WHERE max_fee_per_gas IS NOT NULL AND max_priority_fee_per_gas IS NOT NULL) AS eip1559_count,
       {r("CAST(count(*) FILTER (WHERE max_fee_per_gas IS NOT NULL AND max_priority_fee_per_gas IS NOT NULL) AS DOUBLE) * 100.0 / count(*)", 2)} AS adoption_pct,
       count(*) FILTER (WHERE transaction_type = 0) AS legacy_count
FROM stg GROUP BY tx_date"""
    sql["top_gas_spenders_daily"] = ctes + f""",
ps AS (SELECT tx_date, from_address, sum(fee_wei) AS fw, count(*) AS tx_count
       FROM gas WHERE from_address IS NOT NULL AND tx_date IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY tx_date ORDER BY fw DESC NULLS LAST, from_address) AS INTEGER) AS spend_rank FROM ps)
SELECT tx_date, spend_rank, from_address, {r(eth("fw"), 8)} AS total_gas_cost_eth, tx_count
FROM rk WHERE spend_rank <= 10"""
    sql["wallet_daily_activity"] = ctes + f", {ledger}" + f"""
SELECT wallet_address, tx_date, count(*) FILTER (WHERE role = 'sender') AS send_count,
       count(*) FILTER (WHERE role = 'receiver') AS receive_count,
       {r(eth("sum(CASE WHEN role = 'sender' THEN value_wei ELSE 0 END)"), 6)} AS eth_sent,
       {r(eth("sum(CASE WHEN role = 'receiver' THEN value_wei ELSE 0 END)"), 6)} AS eth_received
FROM ledger GROUP BY wallet_address, tx_date"""
    sql["wallet_counterparty_edges"] = ctes + f", {edges}" + f"""
SELECT from_address, to_address, transfer_count, {r(eth("wei"), 6)} AS total_eth, first_ts, last_ts FROM edges"""
    sql["top_wallet_flows"] = ctes + f", {edges}" + f""",
rk AS (SELECT *, CAST(row_number() OVER (ORDER BY wei DESC NULLS LAST, from_address, to_address) AS INTEGER) AS flow_rank FROM edges)
SELECT flow_rank, from_address, to_address, {r(eth("wei"), 6)} AS total_eth, transfer_count
FROM rk WHERE flow_rank <= 100"""
    sql["contract_top_callers"] = ctes + f", {calls}" + """,
pc AS (SELECT contract_address, from_address, count(*) AS call_count,
              count(*) FILTER (WHERE is_successful = false) AS failed_count
       FROM calls WHERE from_address IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY contract_address ORDER BY call_count DESC, from_address) AS INTEGER) AS caller_rank FROM pc)
SELECT contract_address, caller_rank, from_address, call_count, failed_count FROM rk WHERE caller_rank <= 5"""
    sql["failed_tx_by_contract"] = ctes + f"""
SELECT coalesce(receipt_contract_address, to_address) AS target, count(*) AS failure_count,
       count(*) FILTER (WHERE {fee_pct_ge_95()}) AS out_of_gas_count,
       count(*) FILTER (WHERE NOT ({fee_pct_ge_95()})) AS reverted_count,
       {r(eth(f"sum({fee_wei()})"), 8)} AS wasted_eth,
       {r(f"{eth(f'sum({fee_wei()})')} * {p}", 4)} AS wasted_usd
FROM stg WHERE receipt_status = 0 GROUP BY 1"""
    sql["daily_failure_rates"] = ctes + f"""
SELECT tx_date, transaction_type, count(*) AS tx_count,
       count(*) FILTER (WHERE receipt_status = 0) AS failed_count,
       count(*) FILTER (WHERE receipt_status IS NULL OR receipt_status NOT IN (0, 1)) AS unknown_count,
       {r("CAST(count(*) FILTER (WHERE receipt_status = 0) AS DOUBLE) * 100.0 / count(*)", 2)} AS failure_rate_pct
FROM stg GROUP BY tx_date, transaction_type"""
    sql["hourly_network_activity"] = ctes + f"""
SELECT date_trunc('hour', block_timestamp) AS hour, count(*) AS tx_count,
       CAST(sum(receipt_gas_used) AS BIGINT) AS total_gas_used, {r(eth("sum(value_wei)"), 6)} AS total_eth,
       {r(f"{dbl('sum(CAST(gas_price AS HUGEINT))')} / count(gas_price) / 1e9", 4)} AS avg_gas_price_gwei,
       count(DISTINCT from_address) AS distinct_senders
FROM stg GROUP BY 1"""
    sql["daily_contract_creations"] = ctes + """
SELECT tx_date, from_address, count(*) AS creation_count,
       count(*) FILTER (WHERE is_successful = false) AS failed_count, max(input_data_length) AS max_input_length
FROM activity WHERE is_contract_creation GROUP BY tx_date, from_address"""
    known = "kl AS (SELECT * FROM ledger WHERE wallet_address IS NOT NULL AND block_timestamp IS NOT NULL)"
    sql["wallet_first_seen_cohorts"] = ctes + f", {ledger}, {known}" + """,
f AS (SELECT wallet_address, CAST(min(block_timestamp) AS DATE) AS first_day FROM kl GROUP BY 1)
SELECT first_day, count(*) AS new_wallets FROM f GROUP BY first_day"""
    sql["wallet_weekly_retention"] = ctes + f", {ledger}, {known}" + """,
w AS (SELECT DISTINCT wallet_address, CAST(date_trunc('week', block_timestamp) AS DATE) AS wk FROM kl),
c AS (SELECT wallet_address, min(wk) AS cohort_week FROM w GROUP BY 1)
SELECT c.cohort_week, CAST((w.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_wallets
FROM w JOIN c USING (wallet_address) GROUP BY 1, 2"""
    sql["daily_sender_concentration"] = ctes + f", {plain}" + f""",
ps AS (SELECT tx_date, from_address, sum(value_wei) AS wei FROM plain
       WHERE from_address IS NOT NULL AND tx_date IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY tx_date ORDER BY wei DESC NULLS LAST, from_address) AS rn FROM ps),
g AS (SELECT tx_date, count(*) AS sender_count, sum(wei) AS total, sum(wei) FILTER (WHERE rn <= 10) AS top FROM rk GROUP BY 1)
SELECT tx_date, sender_count, {eth("total")} AS total_eth, {eth("top")} AS top10_eth,
       CASE WHEN {eth("total")} <> 0 THEN {eth("top")} / {eth("total")} END AS top10_share FROM g"""
    sql["gas_utilization_histogram"] = ctes + """,
b AS (SELECT CAST(least(floor(gas_utilization_pct / 10) * 10, 100) AS INTEGER) AS bucket, count(*) AS tx_count
      FROM gas WHERE gas_utilization_pct IS NOT NULL GROUP BY 1)
SELECT bucket, tx_count, CAST(tx_count AS DOUBLE) / sum(tx_count) OVER () AS share FROM b"""
    sql["transfer_value_histogram"] = ctes + f"""
SELECT tx_date, CAST(length(CAST(value_wei AS VARCHAR)) - 19 AS INTEGER) AS decade, count(*) AS tx_count,
       {r(eth("sum(value_wei)"), 6)} AS total_eth
FROM transfers WHERE value_wei > 0 GROUP BY 1, 2"""
    sql["contract_method_usage"] = ctes + f", {calls}" + """
SELECT contract_address, lower(substr(input, 1, 10)) AS selector, count(*) AS call_count,
       count(*) FILTER (WHERE is_successful = false) AS failed_count, count(DISTINCT from_address) AS distinct_callers
FROM calls WHERE length(input) >= 10 GROUP BY 1, 2"""
    sql["self_transfer_report"] = ctes + f"""
SELECT from_address AS wallet_address, count(*) AS tx_count,
       count(*) FILTER (WHERE is_successful) AS successful_count, {r(eth("sum(value_wei)"), 6)} AS total_eth
FROM transfers WHERE from_address = to_address GROUP BY 1"""
    sql["rolling_7day_gas_trend"] = ctes + f""",
d AS (SELECT tx_date, count(*) AS n, sum(fee_wei) AS fw FROM gas WHERE tx_date IS NOT NULL GROUP BY 1),
rl AS (SELECT a.tx_date, sum(b.n) AS tx_count_7d, sum(b.fw) AS fw7
       FROM d a JOIN d b ON b.tx_date BETWEEN a.tx_date - INTERVAL 6 DAYS AND a.tx_date GROUP BY 1)
SELECT tx_date, CAST(tx_count_7d AS BIGINT) AS tx_count_7d, {r(eth("fw7"), 8)} AS gas_cost_eth_7d,
       tx_count_7d / 7.0 AS avg_daily_tx_7d FROM rl"""
    sql["top_contracts_daily"] = ctes + f", {calls}" + """,
pd AS (SELECT tx_date, contract_address, count(*) AS interactions, count(DISTINCT from_address) AS unique_callers
       FROM calls WHERE tx_date IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY tx_date ORDER BY interactions DESC, contract_address) AS INTEGER) AS day_rank FROM pd)
SELECT tx_date, day_rank, contract_address, interactions, unique_callers FROM rk WHERE day_rank <= 10"""
    sql["block_fee_percentiles"] = ctes + f""",
o AS (SELECT block_number, CAST(receipt_effective_gas_price AS DOUBLE) AS v,
             row_number() OVER (PARTITION BY block_number ORDER BY receipt_effective_gas_price) - 1 AS i,
             count(*) OVER (PARTITION BY block_number) AS n
      FROM stg WHERE receipt_effective_gas_price IS NOT NULL)
SELECT block_number, max(n) AS tx_count, min(v) / 1e9 AS min_gwei,
       {interpolated("v", "i", "0.5 * (n - 1)")} / 1e9 AS p50_gwei,
       {interpolated("v", "i", "0.9 * (n - 1)")} / 1e9 AS p90_gwei, max(v) / 1e9 AS max_gwei
FROM o GROUP BY block_number"""
    sql["daily_active_wallets"] = ctes + """
SELECT tx_date, count(DISTINCT from_address) AS distinct_senders, count(DISTINCT to_address) AS distinct_receivers,
       count(DISTINCT a) AS distinct_wallets
FROM (SELECT tx_date, from_address, to_address, unnest([from_address, to_address]) AS a FROM stg)
GROUP BY tx_date"""
    return sql


def fee_pct_ge_95() -> str:
    """SQL predicate: a failed row's unrounded gas utilisation reaches the out-of-gas cut-off."""
    from chainmart.plans.sqltext import div0

    return f"coalesce({div0('CAST(receipt_gas_used AS DOUBLE) * 100.0', 'gas')} >= 95, false)"


def _source_reports_sql() -> dict[str, str]:
    from chainmart.plans.enrich import enriched_ctes
    from chainmart.plans.staging import STG_ETH_SQL

    return reports_sql(enriched_ctes(STG_ETH_SQL))


# Reference SQL of each report over the source tables.
REPORTS_SQL = _source_reports_sql()
DAILY_WHALE_SUMMARY_SQL = REPORTS_SQL["daily_whale_summary"]
WHALE_ALERT_PLAIN_TRANSFERS_SQL = REPORTS_SQL["whale_alert_plain_transfers"]
DAILY_EIP1559_ADOPTION_SQL = REPORTS_SQL["daily_eip1559_adoption"]
TOP_GAS_SPENDERS_DAILY_SQL = REPORTS_SQL["top_gas_spenders_daily"]
WALLET_DAILY_ACTIVITY_SQL = REPORTS_SQL["wallet_daily_activity"]
WALLET_COUNTERPARTY_EDGES_SQL = REPORTS_SQL["wallet_counterparty_edges"]
TOP_WALLET_FLOWS_SQL = REPORTS_SQL["top_wallet_flows"]
CONTRACT_TOP_CALLERS_SQL = REPORTS_SQL["contract_top_callers"]
FAILED_TX_BY_CONTRACT_SQL = REPORTS_SQL["failed_tx_by_contract"]
DAILY_FAILURE_RATES_SQL = REPORTS_SQL["daily_failure_rates"]
HOURLY_NETWORK_ACTIVITY_SQL = REPORTS_SQL["hourly_network_activity"]
DAILY_CONTRACT_CREATIONS_SQL = REPORTS_SQL["daily_contract_creations"]
WALLET_FIRST_SEEN_COHORTS_SQL = REPORTS_SQL["wallet_first_seen_cohorts"]
WALLET_WEEKLY_RETENTION_SQL = REPORTS_SQL["wallet_weekly_retention"]
DAILY_SENDER_CONCENTRATION_SQL = REPORTS_SQL["daily_sender_concentration"]
GAS_UTILIZATION_HISTOGRAM_SQL = REPORTS_SQL["gas_utilization_histogram"]
TRANSFER_VALUE_HISTOGRAM_SQL = REPORTS_SQL["transfer_value_histogram"]
CONTRACT_METHOD_USAGE_SQL = REPORTS_SQL["contract_method_usage"]
SELF_TRANSFER_REPORT_SQL = REPORTS_SQL["self_transfer_report"]
ROLLING_7DAY_GAS_TREND_SQL = REPORTS_SQL["rolling_7day_gas_trend"]
TOP_CONTRACTS_DAILY_SQL = REPORTS_SQL["top_contracts_daily"]
BLOCK_FEE_PERCENTILES_SQL = REPORTS_SQL["block_fee_percentiles"]
DAILY_ACTIVE_WALLETS_SQL = REPORTS_SQL["daily_active_wallets"]
