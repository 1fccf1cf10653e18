"""Pricing at block time, price-series validation, approximate analytics, the wallet
transfer graph and the dated history of wallet classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.config import DEFAULT_THRESHOLDS, WhaleThresholds
from chainmart.functions import classify as C
from chainmart.functions.numeric import round_half_up as rnd, wei_to_eth
from chainmart.operators import graph
from chainmart.operators.asof import asof_attach
from chainmart.operators.ledger import two_sided_ledger
from chainmart.plans.marts import contract_calls, plain_transfers, rank_whales, whale_candidates
from chainmart.plans.reports import counterparty_edges

# ---- pricing at block time ------------------------------------------------------------------


def asof_usd_transfers(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Each transaction valued at the price in effect at its block time, beside the
    latest-price value."""
    columns = ["hashkey", "block_timestamp", "value_eth", "price_snapped_at", "asof_price", "value_usd_asof"]
    return valued_at_block_time(transfers, prices).select(*columns, F.col("value_usd").alias("value_usd_latest"))


def valued_at_block_time(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """``transfers`` with the price in effect at their block time and their value at it."""
    priced = asof_attach(
        transfers, "block_timestamp", prices, "snapped_at", "price", "price_snapped_at", "asof_price"
    )
    return priced.withColumn("value_usd_asof", F.col("value_eth") * F.col("asof_price"))


def whale_alert_asof_price(
    transfers: DataFrame, prices: DataFrame, thresholds: WhaleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Whale alerts valued at block-time prices, so a new price does not re-tier history."""
    priced = asof_attach(transfers, "block_timestamp", prices, "snapped_at", "price", "_snap", "_asof_price")
    revalued = priced.where(F.col("_asof_price").isNotNull()).withColumn(
        "value_usd", F.col("value_eth") * F.col("_asof_price")
    )
    return rank_whales(whale_candidates(revalued, thresholds), thresholds)


def price_gap_days(prices: DataFrame) -> DataFrame:
    """Days between the first and last snapshot with no snapshot, or with several rows."""
    days = prices.where(F.col("snapped_at").isNotNull()).select(F.to_date("snapped_at").alias("day"))
    per_day = days.groupBy("day").agg(F.count(F.lit(1)).alias("snapshots"))
    calendar = days.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("day")
    )
    full = calendar.join(per_day, "day", "left").select(
        "day", F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots")
    )
    return full.where(F.col("snapshots") != 1).select(
        "day",
        F.when(F.col("snapshots") == 0, F.lit("missing")).otherwise(F.lit("repeated")).alias("issue"),
        "snapshots",
    )


# ---- approximate analytics ------------------------------------------------------------------

# Relative accuracy of the approximate quantiles: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.005
# Sketches that grow with what they hold, for very many groups: 2^16 entries at most, which
# is a relative standard deviation of about 0.004.
DISTINCT_LG_SIZE = 16


def approx_unique_counterparties(transfers: DataFrame, lg_size: int = DISTINCT_LG_SIZE) -> DataFrame:
    """Per ledger wallet: exact ledger rows and a sketch estimate of distinct counterparties."""
    ledger = two_sided_ledger(plain_transfers(transfers))
    return ledger.groupBy("wallet_address").agg(
        F.count(F.lit(1)).alias("total_tx_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("counterparty", lg_size)).alias("approx_unique_counterparties"),
    )


def approx_daily_active_wallets(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day: exact transactions and sketch estimates of distinct senders and receivers."""
    return staged.groupBy("tx_date").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.approx_count_distinct("from_address", rsd).alias("approx_senders"),
        F.approx_count_distinct("to_address", rsd).alias("approx_receivers"),
    )


def heavy_hitter_contracts(activity: DataFrame, share: float = 0.005) -> DataFrame:
    """Contracts receiving at least ``share`` of all contract calls.

    One pass of a partially aggregated count per contract (a busy contract is combined
    on every task before the shuffle); the threshold comes from a scalar subquery over
    the same calls. Counts are exact, so the error bound holds with zero error.
    """
    calls = contract_calls(activity)
    total = calls.agg(F.count(F.lit(1))).scalar()
    counts = calls.groupBy("contract_address").agg(F.count(F.lit(1)).alias("estimated_calls"))
    return counts.where(F.col("estimated_calls") >= total * share)


def approx_transfer_value_quantiles(transfers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day: exact count and approximate 0.5, 0.9 and 0.99 quantiles of plain-transfer value."""
    q = F.percentile_approx("value_eth", [0.5, 0.9, 0.99], accuracy)
    return (
        plain_transfers(transfers)
        .where(F.col("value_eth").isNotNull())
        .groupBy("tx_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("tx_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


# ---- the plain-transfer graph ---------------------------------------------------------------


def _edges(transfers: DataFrame) -> DataFrame:
    return counterparty_edges(transfers).select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst"), F.col("transfer_count").alias("weight")
    )


def wallet_transfer_components(transfers: DataFrame) -> DataFrame:
    """Connected components of the undirected plain-transfer graph: id = smallest address."""
    comps = graph.connected_components(_edges(transfers))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("wallet_address"), F.col("component").alias("component_id"), "component_size"
    )


def transfer_graph_pagerank(transfers: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of wallets over transfer counts; self-pairs are dropped as edges but
    their wallets stay nodes."""
    edges = _edges(transfers)
    ranks = graph.pagerank(
        edges.where(F.col("src") != F.col("dst")), nodes=graph.graph_nodes(edges), damping=damping
    )
    return ranks.select(F.col("node").alias("wallet_address"), F.col("rank").alias("pagerank"))


def busiest_sender(staged: DataFrame) -> DataFrame:
    """One row (``node``): the sender with the most staged rows, smallest address on ties."""
    return (
        staged.where(F.col("from_address").isNotNull())
        .groupBy("from_address")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("from_address").asc())
        .limit(1)
        .select(F.col("from_address").alias("node"))
    )


def hot_wallet_reachability(staged: DataFrame, transfers: DataFrame, max_hops: int = 3) -> DataFrame:
    """Wallets reachable from the busiest sender within ``max_hops`` transfer edges."""
    reached = graph.reachable_within(_edges(transfers), busiest_sender(staged), max_hops)
    return reached.select(F.col("node").alias("wallet_address"), F.col("hops").cast("int").alias("hops"))


# ---- dated history of wallet classes ----------------------------------------------------------


def wallet_type_history(transfers: DataFrame, whales: DataFrame) -> DataFrame:
    """Validity intervals of each wallet's behaviour class across daily builds.

    The class a build on day d would assign is computed from the cumulative ledger
    through d (running sums per wallet over its active days, a number bounded by the
    calendar) and whether the wallet sent a whale alert by then. Consecutive days with
    the same class form one interval: (wallet_address, wallet_type, valid_from,
    valid_to); valid_to is NULL for the current class.
    """
    ledger = two_sided_ledger(plain_transfers(transfers), carry=["tx_date"]).where(
        F.col("wallet_address").isNotNull() & F.col("tx_date").isNotNull()
    )
    send, recv = F.col("role") == "sender", F.col("role") == "receiver"
    daily = ledger.groupBy("wallet_address", F.col("tx_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(send, F.col("value_wei").cast("decimal(38,0)")).otherwise(F.lit(0))).alias("_sent"),
        F.sum(F.when(recv, F.col("value_wei").cast("decimal(38,0)")).otherwise(F.lit(0))).alias("_recv"),
        F.lit(False).alias("_whale"),
    )
    whale_days = (
        whales.where(F.col("from_address").isNotNull() & F.col("tx_date").isNotNull())
        .groupBy(F.col("from_address").alias("wallet_address"), F.col("tx_date").alias("day"))
        .agg(F.lit(0).cast("bigint").alias("_n"), F.lit(0).cast("decimal(38,0)").alias("_sent"),
             F.lit(0).cast("decimal(38,0)").alias("_recv"), F.lit(True).alias("_whale"))
    )
    per_day = daily.unionByName(whale_days).groupBy("wallet_address", "day").agg(
        F.sum("_n").alias("_n"), F.sum("_sent").alias("_sent"), F.sum("_recv").alias("_recv"),
        F.max("_whale").alias("_whale"),
    )
    upto = Window.partitionBy("wallet_address").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_day.select(
        "wallet_address",
        "day",
        F.sum("_n").over(upto).alias("_n"),
        F.sum("_sent").over(upto).alias("_sent"),
        F.sum("_recv").over(upto).alias("_recv"),
        F.max(F.col("_whale").cast("int")).over(upto).alias("_whale"),
    ).where(F.col("_n") > 0)
    classed = cum.select(
        "wallet_address",
        "day",
        C.wallet_type(
            F.col("_whale") == 1, F.col("_n"), rnd(wei_to_eth("_sent"), 6), rnd(wei_to_eth("_recv"), 6)
        ).alias("wallet_type"),
    )
    order = Window.partitionBy("wallet_address").orderBy("day")
    marked = classed.withColumn("_prev", F.lag("wallet_type").over(order))
    starts = marked.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("wallet_type")))
    return starts.select(
        "wallet_address",
        "wallet_type",
        F.col("day").alias("valid_from"),
        F.lead("day").over(order).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())




def analytics_sql(ctes: str) -> dict[str, str]:
    """Reference SQL of the pricing, price-series, exact-count and graph queries."""
    from chainmart.plans.marts import marts_sql
    from chainmart.plans.sqltext import eth, r

    whale_body = marts_sql(ctes)["whale_alert"][len(ctes):]
    whales_cte = whale_body[2 : whale_body.rindex(" SELECT * FROM whales")]
    snaps = "snaps AS (SELECT snapped_at, max(price) AS price FROM eth_usd_prices WHERE snapped_at IS NOT NULL GROUP BY 1)"
    asof = f"""{snaps},
priced AS (
  SELECT t.*, s.snapped_at AS price_snapped_at, s.price AS asof_price
  FROM transfers t ASOF LEFT JOIN snaps s ON t.block_timestamp >= s.snapped_at)"""
    edges = """plain AS (SELECT * FROM transfers WHERE is_successful AND transfer_type = 'eth_transfer'),
edges AS (SELECT DISTINCT from_address AS src, to_address AS dst FROM plain
          WHERE from_address IS NOT NULL AND to_address IS NOT NULL)"""
    sql: dict[str, str] = {}
    sql["asof_usd_transfers"] = ctes + f", {asof}" + """
SELECT hashkey, block_timestamp, value_eth, price_snapped_at, asof_price,
       value_eth * asof_price AS value_usd_asof, value_usd AS value_usd_latest FROM priced"""
    revalued = whales_cte.replace("FROM transfers WHERE", "FROM revalued WHERE")
    sql["whale_alert_asof_price"] = ctes + f", {asof}" + """,
revalued AS (SELECT * REPLACE (value_eth * asof_price AS value_usd) FROM priced WHERE asof_price IS NOT NULL)""" + f""", {revalued}
SELECT * FROM whales"""
    sql["price_gap_days"] = """
WITH d AS (SELECT CAST(snapped_at AS DATE) AS day FROM eth_usd_prices WHERE snapped_at IS NOT NULL),
c AS (SELECT CAST(g AS DATE) AS day FROM (SELECT min(day) lo, max(day) hi FROM d),
      generate_series(lo, hi, INTERVAL 1 DAY) AS t(g)),
n AS (SELECT day, count(*) AS k FROM d GROUP BY day)
SELECT c.day, CASE WHEN coalesce(n.k, 0) = 0 THEN 'missing' ELSE 'repeated' END AS issue,
       CAST(coalesce(n.k, 0) AS BIGINT) AS snapshots
FROM c LEFT JOIN n ON c.day = n.day WHERE coalesce(n.k, 0) <> 1"""
    sql["heavy_hitter_contracts"] = ctes + """,
calls AS (SELECT * FROM activity WHERE transfer_type = 'contract_interaction' AND contract_address IS NOT NULL)
SELECT contract_address, count(*) AS estimated_calls FROM calls GROUP BY 1
HAVING count(*) >= (SELECT count(*) FROM calls) * 0.005"""
    sql["hot_wallet_reachability"] = ctes + f", {edges}" + """,
src AS (SELECT from_address AS node FROM stg WHERE from_address IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, from_address LIMIT 1),
h1 AS (SELECT DISTINCT e.dst AS node FROM edges e JOIN src ON e.src = src.node),
h2 AS (SELECT DISTINCT e.dst AS node FROM edges e JOIN h1 ON e.src = h1.node),
h3 AS (SELECT DISTINCT e.dst AS node FROM edges e JOIN h2 ON e.src = h2.node),
allh AS (SELECT node, 0 AS h FROM src UNION ALL SELECT node, 1 FROM h1 UNION ALL SELECT node, 2 FROM h2
         UNION ALL SELECT node, 3 FROM h3)
SELECT node AS wallet_address, CAST(min(h) AS INTEGER) AS hops FROM allh GROUP BY node"""
    sql["wallet_transfer_components"] = ctes + f", {edges}" + """,
und AS (SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
reach AS (
  SELECT node, min(other) AS comp FROM (
    WITH RECURSIVE r(node, other) AS (
      SELECT node, node FROM nodes
      UNION
      SELECT r.node, und.dst FROM r JOIN und ON r.other = und.src)
    SELECT * FROM r) GROUP BY node)
SELECT node AS wallet_address, comp AS component_id, count(*) OVER (PARTITION BY comp) AS component_size FROM reach"""
    ledger = """plain AS (SELECT * FROM transfers WHERE is_successful AND transfer_type = 'eth_transfer'),
ledger AS (
  SELECT from_address AS wallet_address, 'sender' AS role, tx_date, value_wei FROM plain
  UNION ALL
  SELECT to_address, 'receiver', tx_date, value_wei FROM plain WHERE to_address IS NOT NULL)"""
    sent, recv = r(eth("sent"), 6), r(eth("recv"), 6)
    sql["wallet_type_history"] = ctes + f", {whales_cte}, {ledger}" + f""",
daily AS (
  SELECT wallet_address, tx_date AS day, count(*) AS n,
         sum(CASE WHEN role = 'sender' THEN value_wei ELSE 0 END) AS sent,
         sum(CASE WHEN role = 'receiver' THEN value_wei ELSE 0 END) AS recv, false AS whale
  FROM ledger WHERE wallet_address IS NOT NULL AND tx_date IS NOT NULL GROUP BY 1, 2),
wd AS (
  SELECT from_address AS wallet_address, tx_date AS day, 0 AS n, CAST(0 AS DECIMAL(38,0)) AS sent,
         CAST(0 AS DECIMAL(38,0)) AS recv, true AS whale
  FROM whales WHERE from_address IS NOT NULL AND tx_date IS NOT NULL GROUP BY 1, 2),
pd AS (
  SELECT wallet_address, day, sum(n) AS n, sum(sent) AS sent, sum(recv) AS recv, bool_or(whale) AS whale
  FROM (SELECT * FROM daily UNION ALL SELECT * FROM wd) GROUP BY 1, 2),
cum AS (
  SELECT wallet_address, day, sum(n) OVER w AS n, sum(sent) OVER w AS sent, sum(recv) OVER w AS recv,
         max(CAST(whale AS INTEGER)) OVER w AS whale
  FROM pd WINDOW w AS (PARTITION BY wallet_address ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cls AS (
  SELECT wallet_address, day,
         CASE WHEN whale = 1 THEN 'whale' WHEN n > 100 THEN 'high_frequency'
              WHEN {recv} > {sent} * 2.0 THEN 'accumulator' WHEN {sent} > {recv} * 2.0 THEN 'distributor'
              ELSE 'regular' END AS wallet_type
  FROM cum WHERE n > 0),
mk AS (SELECT *, lag(wallet_type) OVER (PARTITION BY wallet_address ORDER BY day) AS prev FROM cls),
st AS (SELECT * FROM mk WHERE prev IS NULL OR prev <> wallet_type)
SELECT wallet_address, wallet_type, day AS valid_from,
       lead(day) OVER (PARTITION BY wallet_address ORDER BY day) AS valid_to,
       lead(day) OVER (PARTITION BY wallet_address ORDER BY day) IS NULL AS is_current
FROM st"""
    return sql


def _source_analytics_sql() -> dict[str, str]:
    from chainmart.plans.enrich import enriched_ctes
    from chainmart.plans.staging import STG_ETH_SQL

    return analytics_sql(enriched_ctes(STG_ETH_SQL))


# Reference SQL of the queries above over the source tables.
ANALYTICS_SQL = _source_analytics_sql()
ASOF_USD_TRANSFERS_SQL = ANALYTICS_SQL["asof_usd_transfers"]
WHALE_ALERT_ASOF_PRICE_SQL = ANALYTICS_SQL["whale_alert_asof_price"]
PRICE_GAP_DAYS_SQL = ANALYTICS_SQL["price_gap_days"]
HEAVY_HITTER_CONTRACTS_SQL = ANALYTICS_SQL["heavy_hitter_contracts"]
HOT_WALLET_REACHABILITY_SQL = ANALYTICS_SQL["hot_wallet_reachability"]
WALLET_TRANSFER_COMPONENTS_SQL = ANALYTICS_SQL["wallet_transfer_components"]
WALLET_TYPE_HISTORY_SQL = ANALYTICS_SQL["wallet_type_history"]
