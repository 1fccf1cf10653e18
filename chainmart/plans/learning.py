"""Learned and scored views of the transactions: failure risk, wallet behaviour
clusters, a daily fee forecast and anomaly scores for transfers.

Models are Spark ML pipelines, trained and applied on the executors; features are
built with column expressions and aggregations, never collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.functions import classify as C
from chainmart.functions.numeric import wei_to_eth
from chainmart.operators.quantiles import exact_quantiles
from chainmart.sources.tables import checkpoint

SEED = 7
HOLDOUT_BUCKETS = 5  # one hash bucket in five is held out from training


def _log1p(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.log1p(F.greatest(F.coalesce(col.cast("double"), F.lit(0.0)), F.lit(0.0)))


def holdout_flag(key: str = "hashkey") -> Column:
    """Deterministic held-out split by a hash of the key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(HOLDOUT_BUCKETS)) == 0


# ---- failure risk ----------------------------------------------------------------------------

FAILURE_FEATURES = [
    "f_gas_limit",
    "f_gas_price",
    "f_max_fee",
    "f_priority_fee",
    "f_fee_market",
    "f_type",
    "f_input_length",
    "f_plain",
    "f_creation",
    "f_value",
    "f_hour",
]


def failure_features(staged: DataFrame) -> DataFrame:
    """Fields known before execution, as numeric features, with the outcome label."""
    inp = F.col("input")
    return staged.select(
        "hashkey",
        _log1p("gas").alias("f_gas_limit"),
        _log1p("gas_price").alias("f_gas_price"),
        _log1p("max_fee_per_gas").alias("f_max_fee"),
        _log1p("max_priority_fee_per_gas").alias("f_priority_fee"),
        C.is_eip1559(F.col("max_fee_per_gas"), F.col("max_priority_fee_per_gas")).cast("double").alias("f_fee_market"),
        F.coalesce(F.col("transaction_type").cast("double"), F.lit(0.0)).alias("f_type"),
        _log1p(F.length(inp)).alias("f_input_length"),
        F.coalesce((inp == C.PLAIN_INPUT).cast("double"), F.lit(0.0)).alias("f_plain"),
        F.col("to_address").isNull().cast("double").alias("f_creation"),
        _log1p(wei_to_eth("value_wei")).alias("f_value"),
        F.coalesce(F.hour("block_timestamp").cast("double"), F.lit(0.0)).alias("f_hour"),
        F.when(F.col("receipt_status") == 0, 1.0).when(F.col("receipt_status") == 1, 0.0).alias("label"),
        holdout_flag().alias("in_holdout"),
    )


def failure_risk_model(staged: DataFrame) -> DataFrame:
    """Train a logistic model of failure on rows with a known status outside the held-out
    split; score every transaction: (hashkey, failure_probability, predicted_failure,
    actual_failure, in_holdout)."""
    data = failure_features(staged)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FAILURE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(data.where(F.col("label").isNotNull() & ~F.col("in_holdout")))
    scored = model.transform(data)
    return scored.select(
        "hashkey",
        vector_to_array("probability")[1].alias("failure_probability"),
        (F.col("prediction") == 1.0).alias("predicted_failure"),
        (F.col("label") == 1.0).alias("actual_failure"),
        "in_holdout",
    )


# ---- wallet clusters ---------------------------------------------------------------------------

CLUSTER_FEATURES = ["c_sends", "c_receives", "c_sent", "c_received", "c_partners", "c_span_days"]


def wallet_behavior_clusters(wallets: DataFrame, k: int = 5) -> DataFrame:
    """Cluster wallet profiles (counts, ETH moved, counterparties, active span; log
    scaled and standardised) with k-means: (wallet_address, cluster, wallet_type,
    distance)."""
    feats = wallets.where(F.col("wallet_address").isNotNull()).select(
        "wallet_address",
        "wallet_type",
        _log1p("send_count").alias("c_sends"),
        _log1p("receive_count").alias("c_receives"),
        _log1p("total_eth_sent").alias("c_sent"),
        _log1p("total_eth_received").alias("c_received"),
        _log1p("unique_counterparties").alias("c_partners"),
        _log1p(F.timestamp_diff("SECOND", "first_seen", "last_seen") / 86400.0).alias("c_span_days"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=50),
        ]
    )
    model = pipeline.fit(feats)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(feats)
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    vec = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vec, F.element_at(center_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return out.select("wallet_address", F.col("cluster").cast("int").alias("cluster"), "wallet_type", dist.alias("distance"))


# ---- daily fee forecast --------------------------------------------------------------------------


def daily_fee_forecast(gas: DataFrame, horizon: int = 7) -> DataFrame:
    """Exact daily median fee (USD) and a linear-trend-plus-weekday forecast of the next
    ``horizon`` days: (tx_date, median_gas_cost_usd, predicted_gas_cost_usd, is_forecast)."""
    daily = exact_quantiles(
        gas.where(F.col("tx_date").isNotNull()), "gas_cost_usd", {"median_gas_cost_usd": 0.5}, ["tx_date"],
        spread_by="hashkey",
    ).select("tx_date", "median_gas_cost_usd")
    bounds = daily.agg(F.min("tx_date").alias("_first"), F.max("tx_date").alias("_last"))
    future = bounds.select(
        "_first", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("tx_date")
    )
    first_day = bounds.select("_first").scalar()

    def features(df: DataFrame) -> DataFrame:
        dow = F.dayofweek("tx_date")
        return df.select(
            "*",
            F.datediff("tx_date", first_day).cast("double").alias("t"),
            *[(dow == d).cast("double").alias(f"dow{d}") for d in range(2, 8)],
        )

    if not daily.where(F.col("median_gas_cost_usd").isNotNull()).limit(1).count():  # no price at all
        return daily.select(
            "*", F.lit(None).cast("double").alias("predicted_gas_cost_usd"), F.lit(False).alias("is_forecast")
        )
    cols = ["t"] + [f"dow{d}" for d in range(2, 8)]
    hist = features(daily)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="median_gas_cost_usd", regParam=0.01),
        ]
    ).fit(hist.where(F.col("median_gas_cost_usd").isNotNull()))
    fut = features(future.select("tx_date", F.lit(None).cast("double").alias("median_gas_cost_usd")))
    both = hist.unionByName(fut)
    return model.transform(both).select(
        "tx_date",
        "median_gas_cost_usd",
        F.col("prediction").alias("predicted_gas_cost_usd"),
        F.col("median_gas_cost_usd").isNull().alias("is_forecast"),
    )


# ---- anomaly scores ----------------------------------------------------------------------------

MIN_HISTORY = 5


def anomalous_transfer_scores(transfers: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each valued transfer against its sender's whole history.

    value_z: z-score of log10(value) among the sender's valued transfers;
    counterparty_share: share of the sender's transfers that go to this recipient;
    hour_share: share of the sender's transfers in this hour of the day.
    anomaly_score = |value_z| + 3 x (1 - counterparty_share) x (1 - hour_share), for
    senders with at least MIN_HISTORY transfers (else NULL). Per-sender statistics are
    partially aggregated, so a sender with a large share of all rows is combined on every
    task before the shuffle.
    """
    rows = transfers.where(F.col("from_address").isNotNull() & (F.col("value_wei") > 0)).select(
        "hashkey",
        "from_address",
        "to_address",
        "block_timestamp",
        F.log10(wei_to_eth("value_wei")).alias("_lv"),
        F.hour("block_timestamp").alias("_hour"),
    )
    # Stored, so that the join shuffles both sides and can split the busiest sender's rows.
    per_sender = checkpoint(
        rows.groupBy("from_address").agg(
            F.count(F.lit(1)).alias("_n"), F.avg("_lv").alias("_mean"), F.stddev_pop("_lv").alias("_sd")
        )
    )
    per_pair = rows.groupBy("from_address", "to_address").agg(F.count(F.lit(1)).alias("_pair_n"))
    per_hour = rows.groupBy("from_address", "_hour").agg(F.count(F.lit(1)).alias("_hour_n"))
    joined = (
        rows.join(per_sender, "from_address")
        .join(per_pair, ["from_address", "to_address"], "left")
        .join(per_hour, ["from_address", "_hour"], "left")
    )
    enough = F.col("_n") >= MIN_HISTORY
    z = F.when(enough & (F.col("_sd") > 0), (F.col("_lv") - F.col("_mean")) / F.col("_sd"))
    cp = F.coalesce(F.col("_pair_n"), F.lit(0)) / F.col("_n")
    hs = F.col("_hour_n") / F.col("_n")
    score = F.when(enough, F.abs(F.coalesce(z, F.lit(0.0))) + 3.0 * (1.0 - cp) * (1.0 - hs))
    return joined.select(
        "hashkey",
        "from_address",
        "to_address",
        "block_timestamp",
        z.alias("value_z"),
        cp.alias("counterparty_share"),
        hs.alias("hour_share"),
        score.alias("anomaly_score"),
        F.coalesce(score >= threshold, F.lit(False)).alias("is_anomalous"),
    )

