"""Declared data checks of the ten models, run as Spark jobs that return violations.

Four kinds: not NULL, unique (NULLs ignored), accepted values (NULL passes) and a
unique combination of columns (NULL equal to NULL). Per model, all not-NULL and
accepted-value checks run in one aggregation pass; each unique key is one grouping.
Only per-check counts reach the caller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.functions import classify as C

BOOLEANS = ("true", "false")

# Columns declared not NULL, per model.
NOT_NULL: dict[str, list[str]] = {
    "stg_eth": ["hashkey"],
    "int_eth_gas": ["hashkey", "gas_cost_eth", "gas_cost_usd", "gas_utilization_pct", "is_eip1559"],
    "int_eth_transfers": ["hashkey", "value_eth", "value_usd", "transfer_type", "is_successful", "has_value"],
    "int_eth_contract_activity": [
        "hashkey",
        "contract_address",
        "transfer_type",
        "is_contract_creation",
        "is_successful",
        "input_data_length",
    ],
    "whale_alert": ["hashkey", "value_usd", "whale_tier", "usd_rank", "is_self_transfer", "value_eth_rounded"],
    "gas_price_trends": [
        "tx_date",
        "is_eip1559",
        "tx_count",
        "avg_gas_price_gwei",
        "avg_gas_cost_usd",
        "median_gas_cost_usd",
        "total_gas_spent_eth",
        "eip1559_adoption_pct",
    ],
    "active_wallets": [
        "wallet_address",
        "total_tx_count",
        "total_eth_sent",
        "total_eth_received",
        "first_seen",
        "last_seen",
        "is_whale",
        "wallet_type",
    ],
    "contract_leaderboard": [
        "contract_address",
        "total_interactions",
        "successful_interactions",
        "success_rate_pct",
        "unique_callers",
        "total_eth_received",
        "activity_rank",
        "eth_rank",
        "contract_tier",
    ],
    "block_activity": [
        "block_number",
        "tx_count",
        "successful_tx_count",
        "failed_tx_count",
        "failure_rate_pct",
        "total_eth_transferred",
        "block_gas_utilization_pct",
        "block_type",
    ],
    "failed_tx_analysis": [
        "hashkey",
        "failure_date",
        "gas_cost_eth",
        "gas_used_pct",
        "failure_reason",
        "is_contract_interaction",
        "wasted_usd",
    ],
}

# Keys declared unique, per model; a tuple of several columns is a unique combination.
UNIQUE: dict[str, list[tuple[str, ...]]] = {
    "stg_eth": [("hashkey",)],
    "int_eth_gas": [("hashkey",)],
    "int_eth_transfers": [("hashkey",)],
    "int_eth_contract_activity": [("hashkey",)],
    "whale_alert": [("hashkey",)],
    "gas_price_trends": [("tx_date", "is_eip1559")],
    "active_wallets": [("wallet_address",)],
    "contract_leaderboard": [("contract_address",), ("activity_rank",), ("eth_rank",)],
    "block_activity": [("block_number",)],
    "failed_tx_analysis": [("hashkey",)],
}

# Accepted values, per model and column (compared as text; NULL passes).
ACCEPTED: dict[str, dict[str, tuple[str, ...]]] = {
    "int_eth_gas": {"is_eip1559": BOOLEANS},
    "int_eth_transfers": {
        "transfer_type": C.TRANSFER_TYPES,
        "is_successful": BOOLEANS,
        "has_value": BOOLEANS,
    },
    "int_eth_contract_activity": {"transfer_type": C.CONTRACT_TYPES, "is_contract_creation": BOOLEANS},
    "whale_alert": {"whale_tier": C.WHALE_TIERS, "is_self_transfer": BOOLEANS},
    "gas_price_trends": {"is_eip1559": BOOLEANS},
    "active_wallets": {"is_whale": BOOLEANS, "wallet_type": C.WALLET_TYPES},
    "contract_leaderboard": {"contract_tier": C.CONTRACT_TIERS},
    "block_activity": {"block_type": C.BLOCK_TYPES},
    "failed_tx_analysis": {
        "failure_reason": C.FAILURE_REASONS,
        "is_contract_interaction": BOOLEANS,
    },
}

# The classifier columns covered by the accepted-values violation listing.
CLASSIFIER_COLUMNS: list[tuple[str, str]] = [
    ("int_eth_transfers", "transfer_type"),
    ("int_eth_contract_activity", "transfer_type"),
    ("whale_alert", "whale_tier"),
    ("active_wallets", "wallet_type"),
    ("contract_leaderboard", "contract_tier"),
    ("block_activity", "block_type"),
    ("failed_tx_analysis", "failure_reason"),
]

REPORT_COLUMNS = ["model", "check", "column_name", "failures", "status"]


def declared_checks() -> list[tuple[str, str, str]]:
    """Every declared check as (model, check, column(s))."""
    out = []
    for model in NOT_NULL:
        out += [(model, "unique", ",".join(k)) for k in UNIQUE.get(model, []) if len(k) == 1]
        out += [(model, "unique_combination", ",".join(k)) for k in UNIQUE.get(model, []) if len(k) > 1]
        out += [(model, "not_null", c) for c in NOT_NULL[model]]
        out += [(model, "accepted_values", c) for c in ACCEPTED.get(model, {})]
    return out


def _as_text(c: str) -> F.Column:
    return F.col(c).cast("string")


def _row_checks(model: str, df: DataFrame) -> DataFrame:
    """Not-NULL and accepted-value failure counts of one model, in one pass."""
    entries = []
    for c in NOT_NULL.get(model, []):
        entries.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, values in ACCEPTED.get(model, {}).items():
        entries.append(("accepted_values", c, F.count_if(F.col(c).isNotNull() & ~_as_text(c).isin(*values))))
    counts = df.agg(*[e[2].alias(f"_{i}") for i, e in enumerate(entries)])
    structs = [
        F.struct(F.lit(check).alias("check"), F.lit(col).alias("column_name"), F.col(f"_{i}").alias("failures"))
        for i, (check, col, _) in enumerate(entries)
    ]
    return counts.select(F.inline(F.array(*structs))).select(F.lit(model).alias("model"), "*")


def repeated_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values occurring more than once: key columns and ``occurrences``.

    A single key ignores NULLs; a combination compares NULL equal to NULL.
    """
    rows = df.where(F.col(key[0]).isNotNull()) if len(key) == 1 else df
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def _unique_checks(model: str, df: DataFrame) -> list[DataFrame]:
    """Unique-key failure counts of one model (one grouping per declared key)."""
    out = []
    for key in UNIQUE.get(model, []):
        check = "unique" if len(key) == 1 else "unique_combination"
        out.append(
            repeated_keys(df, key)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(
                F.lit(model).alias("model"),
                F.lit(check).alias("check"),
                F.lit(",".join(key)).alias("column_name"),
                "failures",
            )
        )
    return out


def check_report(models: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check of the given models: failures and pass/fail status."""
    parts = []
    for model, df in models.items():
        parts += [*_unique_checks(model, df), _row_checks(model, df)]
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "model",
        "check",
        "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def not_null_violations(transfers: DataFrame) -> DataFrame:
    """One row per (transfer row, checked column) holding NULL: (column_name, hashkey)."""
    cols = NOT_NULL["int_eth_transfers"]
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return transfers.select(
        F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"), "hashkey"
    )


def accepted_values_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Classifier values outside their accepted lists: (model, column_name, bad_value, failures)."""
    parts = []
    for model, col in CLASSIFIER_COLUMNS:
        values = ACCEPTED[model][col]
        parts.append(
            models[model]
            .where(F.col(col).isNotNull() & ~_as_text(col).isin(*values))
            .groupBy(_as_text(col).alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "bad_value", "failures")
        )
    return reduce(DataFrame.unionByName, parts)


def unique_key_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated key values of every model: (model, key_columns, key_value, occurrences)."""
    parts = []
    for model, keys in UNIQUE.items():
        for key in keys:
            text = F.concat_ws(",", *[F.coalesce(_as_text(c), F.lit("NULL")) for c in key])
            parts.append(
                repeated_keys(models[model], key).select(
                    F.lit(model).alias("model"),
                    F.lit(",".join(key)).alias("key_columns"),
                    text.alias("key_value"),
                    F.col("occurrences").cast("bigint").alias("occurrences"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def _checks_sql() -> dict[str, str]:
    from chainmart.plans.enrich import enriched_ctes
    from chainmart.plans.marts import marts_sql
    from chainmart.plans.staging import STG_ETH_SQL

    ctes = enriched_ctes(STG_ETH_SQL)
    mart = marts_sql(ctes)
    not_null = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, hashkey FROM transfers WHERE {c} IS NULL"
        for c in NOT_NULL["int_eth_transfers"]
    )
    views = {
        "int_eth_transfers": ctes + "SELECT * FROM transfers",
        "int_eth_contract_activity": ctes + "SELECT * FROM activity",
        **mart,
    }
    accepted = " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{col}' AS column_name, CAST({col} AS VARCHAR) AS bad_value, "
        f"count(*) AS failures FROM ({views[model]}) m WHERE {col} IS NOT NULL AND CAST({col} AS VARCHAR) "
        f"NOT IN ({', '.join(repr(v) for v in ACCEPTED[model][col])}) GROUP BY 3"
        for model, col in CLASSIFIER_COLUMNS
    )
    views["stg_eth"] = STG_ETH_SQL
    views["int_eth_gas"] = ctes + "SELECT * FROM gas"
    repeated = " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{','.join(key)}' AS key_columns, "
        f"concat_ws(',', {', '.join(f'coalesce(CAST({c} AS VARCHAR), {chr(39)}NULL{chr(39)})' for c in key)}) AS key_value, "
        f"CAST(count(*) AS BIGINT) AS occurrences FROM ({views[model]}) m "
        f"{'WHERE ' + key[0] + ' IS NOT NULL ' if len(key) == 1 else ''}"
        f"GROUP BY {', '.join(key)} HAVING count(*) > 1"
        for model, keys in UNIQUE.items()
        for key in keys
    )
    return {
        "not_null_violations": ctes + not_null,
        "accepted_values_violations": accepted,
        "unique_key_violations": repeated,
    }


# Reference SQL of the not-NULL and accepted-value violation listings.
NOT_NULL_VIOLATIONS_SQL = _checks_sql()["not_null_violations"]
ACCEPTED_VALUES_VIOLATIONS_SQL = _checks_sql()["accepted_values_violations"]
UNIQUE_KEY_VIOLATIONS_SQL = _checks_sql()["unique_key_violations"]
