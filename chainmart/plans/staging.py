"""Staging: one typed, cleaned, current row per transaction hash.

Three inputs stage the same way: flat source rows (each counts as one landed
payload), VARIANT landing payloads, and JSON text payloads (which may be rejected
into a quarantine with a reason).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.operators.dedup import latest_per_key
from chainmart.operators.keyfilter import split_by_repeats
from chainmart.schema import BLANKABLE_ADDRESSES, STAGED_COLUMNS, STAGED_FIELDS

NULL_PAYLOAD = "null_payload"
NOT_AN_OBJECT = "not_an_object"
BAD_VALUE = "bad_value"


def _clean(name: str, c: Column) -> Column:
    if name in BLANKABLE_ADDRESSES:
        c = F.nullif(c, F.lit(""))
    return c.alias(name)


def typed_from_source(source: DataFrame) -> DataFrame:
    """Flat source rows -> the 22 staged columns (renamed, cast, blanks to NULL), not deduplicated."""
    return source.select(*[_clean(name, F.col(key).cast(typ)) for name, key, typ in STAGED_FIELDS])


def typed_from_variant(landing: DataFrame, payload: str = "payload") -> DataFrame:
    """VARIANT payloads -> the 22 staged columns. Keys are exact and case-sensitive; a
    missing key or JSON null gives NULL; a value that does not cast raises."""
    return landing.select(
        *[_clean(name, F.variant_get(payload, f"$.{key}", typ)) for name, key, typ in STAGED_FIELDS]
    )


def _tie_columns() -> list[str]:
    rest = [name for name in STAGED_COLUMNS if name not in ("hashkey", "last_modified", "receipt_status")]
    return ["receipt_status", *rest]


def version_tie_breakers() -> list[Column]:
    """Order of versions of a hash that share the same ``last_modified``: the status,
    then every other staged column in turn, higher value first and NULL last, so the
    kept row never depends on arrival order."""
    return [F.col(c).desc_nulls_last() for c in _tie_columns()]


# The same version order in SQL, over the staged column names.
VERSION_ORDER_SQL = "last_modified DESC NULLS FIRST, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in _tie_columns()
)


def stage(typed: DataFrame) -> DataFrame:
    """Deduplicate typed rows: the newest ``last_modified`` per hashkey, NULL newest."""
    return latest_per_key(typed, "hashkey", "last_modified", version_tie_breakers()).select(*STAGED_COLUMNS)


def stage_apart(typed: DataFrame) -> DataFrame:
    """As :func:`stage`, where few transactions have several versions and the result is dealt
    out anew anyway: ``typed`` is read once more to find those, and only they are shuffled."""
    repeated, single = split_by_repeats(typed, "hashkey")
    return stage(repeated).unionByName(single.select(*STAGED_COLUMNS))


def stg_eth(source: DataFrame) -> DataFrame:
    """Staged transactions from flat source rows (no value floor applies)."""
    return stage(typed_from_source(source))


def stg_eth_from_landing(landing: DataFrame) -> DataFrame:
    """Staged transactions from a VARIANT landing table."""
    return stage(typed_from_variant(landing))


def parse_payload_text(landing_text: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse JSON text payloads once and read the 22 keys leniently.

    Returns ``payload`` (the text), the 22 staged columns and ``reason``: NULL for a
    stageable row, else ``null_payload``, ``not_an_object`` (not JSON or not an
    object) or ``bad_value`` (a present, non-null value that does not cast to its
    column type; digit strings for integers and ``...Z`` timestamps do cast).
    """
    parsed = landing_text.select(
        F.col(payload).alias("payload"), F.try_parse_json(F.col(payload)).alias("_v")
    )
    reads = []
    present_bad = []
    for name, key, typ in STAGED_FIELDS:
        path = f"$.{key}"
        reads.append(F.try_variant_get("_v", path, typ).alias(f"_t_{name}"))
        reads.append(F.try_variant_get("_v", path, "string").isNotNull().alias(f"_p_{name}"))
    extracted = parsed.select(
        "payload",
        (F.col("_v").isNotNull() & F.col("payload").rlike(r"^\s*\{")).alias("_is_object"),
        *reads,
    )
    bad = reduce(
        lambda a, b: a | b,
        [F.col(f"_p_{name}") & F.col(f"_t_{name}").isNull() for name, _, _ in STAGED_FIELDS],
    )
    reason = (
        F.when(F.col("payload").isNull(), F.lit(NULL_PAYLOAD))
        .when(~F.col("_is_object"), F.lit(NOT_AN_OBJECT))
        .when(bad, F.lit(BAD_VALUE))
    )
    return extracted.select(
        "payload",
        *[_clean(name, F.col(f"_t_{name}")) for name, _, _ in STAGED_FIELDS],
        reason.alias("reason"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_payload_text` that cannot be staged: (payload, reason)."""
    return parsed.where(F.col("reason").isNotNull()).select("payload", "reason")


def stg_eth_payloads(parsed: DataFrame) -> DataFrame:
    """Staged transactions from the stageable rows of :func:`parse_payload_text`."""
    return stage(parsed.where(F.col("reason").isNull()).select(*STAGED_COLUMNS))


def typed_source_sql(source: str = "eth_transactions") -> str:
    """Reference SQL of :func:`typed_from_source` over a flat source relation."""
    return f"""
  SELECT block_hash, block_number, block_timestamp, "date" AS tx_date, hash AS hashkey,
         transaction_index, transaction_type,
         NULLIF(from_address, '') AS from_address, NULLIF(to_address, '') AS to_address,
         NULLIF(receipt_contract_address, '') AS receipt_contract_address,
         gas, gas_price, max_fee_per_gas, max_priority_fee_per_gas, receipt_cumulative_gas_used,
         receipt_effective_gas_price, receipt_gas_used, nonce,
         CAST(value AS DECIMAL(38,0)) AS value_wei, input, receipt_status, last_modified
  FROM {source}"""


def dedup_sql(typed_relation: str) -> str:
    """Reference SQL of :func:`stage` over a relation of typed rows."""
    return f"""
SELECT * FROM ({typed_relation})
QUALIFY row_number() OVER (PARTITION BY hashkey ORDER BY {VERSION_ORDER_SQL}) = 1
"""


def staged_sql(source: str = "eth_transactions") -> str:
    """Reference SQL of the staged set over a flat source relation."""
    return dedup_sql(typed_source_sql(source))


# Reference SQL: the staged transactions of the source table.
STG_ETH_SQL = staged_sql()


_SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
    "decimal(38,0)": "DECIMAL(38,0)",
}


def parsed_payload_sql(table: str = "tx_landing") -> str:
    """Reference SQL of :func:`parse_payload_text` over a relation of JSON text payloads."""
    raw = ",\n         ".join(f"json_extract_string(j, '$.{key}') AS r_{name}" for name, key, _ in STAGED_FIELDS)
    typed = ",\n         ".join(
        f"TRY_CAST(r_{name} AS {_SQL_TYPES[typ]}) AS t_{name}" for name, _, typ in STAGED_FIELDS
    )
    bad = " OR ".join(f"(r_{name} IS NOT NULL AND t_{name} IS NULL)" for name, _, _ in STAGED_FIELDS)
    cleaned = ", ".join(
        f"NULLIF(t_{name}, '') AS {name}" if name in BLANKABLE_ADDRESSES else f"t_{name} AS {name}"
        for name, _, _ in STAGED_FIELDS
    )
    return f"""
SELECT payload, {cleaned},
       CASE WHEN payload IS NULL THEN 'null_payload'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_an_object'
            WHEN {bad} THEN 'bad_value' END AS reason
FROM (
  SELECT *, {typed}
  FROM (
    SELECT payload, j, {raw}
    FROM (SELECT payload, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM {table})))
"""


def payload_staged_sql(parsed_relation: str) -> str:
    """Reference SQL: the staged set of the stageable parsed payload rows."""
    return dedup_sql(f"SELECT {', '.join(STAGED_COLUMNS)} FROM ({parsed_relation}) WHERE reason IS NULL")


# Reference SQL: payloads that cannot be staged, and the staged set of the others.
LANDING_QUARANTINE_SQL = f"SELECT payload, reason FROM ({parsed_payload_sql()}) WHERE reason IS NOT NULL"
STG_ETH_PAYLOADS_SQL = payload_staged_sql(parsed_payload_sql())
