"""Audits of the raw deliveries: repeated hashes, discarded versions, late rows,
status corrections and malformed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.functions.timeparts import micros_between
from chainmart.operators.dedup import latest_per_key
from chainmart.plans.staging import VERSION_ORDER_SQL, typed_from_source, typed_source_sql, version_tie_breakers
from chainmart.sources.tables import checkpoint

HASH_PATTERN = r"^0x[0-9a-f]{64}\z"
ADDRESS_PATTERN = r"^0x[0-9a-f]{40}\z"


def distinct_with_null(c: str) -> Column:
    """Aggregate: distinct values of ``c`` where NULL counts as one value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def duplicate_source_hashes(source: DataFrame) -> DataFrame:
    """Hashes delivered more than once: rows, distinct versions and distinct statuses."""
    return (
        source.where(F.col("hash").isNotNull())
        .groupBy(F.col("hash").alias("hashkey"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            distinct_with_null("last_modified").alias("version_count"),
            distinct_with_null("receipt_status").alias("status_count"),
        )
        .where(F.col("row_count") > 1)
    )


def superseded_versions(source: DataFrame) -> DataFrame:
    """Every source row deduplication discards, beside the version it keeps.

    Rows get a unique id once (stored, so every branch sees the same ids). The kept
    row of each hash is the newest-version top-1 (its per-task limit thins a hash with
    a huge heap of copies before the shuffle); discarded rows are all others, found by
    an anti join on the unique id, and receive the kept row's values through a join
    on the hash that AQE can split when one hash holds many rows.
    """
    typed = typed_from_source(source)
    tagged = checkpoint(typed.withColumn("_id", F.monotonically_increasing_id()))
    kept = latest_per_key(
        tagged, "hashkey", "last_modified", [*version_tie_breakers(), F.col("_id").asc()]
    ).select(
        "_id",
        F.col("hashkey").alias("_kept_hash"),
        F.col("last_modified").alias("kept_last_modified"),
        F.col("receipt_status").alias("_kept_status"),
        F.col("block_number").alias("_kept_block"),
    )
    discarded = tagged.join(kept.select("_id"), "_id", "left_anti")
    paired = discarded.join(kept.drop("_id"), discarded["hashkey"].eqNullSafe(kept["_kept_hash"]))
    return paired.select(
        "hashkey",
        "last_modified",
        "kept_last_modified",
        "receipt_status",
        (~F.col("receipt_status").eqNullSafe(F.col("_kept_status"))).alias("status_changed"),
        (~F.col("block_number").eqNullSafe(F.col("_kept_block"))).alias("block_changed"),
    )


def late_arrival_report(source: DataFrame) -> DataFrame:
    """Per block day: rows, rows delivered more than 24 hours after their block, longest delay."""
    lag_us = micros_between("block_timestamp", "last_modified")
    return source.groupBy("date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("last_modified") > F.col("block_timestamp") + F.expr("INTERVAL 24 HOURS")).alias(
            "late_count"
        ),
        F.max(lag_us / 3_600_000_000.0).alias("max_lag_hours"),
    )


def status_corrections(deliveries: DataFrame) -> DataFrame:
    """Hashes whose delivered versions disagree on status, with first and current status.

    The first status is that of the earliest non-NULL version (lowest status on ties,
    NULL lowest); the current one is that of the version deduplication keeps.
    """
    lm, st = F.col("last_modified"), F.col("receipt_status")
    first = F.min(F.when(lm.isNotNull(), F.struct(lm.alias("t"), st.isNotNull().alias("k"), st.alias("s"))))
    current = F.max(F.struct(lm.isNull().alias("n"), lm.alias("t"), st.isNotNull().alias("k"), st.alias("s")))
    # (the version deduplication keeps: newest, NULL newest; among ties a known, higher status)
    return (
        deliveries.where(F.col("hash").isNotNull())
        .groupBy(F.col("hash").alias("hashkey"))
        .agg(
            distinct_with_null("receipt_status").alias("_statuses"),
            distinct_with_null("last_modified").alias("version_count"),
            first.alias("_first"),
            current.alias("_current"),
        )
        .where(F.col("_statuses") > 1)
        .select(
            "hashkey",
            "version_count",
            F.col("_first.s").alias("first_status"),
            F.col("_current.s").alias("current_status"),
        )
    )


def validate_source_rows(source: DataFrame) -> DataFrame:
    """One row per (source row, broken rule): (hashkey, rule)."""

    def bad_addr(c: str, optional: bool) -> Column:
        col = F.col(c)
        bad = ~F.coalesce(col.rlike(ADDRESS_PATTERN), F.lit(False))
        if optional:
            return (F.coalesce(col, F.lit("")) != "") & bad
        return bad

    rules = [
        ("bad_hash", ~F.coalesce(F.col("hash").rlike(HASH_PATTERN), F.lit(False))),
        (
            "bad_address",
            bad_addr("from_address", False)
            | bad_addr("to_address", True)
            | bad_addr("receipt_contract_address", True),
        ),
        (
            "status_unknown",
            F.col("receipt_status").isNull() | ~F.col("receipt_status").isin(0, 1),
        ),
        ("gas_over_limit", F.coalesce(F.col("receipt_gas_used") > F.col("gas"), F.lit(False))),
        ("date_mismatch", ~F.col("date").eqNullSafe(F.to_date("block_timestamp"))),
        ("no_version", F.col("last_modified").isNull()),
    ]
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return source.select(
        F.col("hash").alias("hashkey"),
        F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("rule"),
    )


# Reference SQL of the audits over the source tables.
DUPLICATE_SOURCE_HASHES_SQL = """
SELECT hash AS hashkey, count(*) AS row_count,
       count(DISTINCT last_modified) + max(CAST(last_modified IS NULL AS INTEGER)) AS version_count,
       count(DISTINCT receipt_status) + max(CAST(receipt_status IS NULL AS INTEGER)) AS status_count
FROM eth_transactions WHERE hash IS NOT NULL GROUP BY hash HAVING count(*) > 1"""

SUPERSEDED_VERSIONS_SQL = f"""
WITH t AS ({typed_source_sql()}),
n AS (
  SELECT hashkey, last_modified, receipt_status, block_number,
         row_number() OVER w AS rn,
         first_value(last_modified) OVER w AS kept_last_modified,
         first_value(receipt_status) OVER w AS kept_status,
         first_value(block_number) OVER w AS kept_block
  FROM t
  WINDOW w AS (PARTITION BY hashkey ORDER BY {VERSION_ORDER_SQL}
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT hashkey, last_modified, kept_last_modified, receipt_status,
       receipt_status IS DISTINCT FROM kept_status AS status_changed,
       block_number IS DISTINCT FROM kept_block AS block_changed
FROM n WHERE rn > 1"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT "date", count(*) AS row_count,
       count(*) FILTER (WHERE last_modified > block_timestamp + INTERVAL 24 HOURS) AS late_count,
       max((epoch_us(last_modified) - epoch_us(block_timestamp)) / 3600000000.0) AS max_lag_hours
FROM eth_transactions GROUP BY "date" """

STATUS_CORRECTIONS_SQL = """
WITH d AS (SELECT * FROM eth_transactions UNION ALL SELECT * FROM tx_redeliveries),
g AS (
  SELECT hash,
         count(DISTINCT receipt_status) + max(CAST(receipt_status IS NULL AS INTEGER)) AS statuses,
         count(DISTINCT last_modified) + max(CAST(last_modified IS NULL AS INTEGER)) AS version_count
  FROM d WHERE hash IS NOT NULL GROUP BY hash),
f AS (
  SELECT hash, receipt_status AS first_status FROM d WHERE hash IS NOT NULL AND last_modified IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY last_modified, receipt_status NULLS FIRST) = 1),
c AS (
  SELECT hash, receipt_status AS current_status FROM d WHERE hash IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY last_modified DESC NULLS FIRST, receipt_status DESC NULLS LAST) = 1)
SELECT g.hash AS hashkey, g.version_count, f.first_status, c.current_status
FROM g LEFT JOIN f ON g.hash = f.hash LEFT JOIN c ON g.hash = c.hash
WHERE g.statuses > 1"""

VALIDATE_SOURCE_ROWS_SQL = """
WITH r AS (
  SELECT hash,
         NOT coalesce(regexp_full_match(hash, '0x[0-9a-f]{64}'), false) AS bad_hash,
         NOT coalesce(regexp_full_match(from_address, '0x[0-9a-f]{40}'), false)
           OR (coalesce(to_address, '') <> '' AND NOT coalesce(regexp_full_match(to_address, '0x[0-9a-f]{40}'), false))
           OR (coalesce(receipt_contract_address, '') <> ''
               AND NOT coalesce(regexp_full_match(receipt_contract_address, '0x[0-9a-f]{40}'), false)) AS bad_address,
         receipt_status IS NULL OR receipt_status NOT IN (0, 1) AS status_unknown,
         coalesce(receipt_gas_used > gas, false) AS gas_over_limit,
         "date" IS DISTINCT FROM CAST(block_timestamp AS DATE) AS date_mismatch,
         last_modified IS NULL AS no_version
  FROM eth_transactions)
SELECT hash AS hashkey, 'bad_hash' AS rule FROM r WHERE bad_hash
UNION ALL SELECT hash, 'bad_address' FROM r WHERE bad_address
UNION ALL SELECT hash, 'status_unknown' FROM r WHERE status_unknown
UNION ALL SELECT hash, 'gas_over_limit' FROM r WHERE gas_over_limit
UNION ALL SELECT hash, 'date_mismatch' FROM r WHERE date_mismatch
UNION ALL SELECT hash, 'no_version' FROM r WHERE no_version"""
