"""Transactions valued at the price of their block time, while both stream in.

Prices may arrive before or after the transactions they apply to, by any time, so neither
stream is held back by a watermark. The table of valued transactions is kept by day instead.
A batch revalues the days of its transactions, of the versions they replace, and those that its
prices apply to; all other days stay as they are. Running a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.operators.asof import spread_over_days, validity_intervals
from chainmart.plans import enrich, keyed_table, staged_table, staging
from chainmart.plans.analytics import ASOF_USD_TRANSFERS_SQL, valued_at_block_time
from chainmart.sources.tables import checkpoint, read_if_written, read_or_empty
from chainmart.streaming.maintain import drain, merge_batch, remember_affected

DAY = "block_day"
COLUMNS = ["hashkey", "block_timestamp", "value_eth", "price_snapped_at", "asof_price", "value_usd_asof"]


def _days_priced_by(snapshots: DataFrame, prices: DataFrame, days: DataFrame) -> DataFrame:
    """Those of ``days`` on which any of ``snapshots``, rows of ``prices``, is in effect."""
    since = snapshots.select(F.col("snapped_at").alias("_start")).distinct()
    intervals = validity_intervals(prices, "snapped_at", "price").join(since, "_start", "left_semi")
    spread = spread_over_days(intervals, days.agg(F.max(DAY)).scalar())
    return days.join(spread.select(F.col("_day").alias(DAY)).distinct(), DAY, "left_semi")


def value_batch(spark: SparkSession, path: str, typed: DataFrame, snapshots: DataFrame) -> None:
    """Bring the tables at ``path`` up to date with staged-type rows and price snapshots."""
    staged_path, valued_path, affected_path = f"{path}/stg_eth", f"{path}/valued", f"{path}/affected_days"
    typed, snapshots = checkpoint(typed), checkpoint(snapshots.distinct())
    snapshots.write.mode("append").parquet(f"{path}/prices")  # repeated snapshots change no price
    prices = spark.read.parquet(f"{path}/prices")

    day = F.to_date("block_timestamp").alias(DAY)
    hashes = checkpoint(typed.select("hashkey").distinct())
    days = typed.select(day)
    if staged_table.is_stored(spark, staged_path):
        days = days.unionByName(staged_table.rows_of_hashes(spark, staged_path, hashes).select(day))
    has_values = read_if_written(spark, valued_path) is not None
    if has_values:
        known = keyed_table.read_keyed(spark, valued_path).select(DAY).distinct()
        days = days.unionByName(_days_priced_by(snapshots, prices, known))
    days = remember_affected(days, affected_path)

    merge_batch(spark, staged_path, typed)
    current = staged_table.rows_of_hashes(spark, staged_path, hashes)
    rows = enrich.int_eth_transfers(current, F.lit(None).cast("double")).select(*COLUMNS[:3], day)
    if has_values:
        old = keyed_table.rows_of_keys(spark, valued_path, DAY, days, keyed_table.BY_DAY)
        others = old.join(hashes, old["hashkey"].eqNullSafe(hashes["hashkey"]), "left_anti")
        rows = rows.unionByName(others.select(*rows.columns))
    valued = valued_at_block_time(checkpoint(rows), prices)
    keyed_table.replace_keys(spark, valued_path, DAY, days, valued, keyed_table.BY_DAY)
    days.limit(0).write.mode("overwrite").parquet(affected_path)


def value_streams(transactions: DataFrame, prices: DataFrame, path: str, every: str | None = None):
    """Keep the valued transactions at ``path`` current from a stream of source rows and one of
    price snapshots (snapped_at, price). Both share one checkpoint, which is kept there too."""

    def packed(stream: DataFrame, name: str) -> DataFrame:
        return stream.select(F.struct("*").alias(name))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = {name: batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in ("transaction", "snapshot")}
        value_batch(batch.sparkSession, path, staging.typed_from_source(arrived["transaction"]), arrived["snapshot"])

    both = packed(transactions, "transaction").unionByName(packed(prices, "snapshot"), allowMissingColumns=True)
    return drain(both.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{path}/_checkpoint"), every)


def read_valued(spark: SparkSession, path: str) -> DataFrame:
    """The valued transactions at ``path``, one row for each hash."""
    ddl = (
        "hashkey string, block_timestamp timestamp_ntz, value_eth double, price_snapped_at timestamp_ntz, "
        f"asof_price double, value_usd_asof double, {keyed_table.LIVE} boolean"
    )
    return read_or_empty(spark, f"{path}/valued", ddl).where(keyed_table.LIVE).select(*COLUMNS)


# Reference SQL over the source tables, once both streams are drained.
STREAM_PRICED_TRANSFERS_SQL = f"SELECT * EXCLUDE (value_usd_latest) FROM ({ASOF_USD_TRANSFERS_SQL})"
