"""Tables maintained by replacing the rows of given keys.

The table is partitioned by a hash bucket of its key. Replacing a set of keys reads
only the buckets those keys fall in, drops the old rows of those keys, adds the new
rows, and overwrites just those partitions. Each replaced bucket gets a not-live marker
row, so a bucket whose keys all vanish is still rewritten; readers see
live rows only. Repeating a replacement, or rerunning one interrupted half-way, gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.sources.tables import COMPRESSED, finish_replacement, read_if_written, replace_partitions

BUCKET = "key_bucket"
LIVE = "is_live"


# In place of a number of buckets: each day is a bucket of its own.
BY_DAY = 0
_NO_DAY = -(1 << 31)


def _bucket(key: str, buckets: int):
    if buckets == BY_DAY:
        return F.coalesce(F.unix_date(F.col(key)), F.lit(_NO_DAY))
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def store_keyed(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Replace the whole table at ``path`` with ``rows``."""
    live = rows.withColumn(LIVE, F.lit(True)).withColumn(BUCKET, _bucket(key, buckets))
    # Large buckets are dealt to several tasks.
    live.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").options(**COMPRESSED).partitionBy(BUCKET).parquet(path)


def rows_of_keys(spark: SparkSession, path: str, key: str, keys: DataFrame, buckets: int) -> DataFrame:
    """The live rows of ``keys`` (column ``key``); only their buckets are read. The buckets are
    listed on the driver: at most ``buckets`` numbers, or one for each day."""
    keys = keys.select(key).distinct()
    touched = [r[0] for r in keys.select(_bucket(key, buckets)).distinct().collect()]
    rows = spark.read.parquet(path).where(F.col(BUCKET).isin(touched) & F.col(LIVE)).drop(LIVE, BUCKET)
    if buckets == BY_DAY:
        return rows  # a bucket has no other key
    return rows.join(keys.withColumnRenamed(key, "_wanted"), F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of the table at ``path``, with the columns they were written with."""
    return spark.read.parquet(path).where(F.col(LIVE)).drop(LIVE, BUCKET)


def replace_keys(
    spark: SparkSession, path: str, key: str, keys: DataFrame, rows: DataFrame, buckets: int
) -> None:
    """Make the rows of ``keys`` (column ``key``) in the table at ``path`` equal ``rows``, which
    has no other keys. ``keys`` is read several times and should be stored, ``rows`` once."""
    keys = keys.select(key).distinct()
    touched = keys.select(_bucket(key, buckets).alias(BUCKET)).distinct()
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields]
    fresh = rows.withColumn(LIVE, F.lit(True)).withColumn(BUCKET, _bucket(key, buckets))
    fresh = fresh.unionByName(touched.select(*empty, F.lit(False).alias(LIVE), BUCKET))
    finish_replacement(spark, path, BUCKET)
    current = read_if_written(spark, path)
    if current is not None and buckets != BY_DAY:  # a day's bucket has no other key to keep
        # At most one row per bucket, so broadcasting it is bounded by the bucket count.
        kept = current.where(F.col(LIVE)).join(F.broadcast(touched), BUCKET, "left_semi").join(
            keys, current[key].eqNullSafe(keys[key]), "left_anti"
        )
        fresh = kept.select(*fresh.columns).unionByName(fresh)
    replace_partitions(fresh, path, BUCKET)
