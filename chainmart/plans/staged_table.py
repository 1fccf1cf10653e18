"""The stored staged table and in-place merges of later deliveries into it.

The table is partitioned by a hash bucket of ``hashkey``. Storing it costs one
shuffle: the newest-version window on ``hashkey`` (with its per-task top-1 limit
before the shuffle, so a hot hash or a heap of exact copies is thinned on every map
task). The bucket is the same Murmur3 hash that Spark's hash partitioner uses, modulo a
divisor of the shuffle width, so each shuffle task holds rows of one bucket and writes
one file; the bucket column alone decides correctness either way. A merge reads only the buckets a delivery
touches, keeps the newest version per hash, and replaces just those partitions. Rows of hashes
that the delivery does not have go from the old files to the new ones without a shuffle.

A merge is idempotent: merging the same delivery again yields the same table, because the
newest version of every hash wins. After a stop half-way through replacing partitions, the
next merge first completes the replacement from the rows stored for it.

Files carry a Bloom filter of their hashes, so a search for a few hashes reads only the row
groups that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.operators.dedup import latest_per_key
from chainmart.operators.keyfilter import split_by_keys
from chainmart.plans.staging import STG_ETH_SQL, version_tie_breakers
from chainmart.schema import STAGED_COLUMNS, STAGED_DDL
from chainmart.sources.tables import (
    COMPRESSED,
    finish_replacement,
    new_run_dir,
    read_if_written,
    read_or_empty,
    replace_partitions,
    write_table,
)

BUCKET = "hash_bucket"

# Parquet Bloom filters of the hashes, sized by how many a row group holds.
HASH_FILTERS = {"parquet.bloom.filter.enabled#hashkey": "true", "parquet.bloom.filter.adaptive.enabled": "true"}

# A list of up to this many hashes is compared within the Parquet scan.
SHORT_LIST = 1_000

# Upper bound on bucket folders; a wider shuffle writes several files per bucket.
MAX_BUCKETS = 4096


def bucket_count(shuffle_width: int, cap: int = MAX_BUCKETS) -> int:
    """A divisor of the shuffle width, so that each shuffle task (hash mod width) holds rows
    of exactly one bucket (hash mod buckets) and writes one file. Where the width has no
    divisor between half of what is wanted and all of it, the wanted number itself, and
    storing the table deals its rows by bucket once more."""
    wanted = min(cap, shuffle_width)
    return next((d for d in range(wanted, wanted // 2, -1) if shuffle_width % d == 0), wanted)


def _shuffle_width(spark: SparkSession) -> int:
    initial = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def default_buckets(spark: SparkSession) -> int:
    """Buckets lined up with the session's shuffle width."""
    return bucket_count(_shuffle_width(spark))


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.hash("hashkey"), F.lit(buckets)).cast("int"))


def _dedup_by_bucket(typed: DataFrame, buckets: int) -> DataFrame:
    rows = with_bucket(typed.select(*STAGED_COLUMNS), buckets)
    return latest_per_key(rows, "hashkey", "last_modified", version_tie_breakers())


def store_staged(typed: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Deduplicate typed rows and replace the staged table at ``path``; return it."""
    spark = typed.sparkSession
    buckets = buckets or default_buckets(spark)
    rows = _dedup_by_bucket(typed, buckets)
    if _shuffle_width(spark) % buckets:
        rows = rows.repartition(buckets, BUCKET)
    # The bucket count travels with the table (Spark skips folders starting with "_"). It is
    # written last: a table without it was not stored to the end, and is stored anew.
    rows.write.mode("overwrite").options(**COMPRESSED, **HASH_FILTERS).partitionBy(BUCKET).parquet(path)
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(f"{path}/_layout")
    return read_staged(spark, path)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a staged table was stored at ``path``, to the end."""
    return read_if_written(spark, f"{path}/_layout") is not None


def table_buckets(spark: SparkSession, path: str) -> int:
    """The bucket count the staged table at ``path`` was stored with."""
    return int(spark.read.parquet(f"{path}/_layout").first()["buckets"])


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The stored staged table with its 22 columns (empty if no row was ever staged)."""
    return read_or_empty(spark, path, STAGED_DDL).select(*STAGED_COLUMNS)


def merge_into_staged(spark: SparkSession, path: str, delivery_typed: DataFrame) -> DataFrame:
    """Upsert typed delivery rows into the staged table at ``path`` in place.

    Unknown hashes are inserted, a newer version replaces the current one, an older
    one changes nothing, and no row is deleted.
    """
    finish_replacement(spark, path, BUCKET, HASH_FILTERS)
    current = spark.read.parquet(path)
    buckets = table_buckets(spark, path)
    incoming = write_table(
        with_bucket(delivery_typed.select(*STAGED_COLUMNS), buckets), f"{new_run_dir(spark, 'merge')}/delivery"
    )
    # At most one row per bucket, so broadcasting it is bounded by the bucket count.
    touched = incoming.select(BUCKET).distinct()
    existing = current.join(F.broadcast(touched), BUCKET, "left_semi")
    contested, others = split_by_keys(existing.select(*STAGED_COLUMNS, BUCKET), "hashkey", incoming.select("hashkey"))
    merged = latest_per_key(contested.unionByName(incoming), "hashkey", "last_modified", version_tie_breakers())
    replace_partitions(others.unionByName(merged), path, BUCKET, HASH_FILTERS)
    return read_staged(spark, path)


def merged_copy(staged: DataFrame, delivery_typed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``staged`` with typed delivery rows merged into it as a new table at ``path``.

    Returns that table, and the delivery with the staged rows it meets: no other row differs."""
    spark = staged.sparkSession
    folder = new_run_dir(spark, "merge")
    incoming = write_table(delivery_typed.select(*STAGED_COLUMNS), f"{folder}/delivery")
    contested, others = split_by_keys(staged.select(*STAGED_COLUMNS), "hashkey", incoming.select("hashkey"))
    met = write_table(contested.unionByName(incoming), f"{folder}/met")
    merged = latest_per_key(met, "hashkey", "last_modified", version_tie_breakers())
    others.unionByName(merged).write.mode("overwrite").options(**COMPRESSED).parquet(path)
    return spark.read.parquet(path), met


def rows_of_hashes(spark: SparkSession, path: str, hashes: DataFrame) -> DataFrame:
    """The staged rows whose hash is among ``hashes`` (column ``hashkey``; NULL finds the row
    without a hash). Only the buckets those hashes fall in are read."""
    table = read_or_empty(spark, path, f"{STAGED_DDL}, {BUCKET} int")
    wanted = with_bucket(hashes.select("hashkey").distinct(), table_buckets(spark, path))
    touched = wanted.select(BUCKET).distinct()  # at most one row per bucket
    rows = table.join(F.broadcast(touched), BUCKET, "left_semi")
    return rows.join(wanted, rows["hashkey"].eqNullSafe(wanted["hashkey"]), "left_semi").select(*STAGED_COLUMNS)


def look_up(spark: SparkSession, path: str, hashes: DataFrame) -> DataFrame:
    """The current row of each transaction in ``hashes`` (column ``hashkey``), for support
    questions and spot checks. Unknown hashes and NULL give no row, repeated ones one row.

    A short list goes into the scan itself, which skips the other buckets' folders and, by
    their Bloom filters, row groups without a listed hash. A longer one is joined with the
    buckets it touches."""
    wanted = hashes.where("hashkey IS NOT NULL").select("hashkey").distinct()
    listed = with_bucket(wanted, table_buckets(spark, path)).limit(SHORT_LIST + 1).collect()
    if len(listed) > SHORT_LIST:
        return rows_of_hashes(spark, path, wanted)
    table = read_or_empty(spark, path, f"{STAGED_DDL}, {BUCKET} int")
    touched = sorted({r[BUCKET] for r in listed})
    return table.where(F.col(BUCKET).isin(touched) & F.col("hashkey").isin([r.hashkey for r in listed])).select(*STAGED_COLUMNS)


# Reference SQL of the look-up of the late delivery's transactions over 10 ETH.
TRANSACTION_LOOKUP_SQL = f"""
SELECT * FROM ({STG_ETH_SQL})
WHERE hashkey IN (SELECT hash FROM tx_redeliveries WHERE value > 10000000000000000000)"""
