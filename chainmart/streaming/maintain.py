"""Streaming maintenance of the landing, staged, per-block, per-hour and alert tables.

Source files arrive in a folder and are read as a file stream with a checkpoint, so a
restart resumes after the last committed micro-batch without losing or repeating
rows. Landing uses Spark's exactly-once file sink. The other tables are updated in
``foreachBatch``: each micro-batch is merged into the staged table (newest version per
hash wins, whatever the arrival order), and only the keys the batch can change are
recomputed from the staged table and replaced: the blocks, hours or days of the new
versions and of the versions they supersede. Every update is idempotent, so a batch
replayed after a failure leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainmart.functions.timeparts import hour_start
from chainmart.plans import keyed_table, staged_table, staging
from chainmart.sources.landing import pack_payloads
from chainmart.sources.tables import checkpoint


def source_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` (a folder or a glob pattern)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def drain(writer, every: str | None = None):
    """Run the stream. By default process everything available now and stop (a
    scheduler reruns the job); with ``every`` (for example ``"1 minute"``) keep running
    with that trigger interval and return the running query."""
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def stream_landing(source: DataFrame, landing_path: str, checkpoint_path: str, every: str | None = None):
    """Pack arriving source rows into payloads and append them to the landing table."""
    return drain(
        pack_payloads(source)
        .writeStream.format("parquet")
        .option("path", landing_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append"),
        every,
    )


def merge_batch(spark: SparkSession, staged_path: str, typed: DataFrame) -> None:
    """Merge typed rows into the staged table at ``staged_path`` (created on first use)."""
    if staged_table.is_stored(spark, staged_path):
        staged_table.merge_into_staged(spark, staged_path, typed)
    else:
        staged_table.store_staged(typed, staged_path)


@dataclass
class Derived:
    """A table derived from the staged set, maintained per key.

    ``key`` is the key column's name, ``key_of`` computes it from staged columns and
    ``compute`` derives the table's rows from the staged rows of some keys.
    """

    path: str
    key: str
    key_of: Callable[[], Column]
    compute: Callable[[DataFrame], DataFrame]
    buckets: int


def remember_affected(keys: DataFrame, path: str) -> DataFrame:
    """Add ``keys`` to those that a stopped run of the batch has left at ``path``; return all."""
    keys.distinct().write.mode("append").parquet(path)
    return checkpoint(keys.sparkSession.read.parquet(path).distinct())


def refresh_after_merge(spark: SparkSession, typed: DataFrame, staged_path: str, derived: Derived) -> None:
    """Merge one batch into staging and replace the derived rows of every affected key.

    Affected keys are those of the batch's rows and of the staged versions they may
    supersede (a corrected version can move a transaction to another block or day). They
    are stored beside the derived table until its rows are replaced: when a batch that was
    stopped after the merge is run again, the superseded versions are gone, but not their keys.
    """
    typed = checkpoint(typed)
    affected = typed.select(derived.key_of().alias(derived.key))
    if staged_table.is_stored(spark, staged_path):
        current = staged_table.read_staged(spark, staged_path)
        hashes = typed.select(F.col("hashkey").alias("_h")).distinct()
        old = current.join(hashes, current["hashkey"].eqNullSafe(hashes["_h"]), "left_semi")
        affected = affected.unionByName(old.select(derived.key_of().alias(derived.key)))
    unfinished = f"{derived.path}/_affected"
    affected = remember_affected(affected, unfinished)
    merge_batch(spark, staged_path, typed)
    staged = staged_table.read_staged(spark, staged_path)
    keyed = staged.withColumn("_key", derived.key_of())
    scope = keyed.join(affected, keyed["_key"].eqNullSafe(affected[derived.key]), "left_semi").drop("_key")
    keyed_table.replace_keys(spark, derived.path, derived.key, affected, derived.compute(scope), derived.buckets)
    affected.limit(0).write.mode("overwrite").parquet(unfinished)


def maintain(
    source: DataFrame,
    staged_path: str,
    checkpoint_path: str,
    derived: Derived | None = None,
    every: str | None = None,
):
    """Keep the staged table (and optionally a derived table) current from a source stream."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = staging.typed_from_source(batch)
        if derived is None:
            merge_batch(spark, staged_path, typed)
        else:
            refresh_after_merge(spark, typed, staged_path, derived)

    return drain(
        source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path), every
    )


def block_key() -> Column:
    return F.col("block_number")


def hour_key() -> Column:
    return hour_start("block_timestamp")


def day_key() -> Column:
    return F.col("tx_date")
