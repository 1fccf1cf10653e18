"""Row numbers over a total order, without sending a whole group to one task.

A plain ``row_number()`` over an unpartitioned window (a global rank), or over a
window whose partition may hold a large share of the rows (one day, one hot key),
sorts that whole group in a single task. :func:`ranked` instead range-partitions the
rows on (group, order) so every task sorts a similar slice, numbers the rows inside
each slice, and adds the number of rows of the same group in earlier slices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.sources.tables import checkpoint

# Offsets are one row per (slice, group); they are broadcast only below this many rows.
BROADCAST_OFFSETS_MAX_ROWS = 2_000_000


def ranked(
    df: DataFrame,
    order: list[Column],
    partition_by: list[str] | tuple[str, ...] = (),
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1.. within each ``partition_by`` group (NULL is one group) in ``order``.

    ``order`` must be a total order (end it with a unique key) for a deterministic
    result. The ordered slices are checkpointed so that numbering and offsets see the
    same slice boundaries, even if executors are lost and tasks rerun.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    ordered = checkpoint(df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_slice"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    counts = tagged.groupBy("_slice", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per (slice, group): at most slices + groups - 1 rows. Without groups that is
    # at most the slice count, a static bound; with groups the rows are counted first.
    if not partition_by or offsets.count() <= BROADCAST_OFFSETS_MAX_ROWS:
        offsets = F.broadcast(offsets)
    t, o = tagged.alias("t"), offsets.alias("o")
    cond = reduce(
        lambda a, b: a & b,
        [F.col("t._slice") == F.col("o._slice")]
        + [F.col(f"t.{c}").eqNullSafe(F.col(f"o.{c}")) for c in partition_by],
    )
    rank = (F.col("t._pos") - F.col("o._first") + 1 + F.col("o._before")).cast("int")
    out_cols = [F.col(f"t.{c}") for c in df.columns]
    return t.join(o, cond, "inner").select(*out_cols, rank.alias(name))


def top_per_group(
    df: DataFrame, partition_by: list[str], order: list[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    For many groups and small ``k``: Spark applies the limit on each map task before
    the shuffle, so at most ``k`` rows per group and task cross the network.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def global_top(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k (a distributed top-k, then numbering)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
