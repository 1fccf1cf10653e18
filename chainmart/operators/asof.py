"""As-of join: attach to each row the latest snapshot at or before its time.

Snapshots become validity intervals [start, next start). Each interval is spread over
the calendar days it touches, so the join is an equi-join on the row's day plus a
range filter; every row matches at most one interval. The spread table grows with
the number of snapshots and days, not with the data joined to it, and is broadcast
only below a checked row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000


def validity_intervals(snapshots: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """(start, end, value) per distinct non-NULL snapshot time, highest value on ties.

    The next-start lookup is a window over the snapshot series alone (one row per
    snapshot time), which stays small whatever the size of the joined data.
    """
    distinct = (
        snapshots.where(F.col(time_col).isNotNull())
        .groupBy(F.col(time_col).alias("_start"))
        .agg(F.max(value_col).alias("_value"))
    )
    nxt = Window.orderBy("_start")
    return distinct.select("_start", F.lead("_start").over(nxt).alias("_end"), "_value")


def spread_over_days(intervals: DataFrame, last_day: Column) -> DataFrame:
    """Each interval once for every calendar day (``_day``) it touches; the open one ends with
    ``last_day``."""
    first = F.to_date("_start")
    through = F.coalesce(F.to_date("_end"), F.greatest(first, F.coalesce(last_day, first)))
    return intervals.select(
        F.explode(F.sequence(first, F.greatest(first, through))).alias("_day"), "_start", "_end", "_value"
    )


def asof_attach(
    df: DataFrame,
    time_col: str,
    snapshots: DataFrame,
    snap_time_col: str,
    snap_value_col: str,
    out_time: str,
    out_value: str,
) -> DataFrame:
    """Left as-of join: ``out_time``/``out_value`` = latest snapshot with time <= ``time_col``."""
    intervals = validity_intervals(snapshots, snap_time_col, snap_value_col)
    spread = spread_over_days(intervals, df.agg(F.max(F.to_date(time_col))).scalar())
    if spread.count() <= BROADCAST_MAX_ROWS:
        spread = F.broadcast(spread)
    left = df.withColumn("_row_day", F.to_date(time_col))
    cond = (
        (left["_row_day"] == spread["_day"])
        & (spread["_start"] <= left[time_col])
        & (spread["_end"].isNull() | (left[time_col] < spread["_end"]))
    )
    return left.join(spread, cond, "left").select(
        *[left[c] for c in df.columns],
        spread["_start"].alias(out_time),
        spread["_value"].alias(out_value),
    )
