"""Keep the newest version of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str | list[str], version: str, tie_breakers: list[Column] | None = None
) -> DataFrame:
    """One row per ``key`` (all NULL keys form one group): the greatest ``version``,
    where a NULL version counts as the greatest.

    Planned as a top-1 window: Spark inserts a group limit before and after the
    shuffle on ``key``, so each map task already drops its own superseded versions.
    ``key`` may list several columns (for example a bucket of the key and the key).
    ``tie_breakers`` order versions that share the same ``version`` value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_first(), *(tie_breakers or []))
    return (
        df.withColumn("_version_rank", F.row_number().over(order))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
