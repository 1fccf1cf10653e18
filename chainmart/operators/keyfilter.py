"""Finding the rows of given keys in a large table without shuffling the table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.operators.ranking import BROADCAST_OFFSETS_MAX_ROWS
from chainmart.sources.tables import checkpoint

# Keys are sent to the rows as 8-byte hashes, only below this many.
MAX_SENT_KEYS = BROADCAST_OFFSETS_MAX_ROWS
_HASH = "_key_hash"


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be among ``keys`` (its only column), and
    those whose key certainly is not.

    All rows of a key are in the same part, and NULL is a key like others. Keys are compared by
    a hash, so the first part can have a few other keys as well; an exact join, or an aggregation
    per key, then has only that part to shuffle. With more keys than can be sent to every
    task, all rows are in the first part. ``keys`` is read twice and should be stored.
    """
    return _split(rows, key, keys.select(F.xxhash64(keys.columns[0]).alias(_HASH)).distinct())


def refreshed(earlier: DataFrame, rows: DataFrame, key: str, touched: DataFrame, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``build`` makes of ``rows`` for each ``key``, taken over from ``earlier`` for keys not
    among ``touched`` (its only column), which should be stored.

    Both tables are split by the same hashes, so every key comes from one side only."""
    return split_by_keys(earlier, key, touched)[1].unionByName(build(split_by_keys(rows, key, touched)[0]))


def split_by_repeats(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` several rows may share, and those whose key
    certainly is theirs alone. Beyond :data:`MAX_SENT_KEYS` such keys, all are in the first part."""
    counts = rows.groupBy(F.xxhash64(key).alias(_HASH)).agg(F.count(F.lit(1)).alias("_n"))
    return _split(rows, key, checkpoint(counts.where("_n > 1").select(_HASH)))


def _split(rows: DataFrame, key: str, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    if hashes.count() > MAX_SENT_KEYS:
        return rows, rows.where(F.lit(False))
    same = F.xxhash64(rows[key]) == F.col(_HASH)
    return rows.join(F.broadcast(hashes), same, "left_semi"), rows.join(F.broadcast(hashes), same, "left_anti")
