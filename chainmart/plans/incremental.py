"""Marts kept up to date by rebuilding only what a delivery of transactions touches.

The staged table and the three marts of days are stored by day, the marts of blocks, wallets and
contracts by hash of their key. A delivery first shows which transactions it changes: those
whose current row becomes another. The days, blocks, wallets and contracts of their rows before
and after are touched. They are written down before anything is replaced, so a run that was
stopped goes on with them. Then the days' transactions, and of each mart the rows of the
touched keys, are computed anew and replaced; all other days and buckets keep their files.

Ranks among contracts shift for all that come after a changed one. They are therefore numbered
anew over the stored usage table, which has one row per contract.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.operators.dedup import latest_per_key
from chainmart.operators.keyfilter import split_by_keys
from chainmart.plans import enrich, marts, staging
from chainmart.plans.keyed_table import BY_DAY, read_keyed, replace_keys, rows_of_keys, store_keyed
from chainmart.schema import STAGED_COLUMNS
from chainmart.sources.tables import new_run_dir, read_if_written, write_table

STAGED = "stg_eth"
RANKED = "contract_leaderboard"


@dataclass(frozen=True)
class Kept:
    """How a mart is kept: ``key`` is its key column, stored by day or in buckets; ``touched``
    gives the keys that a staged row belongs to; ``rebuild`` computes the rows of some keys
    (a stored frame with column ``key``) or, given None, of all. It may add those of other keys."""

    key: str
    by_day: bool
    touched: Callable[[], Column]
    rebuild: Callable[[DataFrame | None], DataFrame]


class IncrementalMarts:
    """The staged table and six marts below ``path``, in USD at ``price``."""

    def __init__(self, spark: SparkSession, path: str, price: Column, buckets: int):
        self.spark, self.path, self.price, self.buckets = spark, path, price, buckets
        called = (F.col("input") != "0x") & F.col("receipt_contract_address").isNull() & F.col("to_address").isNotNull()
        day = lambda: F.array("tx_date")
        self.marts = {
            "whale_alert": Kept("tx_date", True, day, lambda k: marts.whale_alert(self._transfers(self._days(k)))),
            "gas_price_trends": Kept(
                "tx_date", True, day, lambda k: marts.gas_price_trends(enrich.int_eth_gas(self._days(k), price), price)
            ),
            "active_wallets": Kept("wallet_address", False, lambda: F.array("from_address", "to_address"), self._wallets),
            RANKED: Kept(
                "contract_address", False, lambda: F.when(called, F.array("to_address")).otherwise(F.array().cast("array<string>")), self._contracts
            ),
            "block_activity": Kept("block_number", False, lambda: F.array("block_number"), self._blocks),
            "failed_tx_analysis": Kept("failure_date", True, day, lambda k: marts.failed_tx_analysis(self._days(k), price)),
        }

    def _file(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def staged(self) -> DataFrame:
        return read_keyed(self.spark, self._file(STAGED)).select(*STAGED_COLUMNS)

    def _transfers(self, staged: DataFrame) -> DataFrame:
        return enrich.int_eth_transfers(staged, self.price)

    def _days(self, keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return self.staged
        return rows_of_keys(self.spark, self._file(STAGED), "tx_date", keys.toDF("tx_date"), BY_DAY).select(*STAGED_COLUMNS)

    def _near(self, rows: DataFrame, keys: DataFrame | None) -> DataFrame:
        """All rows of ``keys``, and maybe those of some other keys."""
        return rows if keys is None else split_by_keys(rows, keys.columns[0], keys)[0]

    def _of(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Exactly the rows of ``keys``."""
        (key,) = keys.columns
        wanted = keys.select(F.col(key).alias("_wanted")).distinct()
        return rows.join(wanted, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")

    def _blocks(self, keys: DataFrame | None) -> DataFrame:
        return marts.block_activity(self._near(self.staged, keys))

    def _wallets(self, keys: DataFrame | None) -> DataFrame:
        ledger = marts.wallet_ledger(self._transfers(self.staged))
        return marts.wallet_profiles(self._near(ledger, keys), self.read("whale_alert"), self.price)

    def _contracts(self, keys: DataFrame | None) -> DataFrame:
        activity = enrich.int_eth_contract_activity(self._transfers(self.staged))
        return marts.contract_usage(self._near(activity, keys), self.price)

    def _stored(self, name: str) -> str:
        return self._file("contract_usage" if name == RANKED else name)

    def _layout(self, name: str) -> int:
        return BY_DAY if self.marts[name].by_day else self.buckets

    def read(self, name: str) -> DataFrame:
        """A mart as it stands."""
        return self.spark.read.parquet(self._file(RANKED)) if name == RANKED else read_keyed(self.spark, self._file(name))

    def _rank(self) -> None:
        write_table(marts.rank_contracts(read_keyed(self.spark, self._stored(RANKED))), self._file(RANKED))

    def build(self, staged: DataFrame) -> None:
        """Store the staged table and all marts from the start."""
        store_keyed(staged, self._file(STAGED), "tx_date", BY_DAY)
        for name, kept in self.marts.items():
            store_keyed(kept.rebuild(None), self._stored(name), kept.key, self._layout(name))
        self._rank()

    def _changes(self, typed: DataFrame) -> DataFrame:
        """(old, new): the current row of each transaction that the delivery changes, before
        and after it; old is null for a new transaction."""
        delivered = latest_per_key(typed.select(*STAGED_COLUMNS), "hashkey", "last_modified", staging.version_tie_breakers())
        delivered = write_table(delivered, f"{new_run_dir(self.spark, 'incremental')}/delivered")
        # Of the whole table only hashes and days are read; then the rows of the days found.
        hashes = delivered.select("hashkey")
        days = self._near(self.staged.select("hashkey", "tx_date"), hashes).select("tx_date").distinct()
        before = self._of(self._near(self._days(days), hashes), hashes)
        after = latest_per_key(before.unionByName(delivered), "hashkey", "last_modified", staging.version_tie_breakers())
        old = before.select(F.col("hashkey").alias("_hash"), F.struct(*STAGED_COLUMNS).alias("old"))
        new = after.select("hashkey", F.struct(*STAGED_COLUMNS).alias("new"))
        both = new.join(old, F.col("hashkey").eqNullSafe(F.col("_hash")), "left")
        return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("old", "new")

    def merge(self, typed: DataFrame) -> DataFrame:
        """Bring all tables up to date with a delivery of typed transactions.

        Returns (mart, touched_keys, row_count): how many different keys the delivery touches
        and how many rows the mart has afterwards.
        """
        changes = write_table(self._changes(typed), f"{new_run_dir(self.spark, 'incremental')}/changes")
        rows = changes.select(F.explode(F.array_compact(F.array("old", "new"))).alias("row")).select("row.*")
        keys = {}
        for name, kept in self.marts.items():
            fresh = rows.select(F.explode(kept.touched()).alias(kept.key))
            unfinished = read_if_written(self.spark, self._file(f"_touched/{name}"))
            fresh = fresh if unfinished is None else fresh.unionByName(unfinished)
            keys[name] = write_table(fresh.distinct(), f"{new_run_dir(self.spark, 'incremental')}/{name}")
            write_table(keys[name], self._file(f"_touched/{name}"))
        self._replace_days(changes)
        counts = []
        for name, kept in self.marts.items():
            if not keys[name].isEmpty():
                # The exact join meets finished rows, which are few and narrow beside the transactions.
                rebuilt = self._of(kept.rebuild(keys[name]), keys[name])
                replace_keys(self.spark, self._stored(name), kept.key, keys[name], rebuilt, self._layout(name))
                if name == RANKED:
                    self._rank()
            counts.append((name, keys[name].where(F.col(kept.key).isNotNull()).count(), self.read(name).count()))
        for name in self.marts:
            write_table(keys[name].limit(0), self._file(f"_touched/{name}"))
        return self.spark.createDataFrame(counts, "mart string, touched_keys bigint, row_count bigint")

    def _replace_days(self, changes: DataFrame) -> None:
        """Put the new rows in place of the old ones in the staged table."""
        days = changes.select(F.explode(F.array_compact(F.array("old", "new"))).alias("row")).select("row.tx_date").distinct()
        if days.isEmpty():
            return
        changed = changes.select("new.hashkey")
        near, others = split_by_keys(self._days(days), "hashkey", changed)
        changed = changed.withColumnRenamed("hashkey", "_changed")
        kept = near.join(changed, F.col("hashkey").eqNullSafe(F.col("_changed")), "left_anti")
        rows = others.unionByName(kept).unionByName(changes.select("new.*"))
        replace_keys(self.spark, self._file(STAGED), "tx_date", days, rows, BY_DAY)
