"""Lasting folders of tables that are replaced all at once.

The tables of a target stand in one of two folders. New contents are written to the other one,
and become current by a single new row in the target's journal. So a stop at any moment leaves
either the old tables or the new ones, complete, and no more than two copies are ever kept.
Readers keep the folder they have opened until the next but one release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.sources.tables import read_if_written, write_table


class Target:
    """The tables in force at ``path``, and a draft of their successors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _latest(self) -> int:
        """The number of releases so far."""
        journal = read_if_written(self.spark, f"{self.path}/_journal")
        return 0 if journal is None else journal.agg(F.coalesce(F.max("release"), F.lit(0))).first()[0]

    def _folder(self, release: int) -> str:
        return f"{self.path}/{'odd' if release % 2 else 'even'}"

    @property
    def draft(self) -> str:
        """The folder to write the next release's tables to, each replacing what is there."""
        return self._folder(self._latest() + 1)

    def release(self) -> None:
        """Put the tables of the draft in force."""
        release = self._latest() + 1
        row = self.spark.range(1).select(F.lit(release).cast("long").alias("release"), F.current_timestamp().alias("released_at"))
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/_journal")

    def read(self, name: str) -> DataFrame | None:
        """The table ``name`` in force, or None if there is none yet."""
        release = self._latest()
        return read_if_written(self.spark, f"{self._folder(release)}/{name}") if release else None

    def replace(self, name: str, table: DataFrame) -> DataFrame:
        """Write a target's only table and put it in force."""
        write_table(table, f"{self.draft}/{name}")
        self.release()
        return self.spark.read.parquet(f"{self._folder(self._latest())}/{name}")
