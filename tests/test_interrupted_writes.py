"""Writes that stop half-way and are run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainmart.plans import staged_table, staging
from chainmart.sources import tables
from chainmart.sources.tables import read_table
from chainmart.streaming import maintain


class Stopped(Exception):
    pass


@pytest.fixture()
def versions(spark, sf0001):
    """A transaction's first version, and a later one in another block."""
    row = staging.typed_from_source(read_table(spark, sf0001, "eth_transactions")).where("last_modified IS NOT NULL").limit(40)
    first = tables.checkpoint(row)
    moved = first.limit(5).withColumn("block_number", F.col("block_number") + 1)
    return first, tables.checkpoint(moved.withColumn("last_modified", F.expr("last_modified + INTERVAL 1 DAY")))


def test_merge_stopped_while_partitions_are_replaced(spark, versions, tmp_path, monkeypatch):
    first, later = versions
    path = str(tmp_path / "staged")
    before = staged_table.store_staged(first, path, 4).count()
    finish = tables.finish_replacement
    calls = []

    def stop_once(*args):
        calls.append(args)
        raise Stopped

    monkeypatch.setattr(tables, "finish_replacement", stop_once)
    with pytest.raises(Stopped):
        staged_table.merge_into_staged(spark, path, later)
    monkeypatch.setattr(tables, "finish_replacement", finish)
    # the folders about to be replaced are gone, as when the stop comes after their removal
    for folder in {p.parent for p in (tmp_path / "staged").glob("hash_bucket=*/*")}:
        folder.rename(tmp_path / folder.name)
    kept = {p.name for p in tmp_path.glob("hash_bucket=*")}
    touched = {f"hash_bucket={r.hash_bucket}" for r in spark.read.parquet(f"{path}/_pending").select("hash_bucket").distinct().collect()}
    for name in kept - touched:
        (tmp_path / name).rename(tmp_path / "staged" / name)
    merged = staged_table.merge_into_staged(spark, path, later)
    assert merged.count() == before
    assert merged.join(later.select("hashkey", "block_number"), ["hashkey", "block_number"]).count() == later.count()


def test_stream_batch_stopped_between_merge_and_derived_table(spark, versions, tmp_path, monkeypatch):
    first, later = versions
    derived = maintain.Derived(
        str(tmp_path / "blocks"), "block", lambda: F.col("block_number"), lambda rows: rows.groupBy(F.col("block_number").alias("block")).count(), 4
    )
    staged = str(tmp_path / "staged")
    maintain.refresh_after_merge(spark, first, staged, derived)
    replace = maintain.keyed_table.replace_keys

    def stop(*args):
        raise Stopped

    monkeypatch.setattr(maintain.keyed_table, "replace_keys", stop)
    with pytest.raises(Stopped):
        maintain.refresh_after_merge(spark, later, staged, derived)
    monkeypatch.setattr(maintain.keyed_table, "replace_keys", replace)
    maintain.refresh_after_merge(spark, later, staged, derived)
    got = {r.block: r["count"] for r in maintain.keyed_table.read_keyed(spark, derived.path).collect()}
    want = {r.block_number: r["count"] for r in staged_table.read_staged(spark, staged).groupBy("block_number").count().collect()}
    assert got == want


def test_merge_stopped_while_its_rows_are_prepared(spark, versions, tmp_path, monkeypatch):
    first, later = versions
    path = str(tmp_path / "staged")
    before = sorted(staged_table.store_staged(first, path, 4).collect(), key=str)

    def stop(*args):
        raise Stopped

    monkeypatch.setattr(tables, "_mark", stop)
    with pytest.raises(Stopped):
        staged_table.merge_into_staged(spark, path, later)
    monkeypatch.undo()
    # as when some of the prepared rows had not been put in place yet
    next((tmp_path / "staged" / "_pending").glob("*.parquet")).rename(tmp_path / "later.parquet")
    tables.finish_replacement(spark, path, staged_table.BUCKET)
    assert sorted(staged_table.read_staged(spark, path).collect(), key=str) == before
    merged = staged_table.merge_into_staged(spark, path, later)
    assert merged.count() == len(before)
    assert merged.join(later.select("hashkey", "block_number"), ["hashkey", "block_number"]).count() == later.count()


def test_first_batch_stopped_before_the_table_is_complete(spark, versions, tmp_path):
    first, _ = versions
    path = str(tmp_path / "staged")
    staged_table.store_staged(first, path, 4)
    (tmp_path / "staged" / "_layout").rename(tmp_path / "missing")
    maintain.merge_batch(spark, path, first)
    assert staged_table.read_staged(spark, path).count() == first.select("hashkey").distinct().count()
