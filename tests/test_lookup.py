"""Finding transactions by hash in the stored staged table."""

from __future__ import annotations

import os
import tempfile

import pytest
from chainmart.plans import staged_table, staging
from chainmart.sources.tables import read_table
from tests.reference import normalized


def _rows_scanned(found) -> int:
    """The rows that the scan below ``found`` hands on after running."""
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_reads_only_what_can_hold_the_hash(spark, sf001):
    path = tempfile.mkdtemp(prefix="lookup-", dir="/tmp") + "/stg_eth"
    typed = staging.typed_from_source(read_table(spark, sf001, "eth_transactions"))
    staged = staged_table.store_staged(typed, path)
    known = staged.where("hashkey IS NOT NULL").first()
    some = spark.createDataFrame([(known.hashkey,), (known.hashkey,), (None,), (known.hashkey.upper(),)], "hashkey string")
    found = staged_table.look_up(spark, path, some)
    assert normalized(map(tuple, found.collect())) == normalized([tuple(known)])
    assert 0 < _rows_scanned(found) < staged.count() / 2

    # Unknown hashes in the range of the known ones: the Bloom filters leave nothing to read.
    unknown = spark.createDataFrame([("0x7" + "0" * 63,)], "hashkey string")
    found = staged_table.look_up(spark, path, unknown)
    assert found.collect() == [] and _rows_scanned(found) == 0

    # They are there after a merge too.
    staged_table.merge_into_staged(spark, path, typed.limit(500))
    found = staged_table.look_up(spark, path, unknown)
    assert found.collect() == [] and _rows_scanned(found) == 0
