"""Streaming maintenance: several micro-batches, out-of-order versions, a stop and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from chainmart.plans import keyed_table, marts
from chainmart.sources.tables import read_table
from chainmart.streaming import maintain


def _split_deliveries(spark, data_dir: str, folder: str, parts: range) -> None:
    """Append chunks of the deliveries as separate files: late delivery first, then the source."""
    late = read_table(spark, data_dir, "tx_redeliveries")
    src = read_table(spark, data_dir, "eth_transactions")
    chunks = [late] + [src.where(F.pmod(F.xxhash64("hash", "nonce"), F.lit(3)) == i) for i in range(3)]
    for i in parts:
        chunks[i].coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return maintain.source_stream(spark, folder, schema, files_per_batch=1)


def test_landing_stream_lands_each_row_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-land-", dir="/tmp")
    folder = os.path.join(root, "in")
    src = read_table(spark, sf001, "eth_transactions")
    parts = [src.where(F.pmod(F.xxhash64("hash", "nonce"), F.lit(2)) == i) for i in range(2)]
    parts[0].coalesce(1).write.mode("append").parquet(folder)
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "_ckpt")
    maintain.stream_landing(_stream(spark, folder, src.schema), landing, ckpt)
    parts[1].coalesce(1).write.mode("append").parquet(folder)
    maintain.stream_landing(_stream(spark, folder, src.schema), landing, ckpt)
    maintain.stream_landing(_stream(spark, folder, src.schema), landing, ckpt)
    assert spark.read.parquet(landing).count() == src.count()
