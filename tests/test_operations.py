"""Scheduled runs, gated releases, and upkeep and auditing of the landing table."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from chainmart.plans import marts, operations
from chainmart.schema import STAGED_DDL
from chainmart.sources.landing import daily_high_value_rows
from chainmart.sources.target import Target


class Stopped(Exception):
    pass


def table(df) -> list:
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def test_a_target_shows_only_whole_releases(spark, tmp_path):
    target = Target(spark, str(tmp_path))
    assert target.read("t") is None
    for n in range(1, 5):
        spark.range(n).write.mode("overwrite").parquet(f"{target.draft}/t")
        if n > 1:
            assert target.read("t").count() == n - 1
        target.release()
        assert target.read("t").count() == n
    assert sorted(p.name for p in tmp_path.iterdir() if p.is_dir()) == ["_journal", "even", "odd"]


def test_compacted_landing_by_hand(spark):
    def payload(key, version, **more):
        return json.dumps({"hash": key, "last_modified": version} | more)

    old, new, tied = payload("a", "2024-01-01 00:00:00"), payload("a", "2024-01-02 00:00:00"), payload("a", "2024-01-02 00:00:00", gas=1)
    open_old, open_new = payload("b", "2024-01-01 00:00:00"), payload("b", None)
    bad, nameless = payload("a", "2023-01-01 00:00:00", gas="x"), payload(None, "2024-01-01 00:00:00")
    rows = [old, new, tied, new, open_old, open_new, bad, bad, nameless, nameless, "junk", None, None]
    got = operations.compacted_landing(spark.createDataFrame([(r,) for r in rows], "payload string"))
    assert sorted((r.payload for r in got.collect()), key=str) == sorted([new, tied, open_new, bad, nameless, "junk", None], key=str)


def test_reconciliation_by_hand_and_without_a_shuffle_below_the_join(spark):
    day, next_day, eth = dt.date(2024, 2, 1), dt.date(2024, 2, 2), 10**18
    columns = "hashkey string, tx_date date, receipt_status long, block_number long, eth long"

    def rows(*values):
        given = spark.createDataFrame(values, columns).withColumn("value_wei", F.col("eth").cast("decimal(38,0)") * eth)
        return spark.createDataFrame([], STAGED_DDL).unionByName(given.withColumn("value_wei", F.col("value_wei").cast("decimal(38,0)")).drop("eth"), True)

    source = rows(("ok", day, 1, 5, 11), ("late", day, 1, 5, 11), ("fixed", day, 0, 5, 11), ("unsure", day, None, 5, 11), ("small", next_day, 1, 6, 10), (None, day, 1, 5, 99))
    landed = rows(("ok", day, 1, 5, 11), ("fixed", day, 1, 5, 11), ("unsure", None, None, 5, 11), ("small", next_day, 1, 6, 10), ("odd", next_day, 1, 6, 20), (None, day, 1, 5, 99))
    found = operations.landing_reconciliation(source, landed)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {day: (4, 1, 1, 2, 0, 0), next_day: (0, 0, 0, 2, 1, 1), None: (0, 0, 0, 1, 0, 0)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "SortMergeJoin" in plan and "Exchange" not in plan[plan.index("SortMergeJoin") :]


def test_repair_by_hand_also_after_a_stop(spark, tmp_path):
    day, old, new = dt.date(2024, 2, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)

    def rows(*values):
        given = spark.createDataFrame(values, "hashkey string, receipt_status long, last_modified timestamp_ntz, eth long")
        wei = (F.col("eth").cast("decimal(38,0)") * 10**18).cast("decimal(38,0)")
        given = given.select("hashkey", "receipt_status", "last_modified", wei.alias("value_wei"), F.lit(day).alias("tx_date"))
        return spark.createDataFrame([], STAGED_DDL).unionByName(given, True)

    source = rows(
        ("late", 1, old, 11), ("fixed", 1, new, 11), ("open", None, None, 11), ("same", 1, new, 11), ("newer", 1, old, 11),
        ("newest", 1, new, 11), ("small", 1, old, 10), (None, 1, new, 11),
    )
    landed = [("fixed", 0, old), ("open", 1, new), ("same", 1, old), ("newer", 0, new), ("newest", 0, None), ("unknown", 1, old)]
    texts = [json.dumps({"hash": h, "receipt_status": s, "last_modified": m and str(m)}) for h, s, m in landed]
    first = spark.createDataFrame([(t,) for t in [*texts, "junk", None]], "payload string")
    expected = {("late", day, "missing"), ("fixed", day, "outdated"), ("open", day, "outdated")}
    whole = operations.lasting_landing(first, f"{tmp_path}/whole")
    assert {tuple(r) for r in operations.repair_landing(source, whole).collect()} == expected
    # A stop has left one of the payloads in the table.
    stopped = operations.lasting_landing(first, f"{tmp_path}/stopped")
    spark.read.parquet(whole).where("payload LIKE '%late%'").write.mode("append").parquet(stopped)
    assert {r.hashkey for r in operations.repair_landing(source, stopped).collect()} == {"fixed", "open"}
    assert table(spark.read.parquet(stopped)) == table(spark.read.parquet(whole))
