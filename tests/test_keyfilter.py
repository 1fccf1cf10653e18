"""Rows of given keys, and of repeated ones, told apart without a shuffle of the rows."""

from __future__ import annotations

import pytest

from chainmart.operators import keyfilter
from chainmart.plans import staged_table, staging
from chainmart.sources.tables import read_table


@pytest.mark.parametrize("most", [keyfilter.MAX_SENT_KEYS, 0])
def test_every_row_is_in_one_part(spark, monkeypatch, most):
    monkeypatch.setattr(keyfilter, "MAX_SENT_KEYS", most)
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5), ("c", 6)], "k string, n int")
    keys = spark.createDataFrame([("a",), (None,), ("x",)], "wanted string")
    near, others = keyfilter.split_by_keys(rows, "k", keys)
    shared, single = keyfilter.split_by_repeats(rows, "k")
    found = [sorted(r.n for r in part.collect()) for part in (near, others, shared, single)]
    everything = [1, 2, 3, 4, 5, 6]
    assert found == ([[1, 2, 4, 5], [3, 6]] * 2 if most else [everything, []] * 2)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_staging_apart_gives_the_staged_set(spark, folder, request):
    typed = staging.typed_from_source(read_table(spark, request.getfixturevalue(folder), "eth_transactions"))
    apart, whole = staging.stage_apart(typed), staging.stage(typed)
    assert apart.exceptAll(whole).isEmpty() and whole.exceptAll(apart).isEmpty()


def test_a_merge_does_not_shuffle_untouched_transactions(spark, sf0001, tmp_path, monkeypatch):
    typed = staging.typed_from_source(read_table(spark, sf0001, "eth_transactions"))
    path = str(tmp_path / "staged")
    staged_table.store_staged(typed, path, 4)
    ranked = []
    latest = staged_table.latest_per_key
    monkeypatch.setattr(staged_table, "latest_per_key", lambda df, *args: ranked.append(df.count()) or latest(df, *args))
    staged_table.merge_into_staged(spark, path, typed.limit(10))
    assert ranked[0] <= 20
