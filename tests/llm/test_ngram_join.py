from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainmart.llm import ngram_join
from chainmart.llm.ngram_join import index_entries, ngram_groups, one_of_each_group
from chainmart.operators.keyfilter import split_by_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[k + 1 :]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return sorted((i, len(s), find(i)) for i, s in sets)


def edited(rng, words, rate):
    return " ".join(rng.choice("abcdefgh") * 3 if rng.random() < rate else w for w in words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two three"), (7, "One  two\nthree"), (8, "É é")]
    for base in range(60):
        words = [f"v{rng.randrange(9000)}" for _ in range(rng.choice([5, 9, 14, 20, 33, 60, 150, 400]))]
        for _ in range(rng.choice([1, 2, 4, 9])):
            out.append((len(out) + 10, edited(rng, words, rng.choice([0, 0.01, 0.02, 0.04]))))
    shared = [f"s{i}" for i in range(70)]
    out += [(1000 + i, " ".join([*shared, *(f"t{i}x{k}" for k in range(rng.randrange(120)))])) for i in range(80)]
    rng.shuffle(out)
    return out


def test_groups_equal_brute_force(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = brute_force(rows)
    assert len({c for _, _, c in expected}) < len(expected) - 60
    assert sorted(map(tuple, ngram_groups(docs).collect())) == expected
    # larger families are taken apart by sketches, then compared block by block
    monkeypatch.setattr(ngram_join, "SKETCH_BLOCK", 6)
    assert sorted(map(tuple, ngram_groups(docs, block=8).collect())) == expected


@pytest.mark.parametrize("percent", [80, 85])
def test_every_similar_pair_shares_an_index_entry(percent):
    rng = np.random.default_rng(1)
    for size in [1, 2, 5, 6, 7, 8, 12, 13, 19, 25, 40, 70, 200, 250, 900]:
        for _ in range(60):
            most = ngram_join.differences(size, size, percent)
            base = rng.integers(0, 1 << 63, size + most, dtype=np.uint64)
            less = int(rng.integers(0, most + 1))
            a, b = np.unique(base[: size + most - less]), np.unique(base[less:])
            common = len(np.intersect1d(a, b))
            if 100 * common < percent * len(np.union1d(a, b)):
                continue
            entry, owner = index_entries(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), percent)
            assert set(entry[owner == 0]) & set(entry[owner == 1])


def test_sketches_rule_out_unlike_sets_and_no_link():
    rng = np.random.default_rng(2)
    for size in [1, 3, 40, 300, 3000]:
        base = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        sets = [np.unique(base[k : k + size]) for k in (0, 0, size // 12, size // 6, size)]
        bound = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        sketches = ngram_join.parity_sketches(np.concatenate(sets), bound).to_pylist()
        bits = np.stack([np.frombuffer(s, np.uint8) for s in sketches])
        for a in range(5):
            for b in range(a):
                apart = np.unpackbits(bits[a] ^ bits[b]).sum()
                assert apart <= len(np.setxor1d(sets[a], sets[b]))
        found = ngram_join.possibly_linked(np.diff(bound), bits, 80)
        assert found[1] == 0 and found[2] == 0
        assert size > 300 or found[4] == 4


def test_one_document_of_each_group_stays_with_its_columns(spark, rows):
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string").withColumn("Key", F.lit("x"))
    out = one_of_each_group(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == sorted({c for _, _, c in brute_force(rows)})


def test_only_documents_that_may_go_are_shuffled_with_their_texts(spark, rows, monkeypatch):
    doubtful = []

    def counted(*given):
        parts = split_by_keys(*given)
        doubtful.append(parts[0].count())
        return parts

    monkeypatch.setattr(ngram_join, "split_by_keys", counted)
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).count()
    assert doubtful == [len(rows) - kept]


def test_sketches_are_joined_once(spark, rows, monkeypatch):
    plans, compare = [], ngram_join._links_in_groups

    def seen(rows, label):
        plans.append((rows.columns, rows._jdf.queryExecution().optimizedPlan().toString()))
        return compare(rows, label)

    monkeypatch.setattr(ngram_join, "_links_in_groups", seen)
    ngram_groups(spark.createDataFrame(rows, "doc_id long, text string"), block=8)
    (plan,) = [plan for columns, plan in plans if "sketch" in columns]
    assert re.findall(r"Join \w+, \((\w+)#", plan) == ["family"]


def test_documents_without_an_id_stay_unless_they_are_copies(spark):
    text = lambda k: " ".join(f"u{k}x{i}" for i in range(50))
    rows = [(None, text(0)), (None, text(1)), (None, text(1)), (7, text(2)), (None, text(2) + " more"), (-3, text(3)), (None, None)]
    out = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_key", F.lit("x")))
    assert out.columns == ["doc_id", "text", "row_key"]
    got = sorted(((r.doc_id, r.text) for r in out.collect()), key=str)
    assert got == sorted([(None, text(0)), (None, text(1)), (7, text(2)), (-3, text(3)), (None, None)], key=str)


def test_empty_table(spark):
    assert ngram_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
