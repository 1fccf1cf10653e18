from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from chainmart.llm.repeats import _neighbours, minimisers, repeated_passages


def covered(rows, size=50):
    """Words of each document inside a stretch of ``size`` words that another one has."""
    places = defaultdict(set)
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - size + 1):
            places[tuple(words[k : k + size])].add((i, k))
    out = defaultdict(set)
    for found in places.values():
        if len({i for i, _ in found}) > 1:
            for i, k in found:
                out[i] |= set(range(k, k + size))
    return out


def test_passages_equal_brute_force(spark):
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passages = [prose(n) for n in (44, 50, 51, 60, 75, 120, 300)]
    rows = [(0, None), (1, ""), (2, " ".join(prose(400)))]
    for _ in range(150):
        words = prose(rng.randrange(200))
        for passage in rng.sample(passages, rng.randrange(3)):
            words += [*passage, *prose(rng.randrange(100))]
        rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = defaultdict(set)
    for r in repeated_passages(docs).collect():
        assert r.last_word - r.first_word >= 50 and r.other_id != r.doc_id
        got[r.doc_id] |= set(range(r.first_word, r.last_word))
    want = covered(rows)
    assert set(got) == set(want)
    for i, words in want.items():
        assert words <= got[i] <= {w + k for w in words for k in (-2, -1, 0, 1, 2)}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_pairs_are_found_across_partitions(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    rows = []
    for _ in range(300):
        passage = prose(52)
        rows += [(len(rows) + k, " ".join([*prose(5), *passage, *prose(5)])) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        found = {r.doc_id: r.other_id for r in repeated_passages(docs).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {i: i ^ 1 for i in range(600)}


def test_a_quote_of_its_beginning_does_not_hide_a_passage(spark):
    rng = random.Random(9)
    prose = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    rows = []
    for _ in range(150):
        passage = prose(55)
        teaser = [*passage[:40], *prose(30)]
        rows.append((len(rows), " ".join([*teaser, *passage, *prose(9)])))
        rows.append((len(rows), " ".join([*prose(9), *passage, *prose(5), *passage])))
    rows.append((len(rows), " ".join(prose(60) * 5)))  # repeats only itself
    found = defaultdict(set)
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.other_id == r.doc_id ^ 1
        found[r.doc_id] |= set(range(r.first_word, r.last_word))
    for i in range(0, 300, 2):
        assert set(range(70, 125)) <= found[i] and set(range(9, 64)) <= found[i + 1]


def test_every_window_has_a_minimiser():
    rng = np.random.default_rng(0)
    seeds = rng.integers(1, 1 << 63, 3000, dtype=np.uint64)
    valid = np.arange(3000) + 26 <= 3000
    at = minimisers(seeds, valid, 26)
    assert np.diff(at).max() <= 26 and at[0] < 26 and len(at) < 300


def test_neighbours_do_not_depend_on_batches():
    rng = random.Random(1)
    rows = sorted((rng.randrange(40), bytes(rng.choice(b"\1\2") for _ in range(4)), bytes(rng.choice(b"\1\2") for _ in range(4)), i, 9) for i in range(200))
    names = ["core", "after", "before", "id", "at"]
    whole = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=names)
    results = []
    for size in (200, 1, 3, 50):
        parts = [whole.slice(i, size) for i in range(0, 200, size)]
        results.append([r for b in _neighbours(8)(iter(parts)) for r in b.to_pylist()])
    assert all(r == results[0] for r in results[1:])
