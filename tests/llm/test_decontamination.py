from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainmart.llm.decontamination import ItemIndex, benchmark_matches, without_benchmark_passages


def prose(rng, n):
    return [f"{rng.choice('bcdfgh')}{rng.randrange(400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(11)
    items = [(i, prose(rng, rng.choice([9, 15, 22, 40, 59, 90, 400]))) for i in range(60)]
    docs, expected = [(0, None), (1, ""), (2, "?! ...")], set()
    for i, words in items:
        for kind in ("same", "shouted", "edited", "half"):
            inside, hit = list(words), True
            if kind == "shouted":
                inside = [f"{w.upper()}," for w in inside]
            elif kind == "edited":
                inside[len(inside) // 2] = "changed"
                hit = len(words) >= 40
            elif kind == "half":
                inside, hit = inside[: len(inside) // 2], False
            doc = (len(docs), " ".join(prose(rng, rng.randrange(200)) + inside + prose(rng, rng.randrange(200))))
            docs.append(doc)
            if hit:
                expected.add((doc[0], i))
    docs += [(len(docs) + k, " ".join(prose(rng, 300))) for k in range(40)]
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in items), (99, None), (98, "short")], "item_id long, text string")
    return spark.createDataFrame(docs, "doc_id long, text string").repartition(3), bench, expected


def test_finds_planted_passages_and_nothing_else(tables):
    docs, bench, expected = tables
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()}
    assert found == expected
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench, items_per_pass=25).collect()} == expected


def test_clean_documents_stay_with_their_columns(tables):
    docs, bench, expected = tables
    wide = docs.withColumn("item_id", F.lit("x"))
    out = without_benchmark_passages(wide, bench)
    assert out.columns == wide.columns
    assert {r.doc_id for r in out.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in expected}


def test_empty_tables(tables):
    docs, bench, _ = tables
    assert benchmark_matches(docs.limit(0), bench).count() == 0
    assert benchmark_matches(docs, bench.limit(0)).count() == 0
    assert without_benchmark_passages(docs, bench.limit(0)).count() == docs.count()


def test_changed_passages_above_the_limit_are_all_found():
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(90_000)}" for _ in range(n)]
    items = [prose(n) for n in (8, 9, 12, 20, 30, 45, 60, 60, 60, 61, 90, 150) for _ in range(40)]
    index, texts, wanted = ItemIndex(list(range(len(items))), [" ".join(x) for x in items], 5, 0.8), [], set()
    for number, item in enumerate(items):
        grams = {tuple(item[i : i + 5]) for i in range(len(item) - 4)}
        for _ in range(6):
            changed = list(item)
            for _ in range(rng.randrange(len(item) // 20 + 1)):
                changed[rng.randrange(len(item))] = "changed"
            changed = changed[rng.randrange(len(item) // 8 + 1) :]
            if len(grams & {tuple(changed[i : i + 5]) for i in range(len(changed) - 4)}) >= 0.8 * len(grams):
                wanted.add((len(texts), number))
            texts.append(" ".join([*prose(rng.randrange(40)), *changed, *prose(30)]))
    assert len(wanted) > 1000
    assert wanted <= {(text, item) for text, item, *_ in index.search(pa.array(texts))}


def test_items_of_a_few_words_are_found_whole(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta".split()
    items = [(n, " ".join(words[:n])) for n in range(9)]
    docs = [(n, f"some words, {' '.join(words[:n]).upper()}! and more") for n in range(9)]
    bench, table = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.last_word) for r in benchmark_matches(table, bench).collect()}
    assert found == {(d, i, 2, 2 + i) for d in range(9) for i in range(1, d + 1)}
    assert {r.doc_id for r in without_benchmark_passages(table, bench).collect()} == set(range(8))
    assert without_benchmark_passages(table, bench, least_words=3).count() == 3
