from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from chainmart.llm.spelling import letter_runs, near_words, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    out = {"", "a", "b", "ab", "ba", "aab", "aaab", "É", "é", "lll", "llll", "x" * 900, "x" * 901, "x" * 450 + "y" + "x" * 450}
    for _ in range(150):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 12)))
        out.add(word)
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(word) + 1)
            out.add(word[:i] + rng.choice(["", "a", "z"]) + word[i + rng.randrange(2) :])
    return sorted(out)


@pytest.mark.parametrize("leaf", [2, 24])
def test_near_words_equal_brute_force(spark, words, leaf):
    # with two words a leaf, the long words would take hundreds of rounds
    words = [w for w in words if len(w) < 100 or leaf > 2]
    expected = sorted((a, b) for a in words for b in words if one_edit(a, b))
    assert len(expected) > 100
    table = spark.createDataFrame([(w,) for w in [*words, words[3]]], "word string")
    assert sorted(map(tuple, near_words(table, leaf).collect())) == expected


def test_forms_lead_to_the_most_frequent_spelling(spark):
    counts = {"colour": 500, "color": 90, "colr": 9, "colur": 9, "cilour": 100, "dolour": 101, "other": 7, "othar": 2, "athar": 1}
    rows = [*counts.items(), ("colr", 3), (None, 9)]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {
        "colour": (None, "colour", 500, 4, None),
        "color": ("colour", "colour", 90, 3, 500),
        "colr": ("color", "colour", 9, 2, 90),
        "colur": ("colour", "colour", 9, 3, 500),
        "cilour": ("colour", "colour", 100, 1, 500),
        "dolour": (None, "dolour", 101, 1, None),
        "other": (None, "other", 7, 1, None),
        "othar": (None, "othar", 2, 2, None),
        "athar": (None, "athar", 1, 1, None),
    }


def test_counts_equal_a_plain_count(spark):
    texts = ["Über-Straße über STRASSE", None, "", "123 ×÷ x_y", "n" * 50_000 + " naïve naïve\nNAÏVE"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, Word string")
    runs = letter_runs(docs)
    assert runs.columns == ["doc_id", "word"]
    plain = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in [*texts, texts[0]] for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    assert dict(map(tuple, word_counts(runs, 1, 1).collect())) == plain
    assert {r.word for r in word_counts(runs, 5, 2).collect()} == {w for w, n in plain.items() if len(w) > 4 and n > 1}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
