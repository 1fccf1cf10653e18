from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chainmart.llm.quality_rules import apply_quality_rules, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(inside),
    )


def unique_words(seed: int, n: int) -> str:
    return " ".join(f"w{seed}x{i}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    footer = "Subscribe to the NEWS of our site today"
    rows = [(i, f"{unique_words(i, 60 + i)}\n{'more ' * (i % 7)}x{i}\n" * (i % 3 + 1) + footer, "a") for i in range(40)]
    rows += [(100, None, None), (101, "", "a"), (102, " \n\t ", "b"), (103, "é ü ß #1 | a b c a b c\n\né ü", "a")]
    rows += [(104, unique_words(7, 90), "c"), (104, unique_words(7, 90), "c"), (105, "a b c d " * 60, "c")]
    rows += [(200 + i, f"{footer}\n" * 12 + f"tail {i}\n" * i, "a") for i in range(25)]
    rows += [(300 + i, unique_words(999, 80) + "\n" + unique_words(998, 70), "a") for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def test_measures_equal_a_plain_count(docs):
    texts = docs.select("doc_id", "text").collect()
    got = Counter(tuple(r) for r in quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    assert got == Counter((r.doc_id, *measures(r.text)) for r in texts)


def test_documents_left_with_little_besides_shared_lines_go(docs):
    rows = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert all(rows[i].n_removed == 8 for i in range(40))
    assert rows[0].kept and rows[104].kept and not rows[105].kept and not rows[100].kept
    assert not any(rows[200 + i].kept for i in range(25))
    assert all(rows[300 + i].kept and rows[300 + i].n_removed == 0 for i in range(60))  # copies are no boilerplate


def test_pages_of_one_layout_lose_their_shared_lines(spark):
    rows = [(i, f"Our daily news\n{unique_words(i, 70)}\nAll about us", "a") for i in range(21)]
    rows += [(100 + i, f"Our weekly news\n{unique_words(i, 70)}", "b") for i in range(20)]
    rows += [(200 + i, f"Our weekly news\n{unique_words(0, 70)}", "b") for i in range(30)]  # copies of one page
    rows += [(300 + i, f"{unique_words(400, 140)}\n{unique_words(i, 55)}", "c") for i in range(21)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    removed = {r.doc_id: r.n_removed for r in quality_verdicts(docs).collect()}
    assert all(n == (6 if i < 100 else 0 if i < 300 else 140) for i, n in removed.items())
    texts = {r.doc_id: r.text for r in apply_quality_rules(docs).collect()}
    assert texts[3] == unique_words(3, 70) + "\n" and max(texts) == 229


def test_applying_takes_shared_lines_out_and_keeps_columns(docs):
    wide = docs.withColumn("row_key", F.lit(1)).withColumn("Shared_Lines", F.lit("x"))
    out = apply_quality_rules(wide)
    assert out.columns == wide.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    verdicts = {r.doc_id for r in quality_verdicts(docs).where("kept").collect()}
    assert set(texts) == verdicts
    assert texts[3] == before[3].replace("Subscribe to the NEWS of our site today", "")
    assert texts[301] == before[301]


def test_empty_table(docs):
    assert quality_verdicts(docs.limit(0)).count() == 0
    assert apply_quality_rules(docs.limit(0)).count() == 0
