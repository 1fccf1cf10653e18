"""All addresses and numbers below are made up for these tests."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainmart.llm.pii import KINDS, mask_personal_data, masked, personal_data, personal_spans, plain_spans


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def by_definition(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="aZ.@-+ ()012345678９é%\n", max_size=60))
def test_plain_finds_equal_the_definition(text):
    assert plain_spans(text) == by_definition(text)


def test_disguised_finds_map_back_to_the_original():
    cases = {
        "write to jane.doe (at) example [dot] com now": ("email", "jane.doe (at) example [dot] com"),
        "mail bob at site dot example dot org please": ("email", "bob at site dot example dot org"),
        "é jоhn@еxample.com é": ("email", "jоhn@еxample.com"),  # Cyrillic o and e
        "call plus one five five five, oh one two three four five six ok": ("phone", "plus one five five five, oh one two three four five six"),
        "host １０.0.0.１ is": ("ip", "１０.0.0.１"),
    }
    for text, (kind, part) in cases.items():
        plain, every = personal_spans(text)
        assert (kind, text.index(part), text.index(part) + len(part)) in every, (text, every)


def test_a_plain_fragment_does_not_hide_the_disguised_whole():
    for text, fragment in {
        "ask mаria@example.com now": "ria@example.com",  # Cyrillic a
        "ask maria@example.cоm now": "maria@example.c",  # Cyrillic o
        "ask maria@example.com [dot] au now": "maria@example.com",
    }.items():
        plain, every = personal_spans(text)
        at = text.index(fragment)
        assert plain == [("email", at, at + len(fragment))]
        assert sorted(every) == sorted({*plain, ("email", 4, len(text) - 4)})
        assert masked(text) == "ask <email> now"
    assert personal_spans("é joe@example.com, 10.1.2.3 ｘ")[1] == [("email", 2, 17), ("ip", 19, 27)]


def test_plain_language_is_left_alone():
    for text in ("we met at noon", "a dot on the map", "one two three four", "at two or three (at) most", "Überall at the end."):
        assert personal_spans(text) == ([], [])


def test_long_runs_take_linear_time():
    text = "a" * 2_000_000 + " " + "1" * 2_000_000
    assert personal_spans(text) == ([], [])
    text = "joe (at) example (dot) com" + " " * 1_000_000 + "end"
    assert personal_spans(text) == ([], [("email", 0, 26)])


def test_documents(spark):
    rows = [(1, None), (2, ""), (3, "a@b.co, +1 (555) 555-0100 and 10.1.2.3"), (3, "a@b.co")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("x"))
    found = sorted((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in personal_data(docs).collect())
    assert found == [(1, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, ""), (3, 1, 0, 0, 0, "email:0:6"), (3, 1, 1, 0, 1, "email:0:6,phone:8:25,ip:30:38")]
    out = mask_personal_data(docs)
    assert out.columns == docs.columns
    assert {r.text for r in out.collect()} == {None, "", "<email>, <phone> and <ip>", "<email>"}
    assert masked("x") == "x" and personal_data(docs.limit(0)).count() == 0
