from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainmart.llm.packing import TokenIds, best_fit, pack, packed_sequences, packing_plan, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE, BY_WORD = Tokenizer.from_file(FILE), TokenIds(FILE)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'sſİéÉΣς́<|endoftext|>09")), max_size=40))
def test_ids_by_word_equal_ids_of_the_whole_text(text):
    assert np.frombuffer(BY_WORD(text), "<u4").tolist() == WHOLE.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.characters(max_codepoint=0x17F), max_size=40))
def test_ids_of_latin_text_equal_ids_of_the_whole_text(text):
    assert np.frombuffer(BY_WORD(text), "<u4").tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def test_plain_words_skip_the_whole_chain(monkeypatch):
    text = 'Größe, "naïve" (ÉTÉ) 1234 x86_64... *** señor!! a/b'
    ids, passed = TokenIds(FILE), []
    encode = ids._encode
    monkeypatch.setattr(ids, "_encode", lambda texts: passed.extend(texts) or encode(texts))
    assert np.frombuffer(ids(text + " don't Ωmega"), "<u4").tolist() == WHOLE.encode(text + " don't Ωmega", add_special_tokens=False).ids
    assert sorted(passed) == ["don't", "ωmega"]


@pytest.mark.parametrize("seed,scale", [(1, 1), (2, 40), (3, 3000)])
def test_plan_holds_exactly_the_pieces_and_wastes_little(seed, scale):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(scale * np.exp(-np.arange(256) / 60))
    counts[255] += 5 * scale
    for plan in (packing_plan(counts, 256), best_fit(counts, 256)):
        held = np.zeros(256, np.int64)
        for pattern, number in plan.items():
            assert sum(pattern) <= 256 and number > 0
            np.add.at(held, np.array(pattern) - 1, number)
        assert (held == counts).all()
        least = -(-(counts * np.arange(1, 257)).sum() // 256)
        assert sum(plan.values()) <= 1.01 * least + 2


def test_sequences_give_back_every_document(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["alpha", "Beta,", "gämma", "7"]) for _ in range(rng.randrange(90))) for _ in range(300)]
    rows = [*enumerate([*texts, None, "", "long " * 700]), (5, texts[5]), (6, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = pack(token_pieces(docs, FILE, capacity=64, keep_ids=True), 64).cache()
    sequences = {r.sequence_id: bytes(r.ids) for r in packed_sequences(placed).collect()}
    assert all(0 < len(x) <= 4 * 64 for x in sequences.values())
    found, used = [], 0
    for r in sorted(placed.collect(), key=lambda r: (r.id, r.piece)):
        ids = sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
        assert ids == bytes(r.ids) and zlib.crc32(ids) == r.ids_crc32 and r.start == 64 * r.piece
        found.append((r.id, r.piece, ids))
        used += len(ids)
    assert used == sum(map(len, sequences.values()))
    whole = {i: np.array([*WHOLE.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t in rows[:303]}
    for i in (0, 7, 300, 301, 302):
        assert b"".join(x for d, _, x in found if d == i) == whole[i]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, FILE)).count() == 0
