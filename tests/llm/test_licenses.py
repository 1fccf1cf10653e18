from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from chainmart.llm.licenses import DECIDING, PHRASES, STRETCH, TEMPLATES, license_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(text):
    words = WORD.findall((text or "").lower())
    base = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    scores = {}
    for label, template in TEMPLATES.items():
        own, length = set(template.split()), math.ceil(STRETCH * len(template.split()))
        deciding = set(DECIDING.get(label, "").split())
        stretches = [own & set(words[i : i + length]) for i in range(len(words))]
        best = max((len(x) for x in stretches if deciding <= x), default=0)
        if best >= math.ceil(0.8 * len(own) - 1e-9):
            scores[label] = best / len(own)
    starts = [i for i, _ in base]
    return (
        len(words), len(base), min(starts, default=None), max(starts, default=None),
        ",".join(sorted({x for _, x in base})), ",".join(sorted({x for _, x in base} | set(scores))),
        1.0 if base else max(scores.values(), default=0.0),
    )


def test_notices_equal_brute_force(spark):
    rng = random.Random(6)
    common = "the of and in is this work under to a license public".split()
    texts = [None, "", " .. ", "CC BY", "cc by cc-by CC by, All Rights  Reserved.", "é all rights reserved ü general public license"]
    for _ in range(300):
        words = [rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(99)}" for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            notice = [w for w in rng.choice(list(TEMPLATES.values())).split() if rng.random() > 0.12]
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.title() if rng.random() < 0.2 else w for w in notice]
        texts.append(rng.choice([" ", "\n", ", "]).join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit("x"))
    rows = {r.doc_id: tuple(r)[1:-1] for r in license_notices(docs).collect()}
    for i, text in enumerate(texts):
        assert rows[i] == brute_force(text), text
    assert sum(bool(r[5]) for r in rows.values()) > 100
    assert license_notices(docs.limit(0)).count() == 0


def test_notices_are_told_apart_and_placed(spark):
    texts = {
        "Under the GNU General Public License.": [],
        "Licensed under CC BY-NC 4.0 and no other": [("cc-by-nc-4.0", 0)],
        "Under the GNU Lesser General Public License": [("lgpl", 2)],
        "x y Released under the MIT License. " + "z " * 20 + "released under the MIT license": [("mit", 2), ("mit", 27)],
        "one two three": [],
    }
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, (text, wanted) in zip(rows, texts.items(), strict=True):
        assert [(n.label, n.first_word) for n in row.notices] == wanted, text
        assert all(n.last_word < row.n_words for n in row.notices)
    assert rows[0].labels == "gpl"
