from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from chainmart.llm.jobs import document_languages
from chainmart.llm.languages import LanguageModel, codewords, held_out_fifth, identify_languages, language_counts


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 30, 150):
        codes = codewords(n)
        agree = (codes @ codes.T)[~np.eye(n, dtype=bool)]
        assert (codes.shape[1] - agree.max()) / 2 >= 3


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.col("lang").alias("true"))
    found = document_languages(spark, sf001).join(docs, "doc_id")
    rows = found.collect()
    assert len(rows) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    tested = [r.lang_pred == r.true for r in rows if r.held_out]
    assert sum(tested) / len(tested) > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 ¿!", None), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageModel(*language_counts(docs))
    found = sorted((r.doc_id, r.lang_pred) for r in identify_languages(docs, model).collect())
    assert found == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (4, "und")]
    none = LanguageModel(*language_counts(docs.limit(0)))
    assert {r.lang_pred for r in identify_languages(docs, none).collect()} == {"und"}
    assert identify_languages(docs.where(held_out_fifth()).limit(0), model).count() == 0
