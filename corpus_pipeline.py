"""Turns a table of documents into packed training sequences.

Stages, in order: drop low-quality documents and boilerplate lines, keep one document of
each group of near copies, drop documents that hold benchmark passages, mask personal data,
and pack the tokens of what is left into sequences. Each stage's result is written before
the next reads it, so a run that loses executors repeats only part of a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.decontamination import without_benchmark_passages
from chainmart.llm.frames import stored
from chainmart.llm.ngram_join import one_of_each_group
from chainmart.llm.packing import pack, token_pieces
from chainmart.llm.pii import mask_personal_data
from chainmart.llm.quality_rules import apply_quality_rules
from chainmart.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _with_length(apply_quality_rules(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs, n=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _with_length(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(token_pieces(docs, tokenizer)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the places of the token pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
