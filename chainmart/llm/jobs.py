"""Runnable text jobs: each takes a SparkSession and the folder of the input tables and
returns the job's result for the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.decontamination import benchmark_matches
from chainmart.llm.languages import LanguageModel, held_out_fifth, identify_languages, language_counts
from chainmart.llm.lattice import near_duplicates
from chainmart.llm.licenses import license_notices
from chainmart.llm.ngram_join import ngram_groups
from chainmart.llm.packing import pack, token_pieces
from chainmart.llm.perplexity import quality_by_perplexity
from chainmart.llm.pii import personal_data
from chainmart.llm.quality_rules import quality_verdicts
from chainmart.llm.repeats import repeated_passages
from chainmart.llm.warc import read_archives, write_archives
from chainmart.sources.tables import new_run_dir, read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, by measures of their text and by how much of it
    is boilerplate of its host."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word sequences overlap by 85 percent or more."""
    return ngram_groups(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items whose text stands in a document, with the place."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token pieces and their places in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds the tokenizer file; by default, TOKENIZER_DIR names it.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pack(pieces).withColumnRenamed("id", "doc_id").select(columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in the documents, by place."""
    return personal_data(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives in the shared folder, and list their records as read
    back from there."""
    folder = new_run_dir(spark, "page-archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).drop("url")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements and notices in the documents."""
    return license_notices(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel(*language_counts(docs.where(~held_out_fifth())))
    ids = docs.select("doc_id", "text").withColumn("both", F.struct("doc_id", held_out_fifth().alias("held_out")))
    return identify_languages(ids, model, "both").select("both.*", "lang_pred", "score", "ambiguous")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in more than one document."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those labelled good and not toxic."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return quality_by_perplexity(read_table(spark, data_dir, "documents"), trusted)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
