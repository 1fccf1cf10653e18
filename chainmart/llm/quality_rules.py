"""Quality rules: drop lines that many documents of one host share, then reject the
documents that fail simple measures of their own text or have too little left.

Lines are compared by the hash of their words, with A-Z taken as a-z. A line is boilerplate
of a host when more than ``max_documents`` of its documents hold it. Copies of one document
share all their lines without those lines being boilerplate; they are left to
deduplication. So documents whose other lines are all the same count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.llm.frames import free_name
from chainmart.llm.words import (
    Words,
    byte_range_hashes,
    mix,
    range_hashes,
    repeated,
    sums_between,
    words_of,
)

MIN_WORDS = 50
MAX_DOCUMENTS = 20
MIN_LEFT = 0.3

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first word, word after the last) of every line that has a word."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.union1d(words.byte_bound[:-1], breaks + 1)
    end = np.concatenate([start[1:], [len(words.data)]])
    cut = np.isin(end - 1, breaks) & (end > start)
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    full = last > first
    return start[full], (end - cut)[full], first[full], last[full]


def _measure(words: Words) -> list[np.ndarray]:
    """The columns of MEASURES for the texts of ``words``."""
    chars = sums_between((words.data & 0xC0) != 0x80, np.arange(len(words.data) + 1))
    per_word = np.concatenate([[0], np.cumsum(chars)])
    word_chars = per_word[words.end] - per_word[words.start]
    start, end, first, _ = _lines(words)
    text = np.searchsorted(words.bound, first, "right") - 1
    salt = mix(np.arange(words.texts + 1, dtype=np.uint64))
    _, later = repeated(byte_range_hashes(words.data, start, end) ^ salt[text])
    at = np.arange(max(0, len(words.hashes) - 2))
    at = at[words.text_of_word[: len(at)] == words.text_of_word[2:]] if len(at) else at
    again, _ = repeated(range_hashes(words.hashes, at, at + 3) ^ salt[words.text_of_word[at]])
    in_repeat = np.zeros(len(words.hashes), bool)
    for k in range(3):
        in_repeat[at[again] + k] = True
    return [
        words.counts,
        sums_between(word_chars, words.bound),
        sums_between(_SYMBOLS[words.data], words.byte_bound),
        np.bincount(text[later], minlength=words.texts),
        sums_between(in_repeat, words.bound),
    ]


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.rpartition(" ")[0].strip() for x in MEASURES.split(",")]
    for batch in batches:
        for words in words_of(batch.column(1)):
            keys = batch.column(0).slice(words.first, words.texts)
            columns = [pa.array(np.asarray(x, np.int64)) for x in _measure(words)]
            yield pa.RecordBatch.from_arrays([keys, *columns], names=["id", *names])


def _verdict(n_words: Column, n_repeats: Column, n_removed: Column, min_left: float) -> tuple[Column, Column]:
    """(the text's own measures fail, the document stays)."""
    failed = (n_words < MIN_WORDS) | (100 * n_repeats > 50 * n_words)
    left = n_words - n_removed
    return failed, ~failed & (left >= MIN_WORDS) & (left >= min_left * n_words)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, words, characters in words, symbols, repeated lines, words in repeated
    three-word windows) of every whole text; a null text counts as empty."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _measure_batches, f"id {kind}, {MEASURES}"
    )


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(2), fold=True):
            start, _, first, last = _lines(words)
            text = np.searchsorted(words.bound, first, "right") - 1
            line = range_hashes(words.hashes, first, last)
            salted = line ^ mix(text.astype(np.uint64))
            _, later = repeated(salted)
            once = ~later
            # a line's words count once for each time it stands in the text
            order = np.argsort(salted, kind="stable")
            groups = np.flatnonzero(np.concatenate([[True], salted[order][1:] != salted[order][:-1]])) if len(order) else order
            n_words, rest = np.zeros(len(text), np.int64), np.zeros(len(text), np.uint64)
            if len(order):
                n_words[order[groups]] = np.add.reduceat((last - first)[order], groups)
                # sums of hashes, which wrap around
                share, total = mix(line), np.zeros(words.texts, np.uint64)
                np.add.at(total, text, share)
                rest[order[groups]] = total[text[order[groups]]] - np.add.reduceat(share[order], groups)
            take = pa.array(text[once] + words.first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(take),
                    batch.column(1).take(take),
                    pa.array(line[once].view(np.int64)),
                    pa.array(rest[once].view(np.int64)),
                    pa.array(n_words[once]),
                ],
                names=["key", "host", "line", "rest", "n"],
            )


def document_lines(docs: DataFrame, key: str, host_col: str, text_col: str) -> DataFrame:
    """(key, host, line, rest, n): the different lines of every document, hashed, with a hash
    of its other lines in any order, and the number of words they make up in it."""
    host = F.coalesce(F.xxhash64(F.col(host_col)), F.lit(0))
    return docs.select(F.col(key).alias("key"), host.alias("host"), F.col(text_col).alias("text")).mapInArrow(
        _line_batches, "key long, host long, line long, rest long, n long"
    )


def boilerplate(lines: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(host, line) of the lines that too many different documents of a host share."""
    documents = lines.groupBy("host", "line").agg(F.count_distinct("rest").alias("documents"))
    return documents.where(F.col("documents") > max_documents).select("host", "line")


def shared_lines(
    docs: DataFrame,
    key: str,
    host_col: str = "source",
    text_col: str = "text",
    max_documents: int = MAX_DOCUMENTS,
) -> DataFrame:
    """(key, lines, n_removed): each document's boilerplate lines and the words they hold."""
    lines = document_lines(docs, key, host_col, text_col)
    return (
        lines.join(boilerplate(lines, max_documents), ["host", "line"])
        .groupBy("key")
        .agg(F.collect_set(F.struct("line", "n")).alias("found"))
        .select(
            "key",
            F.col("found.line").alias("lines"),
            F.aggregate("found", F.lit(0).cast("long"), lambda total, x: total + x["n"]).alias("n_removed"),
        )
    )


def quality_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """One row per document: its measures, whether they fail (``base_failed``), the words in
    shared lines (``n_removed``) and whether the document stays (``kept``).

    A document stays when it has at least MIN_WORDS words, at most half of them in repeated
    three-word windows, and at least MIN_WORDS words and the share ``min_left`` of its words
    are left without the shared lines. A null text counts as empty and is rejected, a null
    host is a host of its own, and repeated rows get the same verdict each.
    """
    keyed = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.col(host_col).alias("host"),
        F.xxhash64(id_col, text_col, host_col).alias("key"),
    )
    removed = shared_lines(keyed, "key", "host", "text", max_documents).select("key", "n_removed")
    measured = text_measures(keyed.select(F.struct("id", "key").alias("both"), "text"), "both")
    measured = measured.select(F.col("id.id").alias(id_col), "id.key", *measured.columns[1:])
    n_removed = F.coalesce("n_removed", F.lit(0))
    base_failed, kept = _verdict(F.col("n_words"), F.col("n_repeat_words"), F.col("n_removed"), min_left)
    return (
        measured.join(removed, "key", "left")
        .drop("key")
        .withColumn("n_removed", n_removed)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", kept)
    )


def _without_lines(words: Words, lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts without the lines whose hashes ``lines`` lists for each, and the number of
    words taken out."""
    start, _, first, last = _lines(words)
    text = np.searchsorted(words.bound, first, "right") - 1
    offsets = np.asarray(lines.offsets)
    owner = np.repeat(np.arange(words.texts, dtype=np.uint64), np.diff(offsets))
    unwanted = np.asarray(lines.values)[offsets[0] : offsets[-1]].view(np.uint64) ^ mix(owner)
    line = range_hashes(words.folded_hashes(), first, last)
    out = np.isin(line ^ mix(text.astype(np.uint64)), unwanted)
    breaks = np.union1d(words.byte_bound, np.flatnonzero(words.data == 10) + 1)
    stop = breaks[np.searchsorted(breaks, start, "right")]
    change = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(change, start[out], 1)
    np.add.at(change, stop[out], -1)
    stays = np.cumsum(change[:-1]) == 0
    bound = np.concatenate([[0], np.cumsum(stays)])[words.byte_bound]
    texts = pa.LargeStringArray.from_buffers(
        words.texts, pa.py_buffer(bound.astype(np.int64)), pa.py_buffer(words.data[stays].tobytes())
    )
    return texts.cast(pa.string()), np.bincount(text[out], (last - first)[out], words.texts)


def apply_quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """The documents that stay by the rules of :func:`quality_verdicts`, with all their
    columns, and with the shared lines taken out of their texts."""
    key, lines, removed = (free_name(docs.columns, x) for x in ("row_key", "shared_lines", "removed_words"))
    keyed = docs.withColumn(key, F.xxhash64(text_col, host_col))
    found = shared_lines(keyed, key, host_col, text_col, max_documents)
    found = found.select(F.col("key").alias(key), F.col("lines").alias(lines))
    joined = keyed.join(found, key, "left").withColumn(lines, F.coalesce(lines, F.array().cast("array<long>")))
    names = [x.rpartition(" ")[0].strip() for x in MEASURES.split(",")]
    n_words, n_repeats = (free_name(docs.columns, x) for x in ("words_before", "words_repeated"))
    at, lines_at = joined.columns.index(text_col), joined.columns.index(lines)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(at)):
                part = batch.slice(words.first, words.texts)
                measures = dict(zip(names, _measure(words), strict=True))
                texts, n_removed = _without_lines(words, part.column(lines_at))
                columns = [texts if i == at else c for i, c in enumerate(part.columns) if i != lines_at]
                columns += [pa.array(np.asarray(x, np.int64)) for x in (measures["n_words"], measures["n_repeat_words"], n_removed)]
                yield pa.RecordBatch.from_arrays(columns, names=[*(c for c in part.schema.names if c != lines), n_words, n_repeats, removed])

    schema = joined.drop(lines).withColumns({x: F.lit(0).cast("long") for x in (n_words, n_repeats, removed)}).schema
    _, kept = _verdict(F.col(n_words), F.col(n_repeats), F.col(removed), min_left)
    return joined.mapInArrow(clean, schema).where(kept).select(*docs.columns)
