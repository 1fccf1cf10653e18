"""Language identification by error-correcting output codes.

Every language has a codeword of bits that differ from any other's in many places. For each
bit, a linear classifier over three-byte sequences tells the languages that have it from
those that don't. The language whose codeword fits the classifiers' margins with the least
loss wins, so some bits may be wrong; a close second marks the text as ambiguous.

The classifiers come from the counts of the sequences in each language over all training
documents, added up on the executors: a table of languages by sequences, of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.words import slices, text_buffers

FEATURES = 1 << 13
UNDETERMINED = "und"
# Texts are counted so many at a time; each takes a row of FEATURES counts.
ROWS = 128

_LETTERS = np.full(256, 32, np.uint64)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the first text, counts of three-byte sequences by text) for runs of texts;
    case and all ASCII characters but letters are ignored."""
    buffer, offsets = text_buffers(texts)
    for low, high in slices(offsets):
        for first in range(low, high, ROWS):
            last = min(high, first + ROWS)
            data = _LETTERS[buffer[offsets[first] : offsets[last]]]
            text = np.repeat(np.arange(last - first), np.diff(offsets[first : last + 1]))
            inside = (text[:-2] == text[2:]) & (data[1:-1] != 32)
            key = (data[:-2] << np.uint64(16)) + (data[1:-1] << np.uint64(8)) + data[2:]
            feature = (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURES.bit_length() + 1)
            slot = text[:-2][inside] * FEATURES + feature[inside].astype(np.int64)
            yield first, np.bincount(slot, minlength=(last - first) * FEATURES).reshape(-1, FEATURES)


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """Rows of +1 and -1, one for each language, far apart from each other."""
    if languages < 2:
        return np.ones((languages, 1))
    rng, bits = np.random.default_rng(seed), 11 + 4 * languages.bit_length()
    chosen = np.where(rng.random((1, bits)) < 0.5, 1.0, -1.0)
    while len(chosen) < languages:
        offered = np.where(rng.random((500, bits)) < 0.5, 1.0, -1.0)
        agree = (offered @ chosen.T).max(1)
        chosen = np.concatenate([chosen, offered[agree.argmin()][None]])
    return chosen[:, np.abs(chosen.sum(0)) < languages]


def language_counts(training: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, counts of the sequences in each) over all training documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, counts in _counts(batch.column(0)):
                own = langs[first : first + len(counts)]
                for lang in set(own):
                    total[lang] = total.get(lang, 0) + counts[own == lang].sum(0)
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "feature", "n"])

    source = training.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    summed = source.mapInArrow(add, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    found = np.array(table.column("lang").to_pylist(), object)
    languages = sorted(set(found))
    counts = np.zeros((len(languages), FEATURES))
    counts[np.searchsorted(languages, found) if languages else [], table.column("feature").to_numpy()] = table.column("n").to_numpy()
    return languages, counts


class LanguageModel:
    """The codewords and bit classifiers of a set of languages."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        self.weights = np.zeros((FEATURES, self.codes.shape[1]), np.float32)
        for bit, side in enumerate(self.codes.T) if len(languages) > 1 else ():
            self.weights[:, bit] = np.log(share[side > 0].mean(0)) - np.log(share[side < 0].mean(0))

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of the language, score from 0 to 1, whether a second one is close)."""
        total = np.maximum(counts.sum(1, keepdims=True), 1)
        margin = (counts.astype(np.float32) @ self.weights) / np.sqrt(total)
        loss = np.logaddexp(0, -margin[:, None, :] * self.codes[None]).sum(2)
        fit = np.exp(loss.min(1, keepdims=True) - loss)
        fit /= fit.sum(1, keepdims=True)
        best = fit.argmax(1)
        score = fit[np.arange(len(fit)), best]
        return best, score, score < 0.7


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, ambiguous) of every whole text. A text without letters, an empty
    or null one, and any text if no language was learned, are UNDETERMINED with score 0."""
    kind = docs.schema[id_col].dataType.simpleString()

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in _counts(batch.column(1)):
                texts = batch.column(1).slice(first, len(counts))
                known = np.array([any(map(str.isalpha, x.as_py() or "")) for x in texts], bool) & bool(model.languages)
                best, score, close = model.predict(counts) if model.languages else (np.zeros(len(counts), int),) * 3
                names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
                columns = [batch.column(0).slice(first, len(counts)), pa.array(names, pa.string())]
                columns += [pa.array(np.where(known, score, 0.0).astype(float)), pa.array(known & close.astype(bool))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "lang_pred", "score", "ambiguous"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = source.mapInArrow(identify, f"id {kind}, lang_pred string, score double, ambiguous boolean")
    return found.withColumnRenamed("id", id_col)


def held_out_fifth(id_col: str = "doc_id"):
    """Whether a document is held out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % 5 == 0
