"""Finding passages of benchmark items in documents.

Windows of the documents are compared with the items by SimHash, a 64-bit fingerprint whose
bits differ in proportion to the difference of the weighted words below it. Windows come in
a few sizes and start every few words; an item is fingerprinted at every offset for the
largest size that leaves at least one offset to meet such a start. So a passage equal to the
item always meets one of the item's fingerprints exactly, and a slightly changed one meets it
within a few bits. Cutting fingerprints into one block more than the radius has bits
guarantees that two within the radius agree in a block, which the lookup uses.

Changes can also lie so that no fingerprint comes near. But a passage similar enough has only
so many of them, and between two there is a run of unchanged words of some length. So runs of
that length are looked up as well, by their hash, from every word of the documents.

Candidates are verified on the text: the item's word sequences, weighted by how few items
share them, must be found for the most part in one stretch of the document that is as long
as the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.words import range_hashes, text_buffers, words_of

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 7
# Items are searched for in sets of at most this many, each in a pass over the documents,
# so what every task holds stays small.
ITEMS_PER_PASS = 20_000

_WINDOWS = [8, 10, 12, 15, 19, 24, 30, 38, 48, 60, 75, 94, 118, 148, 185, 232]
_BLOCKS = RADIUS + 1
_RUN_BITS = 1 << 22
_U64 = np.uint64


def _step(window: int) -> int:
    return max(1, window // 4)


def plain(texts: pa.Array) -> pa.Array:
    """Texts with letters of every script in lower case and all else but digits as blanks,
    so that case, punctuation and line breaks don't hide a passage."""
    buffer, offsets = text_buffers(texts)
    data = buffer[offsets[0] : offsets[-1]]
    table = np.full(256, 32, np.uint8)
    table[48:58] = np.arange(48, 58)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    folded = table[data]
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97))
    folded[latin + 1] += 32  # capital letters with accents
    bound = pa.py_buffer((offsets - offsets[0]).astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(texts), bound, pa.py_buffer(folded.tobytes()))


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """For every word, how many words before it have each bit set. Eight counts share an
    integer, a byte each: the difference of two rows is right for up to 255 words."""
    bits = np.unpackbits(hashes.view(np.uint8)).view(_U64).reshape(-1, 8)
    sums = np.zeros((len(bits) + 1, 8), _U64)
    np.cumsum(bits, axis=0, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, window: int, start: np.ndarray) -> np.ndarray:
    """SimHash of the ``window`` words from each start: the bits that most of them have."""
    ones = (sums[start + window] - sums[start]).view(np.uint8)
    return np.packbits(ones > window // 2, axis=1).view(_U64).ravel()


def unbroken(n: int, shingle: int, similarity: float) -> int:
    """Least length of the longest run of unchanged words in a passage that keeps the share
    ``similarity`` of an item's ``n - shingle + 1`` word sequences, if all weigh the same."""
    lost = int((1 - similarity) * (n - shingle + 1) + 1e-9)
    changes = lost // max(1, shingle - 1)  # an inserted word breaks so many sequences
    return min(n - lost, (n - changes) // (changes + 1))


class ItemIndex:
    """The fingerprints and weighted word sequences of a bounded set of items."""

    def __init__(self, ids: list, texts: list[str], shingle: int, similarity: float):
        self.ids, self.shingle, self.similarity = ids, shingle, similarity
        self.grams, self.lengths = [], []
        prints: dict[int, list] = {}
        runs: dict[int, list] = {}
        for words in words_of(plain(pa.array(texts, pa.string()))):
            for t in range(words.texts):
                own = words.hashes[words.bound[t] : words.bound[t + 1]]
                item, n = words.first + t, len(own)
                self.lengths.append(n)
                size = min(shingle, n)
                start = np.arange(n - size + 1 if n else 0)
                self.grams.append(np.unique(range_hashes(own, start, start + size)))
                sizes = [w for w in _WINDOWS if w + _step(w) - 1 <= n]
                if sizes:
                    found = fingerprints(bit_sums(own), sizes[-1], np.arange(n - sizes[-1] + 1))
                    prints.setdefault(sizes[-1], []).append((found, np.full(len(found), item)))
                sizes = [w for w in _WINDOWS if w <= unbroken(n, shingle, similarity)] or [min(n, _WINDOWS[0])]
                if n:
                    start = np.arange(n - sizes[-1] + 1)
                    runs.setdefault(sizes[-1], []).append((range_hashes(own, start, start + sizes[-1]), np.full(len(start), item)))
        self.runs = {w: self._sorted(found) for w, found in runs.items()}
        every = np.concatenate([*self.grams, np.zeros(0, _U64)])
        self.vocabulary, number = np.unique(every, return_counts=True)
        self.weight = 1 + np.log(max(1, len(ids)) / number)
        self.windows = {
            w: (np.concatenate([p for p, _ in found]), np.concatenate([i for _, i in found]))
            for w, found in prints.items()
        }
        self.tables = {w: [self._table(p, b) for b in range(_BLOCKS)] for w, (p, _) in self.windows.items()}

    @staticmethod
    def _sorted(found: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hashes in order, item of each, which last bits occur in them)."""
        hashes, owner = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(hashes, kind="stable")
        occurs = np.zeros(_RUN_BITS, bool)
        occurs[hashes & _U64(_RUN_BITS - 1)] = True
        return hashes[order], owner[order], occurs

    def equal(self, window: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number in ``hashes``, item) of every run that an item has too."""
        known, owner, occurs = self.runs[window]
        row = np.flatnonzero(occurs[hashes & _U64(_RUN_BITS - 1)])
        first = np.searchsorted(known, hashes[row])
        times = np.searchsorted(known, hashes[row], "right") - first
        at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
        return np.repeat(row, times), owner[at]

    @staticmethod
    def block(prints: np.ndarray, number: int) -> np.ndarray:
        return (prints >> _U64(number * 64 // _BLOCKS)) & _U64((1 << (64 // _BLOCKS)) - 1)

    def _table(self, prints: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        key = self.block(prints, number)
        order = np.argsort(key, kind="stable")
        return order, np.searchsorted(key[order], np.arange((1 << (64 // _BLOCKS)) + 1))

    def near(self, window: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number in ``prints``, item) of every pair of fingerprints within the radius."""
        known, owner = self.windows[window]
        rows, items = [], []
        for number, (order, first) in enumerate(self.tables[window]):
            key = self.block(prints, number).astype(np.int64)
            times = first[key + 1] - first[key]
            row = np.repeat(np.arange(len(prints)), times)
            at = order[np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + first[key][row]]
            close = np.bitwise_count(prints[row] ^ known[at]) <= RADIUS
            rows.append(row[close])
            items.append(owner[at[close]])
        return np.concatenate(rows), np.concatenate(items)

    def verify(self, hashes: np.ndarray, item: int, start: int) -> tuple[float, int, int]:
        """(similarity, first word, word after the last) of the item's best stretch among the
        words around ``start``."""
        n = self.lengths[item]
        size = min(self.shingle, n)
        low, high = max(0, start - n), min(len(hashes), start + 2 * n)
        at = np.arange(low, high - size + 1)
        if not len(at) or not len(self.grams[item]):
            return 0.0, low, low
        grams = range_hashes(hashes[low:high], at - low, at - low + size)
        weight = self.weight[np.searchsorted(self.vocabulary, self.grams[item])]
        place = np.minimum(np.searchsorted(self.grams[item], grams), len(weight) - 1)
        hit = self.grams[item][place] == grams
        if not hit.any():
            return 0.0, low, low
        best = (0.0, low, low)
        width = n - size + 1
        for first in np.flatnonzero(hit):
            inside = np.unique(place[first : first + width][hit[first : first + width]])
            share = float(weight[inside].sum() / weight.sum())
            if share > best[0] + 1e-12:
                last = first + np.flatnonzero(hit[first : first + width])[-1]
                best = (share, int(low + first), int(low + last + size))
            if share > 0.999999:
                break
        return best

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, similarity, first word, word after the last) of every item found."""
        for words in words_of(plain(texts), size=1 << 18):
            sums = bit_sums(words.hashes)
            text_of_word = words.text_of_word
            number = np.arange(len(words.hashes)) - words.bound[text_of_word]
            seen: dict[tuple[int, int], tuple[float, int, int]] = {}
            places: set[tuple[int, int]] = set()
            for window in self.windows:
                start = np.flatnonzero((number % _step(window) == 0) & (number + window <= words.counts[text_of_word]))
                row, items = self.near(window, fingerprints(sums, window, start))
                places |= set(zip(start[row].tolist(), items.tolist(), strict=True))
            lengths = np.array(self.lengths)
            for window in self.runs:
                start = np.flatnonzero(number + window <= words.counts[text_of_word])
                row, items = self.equal(window, range_hashes(words.hashes, start, start + window))
                # one place is enough for as many words as the item has
                part = np.stack([text_of_word[start[row]], items, number[start[row]] // lengths[items]])
                _, once = np.unique(part, axis=1, return_index=True)
                places |= set(zip(start[row][once].tolist(), items[once].tolist(), strict=True))
            for at, item in sorted(places):
                text = int(text_of_word[at])
                low, high = words.bound[text], words.bound[text + 1]
                found = self.verify(words.hashes[low:high], item, int(at - low))
                if found[0] >= self.similarity and found[0] > seen.get((text, item), (0.0,))[0]:
                    seen[text, item] = found
            for (text, item), found in seen.items():
                yield words.first + text, item, *found


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    shingle: int = SHINGLE,
    similarity: float = SIMILARITY,
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """(id, item, similarity, first_word, last_word) of every benchmark item of which a
    document holds a passage: its best stretch, in words of the text without punctuation.

    An item of up to 8 words must stand in the document as it is. Null and empty texts match
    nothing. Repeated rows give repeated matches.
    """
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = f"id {id_type.simpleString()}, item {item_type.simpleString()}, similarity double, first_word long, last_word long"
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col("text")).where(F.col("text").isNotNull())
    passes = -(-items.count() // items_per_pass)
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toArrow()
        index = ItemIndex(part.column(0).to_pylist(), part.column(1).to_pylist(), shingle, similarity)
        found = found.unionByName(source.mapInArrow(_searcher(index, part.schema.field(0).type), schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def _searcher(index: ItemIndex, item_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(index.search(batch.column(1)))
            text, item, share, first, last = zip(*found, strict=True) if found else ((),) * 5
            columns = [
                batch.column(0).take(pa.array(text, pa.int64())),
                pa.array([index.ids[i] for i in item], item_type),
                pa.array(share, pa.float64()),
                pa.array(first, pa.int64()),
                pa.array(last, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "item", "similarity", "first_word", "last_word"])

    return search


def without_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", least_words: int = 8, **options
) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns. Items of fewer
    than ``least_words`` words are phrases that any document may have, and don't count."""
    at = docs.columns.index(text_col)
    items = benchmark.where(F.regexp_count("text", F.lit(r"[^\s\p{Punct}]+")) >= least_words)
    shingle, similarity = options.get("shingle", SHINGLE), options.get("similarity", SIMILARITY)
    passes = -(-items.count() // options.get("items_per_pass", ITEMS_PER_PASS))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).select("text").distinct().toArrow()
        index = ItemIndex(list(range(len(part))), part.column(0).to_pylist(), shingle, similarity)
        docs = docs.mapInArrow(_cleaner(index, at), docs.schema)
    return docs


def _cleaner(index: ItemIndex, at: int):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stays = np.ones(batch.num_rows, bool)
            stays[[text for text, *_ in index.search(batch.column(at))]] = False
            yield batch.filter(pa.array(stays))

    return clean
