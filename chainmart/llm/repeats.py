"""Passages that stand in more than one document, from a sparse suffix array over words.

Only suffixes that start at minimisers are kept: positions whose next few words have the
smallest hash among neighbouring positions. The choice depends on the words alone, so a
passage has the same minimisers wherever it stands, and one of at least ``min_words`` words
has one in its first half that is followed by CORE words of the passage. The suffixes are
sorted across the cluster by those words and what follows them; neighbours with the same
core, other ones of the same document aside, are then extended word by word to the right and
to the left. Sorting once by what
follows and once by what precedes puts the longest match of either side next to it. The
first and last suffix of every partition are compared again among themselves, since the
neighbour of either can be in another partition.

Words next to the core are compared by one byte of their hash, so that a suffix takes under
a hundred bytes. An end can therefore lie a word too far, with a chance of 1 in 255 for each
neighbour, and in passages that very many documents share, two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.frames import stored
from chainmart.llm.words import range_hashes, words_of

MIN_WORDS = 50
_SEED_WORDS = 5
_SUFFIX = "core long, after binary, before binary, id long, at long"
_COMPARED = f"{_SUFFIX}, first long, last long, other long, edge boolean"
_U64 = np.uint64


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick(values[i : i + width]) for every i, by doubling; for the last ones, of the rest."""
    out, size = values.copy(), 1
    while size < width:
        step = min(size, width - size)
        out[:-step] = pick(out[:-step], out[step:]) if len(out) > step else out[:-step]
        size += step
    return out


def minimisers(seeds: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """Positions with the smallest seed of some window of ``width`` positions; ``valid`` says
    where a window may start."""
    if not len(seeds):
        return np.zeros(0, np.int64)
    lowest = np.where(valid, _sliding(seeds, width, np.minimum), _U64(0))
    reached = _sliding(lowest[::-1], width, np.maximum)[::-1]
    return np.flatnonzero((reached == seeds) & (seeds > 0))


def _suffixes(min_words: int):
    core = min_words // 2
    width = min_words - core + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                n = len(words.hashes)
                end = np.repeat(words.bound[1:], words.counts)
                begin = np.repeat(words.bound[:-1], words.counts)
                every = np.arange(n)
                seeds = range_hashes(words.hashes, every, np.minimum(every + _SEED_WORDS, n))
                at = minimisers(seeds, every + min_words <= end, width)
                at = at[at + core <= end[at]]
                key = range_hashes(words.hashes, at, at + core).view(np.int64)
                text = words.text_of_word[at]
                byte = np.append((words.hashes % _U64(255)).astype(np.uint8) + np.uint8(1), np.uint8(0))
                step = np.arange(core)
                after, before = at[:, None] + core + step, at[:, None] - 1 - step
                after = np.where(after < end[at][:, None], byte[np.minimum(after, n)], np.uint8(0))
                before = np.where(before >= begin[at][:, None], byte[before], np.uint8(0))
                columns = [pa.array(key), _binary(after), _binary(before)]
                columns += [batch.column(0).take(pa.array(text + words.first)), pa.array(at - begin[at])]
                yield pa.RecordBatch.from_arrays(columns, names=["core", "after", "before", "id", "at"])

    return cut


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _common(column: pa.Array, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """How many words the rows ``a`` share with the rows ``b``, from the core outwards."""
    near = np.union1d(a, b)
    data = np.frombuffer(b"".join(column.take(pa.array(near)).to_pylist()), np.uint8).reshape(-1, width)
    one, two = data[np.searchsorted(near, a)], data[np.searchsorted(near, b)]
    differs = (one != two) | (one == 0)
    return np.where(differs.any(1), differs.argmax(1), width)


def _neighbours(min_words: int):
    """Rows that share their core with the next row of another document on either side in the
    sorted order, with the stretch (``first`` to ``last``, both null if too short) and the id of
    the better of the two; and the partition's first and last row in any case, marked as ``edge``."""
    core = min_words // 2

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done, begun = None, 0, False
        for batch in _with_end(batches):
            if batch is not None and not batch.num_rows:
                continue
            parts = [x for x in (held, batch) if x is not None]
            if not parts:
                return
            table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            n = table.num_rows
            key, doc, at = (np.asarray(table.column(i)) for i in (0, 3, 4))
            # runs of rows of one document with the same core
            start = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])))
            run = np.repeat(np.arange(len(start)), np.diff(np.append(start, n)))
            best, shared = np.zeros(n, np.int64), np.zeros(n, bool)
            first, last, other = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            for link in (start[run] - 1, np.append(start, n)[run + 1]):
                row = np.flatnonzero((link >= 0) & (link < n))
                row = row[key[row] == key[link[row]]]
                if not len(row):
                    continue
                shared[row] = True
                right = _common(table.column(1), row, link[row], core)
                left = _common(table.column(2), row, link[row], core)
                better = (right + left + core >= min_words) & (right + left + core > best[row])
                row, right, left = row[better], right[better], left[better]
                best[row], other[row] = right + left + core, doc[link[row]]
                first[row], last[row] = at[row] - left, at[row] + core + right
            # the last run waits for the row after it, and keeps the one before it
            high = n if batch is None else int(start[-1])
            edge = np.zeros(n, bool)
            edge[0], edge[-1] = not begun, batch is None
            rows = np.flatnonzero((shared | edge)[done:high]) + done
            columns = [c.take(pa.array(rows)) for c in table.columns[:5]]
            columns += [pa.array(x[rows], mask=best[rows] == 0) for x in (first, last, other)] + [pa.array(edge[rows])]
            names = ["core", "after", "before", "id", "at", "first", "last", "other", "edge"]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            begun, held, done = begun or high > 0, table.slice(max(0, high - 1)), min(high, 1)

    return compare


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _merged(spans: list[dict]) -> list[dict]:
    """Stretches of one text with those that touch or overlap joined."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: (x["first"], x["last"])):
        if out and span["first"] <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
            out[-1]["other"] = min(out[-1]["other"], span["other"])
        else:
            out.append(dict(span))
    return out


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """(id, first_word, last_word, other_id): the stretches of at least ``min_words`` words
    (numbered from 0, ends exclusive) of each document that also stand in another, and the
    smallest id of those found next to it in the sorted order.

    Ids are integers; rows with a null id are left out. Null and short texts have no
    passages; a row that repeats another shares all of its text with it.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    compare = _neighbours(min_words)

    def compared(suffixes: DataFrame, order: list[str], label: str) -> tuple[DataFrame, DataFrame]:
        """(rows that share their core with a neighbour in this order, stretches found)."""
        spread = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
        shared = stored(spread.mapInArrow(compare, _COMPARED), label)
        edges = shared.where("edge").select(*suffixes.columns).repartition(1).sortWithinPartitions(*order)
        across = edges.mapInArrow(compare, _COMPARED)
        found = shared.unionByName(across).where("first IS NOT NULL")
        return shared.select(*suffixes.columns), found.select("id", F.struct("first", "last", "other").alias("span"))

    suffixes = source.mapInArrow(_suffixes(min_words), _SUFFIX)
    shared, by_next = compared(suffixes, ["core", "after", "before", "id"], "shared-suffixes")
    _, by_previous = compared(shared, ["core", "before", "after", "id"], "shared-prefixes")
    found = by_next.unionByName(by_previous)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i.as_py(), x) for i, spans in zip(*batch.columns, strict=True) for x in _merged(spans.as_py())]
            columns = [[i for i, _ in rows], *([x[k] for _, x in rows] for k in ("first", "last", "other"))]
            names = ["id", "first_word", "last_word", "other_id"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    per_text = found.groupBy("id").agg(F.collect_set("span").alias("spans"))  # at most one for each word
    merged = per_text.mapInArrow(merge, "id long, first_word long, last_word long, other_id long")
    return merged.withColumnRenamed("id", id_col)
