"""Words of whole texts and their 64-bit hashes, found over the raw UTF-8 bytes.

A batch of texts is one byte buffer in Arrow. Separators are ASCII characters, which
never occur inside a multi-byte character, so words can be cut at byte level, and one
prefix sum over the buffer gives every word's polynomial hash. Hashes stand for words in
counts and comparisons; two different words share one with a chance of 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: blank, and tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"

# Texts are taken in slices of about this many bytes, so that the working arrays (tens of
# bytes for each byte of text) stay small; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD1342543DE82EF95
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    with np.errstate(over="ignore"):
        v = values ^ (values >> _U64(32))
        v = v * _U64(0xD6E8FEB86659FD93)
        v ^= v >> _U64(32)
        v *= _U64(0xD6E8FEB86659FD93)
        return v ^ (v >> _U64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(_STEP | 1))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, _U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(n, factor, _U64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BYTES, _ITEMS = _Powers(_BASE), _Powers(_STEP)


def _range_hashes(values: np.ndarray, powers: _Powers, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, from one prefix sum."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(_U64))


@dataclass
class Words:
    """The words of a run of texts.

    ``first`` and ``texts`` say which texts of the batch these are; word ``i`` has the bytes
    ``data[start[i]:end[i]]``; text ``t`` has the words ``bound[t]`` to ``bound[t + 1]`` and
    the bytes ``byte_bound[t]`` to ``byte_bound[t + 1]``.
    """

    first: int
    data: np.ndarray
    byte_bound: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bound: np.ndarray
    hashes: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bound) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bound)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), self.counts)

    def folded_hashes(self) -> np.ndarray:
        """Word hashes with A-Z taken as a-z."""
        return _range_hashes(_BYTE_VALUES[_FOLD[self.data]], _BYTES, self.start, self.end)


def range_hashes(items: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each sequence items[start:end] of 64-bit items (words, for example)."""
    return _range_hashes(items, _ITEMS, start, end)


def byte_range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte string data[start:end]."""
    return _range_hashes(_BYTE_VALUES[data], _BYTES, start, end)


def sums_between(values: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Sum of values[bound[i]:bound[i + 1]] for every i."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bound[1:]] - sums[bound[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key, whether it occurs twice or more, and whether it occurred before."""
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys) > 1:
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        later[order[1:]] = same
        again[order[1:]] = same
        again[order[:-1]] |= same
    return again, later


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``size`` bytes together, or one longer text."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, min(high, n)
        low = min(high, n)


def words_of(texts: pa.Array, fold: bool = False, size: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of all texts, slice by slice, in order; ``fold`` takes A-Z as a-z."""
    is_word = np.ones(256, bool)
    is_word[list(SPACES)] = False
    buffer, offsets = text_buffers(texts)
    for low, high in slices(offsets, size):
        data = buffer[offsets[low] : offsets[high]]
        bound = offsets[low : high + 1] - offsets[low]
        inside = is_word[data]
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside
        if len(data):
            before[bound[:-1][bound[:-1] < len(data)]] = False
            after[bound[1:][bound[1:] > 0] - 1] = False
        start = np.flatnonzero(inside & ~before)
        end = np.flatnonzero(inside & ~after) + 1
        values = _BYTE_VALUES[_FOLD[data] if fold else data]
        yield Words(
            first=low,
            data=data,
            byte_bound=bound,
            start=start,
            end=end,
            bound=np.searchsorted(start, bound),
            hashes=_range_hashes(values, _BYTES, start, end),
        )
