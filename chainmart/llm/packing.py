"""Packing documents' tokens into as few sequences of a fixed length as possible.

Which lengths share a sequence depends only on how many pieces of each length there are, a
histogram with at most as many entries as a sequence has tokens. On it, the configuration
linear program of bin packing (how often to use each combination of lengths that fits) is
solved by multiplicative weights: lengths that lag behind weigh more, and a knapsack by
dynamic programming finds the combination of greatest weight. Whole numbers of the
combinations are kept; the pieces left over are packed by best fit, longest first. Every
piece then takes the place that belongs to its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.llm.frames import stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
ROUNDS = 300
RATE = 0.15
# Pieces of one length are numbered in shards of about this many.
SHARD_ROWS = 100_000
CACHED_WORDS = 800_000

# Texts with these are tokenized whole: names of special tokens, and control characters
# that Python takes for white space and the tokenizer does not. Case is folded before the
# lookup, as the tokenizer does it, except for the one letter whose small form depends on
# its place in the word.
_WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")

# Small Latin letters, digits and ASCII punctuation but the apostrophe: normalization leaves
# words of these as they are, and they fall into runs of letters, single digits and runs of
# punctuation.
_LETTERS = "a-zß-öø-ÿ"
_PLAIN = re.compile(rf"[!-&(-@\[-~{_LETTERS}]+")
_RUNS = re.compile(rf"[{_LETTERS}]+|[0-9]|[!-&(-/:-@\[-`{{-~]+")


class TokenIds:
    """Token ids of texts as little-endian 32-bit bytes, by a tokenizer that never joins
    text across white space and takes no account of case: each different word is tokenized
    once and then looked up. Plain Latin words go straight to the tokenizer's model, which
    takes a third of the time of its whole chain."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.id_bytes = [pack_ids("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        # The model knows letters beyond ASCII by names for their bytes.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.names = {i: split(chr(i))[0][0] for i in range(ord("ß"), ord("ÿ") + 1) if chr(i).isalpha()}
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack_ids(f"<{len(x)}I", *x.ids) for x in found]

    def _encode_plain(self, word: str) -> bytes:
        named = (x if x.isascii() else x.translate(self.names) for x in _RUNS.findall(word))
        return b"".join([self.id_bytes[t.id] for run in named for t in self.model.tokenize(run)])

    def _learn(self, words: list[str]) -> None:
        others = []
        for word in words:
            if _PLAIN.fullmatch(word):
                self.known[word] = self._encode_plain(word)
            else:
                others.append(word)
        for low in range(0, len(others), 5000):
            part = others[low : low + 5000]
            self.known.update(zip(part, self._encode(part), strict=True))

    def __call__(self, text: str) -> bytes:
        if any(x in text for x in _WHOLE):
            return self._encode([text])[0]
        words = (text if "Σ" in text else text.lower()).split()
        known = self.known
        new = list(set(words).difference(known))
        if new:
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = list(set(words))
            self._learn(new)
        return b"".join(map(known.__getitem__, words))


@cache
def token_ids(tokenizer_file: str) -> TokenIds:
    """One per Python process, so that the tasks it runs share the words looked up."""
    return TokenIds(tokenizer_file)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    keep_ids: bool = False,
) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every document: its token ids and the end
    mark, in one piece or, if longer than ``capacity``, cut into pieces of that length.

    A null text counts as empty and gives a piece that holds the end mark alone. With
    ``keep_ids`` a binary column ``ids`` holds the ids, little-endian, four bytes each.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    size = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer_file)
        end = END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            rows, numbers, lengths, sums, held = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, low in enumerate(range(0, len(ids), size)):
                    part = ids[low : low + size]
                    rows.append(row)
                    numbers.append(piece)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if keep_ids:
                        held.append(part)
            piece = pa.array(numbers, pa.int32())
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), piece]
            columns += [pa.array(np.array(numbers, np.int64) * capacity), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(held, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def heaviest(weights: np.ndarray, capacity: int) -> list[int]:
    """The lengths, repeats allowed, that fit ``capacity`` with the greatest total weight;
    ``weights[i]`` is that of length i + 1."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    backwards = weights[::-1]
    n = len(weights)
    for room in range(1, capacity + 1):
        reach = min(room, n)
        total = best[room - reach : room] + backwards[n - reach :]
        top = int(total.argmax())
        best[room], choice[room] = total[top], reach - top
        if best[room - 1] >= best[room]:
            best[room], choice[room] = best[room - 1], 0
    lengths, room = [], capacity
    while room > 0:
        if choice[room]:
            lengths.append(int(choice[room]))
            room -= int(choice[room])
        else:
            room -= 1
    return lengths


def fractional_patterns(counts: np.ndarray, capacity: int, rounds: int = ROUNDS, rate: float = RATE) -> dict[tuple, float]:
    """How often to use each combination of lengths, in fractions, so that all pieces are
    covered; ``counts[i]`` is the number of pieces of length i + 1."""
    wanted = counts > 0
    used: dict[tuple, float] = defaultdict(float)
    covered = np.zeros(len(counts))
    size = np.arange(1, len(counts) + 1)
    bound = (counts * size).sum() / capacity
    for _ in range(rounds if bound >= 1 else 0):
        lag = covered / np.maximum(counts, 1)
        weights = np.where(wanted, size * np.exp(-(lag - lag[wanted].min()) / rate), -1.0)
        pattern = heaviest(weights, capacity)
        lengths, copies = np.unique(pattern, return_counts=True)
        share = max(bound / rounds, rate * (counts[lengths - 1] / copies).min())
        used[tuple(sorted(pattern, reverse=True))] += share
        covered[lengths - 1] += share * copies
        if (covered[wanted] >= counts[wanted]).all():
            break
    return used


def best_fit(counts: np.ndarray, capacity: int) -> dict[tuple, int]:
    """Pack pieces, longest first, each into the fullest sequence with room for it; equal
    sequences are handled together, so the work doesn't grow with the number of pieces."""
    open_by_room: dict[int, dict[tuple, int]] = defaultdict(lambda: defaultdict(int))
    for length in range(len(counts), 0, -1):
        left = int(counts[length - 1])
        for room in [*sorted(r for r in open_by_room if r >= length), capacity]:
            fits = room // length
            groups = {(): left} if room == capacity else open_by_room[room]
            for pattern in list(groups):
                if not left:
                    break
                full = min(groups[pattern], left // fits)
                for times, number in ((fits, full), (left - full * fits, 1)):
                    if number and 0 < times <= fits and groups[pattern] >= number:
                        open_by_room[room - times * length][(*pattern, *[length] * times)] += number
                        groups[pattern] -= number
                        left -= times * number
                if not groups[pattern]:
                    del groups[pattern]
    packed: dict[tuple, int] = defaultdict(int)
    for groups in open_by_room.values():
        for pattern, number in groups.items():
            packed[pattern] += number
    return packed


def packing_plan(counts: np.ndarray, capacity: int) -> dict[tuple, int]:
    """{lengths in one sequence: number of such sequences} that hold exactly ``counts``."""
    left, plan = counts.astype(np.int64).copy(), defaultdict(int)
    patterns = fractional_patterns(left.copy(), capacity)
    for pattern, times in sorted(patterns.items(), key=lambda x: (-sum(x[0]), x[0])):
        lengths, copies = np.unique(pattern, return_counts=True)
        whole = int(min(np.floor(times), (left[lengths - 1] // copies).min()))
        if whole > 0:
            plan[pattern] += whole
            left[lengths - 1] -= whole * copies
    for pattern, number in best_fit(left, capacity).items():
        plan[pattern] += number
    greedy = best_fit(counts, capacity)
    return greedy if sum(greedy.values()) < sum(plan.values()) else plan


def _slots(plan: dict[tuple, int]) -> tuple[np.ndarray, ...]:
    """(length, first rank, first sequence, offset) of every place in every combination."""
    rank, sequence, rows = defaultdict(int), 0, []
    for pattern, number in plan.items():
        offset = 0
        for length in pattern:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += number
            offset += length
        sequence += number
    rows.sort()
    return tuple(np.array(x, np.int64) for x in zip(*rows, strict=True)) if rows else (np.zeros(0, np.int64),) * 4


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's sequence and its place in
    it. The pieces of a sequence follow each other without gaps, from 0."""
    pieces = stored(pieces, "token-pieces")
    counts = np.zeros(capacity, np.int64)
    for length, number in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length - 1] = number
    slot_length, slot_rank, slot_sequence, slot_offset = _slots(packing_plan(counts, capacity))
    bits = 44
    slot_key = (slot_length << bits) + slot_rank

    shards = max(1, int(counts.sum()) // SHARD_ROWS)
    sharded = pieces.withColumn("_shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)))
    per_shard = sharded.groupBy("length", "_shard").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    per_shard = per_shard.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    own = F.row_number().over(Window.partitionBy("length", "_shard").orderBy("id", "piece"))
    ranked = sharded.withColumn("_own", own).join(per_shard, ["length", "_shard"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_own") - 1).alias("_rank"))
    names = pieces.columns
    at = names.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = np.asarray(batch.column(batch.num_columns - 1))
            slot = np.searchsorted(slot_key, (np.asarray(batch.column(at)) << bits) + rank, "right") - 1
            columns = [
                *batch.columns[:-1],
                pa.array(slot_sequence[slot] + rank - slot_rank[slot]),
                pa.array(slot_offset[slot]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset"])

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence, from pieces made with
    ``keep_ids`` and placed by :func:`pack`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda x, y: F.concat(x, y["ids"])).alias("ids"))
