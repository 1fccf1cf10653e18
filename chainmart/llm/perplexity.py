"""Judging documents by how well a language model of trusted text predicts them.

The model is an interpolated bigram model over words with modified Kneser-Ney smoothing. A
text's log-probability is written as a sum of one weight for each of its words and word
pairs, relative to unknown words, so that what the model has not seen adds nothing.

A bounded number of the most frequent n-grams is sent to every task and added up where the
texts are read. The others meet the texts in a join: weights and documents' n-grams are dealt
to shards by hash, and neither the vocabulary nor the counts have to fit into a task or the
driver. A bitmap of the rarer n-grams, also bounded, keeps most unseen ones out of that join;
those that it lets pass find no weight there.

Words are told apart by 32 bits of their hash, and so are the n-grams of a shard. An unseen
one takes the weight of another with a chance of the vocabulary's or the shard's share in
2^32, below one in a hundred.

A document is kept if its perplexity is at most a high quantile of the trusted documents in
its language. Those come from the fifth that the model has not learned from; it finds any
text that it has learned too easy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.llm.frames import stored
from chainmart.llm.languages import held_out_fifth
from chainmart.llm.words import mix, sums_between, words_of

HIGH = 0.995
# Most n-grams, and most words, that every task gets; most trusted ids that are broadcast.
FREQUENT, BROADCAST_IDS = 1 << 20, 1 << 22
# Bytes of text whose rarer n-grams make up a shard, and the least number of shards.
SHARD_BYTES, MIN_SHARDS = 1 << 27, 16
# The bitmap of rarer n-grams has at most 2 to this power bits, and comes in pieces of 4096 bytes.
BITMAP_POWER, _PIECE_POWER = 27, 15

_START, _END = np.uint64(1), np.uint64(2)
_U64 = np.uint64
# Weights are whole numbers of this unit, so that sums don't depend on their order.
_UNIT = 1 << 20


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, tokens, text of each token) for runs of texts: 32 bits of
    the hashes of each text's words, between a start and an end mark."""
    for words in words_of(texts, fold=True):
        marks = np.stack([words.bound[:-1], words.bound[1:]], 1).ravel()
        tokens = np.insert(words.hashes >> _U64(32), marks, np.tile([_START, _END], words.texts))
        yield words.first, tokens, np.repeat(np.arange(words.texts), words.counts + 2)


def _pairs(tokens: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram, place of its first token) of every pair of neighbours. The first token is the
    upper half of the n-gram; a word alone has none there."""
    at = np.flatnonzero(text[1:] == text[:-1])
    return tokens[at] << _U64(32) | tokens[at + 1], at


def pair_counts(trusted: DataFrame, text_col: str = "text") -> DataFrame:
    """(ngram, n): how often each word follows another in the trusted texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, text in _tokens(batch.column(0)):
                pairs, times = np.unique(_pairs(tokens, text)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(times)], names=["ngram", "n"])

    found = trusted.select(F.col(text_col).alias("text")).mapInArrow(count, "ngram long, n long")
    return found.groupBy("ngram").agg(F.sum("n").alias("n"))


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What is taken off a count of 1, 2, and 3 or more, from how many counts are 1 to 4."""
    if not (n1 and n2 and n3):
        return [0.5, 0.5, 0.5]
    share = n1 / (n1 + 2 * n2)
    off = [1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
    return [min(max(x, 0.05), k - 0.05) for k, x in enumerate(off, 1)]


def _how_many(count: str) -> list[Column]:
    return [F.count_if(F.col(count) == k) for k in range(1, 5)]


def _less(count: str, off: list[float]) -> Column:
    """The count without its discount."""
    taken = F.when(F.col(count) == 1, off[0]).when(F.col(count) == 2, off[1]).otherwise(off[2])
    return F.col(count) - taken


# The level of a count of two.
_TWICE = 8


def _level(count: str = "n") -> Column:
    """Counts in steps of an eighth of a doubling."""
    return F.floor(F.log2(count) * 8)


def _least_level(counted: DataFrame, most: int) -> tuple[int, int]:
    """(least level that no more than ``most`` rows reach, number of rows below it)."""
    sizes = sorted(counted.groupBy(_level().alias("level")).count().collect(), reverse=True)
    reached, least = 0, sizes[0].level + 1 if sizes else 0
    for level, rows in sizes:
        if reached + rows > most:
            break
        reached, least = reached + rows, level
    return least, sum(rows for _, rows in sizes) - reached


def _with_value(pairs: DataFrame, token: str, values: DataFrame, least: int, single: float) -> DataFrame:
    """``pairs`` with the value of a token; frequent ones are broadcast. Tokens seen once all
    have the value ``single``. Only where others are left are the pairs with them shuffled."""
    value = next(x for x in values.columns if x not in (token, "n"))
    frequent = values.where(_level() >= max(least, _TWICE)).drop("n")
    joined = pairs.join(F.broadcast(frequent), token, "left")
    if least <= _TWICE:
        return joined.withColumn(value, F.coalesce(value, F.lit(single)))
    rest = joined.where(F.col(value).isNull()).drop(value).join(values.where(_level() < least).drop("n"), token)
    return joined.where(F.col(value).isNotNull()).unionByName(rest)


def ngram_weights(counts: DataFrame, frequent: int = FREQUENT) -> tuple[DataFrame, DataFrame, float]:
    """((ngram, n) of all words and pairs, (ngram, n, weight) of the same, log-probability of
    an unknown word).

    A word's weight is its own log-probability over that of an unknown word, plus what is
    left for unseen followers; a pair's is what it adds to both.
    """
    counts = stored(counts, "pair-counts")
    before, word = F.shiftrightunsigned("ngram", 32), F.col("ngram").bitwiseAND(F.lit(0xFFFFFFFF))
    as_before = F.struct(before.alias("token"), "n", F.lit(0).alias("ways"))
    as_word = F.struct(word.alias("token"), F.lit(None).cast("long").alias("n"), F.lit(1).alias("ways"))
    tokens = counts.select(F.inline(F.array(as_before, as_word))).groupBy("token").agg(
        F.sum("n").alias("total"),
        F.count_if(F.col("n") == 1).alias("ones"),
        F.count_if(F.col("n") == 2).alias("twos"),
        F.count_if(F.col("n") > 2).alias("more"),
        F.sum("ways").alias("ways"),
    )
    tokens = stored(tokens, "token-counts").withColumn("n", F.greatest("total", "ways"))
    counted = counts.unionByName(tokens.select(F.col("token").alias("ngram"), "n"))
    off = _discounts(*counts.agg(*_how_many("n")).first())
    *few, known, ways = tokens.agg(*_how_many("ways"), F.count_if(F.col("ways") > 0), F.sum("ways")).first()
    off_ways = _discounts(*few)
    if not ways:
        return counted, counted.withColumn("weight", F.lit(0.0)), 0.0
    taken = off_ways[0] * few[0] + off_ways[1] * few[1] + off_ways[2] * (known - few[0] - few[1])
    unknown = taken / ways / (known + 1)
    spared = off[0] * F.col("ones") + off[1] * F.col("twos") + off[2] * F.col("more")
    share = F.when(F.col("ways") > 0, _less("ways", off_ways) / ways).otherwise(0.0) + unknown
    single = F.log(share / unknown) + F.coalesce(F.log(spared / F.col("total")), F.lit(0.0))
    least, _ = _least_level(tokens, frequent)
    pairs = counts.select("ngram", "n", before.alias("before"), word.alias("word"))
    pairs = _with_value(pairs, "before", tokens.select(F.col("token").alias("before"), "n", spared.alias("spared")), least, off[0])
    pairs = _with_value(pairs, "word", tokens.select(F.col("token").alias("word"), "n", share.alias("share")), least, (1 - off_ways[0]) / ways + unknown)
    weights = pairs.select("ngram", "n", F.log1p(_less("n", off) / (F.col("spared") * F.col("share"))).alias("weight"))
    return counted, weights.unionByName(tokens.select(F.col("token").alias("ngram"), "n", single.alias("weight"))), float(np.log(unknown))


def _bitmap(ngrams: DataFrame, power: int) -> np.ndarray:
    """2^power bits, of which those at the hashes of the n-grams are set."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << power - 3, np.uint8)
        for batch in batches:
            at = _places(np.asarray(batch.column(0)).view(_U64), power)
            np.bitwise_or.at(bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))
        pieces = bits.reshape(-1, 1 << _PIECE_POWER - 3)
        some = np.flatnonzero(pieces.any(1))
        for part in np.array_split(some, len(some) // 256 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([pieces[i].tobytes() for i in part], pa.binary())], names=["piece", "bits"])

    marked = ngrams.select("ngram").mapInArrow(mark, "piece long, bits binary")
    found = np.zeros((1 << power - _PIECE_POWER, 1 << _PIECE_POWER - 3), np.uint8)
    for piece, bits in marked.groupBy("piece").agg(F.bitmap_or_agg("bits")).toLocalIterator():
        found[piece] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def _places(ngrams: np.ndarray, power: int) -> np.ndarray:
    return (mix(ngrams) >> _U64(64 - power)).astype(np.int64)


def _dealt(ngrams: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """(shard, number in the shard) of n-grams."""
    spread = mix(ngrams)
    return (spread >> _U64(32)).astype(np.int64) % shards, (spread & _U64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end of the last."""
    return np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])), len(values)) if len(values) else np.zeros(1, np.int64)


def _lists(values: np.ndarray, bound: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bound.astype(np.int32)), pa.array(values))


def _sharded_weights(shards: int):
    """Rarer n-grams of the model and their weights, by shard."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, ngram = _dealt(np.asarray(batch.column(0)).view(_U64), shards)
            order = np.argsort(shard, kind="stable")
            bound = _starts(shard[order])
            columns = [pa.array(shard[order[bound[:-1]]].astype(np.int32))]
            columns += [_lists(x[order], bound) for x in (ngram, np.asarray(batch.column(1)))]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "ngrams", "weights"])

    return deal


_TEXTS = {"ids": np.int64, "totals": np.int64, "pairs": np.int32, "sizes": np.int32}
_NGRAMS = {"ngrams": np.int32, "times": np.int32}


def _sharded_ngrams(shards: int, known: np.ndarray, weights: np.ndarray, bitmap: np.ndarray | None):
    """What the texts' frequent n-grams (``known``) add up to, and their rarer ones, by shard.

    A row lists texts (``ids``), for each what is added up (``totals``), its number of pairs
    (``pairs``) and of different n-grams here (``sizes``), then these n-grams, and how often
    the text has each. Sums and pairs stand in one row for a run of texts.
    """
    power = len(bitmap).bit_length() + 2 if bitmap is not None else 0

    def row(shard: np.ndarray, run_bound: np.ndarray, bound: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(shard.astype(np.int32))]
        columns += [_lists(values[x].astype(kind), run_bound) for x, kind in _TEXTS.items()]
        columns += [_lists(values[x].astype(kind), bound) for x, kind in _NGRAMS.items()]
        return pa.RecordBatch.from_arrays(columns, names=["shard", *_TEXTS, *_NGRAMS])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for first, tokens, text in _tokens(batch.column(1)):
                pairs, at = _pairs(tokens, text)
                ngram, owner = np.concatenate([tokens, pairs]), np.concatenate([text, text[at]])
                rare = np.ones(len(ngram), bool)
                n_pairs = np.bincount(text[at])
                totals = np.zeros(len(n_pairs))
                if len(known):
                    place = np.minimum(np.searchsorted(known, ngram), len(known) - 1)
                    rare = known[place] != ngram
                    totals = np.bincount(owner, np.where(rare, 0, weights[place]), len(n_pairs))
                own, none = ids[first : first + len(n_pairs)], np.zeros(0)
                whole = np.array([0, len(own)])
                yield row(own[:1] % shards, whole, np.zeros(2), ids=own, totals=totals, pairs=n_pairs, sizes=0 * own, ngrams=none, times=none)
                ngram, owner = ngram[rare], owner[rare]
                if bitmap is not None:
                    place = _places(ngram, power)
                    seen = bitmap[place >> 3] >> (place & 7) & 1 == 1
                    ngram, owner = ngram[seen], owner[seen]
                if not len(ngram):
                    continue
                _, pick, times = np.unique(ngram ^ mix(owner.astype(_U64)), return_index=True, return_counts=True)
                shard, number = _dealt(ngram[pick], shards)
                run = shard * len(own) + owner[pick]
                order = np.argsort(run, kind="stable")
                start = _starts(run[order])
                held = order[start[:-1]]
                runs = _starts(shard[held])
                yield row(
                    shard[held[runs[:-1]]], runs, start[runs], ids=own[owner[pick[held]]], totals=0 * held, pairs=0 * held,
                    sizes=np.diff(start), ngrams=number[order], times=times[order],
                )

    return cut


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([np.asarray(x.flatten()) for x in table.column(column).chunks] or [np.zeros(0, np.int64)])


def _scores(texts: pa.Table, weights: pa.Table) -> pa.Table:
    """For one shard, what its n-grams add to the log-probability of each text."""
    ids, total, pairs, sizes, ngrams, times = (_flat(texts, x) for x in (*_TEXTS, *_NGRAMS))
    known, weight = _flat(weights, "ngrams"), _flat(weights, "weights")
    if len(known):
        order = np.argsort(known, kind="stable")
        known, weight = known[order], weight[order]
        at = np.minimum(np.searchsorted(known, ngrams), len(known) - 1)
        found = np.where(known[at] == ngrams, weight[at], 0).astype(np.int64) * times
        total = total + sums_between(found, np.append(0, np.cumsum(sizes, dtype=np.int64)))
    some = (total != 0) | (pairs != 0)
    return pa.table({"key": ids[some].astype(np.int64), "total": total[some].astype(np.int64), "n": pairs[some].astype(np.int64)})


def perplexities(
    docs: DataFrame, counts: DataFrame, key: str = "key", text_col: str = "text", frequent: int = FREQUENT, bitmap_power: int = BITMAP_POWER
) -> DataFrame:
    """(key, perplexity) of every whole text by a model of :func:`pair_counts`. ``key`` is a
    long integer; rows that share it must have the same text. Texts without words are left out.

    ``frequent`` and ``bitmap_power`` bound what each task holds of the model; they change what
    is shuffled, not the result."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(MIN_SHARDS, size // SHARD_BYTES)
    counted, weights, unknown = ngram_weights(counts, frequent)
    least, rarer = _least_level(counted, frequent)
    weights = weights.select("ngram", "n", F.round(F.col("weight") * _UNIT).cast("int").alias("weight"))
    known = weights.where(_level() >= least).select("ngram", "weight").toArrow()
    ngram, weight = np.asarray(known["ngram"]).view(_U64), np.asarray(known["weight"])
    order = np.argsort(ngram)
    # Sixteen bits for each n-gram let few others pass; with less than one, most would.
    power = min(max((16 * rarer).bit_length(), _PIECE_POWER), bitmap_power)
    bitmap = _bitmap(counted.where(_level() < least), power) if rarer < 1 << power else None
    source = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    lists = "ids array<long>, totals array<long>, pairs array<int>, sizes array<int>, ngrams array<int>, times array<int>"
    cut = _sharded_ngrams(shards, ngram[order], weight[order], bitmap)
    ngrams = source.mapInArrow(cut, f"shard int, {lists}")
    rare = weights.where(_level() < least).select("ngram", "weight")
    rare = rare.mapInArrow(_sharded_weights(shards), "shard int, ngrams array<int>, weights array<int>")
    scores = ngrams.groupBy("shard").cogroup(rare.groupBy("shard")).applyInArrow(_scores, "key long, total long, n long")
    summed = scores.groupBy("key").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return summed.select(F.col("key").alias(key), F.exp(-F.col("total") / _UNIT / F.col("n") - unknown).alias("perplexity"))


def quality_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    high: float = HIGH,
) -> DataFrame:
    """(id, perplexity, kept) of every document, by a model of the documents whose ids
    ``trusted_ids`` lists.

    A language without trusted documents, and a null one, take the limit of all trusted
    documents; where none is held out of learning, the learned ones set it. A text without
    words has no perplexity and is not kept; without trusted documents none is.
    """
    ids = trusted_ids.select(F.col(id_col).alias("_trusted")).where("_trusted IS NOT NULL").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)  # or the join would shuffle all texts
    keyed = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("key")
    )
    trusted = keyed.join(ids, F.col("id") == F.col("_trusted"), "left_semi")
    learned = pair_counts(trusted.where(~held_out_fifth("id")))
    scored = stored(keyed.drop("text").join(perplexities(keyed, learned), "key", "left").drop("key"), "perplexities")
    known = scored.join(ids, F.col("id") == F.col("_trusted"), "left_semi")

    def limit(of: Column) -> Column:
        return F.percentile_approx(of, F.lit(high), F.lit(10_000))

    value = F.col("perplexity")
    highest = F.coalesce(limit(F.when(held_out_fifth("id"), value)), limit(value))
    by_lang = known.where("lang IS NOT NULL").groupBy("lang").agg(highest.alias("own"))
    return (
        scored.join(by_lang, "lang", "left")
        .join(F.broadcast(known.agg(highest.alias("overall"))), F.lit(True), "left")
        .select(F.col("id").alias(id_col), "perplexity", F.coalesce(value <= F.coalesce("own", "overall"), F.lit(False)).alias("kept"))
    )
