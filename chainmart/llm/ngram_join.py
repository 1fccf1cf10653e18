"""Exact Jaccard self-join of documents on their word n-gram sets, and the groups it links.

Candidates come from a partition of the n-gram universe. Sets of one size band are hashed
into the same number of segments. Two sets that reach the similarity differ in at most
``differences(...)`` n-grams, so with more segments than that, at least one segment is equal
in both: each set is indexed under the hash of its part in every segment. For short sets,
where such parts would be too small to tell texts apart, fewer segments are indexed along
with every part that lacks one n-gram, since each then absorbs a difference more;
:func:`allocation` takes the cheaper of the two. Parts that are nearly empty are skipped,
which the spare segments make up for: the smaller a set's partners can be, the more of its
parts may be small. A set with too many of them is split again by another hash, together with
all other such sets. If a set has fewer small parts than it may, its partners share several of
its entries; then its largest entries are left out, one less than that number, since the smallest
shared one is still in both sets' lists. So no pair that reaches the threshold is lost.

Sets that share an index entry are chained to the entry's first set, never paired with each
other. Families that arise by chance, through texts that share passages but aren't alike, grow
with the corpus. So large ones are first taken apart: among the sets that share an entry, short
sketches show for most pairs that they can't link. What still hangs together is compared
exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.llm.frames import free_name, stored
from chainmart.llm.words import Words, mix, range_hashes, words_of
from chainmart.operators.graph import connected_components
from chainmart.operators.keyfilter import split_by_keys

WORDS = 4
PERCENT = 85
BLOCK = 1024
# Sets in a block when only their sketches are compared, and bits of a sketch.
SKETCH_BLOCK = 4096
SKETCH_BITS = 1024
# A set is split anew at most so often; after that its small parts are indexed as well.
SPLITS = 12
# Size of the bitmap of keys by which tasks tell most sets that need no comparison.
KEY_BITS = 1 << 24

_U64 = np.uint64


def differences(size_a: int, size_b: int, percent: int) -> int:
    """Most n-grams that stand in only one of two sets whose Jaccard index is ``percent``/100."""
    return (100 - percent) * (size_a + size_b) // (100 + percent)


@cache
def band_limits(percent: int) -> np.ndarray:
    """Largest size of each band; a set links only with sets of its own and adjacent bands."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return np.array(limits)


def band_of(sizes: np.ndarray, percent: int) -> np.ndarray:
    return np.searchsorted(band_limits(percent), sizes)


@dataclass(frozen=True)
class Allocation:
    """How the sets of a band are indexed: the number of segments, how many of them may be
    skipped for being small, what counts as small, and whether parts lacking one n-gram
    are indexed too."""

    segments: int
    spare: int
    least: int
    deletions: bool


@cache
def allocation(band: int, percent: int) -> Allocation:
    """The cheaper way of indexing a band: its cost is the number of index entries, times
    the number of splits expected until few enough parts are small."""
    size = int(band_limits(percent)[band])
    most = differences(size, size, percent)
    if most == 0:
        return Allocation(1, 0, 1, False)
    smallest = size * percent**2 / 10_000
    fill = smallest / (most + 1)
    spare = int(np.ceil((most + 1) * np.exp(-fill) * (1 + fill) * 1.3)) + 1
    exact = Allocation(most + 1 + spare, spare, 2, False)
    fill = smallest / exact.segments
    small = exact.segments * np.exp(-fill) * (1 + fill)
    cost = exact.segments * max(1.0, small / spare) ** 2
    halved = Allocation(most // 2 + 1, 0, 2, True)
    return exact if cost < size + halved.segments else halved


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bound): each text's different n-word sequences in ascending order, or its
    whole word sequence if that is shorter."""
    parts, bound = [], np.zeros(words.texts + 1, np.int64)
    start = np.arange(len(words.hashes))
    text_end = np.repeat(words.bound[1:], words.counts)
    text_start = np.repeat(words.bound[:-1], words.counts)
    valid = (start + n <= text_end) | (start == text_start)
    start = start[valid]
    grams = range_hashes(words.hashes, start, np.minimum(start + n, text_end[valid]))
    cut = np.concatenate([[0], np.cumsum(valid)])[words.bound]
    for t in range(words.texts):
        own = np.unique(grams[cut[t] : cut[t + 1]])
        parts.append(own)
        bound[t + 1] = bound[t] + len(own)
    return (np.concatenate(parts) if parts else np.zeros(0, _U64)), bound


def set_keys(grams: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """One hash for each set; equal sets share it."""
    sums = np.concatenate([np.zeros(1, _U64), np.cumsum(mix(grams), dtype=_U64)])
    return mix(sums[bound[1:]] - sums[bound[:-1]] + np.diff(bound).astype(_U64)).view(np.int64)


def parity_sketches(grams: np.ndarray, bound: np.ndarray) -> pa.Array:
    """For each set, whether the number of its n-grams in each of ``SKETCH_BITS`` cells is odd.
    Two sketches never differ in more bits than there are n-grams in only one of the sets."""
    texts = len(bound) - 1
    cell = (mix(grams ^ _U64(0x2545F4914F6CDD1D)) % _U64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(cell + np.repeat(np.arange(texts), np.diff(bound)) * SKETCH_BITS, minlength=texts * SKETCH_BITS) & 1
    ends = np.arange(texts + 1, dtype=np.int32) * (SKETCH_BITS // 8)
    packed = np.packbits(odd.astype(np.uint8))
    return pa.BinaryArray.from_buffers(pa.binary(), texts, [None, pa.py_buffer(ends), pa.py_buffer(packed)])


def index_entries(grams: np.ndarray, bound: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(entry, set number) for all index entries of the sets."""
    sizes = np.diff(bound)
    entries, owners = [], []
    own_band = band_of(sizes, percent)
    last_band = band_of(sizes * 100 // percent, percent)
    hashed = mix(grams ^ _U64(0x5851F42D4C957F2D))
    for band in range(int(own_band.min(initial=0)), int(last_band.max(initial=-1)) + 1):
        plan = allocation(band, percent)
        members = np.flatnonzero((own_band <= band) & (band <= last_band) & (sizes > 0))
        largest = np.minimum(sizes * 100 // percent, band_limits(percent)[band])
        spare = plan.segments - 1 - (100 - percent) * (sizes + largest) // (100 + percent)
        spare = np.zeros_like(sizes) if plan.deletions else spare
        for split in range(SPLITS):
            if not len(members):
                break
            count = sizes[members]
            at = np.arange(count.sum()) + np.repeat(bound[members] - (np.cumsum(count) - count), count)
            spread = mix(grams[at] + _U64(split * 0x632BE59B)) >> _U64(32)
            segment = ((spread * _U64(plan.segments)) >> _U64(32)).astype(np.int64)
            slot = segment + np.repeat(np.arange(len(members)), count) * plan.segments
            sums = np.zeros(len(members) * plan.segments, _U64)
            np.add.at(sums, slot, hashed[at])
            filled = np.bincount(slot, minlength=len(sums))
            small = (filled < plan.least).reshape(-1, plan.segments).sum(1)
            last = split == SPLITS - 1
            shown = np.flatnonzero((filled >= (1 if plan.deletions else plan.least)) | last)
            salt = _U64((band * SPLITS + split + 1) * 0x9E3779B9)
            label = mix((np.arange(plan.segments).astype(_U64) << _U64(1)) + (salt << _U64(20)))
            found, owner = mix(sums[shown] ^ label[shown % plan.segments]), shown // plan.segments
            if not (plan.deletions or last):
                order = np.lexsort((found, owner))
                found, owner = found[order], owner[order]
                end = np.searchsorted(owner, np.arange(len(members)), "right")
                needed = np.arange(len(owner)) < (end - np.maximum(spare[members] - small, 0))[owner]
                found, owner = found[needed], owner[needed]
            entries.append(found)
            owners.append(members[owner])
            if plan.deletions:
                lacking = np.flatnonzero((filled[slot] >= 2) | last)
                entries.append(mix((sums[slot] - hashed[at])[lacking] ^ label[segment[lacking]]))
                owners.append(members[slot[lacking] // plan.segments])
            members = members[small > spare[members]]
    if not entries:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(entries).view(np.int64), np.concatenate(owners)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set it is linked to, over any number of links."""
    n, sizes = len(sets), np.array([len(x) for x in sets])
    grams, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner = owner[shared]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = 4096
    for low in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return smallest_reachable(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))


def possibly_linked(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """As :func:`linked`, over all links that the sets' sizes and sketches don't rule out."""
    bits = np.unpackbits(sketches, axis=1).astype(np.float32)
    ones = bits.sum(1)
    apart = ones[:, None] + ones[None, :] - 2 * (bits @ bits.T)
    apart = np.maximum(apart, np.abs(sizes[:, None] - sizes[None, :]))
    return smallest_reachable(apart <= differences(sizes[:, None], sizes[None, :], percent))


def smallest_reachable(link: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    n = len(link)
    np.fill_diagonal(link, True)
    label = np.arange(n)
    while True:
        lower = np.where(link, label[None, :], n).min(1)
        if (lower == label).all():
            return label
        label = lower


def complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of the groups (first column) in them, from sorted rows."""
    held: list[pa.Table] = []
    for batch in batches:
        if batch.num_rows:
            table = pa.concat_tables([*held, pa.Table.from_batches([batch])])
            group = np.asarray(table.column(0))
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield table.slice(0, last)
            held = [table.slice(last)]
    yield from held


def ngram_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = WORDS,
    percent: int = PERCENT,
    block: int = BLOCK,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` (different n-word sequences of its
    text, A-Z taken as a-z) and ``component_id``, the smallest id that links lead to.

    Two documents link when the Jaccard index of their sets is at least ``percent``/100. A
    text of fewer than ``n`` words has one sequence, all its words; a null text and one
    without words have none and are linked with nothing. Rows that repeat an id each get
    their row; ids are integers, and a null id is never the smallest while another is there.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), fold=True):
                grams, bound = ngram_sets(words, n)
                ids = batch.column(0).slice(words.first, words.texts)
                columns = [ids, pa.array(set_keys(grams, bound)), pa.array(np.diff(bound)), parity_sketches(grams, bound)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "key", "n", "sketch"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are indexed once
        for batch in batches:
            for words in words_of(batch.column(0), fold=True):
                grams, bound = ngram_sets(words, n)
                keys = set_keys(grams, bound)
                fresh = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()], bool)
                grams = grams[np.repeat(fresh, np.diff(bound))]
                bound = np.concatenate([[0], np.cumsum(np.diff(bound)[fresh])])
                entry, owner = index_entries(grams, bound, percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entry), pa.array(keys[fresh][owner])], names=["entry", "key"]
                )

    sets = stored(source.mapInArrow(summaries, "id long, key long, n long, sketch binary"), "ngram-sets")
    by_entry = Window.partitionBy("entry").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = (
        source.select("text")
        .mapInArrow(entries, "entry long, key long")
        .select("entry", F.first("key").over(by_entry).alias("src"), F.col("key").alias("dst"))
        .where("src != dst")
    )
    shared = stored(shared, "ngram-shared-entries")
    links = _exact_links(source, sets, shared, n, percent, block)
    classes = sets.where("n > 0").groupBy("key").agg(F.min("id").alias("first_id"))
    joined = stored(connected_components(links).join(classes, F.col("node") == F.col("key")), "ngram-links")
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lowest = joined.join(lowest, "component").select("key", "component_id")
    return (
        sets.join(classes, "key", "left")
        .join(lowest, "key", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.when(F.col("n") == 0, F.col("id")).otherwise(F.coalesce("component_id", "first_id")).alias("component_id"),
        )
    )


def _key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap with a bit for each key, by its remainder. It has a fixed size; the more keys
    there are, the more others share their bits."""
    place = F.pmod("key", F.lit(KEY_BITS))
    words = keys.groupBy((place / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {KEY_BITS}) % 64 as int))")).alias("bits")
    )
    table, found = np.zeros(KEY_BITS // 64, np.int64), words.toArrow()
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return table.view(_U64)


def _paired_blocks(members: DataFrame, percent: int, block: int) -> DataFrame:
    """``members`` (key, n, family and others) with the ``groups`` in which each set is compared.

    A family of up to ``block`` sets is compared in one piece. A larger one is divided by
    size band and key into blocks of about half that size, and every two blocks that can
    hold a link are compared, each pair as a group of its own.
    """
    limits, kept = band_limits(percent), [c for c in members.columns if c != "family"]
    bands = F.array_size(F.filter(F.array(*[F.lit(int(x)) for x in limits]), lambda x: x < F.col("n")))
    members = members.withColumn("band", bands)
    counts = members.groupBy("family", "band").agg(F.count("*").alias("size"))
    plans = counts.groupBy("family").agg(
        F.sum("size").alias("total"),
        F.map_from_entries(
            F.collect_list(F.struct("band", F.ceil(F.col("size") / (block // 2)).cast("int").alias("parts")))
        ).alias("parts"),
    )
    part = F.pmod(F.xxhash64("key"), F.col("parts")[F.col("band")])

    def others(step: int):
        there = F.coalesce(F.col("parts")[F.col("band") + step], F.lit(0))
        return F.when(there > 0, F.sequence(F.lit(0), there - 1)).otherwise(F.array().cast("array<int>"))

    def pair(band, a, b):
        return F.xxhash64("family", band, a.cast("long"), b.cast("long"))

    groups = F.when(F.col("total") <= block, F.array(F.xxhash64("family"))).otherwise(
        F.concat(
            F.transform(others(0), lambda j: pair(2 * F.col("band"), F.least(part, j), F.greatest(part, j))),
            F.transform(others(1), lambda j: pair(2 * F.col("band") + 1, part, j)),
            F.transform(others(-1), lambda j: pair(2 * F.col("band") - 1, j, part)),
        )
    )
    return members.join(plans, "family").select(*kept, groups.alias("groups"))


def _links_in_groups(rows: DataFrame, label: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """(src, dst): the links that ``label`` finds among the sets of each group. ``rows`` have a
    key, the groups it is compared in, and the columns that ``label`` reads; it returns for
    each set the number of the first one that it hangs together with."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches):
            group, key = np.asarray(table.column("group")), np.asarray(table.column("key"))
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
            src, dst = [], []
            for a, b in zip(cuts, cuts[1:], strict=False):
                own, at = np.unique(key[a:b], return_index=True)
                if len(own) > 1:
                    first = label(table.slice(a, b - a).take(pa.array(at)))
                    moved = first != np.arange(len(own))
                    src.append(own[moved])
                    dst.append(own[first[moved]])
            if src:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], names=["src", "dst"]
                )

    others = [c for c in rows.columns if c not in ("groups", "key")]
    return (
        rows.select(F.explode("groups").alias("group"), "key", *others)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(compare, "src long, dst long")
    )


def _taken_apart(members: DataFrame, sets: DataFrame, shared: DataFrame, percent: int, block: int) -> DataFrame:
    """``members`` (key, n, family) with each family of more than ``block`` sets replaced by
    the smaller ones that sizes and sketches leave of it; sets that are left alone go.

    Linked sets share an index entry, so only those are compared that ``shared`` lists under
    the same one. Entries with the same sets are taken once."""
    totals = members.groupBy("family").agg(F.count("*").alias("total"))
    large = totals.where(F.col("total") > block).select("family")
    if large.isEmpty():
        return members
    crowded = stored(members.join(large, "family", "left_semi").select("key", "n"), "ngram-large-families")
    met = shared.join(crowded.select(F.col("key").alias("dst")), "dst", "left_semi")
    listed = stored(met.select("entry", F.explode(F.array("src", "dst")).alias("key")).distinct(), "ngram-listed")
    same = listed.groupBy("entry").agg(F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("key"))).alias("family"))
    met = listed.join(stored(same, "ngram-entry-members"), "entry").select("key", "family").distinct()
    sketches = sets.join(crowded, "key", "left_semi").groupBy("key").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    # Stored, so that each set gets its size and sketch once for all that it is compared in.
    pairs = _paired_blocks(stored(met.join(sketches, "key"), "ngram-sketches"), percent, SKETCH_BLOCK)

    def label(rows: pa.Table) -> np.ndarray:
        bits = np.stack([np.frombuffer(x.as_buffer(), np.uint8) for x in rows.column("sketch")])
        return possibly_linked(rows.column("n").to_numpy(), bits, percent)

    near = _links_in_groups(pairs, label)
    smaller = connected_components(near).select(F.col("node").alias("key"), F.col("component").alias("family"))
    smaller = smaller.join(crowded, "key").select("key", "n", "family")
    return stored(members.join(large, "family", "left_anti").select("key", "n", "family").unionByName(smaller), "ngram-smaller-families")


def _exact_links(
    source: DataFrame, sets: DataFrame, shared: DataFrame, n: int, percent: int, block: int
) -> DataFrame:
    """(src, dst): links between set keys that join all sets that are linked. ``shared`` has
    every index entry (entry, src, dst) of a set dst beside the entry's first set src."""
    families = connected_components(shared)
    first = sets.where("n > 0").groupBy("key").agg(F.first("n").alias("n"))
    members = families.join(first, F.col("node") == F.col("key")).select("key", "n", F.col("component").alias("family"))
    members = _taken_apart(stored(members, "ngram-families"), sets, shared, percent, block)
    wanted = _paired_blocks(members, percent, block).drop("n")
    bitmap = _key_bitmap(members)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for words in words_of(batch.column(0), fold=True):
                grams, bound = ngram_sets(words, n)
                keys = set_keys(grams, bound)
                place = keys % KEY_BITS
                listed = (bitmap[place // 64] >> (place % 64).astype(_U64)) & _U64(1) == 1
                listed[listed] = [not (k in seen or seen.add(k)) for k in keys[listed].tolist()]
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), words.texts, [None, pa.py_buffer(bound * 8), pa.py_buffer(grams.tobytes())]
                )
                columns = [pa.array(keys), binary.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "grams"]).filter(pa.array(listed))

    def label(rows: pa.Table) -> np.ndarray:
        return linked([np.frombuffer(x.as_buffer(), _U64) for x in rows.column("grams")], percent)

    contents_of_members = source.select("text").mapInArrow(contents, "key long, grams binary").join(wanted, "key")
    return _links_in_groups(contents_of_members, label)


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with the smallest id of their group, with all their columns; of rows
    that repeat both id and text, one stays. Rows without an id are told apart by their text
    and come after all others."""
    key = free_name(docs.columns, "row_key")
    by_text = F.xxhash64(text_col).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    keyed = docs.withColumn(key, F.coalesce(F.col(id_col).cast("long"), by_text))
    groups = ngram_groups(keyed, key, text_col, **options)
    marked = stored(groups.select(key, (F.col(key) == F.col("component_id")).alias("first")), "ngram-kept")
    first = marked.where("first").select(key)
    # Most documents stay. Only those that may have to go are shuffled with their texts.
    doubtful, certain = split_by_keys(keyed, key, marked.where("NOT first").select(key))
    kept = certain.unionByName(doubtful.join(first.distinct(), key, "left_semi"))
    kept = kept.dropDuplicates([key, text_col]) if first.count() > first.distinct().count() else kept
    return kept.select(*docs.columns)
