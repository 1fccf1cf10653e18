"""A prefix tree of conversations: which openings they share, and what storing each once saves.

A conversation is a path of turns. Each task reads conversations in batches and enters a batch
in a z-fast trie: a compacted trie whose nodes are found by a hash table, each under the hash of
the beginning whose depth has the most trailing zero bits among the depths of its edge. So the
node where a conversation leaves the trie is found by a binary search over depths, however long
the shared beginning is. The edges are then expanded into one row for each depth, and Spark
merges the equal nodes of all batches. Only fingerprints travel: texts stay in the first scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.frames import stored
from chainmart.llm.ngram_join import complete_groups
from chainmart.llm.words import range_hashes

# Fingerprint of the empty beginning, shared by all conversations.
ROOT = 0
WORD = r"[^\x20\x09-\x0D]+"
# Ids that are joined to one piece of text before the digest of a node's ids is taken.
IDS = 10_000

_U64 = np.uint64


def fattest(low: int, high: int) -> int:
    """The number in (low, high] with the most trailing zero bits."""
    return high & -1 << ((low ^ high).bit_length() - 1)


@dataclass
class Node:
    """The conversations that share the depths ``low`` + 1 to ``high``; ``path`` and ``words``
    are those of one of them, ``ends`` counts those that end here."""

    low: int
    high: int
    path: list[int]
    words: list[int]
    first: int
    ends: int = 0
    below: dict[int, Node] = field(default_factory=dict)


class ZFastTrie:
    """Paths of fingerprints; ``path[d]`` stands for the beginning of depth ``d``."""

    def __init__(self, root: int = ROOT):
        self.root = Node(-1, 0, [root], [0], 0)
        self.handles: dict[int, Node] = {root: self.root}

    def exit_node(self, path: list[int]) -> Node:
        """The deepest node on whose edge ``path`` runs, wholly or in part."""
        low, high, found = 0, len(path) - 1, self.root
        while low < high:
            depth = fattest(low, high)
            node = self.handles.get(path[depth])
            if node is None:
                high = depth - 1
            elif node.high >= len(path) or node.path[node.high] != path[node.high]:
                return node
            else:
                low, found = node.high, node
        # An edge that is left before the depth of its handle hangs below the last node found.
        return found.below.get(path[found.high + 1], found) if found.high + 1 < len(path) else found

    def _hang(self, node: Node) -> None:
        self.handles[node.path[fattest(node.low, node.high)]] = node

    def insert(self, path: list[int], words: list[int], conv_id: int) -> None:
        """Add one conversation, splitting the edge that it leaves or ends on."""
        node = self.exit_node(path)
        low, high = max(node.low, 0), min(node.high, len(path) - 1)
        while low < high:  # the last depth at which both are equal
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        if low < node.high:
            lower = Node(low, node.high, node.path, node.words, node.first, node.ends, node.below)
            del self.handles[node.path[fattest(node.low, node.high)]]
            node.high, node.ends, node.below = low, 0, {node.path[low + 1]: lower}
            self._hang(node)
            self._hang(lower)
        if low < len(path) - 1:
            upper, node = node, Node(low, len(path) - 1, path, words, conv_id)
            upper.below[path[low + 1]] = node
            self._hang(node)
        node.ends += 1
        node.first = min(node.first, conv_id) if node.ends > 1 else conv_id

    def edges(self) -> Iterator[tuple[Node, int, int]]:
        """(node, number of conversations through it, the smallest id of them), deepest first."""
        order = [self.root]
        for node in order:
            order.extend(node.below.values())
        through: dict[int, tuple[int, int]] = {}
        for node in reversed(order):
            parts = [through.pop(id(x)) for x in node.below.values()]
            parts += [(node.ends, node.first)] if node.ends else []
            through[id(node)] = sum(n for n, _ in parts), min((i for _, i in parts), default=0)
            yield node, *through[id(node)]


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted turns: the fingerprints of its beginnings."""
    for table in complete_groups(batches):
        conv, turn, words = (np.asarray(table.column(i)) for i in range(3))
        real = ~np.asarray(table.column("absent"))
        cuts = np.concatenate([[0], np.flatnonzero(conv[1:] != conv[:-1]) + 1, [len(conv)]])
        start = np.repeat(cuts[:-1], np.diff(cuts))
        prefix = range_hashes(turn.view(_U64), start, np.arange(len(conv)) + 1).view(np.int64)
        kept = np.concatenate([[0], np.cumsum(real)])[cuts]
        columns = [pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(x[real])) for x in (prefix, words)]
        yield pa.RecordBatch.from_arrays([pa.array(conv[cuts[:-1]]), *columns], names=["conv_id", "path", "words"])


NODES = pa.schema(
    [(name, pa.int64()) for name in ("node", "depth", "n_convs", "conv_id", "words")] + [("up", pa.list_(pa.int64()))]
)


def _expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each batch's trie, one for each depth of an edge. ``up`` lists the nodes 1,
    2, 4, ... steps above."""
    for batch in batches:
        if batch.num_rows:
            trie = ZFastTrie()
            for conv_id, path, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                trie.insert([ROOT, *path], [0, *words], conv_id)
            columns: list[list] = [[] for _ in NODES]
            for node, n, first in trie.edges():
                for d in range(node.low + 1, node.high + 1):
                    up = [node.path[d - (1 << k)] for k in range(d.bit_length())]
                    for column, value in zip(columns, (node.path[d], d, n, first, node.words[d], up), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES, strict=True)], schema=NODES)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids that end at one node, each as one comma-joined text."""
    for batch in batches:
        end, ids = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        cuts = np.flatnonzero((end[1:] != end[:-1]) | (np.arange(1, len(end)) % IDS == 0)) + 1
        cuts = [0, *cuts.tolist(), len(end)] if ids else [0]
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(end[cuts[:-1]]), pa.array([ids[a] for a in cuts[:-1]], pa.int64()), pa.array(texts, pa.string())],
            names=["node", "first", "ids"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted texts, joined by commas; one text is held at a time."""

    def row(node: int, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    current = digest = None
    for batch in batches:
        for node, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if node == current:
                digest.update(b",")
            else:
                if digest:
                    yield row(current, digest)
                current, digest = node, hashlib.sha256()
            digest.update(text.encode())
    if digest:
        yield row(current, digest)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (conv_id, turn, role,
    text), from the empty one (depth 0) on.

    A conversation's turns are taken in order of ``turn``, null first; equal numbers are put in
    an order of their own that depends on their contents only, and repeated rows are turns of
    their own. A null role or text is an empty one. ``conversations`` (conv_id) may name further
    conversations, which have no turns. Rows without a conv_id are left out.

    ``conv_id`` is the smallest id of the ``n_convs`` conversations that begin so, its members,
    and with ``depth`` it is the key. ``parent_conv_id`` is that of the beginning one turn
    shorter; ``n_children`` and ``n_leaves`` count beginnings one turn longer, and those below
    (itself included) that nothing continues. ``saved_tokens`` is the number of words that
    needn't be stored again if each turn below is stored once. ``ends_sha256`` is the digest of
    the ids, in ascending order and joined by commas, of the members that have no more turns.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.xxhash64(F.coalesce("role", F.lit("")), text).alias("print"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.lit(False).alias("absent"),
        "turn",
    )
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("absent"))
        rows = rows.unionByName(
            ids.select("*", F.lit(0).cast("long").alias("print"), F.lit(0).cast("long").alias("words"), F.lit(None).alias("turn"))
        )
    in_order = ["conv_id", "absent", F.asc_nulls_first("turn"), "print"]
    paths = (
        rows.where("conv_id IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions(*in_order)
        .select("conv_id", "print", "words", "absent")
        .mapInArrow(_paths, "conv_id long, path array<long>, words array<long>")
    )
    paths = stored(paths, "conversation-paths")
    kinds = "node long, depth long, n_convs long, conv_id long, words long, up array<long>"
    merged = paths.mapInArrow(_expanded, kinds).groupBy("node").agg(
        F.min("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.min("words").alias("words"),
        F.first("up").alias("up"),
    )
    nodes = stored(merged, "conversation-nodes")
    parent = F.get("up", F.lit(0))
    children = nodes.groupBy(parent.alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = (
        nodes.join(children, "node", "left")
        .join(parents, parent == F.col("parent"), "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words"))
        .drop("parent", "words")
    )
    # Sums over everything below: each round doubles the number of depths that they cover.
    reach, deepest = 0, nodes.agg(F.max("depth")).first()[0] or 0
    while 1 << reach <= deepest:
        tree = stored(tree, "conversation-sums")
        lower = tree.groupBy(F.get("up", F.lit(reach)).alias("node")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens")
        )
        tree = (
            tree.join(lower, "node", "left")
            .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)))
            .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0)))
            .drop("more_leaves", "more_tokens")
        )
        reach += 1
    ends = paths.select(F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT)).alias("node"), "conv_id")
    digests = (
        ends.repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(_joined_ids, "node long, first long, ids string")
        .repartition("node")
        .sortWithinPartitions("node", "first")
        .mapInArrow(_digests, "node long, ends_sha256 string")
    )
    return tree.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
