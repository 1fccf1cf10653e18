"""Near-duplicate vectors by cosine, found through cells of the E8 lattice.

Every vector is turned by random rotations, and each table of the index takes three groups of
eight of the new coordinates to their nearest points of the lattice E8, the densest packing of
eight dimensions. The three points are the vector's cell. It is also entered in one neighbouring
cell, that of the point it was nearest to being assigned to instead. Vectors that share a cell
are candidates, and their cosine decides.

The vectors that share any cell with the smallest key of that cell form its group, so a vector
is sent once to each group instead of once to each cell. Groups are compared in blocks, and
only the number of links of each vector and one link that keeps it connected leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.llm.frames import stored
from chainmart.llm.ngram_join import complete_groups
from chainmart.llm.words import mix, range_hashes
from chainmart.operators.graph import connected_components

COSINE = 0.95
TABLES = 16
POINTS = 3
# Distance between lattice points, as a multiple of the vectors' mean coordinate.
SCALE = 2.0
BLOCK = 1024
ROWS = 4096

_U64 = np.uint64


def _even_points(x: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points with an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0) * (near.sum(-1, keepdims=True) % 2)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + step, -1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nearest, other, margin) for vectors of eight numbers: the nearest point of E8, the
    nearest point of its other half (whole or half numbers), and how much further that is."""
    whole, half = _even_points(x), _even_points(x - 0.5) + 0.5
    to_whole, to_half = ((x - whole) ** 2).sum(-1), ((x - half) ** 2).sum(-1)
    first = (to_whole <= to_half)[..., None]
    return np.where(first, whole, half), np.where(first, half, whole), np.abs(to_whole - to_half)


def cells(unit: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Hashes of the 2 x ``tables`` cells of each unit vector: its own and a neighbouring one."""
    size = unit.shape[1]
    width = max(size, 8 * POINTS)
    out = []
    for table in range(tables):
        turn = np.linalg.qr(np.random.default_rng(table).normal(size=(width, width)))[0][:size, : 8 * POINTS]
        own, other, margin = lattice_points((unit @ turn * (np.sqrt(size) / SCALE)).reshape(-1, POINTS, 8))
        beside = own.copy()
        swapped = np.arange(len(own)), margin.argmin(1)
        beside[swapped] = other[swapped]
        for points in (own, beside):
            numbers = (2 * points).astype(np.int64).reshape(-1).view(_U64)
            start = np.arange(len(unit)) * 8 * POINTS
            out.append(mix(range_hashes(numbers, start, start + 8 * POINTS) + _U64(table * 65_537 + size)))
    return np.stack(out, 1).view(np.int64)


def unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, unit vectors) for each length that the vectors have."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    sizes, start = vectors.value_lengths().to_numpy(), vectors.offsets.to_numpy()[:-1]
    values = vectors.values.to_numpy()
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        x = values[start[places][:, None] + np.arange(size)]
        x = x / np.abs(x).max(1)[:, None]  # squares stay in range
        yield places, x / np.sqrt((x * x).sum(1))[:, None]


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within each task (first column), each counted in the first group of both vectors.

    Columns: task, group, key, part, crossed (two parts are compared, not one with itself),
    copies, groups and vector.
    """
    for table in complete_groups(batches):
        task = np.asarray(table.column(0))
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
        out: list[list[np.ndarray]] = [[], [], []]
        for a, b in zip(cuts, cuts[1:], strict=False):
            rows = table.slice(a, b - a).combine_chunks().to_batches()[0]
            keys, first = np.unique(rows.column("key").to_numpy(), return_index=True)
            rows = rows.take(pa.array(first))
            group = rows.column("group")[0].as_py()
            part, copies = rows.column("part").to_numpy(), rows.column("copies").to_numpy()
            ((_, unit),) = unit_vectors(rows.column("vector"))
            link = unit @ unit.T >= cosine
            np.fill_diagonal(link, False)
            if rows.column("crossed")[0].as_py():
                link &= part[:, None] != part[None, :]
            groups = rows.column("groups")
            earlier = groups.flatten().to_numpy()
            member = np.repeat(np.arange(len(keys)), groups.value_lengths().to_numpy())
            member, earlier = member[earlier < group], earlier[earlier < group]
            order = np.argsort(earlier, kind="stable")
            for same in np.split(member[order], np.flatnonzero(np.diff(earlier[order])) + 1):
                link[np.ix_(same, same)] = False
            linked = np.flatnonzero(link.any(1))
            out[0].append(keys[linked])
            out[1].append(link[linked] @ copies)
            label = np.arange(len(keys))  # the smallest key that links lead to
            while True:
                lower = np.minimum(label, np.where(link, label[None, :], len(keys)).min(1, initial=len(keys)))
                if (lower == label).all():
                    break
                label = lower
            out[2].append(keys[label[linked]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=["key", "links", "root"])


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = COSINE,
    tables: int = TABLES,
    block: int = BLOCK,
) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, ``n_links`` (other rows at ``cosine`` or
    more, as far as found), ``component_id`` (smallest id that links lead to) and ``kept``
    (whether that is the row's own id).

    Of pairs just at the limit of 0.95, over nine in ten are found, and nearly all from 0.97 on.
    Vectors that are null, empty, all zero or hold a null or non-finite component link with
    nothing, nor do vectors of different length. Equal vectors are one to the index and linked
    with each other. Rows that repeat an id count one by one; a row without an id is in the
    component of the rows it links to, and is never kept.
    """
    number = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    usable = F.exists(vector_col, lambda x: x != 0) & F.forall(vector_col, number)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(F.coalesce(usable, F.lit(False)), F.xxhash64(vector_col)).alias("key"),
        F.col(vector_col).alias("vector"),
    )
    kind = rows.schema["vector"].dataType.simpleString()

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # only one copy of a vector leaves each task
        for batch in batches:
            fresh = [not (k in seen or seen.add(k)) for k in batch.column(0).to_pylist()]
            yield batch.filter(pa.array(fresh, pa.bool_()))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in different(batches):
            for low in range(0, batch.num_rows, ROWS):
                piece = batch.slice(low, ROWS)
                for places, unit in unit_vectors(piece.column(1)):
                    found = cells(unit, tables)
                    keys = np.repeat(piece.column(0).to_numpy()[places], found.shape[1])
                    yield pa.RecordBatch.from_arrays([pa.array(found.reshape(-1)), pa.array(keys)], names=["cell", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(batches, cosine)

    source = rows.where("key IS NOT NULL").select("key", "vector")
    by_cell = Window.partitionBy("cell").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = source.mapInArrow(index, "cell long, key long").select("key", F.first("key").over(by_cell).alias("group"))
    shared = stored(shared.where("key != group").distinct(), "lattice-groups")
    members = shared.unionByName(shared.select(F.col("group").alias("key"), "group").distinct())
    classes = rows.where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    classes = stored(classes, "lattice-classes")
    sizes = stored(members.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("parts")), "lattice-sizes")
    groups = members.groupBy("key").agg(F.collect_set("group").alias("groups")).join(classes, "key").drop("first_id")
    tasks = (
        source.mapInArrow(different, f"key long, vector {kind}")
        .join(stored(groups, "lattice-members"), "key")
        .withColumn("group", F.explode("groups"))
        .join(sizes, "group")
        .withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("task", F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")))
        .withColumn("crossed", F.col("part") != F.col("other"))
        .select("task", "group", "key", "part", "crossed", "copies", "groups", "vector")
    )
    found = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "key long, links long, root long")
    found = stored(found, "lattice-links")
    families = connected_components(found.where("key != root").select(F.col("key").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    linked = stored(links.join(families, F.col("node") == F.col("key")).drop("node").join(classes, "key"), "lattice-families")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(lowest, "component").select("key", "links", "component_id")
    result = stored(classes.join(linked, "key", "left"), "lattice-results")
    component = F.coalesce("component_id", "first_id", "id")
    return rows.drop("vector").join(result, "key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
