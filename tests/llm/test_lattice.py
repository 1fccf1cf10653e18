from __future__ import annotations

import numpy as np
import pytest

from chainmart.llm.lattice import lattice_points, near_duplicates


def brute_force(rows, cosine=0.95):
    usable = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i in range(len(rows))}
    for a in usable:
        for b in usable:
            if a != b and len(rows[a][1]) == len(rows[b][1]):
                x, y = np.array(rows[a][1]), np.array(rows[b][1])
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine:
                    links[a].add(b)
    root = {}
    for i in sorted(links, key=lambda i: rows[i][0]):
        todo = [i]
        while todo:
            if (k := todo.pop()) not in root:
                root[k] = rows[i][0]
                todo += links[k]
    return sorted((rows[i][0], len(links[i]), root[i], rows[i][0] == root[i]) for i in links)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    out = []
    for size in [1] * 40 + [2] * 20 + [5, 9, 60]:
        base = rng.normal(size=32)
        for _ in range(size):
            out.append((base * rng.uniform(0.1, 9) + rng.normal(size=32) * 0.04).tolist())
    out += [out[-1], out[-1], out[0], [x * 1e18 for x in out[1]]]
    out += [None, [], [0.0] * 32, [float("nan")] * 32, [None, *out[0][1:]], [float("inf"), *out[0][1:]], out[0][:31], [1.0], [-1.0], [2.0]]
    return [(int(i), v) for i, v in zip(rng.permutation(1000), out, strict=False)]


def test_links_equal_brute_force(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    expected = brute_force(rows)
    assert sum(n for _, n, _, _ in expected) > 3000
    assert sorted(map(tuple, near_duplicates(table).collect())) == expected
    # groups of more than a block are compared block by block
    assert sorted(map(tuple, near_duplicates(table, block=7).collect())) == expected


def test_pairs_at_the_limit_are_found(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    turn = rng.normal(size=base.shape)
    turn -= (turn * base).sum(1)[:, None] * base
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    near = 0.9501 * base + np.sqrt(1 - 0.9501**2) * turn
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]))]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert found.where("n_links = 1").count() / len(rows) > 0.9


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 8)) * 2
    own, other, margin = lattice_points(x)
    for points in (own, other):
        assert (points.sum(1) % 2 == 0).all() and ((points - points[:, :1]) % 1 == 0).all()
    steps = [np.eye(8)[i] * a + np.eye(8)[j] * b for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    steps += [np.array([1 - 2 * (k >> i & 1) for i in range(8)]) / 2 for k in range(256) if k.bit_count() % 2 == 0]
    assert len(steps) == 240
    distance = ((x - own) ** 2).sum(1)
    assert all((distance <= ((x - own - s) ** 2).sum(1) + 1e-9).all() for s in steps)
    assert np.allclose(((x - other) ** 2).sum(1) - distance, margin)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    rows = [(None, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [1.0, 2.0]), (None, [5.0, -1.0]), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = sorted(map(tuple, found.collect()), key=str)
    assert got == sorted([(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 0, None, False), (None, 0, None, False)], key=str)
