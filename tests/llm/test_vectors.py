"""Lattice hashing of embeddings against a comparison of all pairs."""

from __future__ import annotations

import itertools

import numpy as np

from leadpulse.llm import vectors as module
from leadpulse.llm.vectors import lattice_points, near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def test_nearest_lattice_point():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20, 8))
    near = lattice_points(x)[0] / 2
    axis = np.array(list(itertools.product([-1, 0, 1], repeat=8)))
    for v, p in zip(x, near, strict=True):
        around = np.concatenate([np.floor(v) + axis + 1, np.floor(v) + axis + 0.5])
        around = around[around.sum(1) % 2 == 0]
        assert np.isclose(((v - p) ** 2).sum(), ((around - v) ** 2).sum(1).min())


def near(rng, v, cosine):
    other = rng.normal(size=len(v))
    other -= other @ v * v / (v @ v)
    return cosine * v / np.linalg.norm(v) + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def test_links_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 16)
    monkeypatch.setattr(module, "PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(2)
    base = [rng.normal(size=64) for _ in range(150)]
    rows = [(v, k % 3) for k, v in enumerate(base)]
    rows += [(near(rng, base[k % 100], rng.uniform(0.9, 0.999)), k % 100 % 3) for k in range(250)]
    rows += [(base[0] * 2, 0)] * 5 + [(near(rng, base[1], 0.999), 1) for _ in range(60)]
    data = [(100 + i, [float(np.float32(x)) for x in v], label, "x") for i, (v, label) in enumerate(rows)]
    x = np.array([np.float32(d[1]) for d in data], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([d[2] for d in data])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(data, SCHEMA)).collect()}
    n = np.array([got[100 + i].n_links for i in range(len(x))])
    assert (n <= linked.sum(1)).all()
    assert n.sum() >= 0.97 * linked.sum()
    root = np.arange(len(x))
    for _ in range(20):
        root = np.minimum(root, np.where(linked, root, len(x)).min(1))
    same = [got[100 + i].component_id == 100 + r for i, r in enumerate(root)]
    assert np.mean(same) > 0.95
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors_link_with_nothing(spark):
    one = [1.0, 0.0, 2.0]
    data = [(1, one, 1, ""), (2, one, 1, ""), (2, one, 1, ""), (3, one, None, ""), (4, None, 1, ""), (5, [], 1, ""),
            (6, [0.0, 0.0, 0.0], 1, ""), (7, [1.0, None, 2.0], 1, ""), (8, [1.0, float("nan"), 2.0], 1, ""),
            (9, [float("inf"), 0.0, 0.0], 1, ""), (None, one, 1, ""), (10, one, 2, "")]
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in near_duplicates(df).collect()), key=str)
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, None, 10)]
    assert got == sorted([(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), *alone], key=str)
    assert near_duplicates(df.limit(0)).count() == 0


def test_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(7)
    data = []
    for i, size in enumerate((8, 64, 8, 64, 16)):
        v = np.random.default_rng(size).normal(size=size) + rng.normal(scale=0.01, size=size)
        data.append((i, v.tolist(), 1, ""))
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(spark.createDataFrame(data, SCHEMA)).collect()}
    assert got == {0: (1, 0), 1: (1, 1), 2: (1, 0), 3: (1, 1), 4: (0, 4)}
