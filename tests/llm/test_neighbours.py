"""Neighbours by collision counting against all cosines, and rows that take no part."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadpulse.llm import neighbours

KIND = "vec_id long, embedding array<float>, label int"


def nearest_by_all_cosines(rows, queries, k):
    """Plain answer: for each query the k best (score, id) over every other id."""
    out = {}
    for q, x in queries:
        x = np.array(x, float)
        near = sorted((-float(np.dot(x, y) / np.sqrt(np.dot(x, x)) / np.sqrt(np.dot(y, y))), i)
                      for i, y in ((i, np.array(v, float)) for i, v in rows) if i != q)
        out[q] = [(i, -s) for s, i in near[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_most_neighbours_are_found_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 1000)
    rng = np.random.default_rng(5)
    near = rng.normal(size=(40, 32)).repeat(10, axis=0) + rng.normal(scale=0.2, size=(400, 32))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.vstack([near, rng.normal(size=(2100, 32))]).astype(np.float32))]
    df = spark.createDataFrame(rows, KIND)
    queries = [r for r in rows if r[0] % 25 == 0]
    got = found(neighbours.nearest_neighbours(df, df.where(F.col("vec_id") % 25 == 0)))
    want = nearest_by_all_cosines([r[:2] for r in rows], [r[:2] for r in queries], 5)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.97 * 5 * len(want)
    cosine = {(q, i): s for q, x in want.items() for i, s in x}
    assert all(len(x) == 5 for x in got.values())
    assert all(s == pytest.approx(cosine[q, i], abs=1e-12) for q, x in got.items() for i, s in x if (q, i) in cosine)


def test_ties_go_to_smaller_ids_even_among_very_many_copies(spark):
    rows = [(i, [1.0, 2.0], 0) for i in range(300)] + [(1000, [1.0, 0.0], 0)]
    df = spark.createDataFrame(rows, KIND)
    got = found(neighbours.nearest_neighbours(df, df.where("vec_id in (2, 299, 1000)")))
    assert [i for i, _ in got[2]] == [0, 1, 3, 4, 5]
    assert [i for i, _ in got[299]] == [0, 1, 2, 3, 4]
    assert [i for i, _ in got[1000]] == [0, 1, 2, 3, 4]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.1], 1), (1, [2.0, 0.1], 1), (2, [1e30, 1e30], None), (3, None, 1), (4, [], 1),
            (5, [0.0, 0.0], 1), (6, [nan, 1.0], 1), (7, [inf, 1.0], 1), (8, [None, 1.0], 1), (None, [1.0, 0.0], 1),
            (9, [1.0, 0.0, 0.0], 1)]
    df = spark.createDataFrame(rows, KIND).withColumns({"rank": F.lit(1), "block": F.lit("x"), "size": F.lit(None)})
    got = found(neighbours.nearest_neighbours(df, df))
    assert {q: [i for i, _ in x] for q, x in got.items()} == {0: [1, 2], 1: [0, 2], 2: [1, 0]}  # fewer than five: all
    none = df.where("false")
    assert found(neighbours.nearest_neighbours(none, none)) == {}
    assert found(neighbours.nearest_neighbours(df, none)) == {}
    assert found(neighbours.nearest_neighbours(none, df)) == {}


def test_landed_embeddings(spark, sf_small):
    df = neighbours.embedding_neighbours(spark, sf_small)
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want = nearest_by_all_cosines(rows, [r for r in rows if r[0] % 50 == 0], 5)
    got = found(df)
    assert df.columns == ["query_id", "rank", "vec_id", "score"]
    assert sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) >= 0.9 * 5 * len(want)
