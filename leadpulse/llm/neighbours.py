"""Nearest neighbours of query vectors by counting hash collisions.

Every vector is projected on a number of random directions, each of which keeps its
values in one sorted array.  A query opens a window around its own value in every array
and widens all of them step by step, which stands for hashing again with wider cells
(Gan, Feng, Fang and Ng, "Locality-Sensitive Hashing Scheme Based on Dynamic Collision
Counting", SIGMOD 2012; Huang et al., "Query-Aware Locality-Sensitive Hashing for
Approximate Nearest Neighbor Search", VLDB 2015).  A vector that stands in enough of the
windows is verified by its exact cosine.  A query ends when its windows are so wide that
anything nearer than what it has found would nearly surely have been verified.

The vectors are dealt out over blocks of a bounded size, and each block answers all
queries, which are streamed past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadpulse.llm.tables import read, usable_vector

NEAREST = 5
QUERY_EVERY = 50  # of the landed embeddings, those whose id this divides are the queries
PROJECTIONS = 64
COLLISIONS = 0.5  # share of the windows that a vector must stand in to be verified
# With windows this many times as wide (to each side) as a vector's distance, it stands in a share of 0.64 of them
# on average, and in less than ``COLLISIONS`` of them with a probability of about 0.01.
SURE = 0.92
FIRST_WIDTH, WIDER = 0.1, 2.0
BLOCK_ROWS = 32_768
SEED = 13


def _scaled(x: np.ndarray) -> np.ndarray:
    """``x`` with each row multiplied by a power of two, so that squares neither overflow nor vanish."""
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])


class CollisionIndex:
    """The vectors of one block, sorted along each direction.

    Of equal vectors only those with the ``nearest`` + 1 least ids are kept: a query, which
    may be one of them, prefers these to the others.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nearest: int):
        vectors = _scaled(vectors)
        same = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((ids, same))
        new = np.ones(len(ids), bool)
        new[1:] = (same[order][1:] != same[order][:-1]) | (ids[order][1:] != ids[order][:-1])  # repeated rows count once
        order = order[new]
        begins = np.flatnonzero(np.append(True, same[order][1:] != same[order][:-1]))
        place = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
        kept = order[place <= nearest]
        self.nearest, self.ids, self.vectors = nearest, ids[kept], vectors[kept]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.directions = np.random.default_rng([SEED, vectors.shape[1]]).normal(size=(PROJECTIONS, vectors.shape[1]))
        values = self.directions @ (self.vectors / self.norms[:, None]).T
        self.order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, self.order, axis=1)

    def search(self, query_id: int, query: np.ndarray) -> list[tuple[int, float]]:
        """(id, cosine) of the nearest vectors that have another id, nearest first."""
        query = _scaled(query[None])[0]
        norm = np.sqrt((query * query).sum())
        centre = self.directions @ (query / norm)
        counts, waiting = np.zeros(len(self.ids), np.int64), self.ids != query_id
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre, strict=True)])
        best: list[tuple[int, float]] = []
        width, everything = FIRST_WIDTH, False
        while not everything:
            ends = np.array([np.searchsorted(v, (c - width, c + width)) for v, c in zip(self.values, centre, strict=True)])
            wider_low, wider_high = np.minimum(low, ends[:, 0]), np.maximum(high, ends[:, 1])
            entered = [o[a:b] for o, *sides in zip(self.order, wider_low, low, high, wider_high, strict=True)
                       for a, b in (sides[:2], sides[2:])]
            counts += np.bincount(np.concatenate(entered), minlength=len(counts))
            low, high = wider_low, wider_high
            everything = bool((high - low == len(self.ids)).all())
            new = np.flatnonzero(waiting & (counts >= COLLISIONS * PROJECTIONS))
            waiting[new] = False
            cosines = (self.vectors[new] * query).sum(axis=1) / (self.norms[new] * norm)
            best = self._first(best, self.ids[new], cosines)
            enough = SURE * np.sqrt(max(0.0, 2 - 2 * best[-1][1])) if len(best) == self.nearest else np.inf
            if enough <= width:
                break
            width = min(width * WIDER, enough)
        return best

    def _first(self, best: list[tuple[int, float]], ids: np.ndarray, cosines: np.ndarray) -> list[tuple[int, float]]:
        """The nearest of ``best`` and the new ones, each id once."""
        ids = np.concatenate([np.array([i for i, _ in best], np.int64), ids])
        cosines = np.concatenate([np.array([c for _, c in best]), cosines])
        first: dict[int, float] = {}
        for k in np.lexsort((ids, -cosines)).tolist():
            first.setdefault(int(ids[k]), float(cosines[k]))
            if len(first) == self.nearest:
                break
        return list(first.items())


def _answers(batches: Iterator[pd.DataFrame], nearest: int) -> Iterator[pd.DataFrame]:
    """Answers of each block, for rows sorted by block with its vectors before the queries."""
    block, held, index = None, [], None
    for b in batches:
        for key, rows in b.groupby(["size", "block", "asks"], sort=False):
            if key[:2] != block:
                block, held, index = key[:2], [], None
            vectors = np.stack(rows.embedding.to_numpy()).astype(float)
            if not key[2]:
                held.append((rows.vec_id.to_numpy(), vectors))
                continue
            if held:
                index, held = CollisionIndex(*map(np.concatenate, zip(*held, strict=True)), nearest), []
            if index is not None:
                found = [(q, i, c) for q, v in zip(rows.vec_id.tolist(), vectors, strict=True) for i, c in index.search(q, v)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` to each row of ``queries`` by cosine.

    Both have a whole number ``vec_id`` and an ``embedding``.  Returns ``query_id``, ``rank``
    (from 1; ties go to the smaller ``vec_id``), ``vec_id`` and ``score``, the cosine in double
    precision.  A query is not compared with rows of its own id, nor with vectors of another
    length.  Rows that repeat an id count once, with the nearest of their vectors.  Rows
    without an id and vectors that are null, empty, zero or hold null or non-finite numbers
    take no part.  Each of the nearest is found with a probability of about 0.99.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("vec_id").isNotNull() & usable_vector(F.col("embedding")))
        return rows.select(F.size("embedding").alias("size"), F.col("vec_id").cast("long").alias("vec_id"), "embedding")

    stored = usable(vectors)
    blocks = stored.count() // BLOCK_ROWS + 1
    stored = stored.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"))
    asked = usable(queries).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                                   F.lit(True).alias("asks"))
    found = (stored.unionByName(asked).repartition("size", "block").sortWithinPartitions("size", "block", "asks")
             .mapInPandas(lambda batches: _answers(batches, nearest), "query_id long, vec_id long, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")  # at most ``nearest`` rows a block
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest embeddings to every one whose id is a multiple of ``QUERY_EVERY``."""
    vectors = read(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
