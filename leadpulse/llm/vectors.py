"""Near-duplicate embeddings by lattice hashing.

Vectors are projected at random to eight dimensions at a time and decoded to the
nearest point of the E8 lattice (Conway and Sloane, "Fast Quantizing and Decoding
Algorithms for Lattice Quantizers and Codes", 1982).  Lattice points are the cells of
a hash table; vectors that share a cell in one of several tables are compared by
cosine.  A vector lives in its own cell and also visits neighbouring cells.

Equal vectors are compared once.  Cells with many vectors are cut into blocks that are
compared block by block, so no task holds a whole cell.  A pair that meets in several
cells counts only in the first, which the vectors themselves tell; pairs are therefore
counted where they are found and never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.simhash import spanning_forest
from leadpulse.llm.tables import read, usable_vector
from leadpulse.operators.graph import connected_components
from leadpulse.session import ensure_checkpoint_dir

LEAST_COSINE = 0.93
TABLES = 10
SCALE = 0.45  # width of a projected unit vector, in lattice units
BLOCKS = 2  # lattice points that make up a cell
SEED = 7
BLOCK_ROWS = 256
PAIRS_AT_ONCE = 50_000


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates have an even sum (the lattice D8)."""
    near = np.round(x)
    off = x - near
    worst = np.argmax(np.abs(off), axis=-1)[..., None]
    other = np.take_along_axis(near, worst, -1) + np.where(np.take_along_axis(off, worst, -1) < 0, -1, 1)
    fixed = near.copy()
    np.put_along_axis(fixed, worst, other, -1)
    return np.where((near.sum(-1) % 2 == 0)[..., None], near, fixed)


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest E8 point and the nearest in the other half of the lattice, both doubled to integers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1))[..., None]
    return (2 * np.where(first, whole, half)).astype(np.int64), (2 * np.where(first, half, whole)).astype(np.int64)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Cell numbers (vector, table, own cell and then neighbours) of unit vectors."""
    n, size = vectors.shape
    directions = np.random.default_rng([SEED, size]).normal(size=(size, TABLES * BLOCKS * 8)) * SCALE
    x = np.zeros((n, TABLES * BLOCKS * 8))
    for d in range(size):  # a fixed order of additions: equal vectors get equal cells in any batch
        x += vectors[:, d, None] * directions[d]
    mix = np.random.default_rng(SEED).integers(1, 2**62, size=(TABLES, BLOCKS, 8)) | 1
    near, other = ((p * mix).sum(-1) for p in lattice_points(x.reshape(n, TABLES, BLOCKS, 8)))
    own = near.sum(-1)
    return np.stack([own, *(own - near[..., b] + other[..., b] for b in range(BLOCKS))], axis=-1)


def _meet_first(a: np.ndarray, b: np.ndarray, table: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Whether each pair, given by its vectors' cells, meets first in ``table`` and ``cell``."""
    none = np.iinfo(np.int64).max
    meet = np.minimum(np.where((b == a[..., :1]).any(-1), a[..., 0], none),
                      np.where((a == b[..., :1]).any(-1), b[..., 0], none))
    first = np.argmax(meet < none, axis=1)
    return (first == table) & (meet[np.arange(len(meet)), first] == cell)


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``block``, cut so that no block is split."""
    kept = []
    for b in batches:
        begins = np.flatnonzero(b.block.to_numpy() != b.block.iloc[-1]) if len(b) else []
        if len(begins):  # what stands before the last block is complete
            cut = begins[-1] + 1
            yield pd.concat([*kept, b[:cut]], ignore_index=True)
            kept = [b[cut:]]
        elif len(b):
            if kept and kept[0].block.iloc[-1] != b.block.iloc[0]:
                yield pd.concat(kept, ignore_index=True)
                kept = []
            kept.append(b)
    if kept:
        yield pd.concat(kept, ignore_index=True)


def _pairs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs to compare in whole blocks, a bounded number at a time."""
    block, part = rows.block.to_numpy(), rows.part.to_numpy()
    home, own = rows.home.to_numpy(), rows.own.to_numpy()
    ends = np.append(np.flatnonzero(block[1:] != block[:-1]) + 1, len(rows))
    behind = ends[np.searchsorted(ends, np.arange(len(rows)), side="right")] - np.arange(len(rows)) - 1
    total, lo = np.cumsum(behind), 0
    while lo < len(rows):
        done = total[lo] - behind[lo]
        hi = max(lo + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, side="right")))
        n = behind[lo:hi]
        i = np.repeat(np.arange(lo, hi), n)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        # Pairs within one part belong to the block that holds only this part.
        fair = (home[i] | home[j]) & ((part[i] != part[j]) | own[i])
        yield i[fair], j[fair]
        lo = hi


def _compare(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Per vector of whole blocks: rows linked with it here, and a vector it reaches."""
    x, node = _unit(rows.embedding), rows.node.to_numpy()
    table, cell, copies = rows.table.to_numpy(), rows.cell.to_numpy(), rows.copies.to_numpy()
    found_a, found_b, links = [], [], np.zeros(len(rows), np.int64)
    for i, j in _pairs(rows):
        close = (np.einsum("ij,ij->i", x[i], x[j]) >= least_cosine) & (node[i] != node[j])
        i, j = i[close], j[close]
        if not len(i):
            continue
        used, at = np.unique(np.concatenate([i, j]), return_inverse=True)
        c = cells(x[used])
        here = _meet_first(c[at[:len(i)]], c[at[len(i):]], table[i], cell[i])
        i, j = i[here], j[here]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        a, b = spanning_forest(node[i], node[j])
        found_a.append(a)
        found_b.append(b)
    some = links > 0
    none = np.zeros(0, np.int64)
    a, b = spanning_forest(np.concatenate([none, *found_a]), np.concatenate([none, *found_b]))
    return pd.concat([pd.DataFrame({"node": node[some], "links": links[some]}).groupby("node", as_index=False).sum()
                      .assign(reaches=lambda d: d.node), pd.DataFrame({"node": a, "links": 0, "reaches": b})])


def _unit(embeddings: pd.Series) -> np.ndarray:
    x = np.stack(embeddings.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def near_duplicates(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links among the ``embedding`` vectors that have the same ``label``.

    Returns, for each row, ``vec_id``, ``n_links`` (other rows at a cosine of at least
    ``least_cosine``), ``component_id`` (least ``vec_id`` that links reach, itself
    included) and ``kept`` (whether that is the row's own).  Rows without a ``vec_id`` or
    ``label`` and vectors that are null, empty, zero or hold null or non-finite numbers
    link with nothing, and neither do vectors of different lengths.  Repeated rows are rows
    of their own.

    Tables and cell width are set for cosines from 0.93 up: a pair at 0.93 is found with a
    probability of about 0.97, closer ones nearly always.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding", "label")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable_vector(F.col("embedding"))
    classes = (rows.where(usable).groupBy("label", "embedding")
               .agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for size, b in rows.groupby(rows.embedding.map(len), sort=False):
                c = cells(_unit(b.embedding))
                n, tables, ways = c.shape
                yield pd.DataFrame({
                    "size": size, "node": np.repeat(b.node.to_numpy(), tables * ways), "label": np.repeat(b.label.to_numpy(), tables * ways),
                    "table": np.tile(np.repeat(np.arange(tables), ways), n), "cell": c.ravel(),
                    "home": np.tile(np.arange(ways) == 0, n * tables)})

    label = classes.schema["label"].dataType.simpleString()
    entries = classes.select("node", "label", "embedding").mapInPandas(
        place, f"size int, node long, label {label}, table int, cell long, home boolean").checkpoint()
    key = ["label", "size", "table", "cell"]
    shared = (entries.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max("home").alias("lived_in"))
              .where((F.col("n") > 1) & F.col("lived_in"))
              .select(*key, F.ceil(F.col("n") / BLOCK_ROWS).alias("parts")).checkpoint())
    blocks = (entries.join(shared, key)
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("node", "table", "cell", "home", "part", (F.col("part") == F.col("other")).alias("own"),
                      F.xxhash64(*key, F.least("part", "other"), F.greatest("part", "other")).alias("block")))
    found = (blocks.join(classes.select("node", "embedding", "copies"), "node")
             .repartition("block").sortWithinPartitions("block")
             .mapInPandas(lambda batches: (_compare(b, least_cosine) for whole in _whole_blocks(batches)
                                           for _, b in whole.groupby(whole.embedding.map(len), sort=False)),
                          "node long, links long, reaches long").checkpoint())
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("node"), found.selectExpr("node as src", "reaches as dst"))
    whole = (classes.join(links, "node", "left").join(parts, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = whole.groupBy("component").agg(F.min("least").alias("component_id"))
    # Checkpointed, so that the next join can split a vector with very many copies.
    result = whole.join(least, "component").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id").checkpoint()
    linked = rows.where(usable).join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                       F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its number of links and its group of near-duplicates."""
    return near_duplicates(read(spark, base_dir, "embeddings"))
