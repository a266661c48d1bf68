"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in a few bits are found exactly with vantage-point trees
(Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General
Metric Spaces", SODA 1993).  A tree over a small sample cuts the space of all
fingerprints into shards by Hamming distance from its vantage points.  Each distinct
fingerprint lives in one shard and also visits those that the triangle inequality
cannot rule out.  Inside a shard the same splitting goes on until blocks are small
enough to compare directly.

Copies share a fingerprint and are reduced to one row before anything is compared.  A
shard returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.tables import read
from leadpulse.operators.graph import connected_components
from leadpulse.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SHARD = 16_384  # fingerprints that live in a shard, about
SAMPLED = 256  # one fingerprint in so many shapes the tree,
MOST_SAMPLED = 100_000  # or fewer, so that about this many do at most
LEAST_IN_LEAF = 8  # of the sample
BLOCK = 1024  # fingerprints compared directly
SEED = 42


def simhash(text: str, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text, as an unsigned number."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    digest, joined, k = xxhash.xxh64_intdigest, b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = np.append(0, ends[:-1])[:len(words) - k + 1].tolist()
    ends = (ends[k - 1:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for lo in range(0, len(begins), 65_536):
        part = slice(lo, lo + 65_536)
        h = np.array([digest(joined[a:b], SEED) for a, b in zip(begins[part], ends[part], strict=True)], dtype="<u8")
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(begins), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit number; texts without words get 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t or "", shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _vantage(points: np.ndarray, bits: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that split ``points`` evenly with few near the border."""
    best, choice = 0.9, None
    for v in points[:: max(1, len(points) // 8)][:8]:
        near = np.cumsum(np.bincount(_distance(points, v), minlength=65)) / len(points)  # share within each radius
        border = near - np.append(np.zeros(bits), near[:-bits]) if bits else 0 * near
        cost = np.maximum(near, 1 - near) + border
        cost[(near < 0.1) | (near > 0.9)] = np.inf
        r = int(np.argmin(cost))
        if cost[r] < best or choice is None and np.isfinite(cost[r]):
            best, choice = cost[r], (v, r)
    return choice


def _split(node: tuple[np.uint64, int], points: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """Where points go: (inside, outside) masks of those at home, then of those that visit.

    Of a pair that the border parts, the inner point visits the outer side.
    """
    d = _distance(points, node[0]).astype(int)
    inside = d <= node[1]
    return (home & inside, home & ~inside, ~home & (d <= node[1] + bits),
            (~home & (d > node[1] - bits)) | (home & inside & (d > node[1] - bits)))


def _tree(sample: np.ndarray, leaf: int, bits: int) -> list:
    """Nested ``[vantage, left, right]``; a leaf is an empty list."""
    if len(sample) <= leaf or (node := _vantage(sample, bits)) is None:
        return []
    inside = _distance(sample, node[0]) <= node[1]
    return [node, _tree(sample[inside], leaf, bits), _tree(sample[~inside], leaf, bits)]


def _routes(tree: list, points: np.ndarray, home: np.ndarray, bits: int, shard: int = 1) -> Iterator[tuple]:
    """(shard, points, home) for each leaf that points live in or visit."""
    if not len(points):
        return
    if not tree:
        yield shard, points, home
        return
    node, left, right = tree
    live_in, live_out, visit_in, visit_out = _split(node, points, home, bits)
    for k, branch, live, visit in ((0, left, live_in, visit_in), (1, right, live_out, visit_out)):
        both = np.concatenate([points[live], points[visit]])
        at_home = np.arange(len(both)) < live.sum()
        yield from _routes(branch, both, at_home, bits, 2 * shard + k)


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (a, b) as one link from each point to the least point it reaches."""
    points, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(points))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(points))
    return points[moved], points[root[moved]]


def _links(points: np.ndarray, home: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between points at home, and between those and visitors."""
    live = points[home]
    if not len(live):
        return
    if len(live) > BLOCK and (node := _vantage(live, bits)) is not None:
        for _, p, h in _routes([node, [], []], points, home, bits):
            yield from _links(p, h, bits)
        return
    for lo in range(0, len(live), BLOCK):
        some = live[lo:lo + BLOCK]
        for other in range(0, len(points), BLOCK):
            them = points[other:other + BLOCK]
            i, j = np.nonzero(_distance(some[:, None], them[None, :]) <= bits)
            apart = some[i] != them[j]
            if apart.any():
                yield spanning_forest(some[i[apart]], them[j[apart]])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) that join all ``fingerprint`` values up to ``max_bits`` bits apart.

    ``prints`` holds distinct values.  The links connect exactly what all close pairs
    would connect, with about one link for each fingerprint and shard.
    """
    one_in = max(SAMPLED, prints.count() // MOST_SAMPLED)
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(one_in)) == 0).collect()
    points = np.sort(np.array([r.fingerprint for r in sample], np.int64)).view(np.uint64)
    tree = _tree(points, max(LEAST_IN_LEAF, SHARD // one_in), max_bits)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            p = b.fingerprint.to_numpy().view(np.uint64)
            for shard, some, home in _routes(tree, p, np.ones(len(p), bool), max_bits):
                yield pd.DataFrame({"shard": shard, "fingerprint": some.view(np.int64), "home": home})

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        found = list(_links(shard.fingerprint.to_numpy().view(np.uint64), shard.home.to_numpy(), max_bits))
        empty = np.zeros(0, np.uint64)
        a, b = (np.concatenate([empty, *x]) for x in (zip(*found, strict=True) if found else ([], [])))
        a, b = spanning_forest(a, b)
        return pd.DataFrame({"src": a.view(np.int64), "dst": b.view(np.int64)})

    return (prints.mapInPandas(route, "shard long, fingerprint long, home boolean")
            .groupBy("shard").applyInPandas(compare, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links of at most ``max_bits`` differing
    bits reach.  Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows are kept.  A row without a ``doc_id`` joins its component, whose id is
    null only if no member has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    links = fingerprint_links(prints.select("fingerprint"), max_bits).checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("node"))
    parts = connected_components(linked, links).withColumnRenamed("node", "fingerprint")
    whole = prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = whole.groupBy("component").agg(F.min("least").alias("component_id"))
    # Checkpointed, so that the next join can split a fingerprint with very many copies.
    ids = whole.join(least, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicates(read(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the least id.

    Rows that repeat a ``doc_id`` are one document, of which one row stays.  Rows without a
    ``doc_id`` stay, but for repeats of the same text.
    """
    stay = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    known = docs.where(F.col("doc_id").isNotNull()).join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where(F.col("doc_id").isNull()).dropDuplicates(["text"])).select(docs.columns)
