"""Connected components of a large undirected graph with DataFrame operations.

Implements the alternating large-star / small-star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which
converges in O(log^2 n) rounds.  Each round is two aggregations and two
joins over the edge list.  The edge list and the minima are checkpointed, so
the lineage stays short, each step reads its input once, and the joins see two
plain shuffles whose skewed partitions Spark can split when one node has a
large share of all edges.  At
convergence every component is a star around its least node, which becomes
the component label.  Node ids may be any orderable type (structs included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.session import ensure_checkpoint_dir


def _normalize(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Undirected edges as (a, b) with a < b, without self loops or repeats."""
    return (
        pairs.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the least node of u's closed neighbourhood."""
    both = _both_ways(e)
    m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")).checkpoint(eager=True)
    linked = both.where(F.col("v") > F.col("u")).join(m, "u").select("v", "m")
    return _normalize(linked, "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    lower = e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    m = lower.groupBy("u").agg(F.min("v").alias("m")).checkpoint(eager=True)
    linked = lower.join(m, "u").select("v", "m").unionByName(m.select(F.col("u").alias("v"), "m"))
    return _normalize(linked, "v", "m")


def _is_star_forest(e: DataFrame) -> bool:
    """True when every component is a star: no node is both a parent (``a``) and a
    child (``b``), and no child has two parents.  One aggregation, one small job."""
    roles = e.select(F.col("a").alias("n"), F.lit(1).alias("p"), F.lit(0).alias("c")).unionByName(
        e.select(F.col("b").alias("n"), F.lit(0).alias("p"), F.lit(1).alias("c")))
    bad = roles.groupBy("n").agg(F.max("p").alias("p"), F.sum("c").alias("c")).where(
        ((F.col("p") == 1) & (F.col("c") > 0)) | (F.col("c") > 1))
    return bad.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; component is the least node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type.  Stops as soon as the edges form a star forest: each star is then
    one component whose centre is its least node (edges are kept as ``a < b``).
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    e = _normalize(edges, "src", "dst").checkpoint(eager=True)
    while not _is_star_forest(e):
        e = _small_star(_large_star(e).checkpoint(eager=True)).checkpoint(eager=True)
    labels = e.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
