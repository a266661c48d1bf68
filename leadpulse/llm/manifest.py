"""Hash tree over a data set, with a proof for each row that it belongs to it.

Rows are the leaves (Merkle, "A Digital Signature Based on a Conventional Encryption
Function", CRYPTO 1987).  Each source has a tree of its own, and their roots are the
leaves of the tree of the whole data set.  A row's witness holds the digests that stand
beside it on the way up, so its place can be checked without reading any other row.

Witnesses are built while digests are appended in order (after Merkle tree "witnesses" that
are extended as leaves arrive): an open subtree keeps the partial witnesses of its leaves,
and when its last sibling is complete, the digests of the siblings are added to them.
Sources are cut into blocks whose size is a power of ``RUN``.  Blocks are completed side by
side, and their roots are in turn appended to the tree above.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.operators.ranking import positions_within_groups
from leadpulse.session import ensure_checkpoint_dir

RUN = 3  # consecutive digests that are hashed together
BLOCK_LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WHOLE, NO_SOURCE = "", "-"  # names of trees: that of the data set and that of rows without a source


class OpenTree:
    """A tree that digests are appended to; ``witnesses[i]`` lists (before, after) for leaf ``i``, from below."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: dict[int, list[tuple[str, range]]] = defaultdict(list)  # by level: digests and their leaves

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, digest: str, leaves: range) -> None:
        self.open[level].append((digest, leaves))
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Hash the open run of a level and extend the witnesses below it."""
        run = self.open.pop(level)
        digests = [d for d, _ in run]
        for k, (_, leaves) in enumerate(run):
            beside = "".join(digests[:k]), "".join(digests[k + 1:])
            for i in leaves:
                self.witnesses[i].append(beside)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def close(self, levels: int | None = None) -> str:
        """Complete what is open and return the root: after ``levels``, or as soon as one digest is left."""
        level = 0
        while True:
            top = max(self.open)
            if level == top and (level == levels or levels is None and len(self.open[level]) == 1):
                return self.open[level][0][0]
            if level in self.open:
                self._complete(level)
            level += 1


def _built(rows: pa.Table, levels: int) -> tuple[pa.Table, OpenTree, str]:
    """The rows of one block in order, their tree and its root."""
    rows, tree = rows.sort_by("position"), OpenTree()
    for digest in rows["digest"].to_pylist():
        tree.append(digest)
    # A first block that is not full is the only one of its tree.
    alone = rows["block"][0].as_py() == 0 and len(rows) < RUN**levels
    return rows, tree, tree.close(None if alone else levels)


def _with_witnesses(nodes: DataFrame, order: str) -> DataFrame:
    """``nodes`` (of ``tree``, with their ``digest``) with ``before``, ``after``, ``subroot`` and ``root``."""
    levels = BLOCK_LEVELS
    numbered = positions_within_groups(nodes, ["tree"], [F.col(order), F.col("digest")], kind="bigint").withColumn(
        "block", F.floor((F.col("position") - 1) / F.lit(RUN**levels)))

    def top(rows: pa.Table) -> pa.Table:
        rows, _, root = _built(rows, levels)
        return rows.slice(0, 1).select(["tree", "block"]).append_column("digest", pa.array([root]))

    tops = numbered.select("tree", "block", "position", "digest").groupBy("tree", "block").applyInArrow(
        top, "tree string, block long, digest string").checkpoint()
    given = ["before", "after", "subroot", "root"]
    if not tops.where(F.col("block") > 0).isEmpty():  # the blocks' roots are further digests of the same trees
        above = _with_witnesses(tops.withColumnRenamed("block", "at"), "at").select("tree", F.col("at").alias("block"), *given)
    elif not tops.where(F.col("tree") != WHOLE).isEmpty():  # every tree has its root: these make up the last tree
        roots = tops.select(F.lit(WHOLE).alias("tree"), F.col("tree").alias("at"), "digest")
        above = _with_witnesses(roots, "at").select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("block"),
                                                    "before", "after", F.col("digest").alias("subroot"), "root")
    else:
        none = F.array().cast("array<string>")
        above = tops.select("tree", "block", none.alias("before"), none.alias("after"), F.col("digest").alias("subroot"),
                            F.col("digest").alias("root"))

    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, tree, _ = _built(rows, levels)
        above = above.to_pylist()[0]
        for k, side in enumerate(("before", "after")):
            rows = rows.append_column(side, pa.array([[w[k] for w in own] + above[side] for own in tree.witnesses],
                                                     pa.list_(pa.string())))
        for name in ("subroot", "root"):
            rows = rows.append_column(name, pa.array([above[name]] * len(rows)))
        return rows

    kind = T.StructType([*numbered.schema, *above.select(*given).schema])
    return numbered.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(extend, kind).drop(
        "position", "block")


def row_digest(*values: Column) -> Column:
    """SHA-256 (hexadecimal) of values, each written as its length in bytes, a colon and itself; ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in texts]), 256)


def with_proofs(rows: DataFrame) -> DataFrame:
    """The manifest: ``rows`` with the ``root`` of all, that of their source (``subroot``) and a ``witness``.

    ``rows`` has ``source``, ``doc_id`` and ``digest``.  A source's digests follow each other by
    ``doc_id``, null first; rows with the same id by digest.  Rows without a source have a tree
    of their own, the first.  ``witness`` lists on each level what stands ``before`` and
    ``after`` the row's branch; it is empty for the only row of all.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit(NO_SOURCE)))
    return _with_witnesses(named, "doc_id").withColumn("witness", F.arrays_zip("before", "after")).drop("tree", "before", "after")


def folded(digest: Column, witness: Column) -> Column:
    """The root that a row's digest leads to with its witness."""
    return F.aggregate(witness, digest, lambda d, beside: F.sha2(F.concat(beside.before, d, beside.after), 256))


def checked_documents(docs: DataFrame) -> DataFrame:
    """The manifest of ``docs``, and whether the proofs hold for a copy of their texts, column ``copy``.

    Columns: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the witness),
    ``folded_root`` (what the copy leads to) and ``verified`` (whether that is ``root``).
    """
    copied = row_digest(*[F.col("copy" if c == "text" else c) for c in FIELDS])
    leaves = docs.select("doc_id", "source", row_digest(*map(F.col, FIELDS)).alias("digest"),
                         F.when(~F.col("copy").eqNullSafe(F.col("text")), copied).alias("copied"))
    root = folded(F.coalesce("copied", "digest"), F.col("witness"))
    proof = F.sha2(F.array_join(F.transform("witness", lambda beside: F.concat(beside.before, beside.after)), ""), 256)
    return with_proofs(leaves).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof.alias("proof_sha256"),
        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
