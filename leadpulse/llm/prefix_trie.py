"""What conversations have in common from their beginning on, as a tree of turns.

A node stands for all conversations that begin with the same turns.  What they share has to
be processed once only, so the tree tells how much a cache of beginnings saves.

Conversations are sorted by their turns and cut into shards.  In a shard every pair of a
position and a turn has a bitmap of the conversations that have it there (vertical bitmaps,
as in Ayres, Flannick, Gehrke and Yiu, "Sequential Pattern Mining Using a Bitmap
Representation", KDD 2002).  Going down the tree, a node's bitmap intersected with that of a
next turn is the child's.  Only nodes whose conversations may go on outside the shard are
left open; they are few, and are put together and summed up afterwards.

Long conversations are cut into stretches of ``STRETCH`` turns.  A stretch begins at the node
that the turns before it lead to, which their combined digests name.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadpulse.operators.ranking import positions_within_groups
from leadpulse.session import ensure_checkpoint_dir

STRETCH = 64
SHARD = 4096  # conversations, or stretches of them, in one index
WORD = r"[^\x20\x09-\x0D]+"
ROOT = "0" * 32

NODE = ("key string, parent string, depth long, conv_id long, n long, words long, children long, leaves long, saved long, "
        "open boolean, ends string, first long, parent_conv_id long")


@dataclass
class Node:
    """Conversations of one shard that begin alike; ``children``, ``leaves`` and ``saved`` count closed children only."""

    key: str
    parent: str | None
    depth: int
    conv_id: int | None = None
    n: int = 0
    words: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    open: bool = False
    ends: str = ""  # ids of those that end here, or their digest if the node is closed
    first: int | None = None
    parent_conv_id: int | None = None


class ShardIndex:
    """Vertical bitmaps over the rows of one shard, which are sorted by stretch, node and turns."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.last = rows.conv_id.tolist(), rows["last"].tolist()
        self.marks, self.words = list(map(list, rows.marks)), list(map(list, rows.words))
        self.heads = list(zip(rows.start.tolist(), rows["head"].tolist(), strict=True))
        self.postings: dict[str, int] = defaultdict(int)  # a mark stands for a position and the turn there
        self.lengths: dict[int, int] = defaultdict(int)
        # Rows whose node may have members elsewhere: at the shard's ends, and those that go on in another stretch.
        self.elsewhere = 1 | 1 << len(self.ids) - 1
        for i, marks in enumerate(self.marks):
            self.lengths[len(marks)] |= 1 << i
            for m in marks:
                self.postings[m] |= 1 << i
            if not self.last[i]:
                self.elsewhere |= 1 << i
        self.nodes: list[Node] = []

    def build(self) -> list[Node]:
        at = 0
        while at < len(self.ids):
            end = at
            while end < len(self.ids) and self.heads[end] == self.heads[at]:
                end += 1
            start, head = self.heads[at]
            top = Node(head, None, start, open=True)
            self._grow(top, (1 << end) - (1 << at), 0)
            if start:  # its members are counted in the stretch before
                top.conv_id, top.n = None, 0
            at = end
        return self.nodes

    def _grow(self, node: Node, members: int, level: int) -> None:
        """Fill in ``node`` and all nodes below it, ``level`` turns into the stretch."""
        node.n, node.open = members.bit_count(), node.open or bool(members & self.elsewhere)
        over = members & self.lengths[level]
        here = [i for i in _bits(over)]
        ends = [self.ids[i] for i in here if self.last[i]] if level or not node.depth else []
        least, rest, below = [self.ids[i] for i in here], members ^ over, []
        while rest:
            i = (rest & -rest).bit_length() - 1
            mark = self.marks[i][level]
            shared = members & self.postings[mark]
            rest &= ~shared
            child = Node(f"{int(node.key, 16) ^ int(mark, 16):032x}", node.key, node.depth + 1, words=self.words[i][level])
            self._grow(child, shared, level + 1)
            least.append(child.conv_id)
            below.append(child)
        node.conv_id = min(least)
        for child in below:
            if not child.open:
                node.children += 1
                node.leaves += child.leaves
                node.saved += child.saved
                child.parent_conv_id = None if node.open else node.conv_id
        node.ends, node.first = ",".join(map(str, ends)), ends[0] if ends else None
        if not node.open:
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.words
            node.ends = hashlib.sha256(node.ends.encode()).hexdigest()
        self.nodes.append(node)


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def _shards(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    for b in batches:
        for at in range(0, len(b), size):
            nodes = pd.DataFrame(ShardIndex(b[at:at + size]).build())
            yield nodes.astype({"conv_id": "Int64", "first": "Int64", "parent_conv_id": "Int64"})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``ends`` for each ``key``: the digest of all its lists of ids, which come in order; one list is held at a time."""
    key, digest = None, None
    for b in batches:
        done = []
        for k, ends in zip(b.key.tolist(), b.ends.tolist(), strict=True):
            if k != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest, between = k, hashlib.sha256(), ""
            if ends:
                digest.update((between + ends).encode())
                between = ","
        yield pd.DataFrame(done, columns=["key", "ends"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends"])


def _half(mark: Column, begin: int) -> Column:
    return F.conv(F.substring(mark, begin, 16), 16, -10).cast("long")


def _stretches(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations in stretches of turns: ``marks`` and ``words``, the ``head`` they begin at and whether it is the ``last``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    numbered = positions_within_groups(turns, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")],
                                       kind="bigint", keep=["said", "words"])
    mark = F.md5(F.concat(F.col("position").cast("string"), F.lit(":"), F.col("said")))
    cut = (numbered.select("conv_id", "position", mark.alias("mark"), "words").groupBy(
        "conv_id", (F.floor((F.col("position") - 1) / F.lit(STRETCH)) * STRETCH).alias("start"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "mark", "words"))).alias("turns"),
             *[F.bit_xor(_half(F.col("mark"), b)).alias(f"x{b}") for b in (1, 17)]).checkpoint())
    order = Window.partitionBy("conv_id").orderBy("start")  # narrow rows, one for each stretch
    before = [F.coalesce(F.bit_xor(f"x{b}").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))
              for b in (1, 17)]
    heads = cut.select("conv_id", "start", F.lower(F.concat(*[F.lpad(F.hex(x), 16, "0") for x in before])).alias("head"),
                       F.lead("start").over(order).isNull().alias("last"))
    rows = cut.join(heads, ["conv_id", "start"]).select(
        "conv_id", "start", "head", "last", F.col("turns.mark").alias("marks"), F.col("turns.words").alias("words"))
    silent = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(
        cut.select("conv_id"), "conv_id", "left_anti")
    return rows.unionByName(silent.select(
        "conv_id", F.lit(0).cast("long").alias("start"), F.lit(ROOT).alias("head"), F.lit(True).alias("last"),
        F.array().cast("array<string>").alias("marks"), F.array().cast("array<bigint>").alias("words")))


def _summed(nodes: DataFrame) -> DataFrame:
    """``key`` with ``leaves`` and ``saved`` summed over all nodes below it and itself.

    Each pass doubles how far down the sums reach and how far up ``parent`` points.
    """
    reach = nodes.select("key", "parent", "leaves", "saved")
    while not reach.where(F.col("parent").isNotNull()).isEmpty():
        below = reach.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("key")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = reach.select(F.col("key").alias("parent"), F.col("parent").alias("further"))
        reach = reach.join(below, "key", "left").join(above, "parent", "left").select(
            "key", F.col("further").alias("parent"), *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
                                                       for c in ("leaves", "saved")]).checkpoint()
    return reach.drop("parent")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings of conversations, one row for each node.

    ``turns`` has ``conv_id``, ``turn`` (the order; null first, ties by role and text), ``role`` and
    ``text``, where null counts as empty.  ``conversations`` may name more ``conv_id`` values, which
    have no turn.  Turns without a ``conv_id`` are left out; no conversation gives no node.

    Columns: ``conv_id``, the least one that begins so, and ``depth``, the number of turns, which
    together name a node; ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``;
    ``saved_tokens``, the words that this node and those below it would not process again; and
    ``ends_sha256``, the digest of the ids (ascending, joined by commas) of those that end here.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = _stretches(turns, turns if conversations is None else conversations)
    size = SHARD
    parts = rows.orderBy("start", "head", "marks", "conv_id").mapInPandas(
        lambda batches: _shards(batches, size), NODE).checkpoint()
    left_open = parts.where("open").groupBy("key").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")], F.max("words").alias("words"))
    more = left_open.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    left_open = left_open.join(more, "key", "left").select(
        "key", "parent", "depth", "conv_id", "n", (F.col("children") + F.coalesce("more", F.lit(0))).alias("children"),
        F.when((F.col("children") == 0) & F.col("more").isNull(), 1).otherwise(F.col("leaves")).alias("leaves"),
        (F.col("saved") + (F.col("n") - 1) * F.col("words")).alias("saved")).checkpoint()
    ends = (parts.where("open").select("key", "first", "ends").repartition("key").sortWithinPartitions("key", "first")
            .mapInPandas(_digests, "key string, ends string"))
    put_together = left_open.drop("leaves", "saved").join(_summed(left_open), "key").join(ends, "key")
    names = left_open.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n", "children", "leaves", "saved", "ends"]
    closed = parts.where(~F.col("open"))
    below_open = closed.where(F.col("parent_conv_id").isNull()).drop("parent_conv_id")
    found = closed.where(F.col("parent_conv_id").isNotNull()).select(columns)
    for nodes in (below_open, put_together):
        found = found.unionByName(nodes.join(names, "parent", "left").withColumnRenamed("above", "parent_conv_id").select(columns))
    return found.toDF("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
