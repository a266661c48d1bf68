"""Even shards that keep equal texts together, by balanced label propagation.

Documents with equal texts are linked.  Dealt out evenly at first, linked documents then
move, round by round, to the shard where most of their neighbours are (Ugander and
Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", WSDM 2013).
Quotas keep every shard at its size: between two shards as many may move one way as the
other, and beyond that only documents without links make room.

Neighbours within a shard are interchangeable, so rounds work on one row for each text
and shard with its number of documents.  A text with very many copies is a few rows and
fills as many shards as it needs.  Only column functions and joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadpulse.llm.tables import read
from leadpulse.operators.ranking import positions_within_groups
from leadpulse.session import ensure_checkpoint_dir

SHARDS = 24
SETTLED = 0.001  # rounds end when a smaller share of the linked documents moved
SLACK = 0.1
STRIPES = 256  # running totals are taken over so many parts at a time
_LOCAL_BITS = 33  # monotonically_increasing_id() keeps the row's number in the lower bits


def _numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with rows numbered from 0, in no order; the result is checkpointed."""
    df = df.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    df = df.withColumn("__part", F.shiftright("__row", _LOCAL_BITS))
    sizes = df.groupBy("__part").count()
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    # One row for each partition.
    return df.join(F.broadcast(sizes), "__part").withColumn(
        column, F.col("__before") + F.col("__row").bitwiseAND((1 << _LOCAL_BITS) - 1)).drop("__row", "__part", "__before")


def _running(df: DataFrame, by: list[str], amount: str, column: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over the rows before each one, for each value of ``by``.

    Rows follow each other by ``text``.  They are summed in stripes, so a value of ``by``
    with very many rows is not one task's work.
    """
    df = df.withColumn("__stripe", F.pmod(F.xxhash64("text"), F.lit(STRIPES)))
    before = Window.unboundedPreceding, -1
    totals = df.groupBy(*by, "__stripe").agg(F.sum(amount).alias("__n"))
    totals = totals.withColumn("__first", F.coalesce(F.sum("__n").over(
        Window.partitionBy(*by).orderBy("__stripe").rowsBetween(*before)), F.lit(0))).drop("__n")
    inside = Window.partitionBy(*by, "__stripe").orderBy("text").rowsBetween(*before)
    return (df.withColumn("__inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(totals, [*by, "__stripe"]).withColumn(column, F.col("__first") + F.col("__inside"))
            .drop("__stripe", "__first", "__inside"))


def _from_list(values: list[int], index: str | Column) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in values])[F.col(index) if isinstance(index, str) else index]


def _wanted_moves(cells: DataFrame) -> DataFrame:
    """For each text and shard, the shard where most of the text's documents are."""
    size = F.struct("n", F.xxhash64("text", "shard").alias("tie"), "shard")
    best = cells.groupBy("text").agg(F.max(F.when(F.col("open"), size)).alias("best"))
    return cells.join(best, "text").where((F.col("best.shard") != F.col("shard")) & (size < F.col("best"))).select(
        "text", "shard", "n", F.col("best.shard").alias("to"))


def _quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many may move between each two shards so that none outgrows its room."""
    quota, room = {}, list(room)
    for (s, t), n in sorted(wanted.items(), key=lambda w: -w[1]):
        swapped = min(n, wanted.get((t, s), 0))
        more = min(n - swapped, room[t])
        room[t] -= more
        quota[s, t] = swapped + more
    return quota


def propagate(cells: DataFrame, capacity: list[int]) -> DataFrame:
    """Move linked documents together until hardly any moves.

    ``cells`` has ``text``, ``shard`` and ``n``, the text's documents in that shard; shards
    hold at most ``capacity`` documents before and after.  In between they may hold
    ``SLACK`` more, which keeps documents moving where everything is linked.
    """
    limit, capacity = capacity, [c + int(c * SLACK) for c in capacity]
    cells = cells.checkpoint()
    while True:
        held = {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [c - held.get(s, 0) for s, c in enumerate(capacity)]
        # Shards without room can still be swapped into while others want to leave them, so
        # they stay open unless a text already fills them.
        largest = {r.shard: r.n for r in cells.groupBy("shard").agg(F.max("n").alias("n")).collect()}
        opened = [int(r > 0 or 2 * largest.get(s, 0) < c) for s, (r, c) in enumerate(zip(room, capacity, strict=True))]
        moves = _wanted_moves(cells.withColumn("open", _from_list(opened, "shard") == 1)).checkpoint()
        wanted = {(r.shard, r.to): r.n for r in moves.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
        quota = _quotas(wanted, room)
        if sum(quota.values()) <= SETTLED * sum(held.values()):
            return _settle(cells, limit)
        k = len(capacity)
        allowed = _from_list([quota.get((s, t), 0) for s in range(k) for t in range(k)], F.col("shard") * k + F.col("to"))
        moved = _running(moves, ["shard", "to"], "n", "before").withColumn(
            "n", F.least("n", F.greatest(F.lit(0), allowed - F.col("before")))).where(F.col("n") > 0)
        cells = (cells.unionByName(moved.select("text", F.col("to").alias("shard"), "n"))
                 .unionByName(moved.select("text", "shard", (-F.col("n")).alias("n")))
                 .groupBy("text", "shard").agg(F.sum("n").alias("n")).where(F.col("n") > 0).checkpoint())


def _settle(cells: DataFrame, capacity: list[int]) -> DataFrame:
    """Move what exceeds the capacities, text by text, to shards with room."""
    cells = _running(cells, ["shard"], "n", "before").checkpoint()
    held = {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    room = [max(0, c - held.get(s, 0)) for s, c in enumerate(capacity)]
    over = F.least("n", F.greatest(F.lit(0), F.col("before") + F.col("n") - _from_list(capacity, "shard")))
    cells = cells.withColumn("over", over).drop("before")
    moved = _running(cells.groupBy("text").agg(F.sum("over").alias("n")).where(F.col("n") > 0), [], "n", "before")
    parts = []
    for s, r in enumerate(room):
        begin = sum(room[:s])
        part = F.least(F.col("before") + F.col("n"), F.lit(begin + r)) - F.greatest("before", F.lit(begin))
        parts.append(F.struct(F.lit(s).alias("shard"), part.alias("n")))
    moved = moved.select("text", F.explode(F.array(*parts)).alias("part")).select("text", "part.*").where(F.col("n") > 0)
    return (cells.select("text", "shard", (F.col("n") - F.col("over")).alias("n")).unionByName(moved)
            .groupBy("text", "shard").agg(F.sum("n").alias("n")).where(F.col("n") > 0).checkpoint())


def shards(docs: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """Each document's ``shard`` and ``slot``, its gapless place from 0 within the shard.

    Shards hold the same number of documents, or one more.  Returns ``doc_id``, ``size``
    (bytes of the text and 8 for the id), ``text_crc32``, ``shard`` and ``slot``.  Null texts
    are empty texts; repeated rows and rows without a ``doc_id`` are documents like others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = _numbered(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b")).alias("text")), "row").checkpoint()
    total = docs.count()
    capacity = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    # Counted before any join, so that a text with very many copies is a few rows from here on.
    dealt = docs.groupBy("text", (F.col("row") % n_shards).cast("int").alias("shard")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    copies = dealt.groupBy("text").agg(F.sum("n").alias("copies")).where(F.col("copies") > 1).select("text").checkpoint()
    cells = propagate(dealt.join(copies, "text", "left_semi"), capacity)
    linked = docs.join(copies, "text", "left_semi")

    # Within a shard, each text's documents come first, then those without links.
    held = {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    places = _running(cells, ["shard"], "n", "slot").groupBy("text").agg(
        F.array_sort(F.collect_list(F.struct("shard", "n", "slot"))).alias("places")).checkpoint()  # one for each shard
    placed = positions_within_groups(linked.select("doc_id", "size", "text_crc32", "text", "row"), ["text"], [F.col("row")])
    # Walk through the text's shards until the document's position falls into one.
    found = F.aggregate(
        "places", F.struct((F.col("position") - 1).cast("long").alias("left"), F.lit(None).cast("int").alias("shard"),
                           F.lit(None).cast("long").alias("slot")),
        lambda s, p: F.when(s.shard.isNotNull(), s).when(s.left < p.n, F.struct(
            s.left.alias("left"), p.shard.alias("shard"), (p.slot + s.left).alias("slot"))).otherwise(F.struct(
                (s.left - p.n).alias("left"), s.shard.alias("shard"), s.slot.alias("slot"))))
    placed = placed.join(places, "text").withColumn("found", found).select(
        "doc_id", "size", "text_crc32", "found.shard", "found.slot")

    free = [c - held.get(s, 0) for s, c in enumerate(capacity)]
    begins = [sum(free[:s]) for s in range(n_shards)]
    single = _numbered(docs.join(copies, "text", "left_anti").drop("row"), "row")
    shard = sum((F.col("row") >= b).cast("int") for b in begins[1:]) if n_shards > 1 else F.lit(0)
    single = single.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("row") - _from_list(begins, "shard") + _from_list([held.get(s, 0) for s in range(n_shards)], "shard")).alias("slot"))
    return placed.unionByName(single)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of equal counts (the law ``rows``)."""
    return shards(read(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
