"""Paragraph sketches that tell how far two texts differ.

A text's fingerprint is an invertible Bloom lookup table of its paragraphs' digests
(Eppstein, Goodrich, Uyeda and Varghese, "What's the Difference?", SIGCOMM 2011).  Each
digest is added to three cells.  Subtracting two tables leaves the digests that only
one text has; cells with a single digest give it away, and taking it out of its other
cells uncovers more.  Where the difference is too large for that, the texts are
sketched again in more tables, each for a part of the digests.

Everything is built from column functions and works on one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadpulse.llm.tables import read

PARAGRAPH_WORDS = 24  # longer paragraphs are cut into runs of so many words
CELLS = 12  # for each of a digest's three places
ROUNDS = 12
DIGESTS_PER_TABLE = 14
WIDTH, MOST_RANGES = 1024, 1 << 20

CELL = "struct<n:int,k:bigint,c:bigint>"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out a single time."""
    return F.transform(F.array(value), use)[0]


def _placed(digest: Column) -> list[Column]:
    """A digest ``k`` with its check sum ``c`` and its cell in each of three rows of cells."""
    return [digest.alias("k"), F.xxhash64(digest).alias("c"),
            *[F.pmod(F.shiftright(digest, 16 * j), F.lit(CELLS)).cast("int").alias(f"at{j}") for j in range(3)]]


def paragraph_digests(text: Column) -> Column:
    """Distinct hashes of a text's paragraphs, with their cells; null and blank texts have none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?:\S++[^\S\n]*+){1,%d}+" % PARAGRAPH_WORDS), F.lit(0))
    return F.transform(F.array_distinct(F.transform(runs, lambda run: F.xxhash64(F.rtrim(run)))),
                       lambda d: F.struct(*_placed(d)))


def table(digests: Column) -> Column:
    """The lookup table: count, combined digests and combined check sums for each cell."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("k"), F.lit(0).cast("long").alias("c"))

    def cells(j: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda cell: F.aggregate(
            F.filter(digests, lambda d: d[f"at{j}"] == cell), empty,
            lambda s, d: F.struct((s.n + 1).alias("n"), s.k.bitwiseXOR(d.k).alias("k"), s.c.bitwiseXOR(d.c).alias("c"))))
    return F.concat(*map(cells, range(3)))


def differing(a: Column, b: Column) -> Column:
    """How many digests only one of two tables holds; null if they cannot all be recovered."""
    left = F.zip_with(a, b, lambda x, y: F.struct(
        (x.n - y.n).alias("n"), x.k.bitwiseXOR(y.k).alias("k"), x.c.bitwiseXOR(y.c).alias("c")))

    def take_out(cells: Column, alone: Column) -> Column:
        return F.transform(cells, lambda cell, i: F.aggregate(
            F.filter(alone, lambda d: (d.at0 == i) | (d.at1 == i - CELLS) | (d.at2 == i - 2 * CELLS)), cell,
            lambda s, d: F.struct((s.n - d.n).alias("n"), s.k.bitwiseXOR(d.k).alias("k"), s.c.bitwiseXOR(d.c).alias("c"))))

    def peel(state: Column, _: Column) -> Column:
        alone = F.filter(state.cells, lambda x: (F.abs(x.n) == 1) & (F.xxhash64(x.k) == x.c))
        alone = F.transform(F.array_distinct(alone), lambda x: F.struct(x.n.alias("n"), *_placed(x.k)))
        return F.when(state.idle, state).otherwise(_once(alone, lambda found: F.when(
            F.size(found) == 0, F.struct(state.cells.alias("cells"), state.found.alias("found"), F.lit(True).alias("idle"))
        ).otherwise(F.struct(take_out(state.cells, found).alias("cells"), (state.found + F.size(found)).alias("found"),
                             F.lit(False).alias("idle")))))

    start = F.struct(left.cast(f"array<{CELL}>").alias("cells"), F.lit(0).alias("found"), F.lit(False).alias("idle"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel)
    return _once(done, lambda s: F.when(~F.exists(s.cells, lambda x: (x.n != 0) | (x.k != 0) | (x.c != 0)), s.found))


def _differing_in_parts(a: Column, b: Column, parts: Column) -> Column:
    """As :func:`differing`, with the digests dealt out over ``parts`` tables by their upper bits."""
    def of(digests: Column, part: Column) -> Column:
        return _once(F.filter(digests, lambda d: F.pmod(F.shiftright(d.k, 48), parts) == part), table)
    found = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: differing(of(a, p), of(b, p)))
    return F.aggregate(found, F.lit(0), lambda s, n: s + n)  # null if any part failed


def likeness(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """Shared part (0 to 1) of two texts' paragraphs, from their digests and tables.

    The tables are tried first, then larger sketches.  A difference that still cannot be
    recovered, which takes colliding digests, is counted from the digests themselves.
    """
    total = F.size(a) + F.size(b)
    parts = F.ceil(total / DIGESTS_PER_TABLE)
    d = F.coalesce(differing(table_a, table_b), _differing_in_parts(a, b, parts), _differing_in_parts(a, b, 2 * parts + 1),
                   _differing_in_parts(a, b, 4 * parts + 3), F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))
    return F.when(total == 0, 1.0).otherwise(_once(d, lambda n: (total - n) / (total + n)))


def as_text(cells: Column) -> Column:
    """A table as text: for each cell its count and combined digests and check sums, in hexadecimal."""
    return F.array_join(F.transform(cells, lambda x: F.concat_ws(":", F.hex(x.n), F.hex(x.k), F.hex(x.c))), ",")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next document by falling ``doc_id``.

    After the last comes the first.  Null texts become empty, rows without a ``doc_id`` come
    last, and rows with the same ``doc_id`` follow each other by text.

    Rows are dealt out by ranges of ids, so that neighbours meet in one shuffle.  The
    first row of each range is also sent to the range before it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = low or 0, high or 0
    width = max(WIDTH, (high - low) // MOST_RANGES + 1)
    key = F.coalesce("doc_id", F.lit(low - 1))
    docs = docs.withColumn("key", key).withColumn("range", F.floor((F.col("key") - F.lit(low - 1)) / F.lit(width)))
    ranges = docs.groupBy("range").agg(F.max("key").alias("top"))
    ring = Window.orderBy("range")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select("top", F.coalesce(F.lead("range").over(ring), F.min("range").over(whole)).alias("up"))
    # At most MOST_RANGES + 2 rows of two numbers.
    own, copy = (F.struct(F.col(c).alias("range"), F.lit(extra).alias("extra")) for c, extra in (("range", False), ("up", True)))
    sent = docs.join(F.broadcast(ranges), F.col("key") == F.col("top"), "left").withColumn(
        "to", F.explode(F.when(F.col("up").isNull(), F.array(own)).otherwise(F.array(own, copy))))
    order = Window.partitionBy("to.range").orderBy(F.col("to.extra"), F.col("key").desc(), "text")
    return (sent.withColumn("next_text", F.lead("text").over(order)).where(~F.col("to.extra"))
            .select("doc_id", "text", "next_text"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are.

    The edited version has its last third replaced by the beginning of the next document.
    ``near_edited`` compares the two, ``near_next`` the document and the next one.
    """
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    docs = with_next_text(read(spark, base_dir, "documents")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third)))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       *[paragraph_digests(F.col(c)).alias(c) for c in ("text", "edited", "next_text")])
    docs = docs.withColumns({f"{c}_table": table(F.col(c)) for c in ("text", "edited", "next_text")})
    near = {c: likeness(F.col("text"), F.col(c), F.col("text_table"), F.col(f"{c}_table")) for c in ("edited", "next_text")}
    return docs.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("text_table")).alias("fingerprint"),
                       as_text(F.col("edited_table")).alias("edited_fingerprint"),
                       near["edited"].alias("near_edited"), near["next_text"].alias("near_next"))
