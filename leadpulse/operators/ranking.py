"""Dense 1..n numbering and top-k without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` sorts every row in a single
task, and ``partitionBy(key)`` does the same for a hot key.  The numbering
here range-partitions rows with a global sort instead, numbers rows inside
each partition and adds the sizes of earlier partitions' slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadpulse.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def positions_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                            col: str = "position", kind: str = "int",
                            keep: Sequence[str] | None = None, few_groups: bool = False) -> DataFrame:
    """``df`` with ``col`` = 1..n within each group following ``order`` (which must be total).

    ``kind`` is the type of ``col``; take ``bigint`` where a group may pass two billion rows.
    ``keep`` names the columns to return besides the group (all by default), so that wide
    ones which only order the rows are not carried any further.  With ``few_groups`` the
    table of slices is broadcast, so that the rows are not shuffled to meet it.

    Equivalent to ``row_number()`` over ``partitionBy(group).orderBy(order)``,
    but a group holding a third of all rows is not sorted in one task: a
    global sort range-partitions the rows (splitting large groups over many
    partitions), rows are numbered inside their partition, and each
    (partition, group) slice is shifted by the sizes of the same group's
    slices in earlier partitions.  The slice table has one row per
    (partition, group) pair.  Sorted rows are checkpointed so every pass
    sees the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    group_cols = [F.col(g) for g in group]
    numbered = (
        df.orderBy(*group_cols, *order)
        .select("*" if keep is None else [*group, *keep])
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumns({
            "__part": F.shiftright("__mid", _LOCAL_BITS),
            "__local": F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        })
    )
    slices = numbered.groupBy("__part", *group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__local").alias("__first"))
    w = Window.partitionBy(*group_cols).orderBy("__part") if group else Window.orderBy("__part")
    slices = slices.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    s = slices.select(*[F.col(g).alias(f"__g_{g}") for g in group], F.col("__part").alias("__p"),
                      "__offset", "__first")
    cond = numbered["__part"] == s["__p"]
    for g in group:
        cond = cond & numbered[g].eqNullSafe(s[f"__g_{g}"])
    joined = numbered.join(F.broadcast(s) if few_groups else s, cond)
    return joined.withColumn(
        col, (F.col("__offset") + F.col("__local") - F.col("__first") + 1).cast(kind)
    ).drop("__mid", "__part", "__local", "__offset", "__first", "__p", *[f"__g_{g}" for g in group])


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` = 1..n following ``order`` (which must be total)."""
    return positions_within_groups(df, [], order, rank_col)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", buckets: int = 512, spread_on: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    Rows are first cut to their ``k`` best within (group, hash bucket of
    ``spread_on``), so a group with millions of rows never lands in one task;
    the final ranking then sees at most ``k * buckets`` rows per group.  The
    bucket windows are spread over the shuffle partitions, so many buckets
    cost nothing on small inputs.
    """
    group_cols = [F.col(g) for g in group]
    if spread_on:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_on]), F.lit(buckets))
        pre = Window.partitionBy(*group_cols, bucket).orderBy(*order)
        df = df.withColumn("__pre", F.row_number().over(pre)).where(F.col("__pre") <= k).drop("__pre")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; numbering then runs over those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
