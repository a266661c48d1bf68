"""Upserting summary rows into the hosted lead table by business key.

The hosted table is addressed by row ``id``; the business key is the person's
identifier.  For a key held by several rows only the row with the greatest id
(the last one listed) is updated; a source row whose key is unknown becomes a
new row with a null id, which the hosting service assigns.  Nothing is
deleted, a null source value overwrites the stored one, and protected
user-managed columns are never written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.functions import finite_guard, json_safe
from leadpulse.operators.ranking import positions_within_groups

KEY = "linkedin_identifier"
PROTECTED = ("tags",)
BATCH_SIZE = 200


def require_key(df: DataFrame, key: str = KEY) -> None:
    """Fail while building the plan when the source lacks the key column."""
    if key not in df.columns:
        raise ValueError(f"cannot match rows without '{key}'; the source has {', '.join(df.columns)}")


def blank_to_null(df: DataFrame) -> DataFrame:
    """Top-level ``""`` strings and non-finite doubles become null; nested values stay."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.nullif(c, F.lit(""))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~(F.isnan(c) | (F.abs(c) == F.lit(float("inf")))), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def clean_source(source: DataFrame, key: str = KEY) -> DataFrame:
    """Source rows ready to send: blanks to null, JSON-safe at any depth, keyed rows only."""
    require_key(source, key)
    return json_safe(blank_to_null(source)).where(F.col(key).isNotNull())


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order`` (rows with a null key are dropped).

    Planned as ``min(struct(order..., row))`` per key, which aggregates
    map-side, instead of a window that would sort a hot key in one task.
    """
    rest = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(f"`{c}`").alias(c) for c in rest])
    firsts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(packed).alias("__first"))
    return firsts.select(key, *[F.col("__first")[c].alias(c) for c in rest]).select(*df.columns)


def key_index(target: DataFrame, key: str = KEY) -> DataFrame:
    """Per non-null key: the row id a sync updates (greatest id) and how many rows hold it."""
    return target.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max("id").alias("id"), F.count(F.lit(1)).alias("n_rows"))


def plan_upsert(source: DataFrame, target: DataFrame, key: str = KEY) -> DataFrame:
    """Source rows with ``op`` and the target ``id``.

    ``update``: the key has a row with an id.  ``create``: no row has the key.
    ``pending``: an earlier sync created the row and the hosting service has not given
    it an id yet; nothing is sent, and the person is updated by the first sync that
    finds the id.
    """
    held = target.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("id").alias("id"), F.lit(True).alias("__held"))
    op = F.when(F.col("id").isNotNull(), "update").when(F.col("__held"), "pending").otherwise("create")
    return source.join(held, key, "left").withColumn("op", op).drop("__held")


def merge(target: DataFrame, source: DataFrame, key: str = KEY, protected: Sequence[str] = PROTECTED,
          now: Column | None = None) -> DataFrame:
    """The whole target table after applying ``source`` (already cleaned).

    Rows whose key is null or empty can never match, so they bypass the key
    join entirely instead of piling into one task.  Every other row joins the
    source on the key; only the greatest-id row of a key takes the source
    values.  Columns the source lacks, protected columns and ``id`` keep their
    stored values; ``updated_on`` (when present) records the change time ``now``,
    which may be a column of the source.
    """
    require_key(source, key)
    now = now if now is not None else F.current_timestamp()
    protected = set(protected)
    writable = [c for c in source.columns if c in target.columns and c not in protected and c != "id"]
    no_key = F.col(key).isNull() | (F.col(key) == F.lit(""))
    unkeyed = target.where(no_key)
    keyed = target.where(~no_key)

    # The newest row of a key has the greatest id; a row created by an earlier
    # sync and not yet given an id by the service (null id) is newer still.
    newest = keyed.groupBy(key).agg(
        F.max(F.struct(F.col("id").isNull().alias("pending"), F.col("id").alias("id")))["id"].alias("__newest"))
    src = source.select(*[F.col(c).alias(f"__s_{c}") for c in writable], now.cast("timestamp").alias("__now"),
                        F.lit(True).alias("__hit"))
    # Joined on the key alone, so that rows already gathered by key are not shuffled again.
    t = keyed.join(newest, key)
    joined = t.join(src, t[key] == src[f"__s_{key}"], "full")
    created = t[key].isNull()
    hit = F.coalesce(F.col("__hit"), F.lit(False)) & (created | t["id"].eqNullSafe(t["__newest"]))

    out_cols = []
    for c in target.columns:
        if c in writable:
            out_cols.append(F.when(hit, F.col(f"__s_{c}")).otherwise(t[c]).alias(c))
        elif c == "updated_on":
            out_cols.append(F.when(hit, F.col("__now")).otherwise(t[c]).alias(c))
        else:
            out_cols.append(t[c].alias(c))
    return joined.select(*out_cols).unionByName(unkeyed)


def assign_batches(planned: DataFrame, key: str = KEY, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Give every planned row an (op, batch) with at most ``batch_size`` rows per batch.

    Rows are numbered by key within their op over range partitions, so no task sees
    all of them and only an op's last batch can be short.
    """
    rows = positions_within_groups(planned, ["op"], [F.col(key)], "__position", "bigint", few_groups=True)
    return rows.withColumn("batch", F.floor((F.col("__position") - 1) / F.lit(batch_size)).cast("int")).drop("__position")


def payload_batches(planned: DataFrame, columns: Sequence[str], key: str = KEY,
                    batch_size: int = BATCH_SIZE) -> DataFrame:
    """One row per (op, batch): ``{"items": [...]}`` JSON with every column, nulls kept.

    Update items also carry ``id``; rows whose hosted row has no id yet are left out.
    The payload text embeds a guard that fails the job if any non-finite number is
    still present.
    """
    batched = assign_batches(planned.where(F.col("op") != F.lit("pending")), key, batch_size)
    item_cols = [F.col(f"`{c}`") for c in columns]
    fields = F.when(
        F.col("op") == F.lit("update"),
        F.to_json(F.struct(*item_cols, F.col("id")), {"ignoreNullFields": "false"}),
    ).otherwise(F.to_json(F.struct(*item_cols), {"ignoreNullFields": "false"}))
    guard = finite_guard(planned.select(*columns))
    items = batched.select("op", "batch", F.col(key), F.concat(fields, guard).alias("__json"))
    grouped = items.groupBy("op", "batch").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.array_sort(F.collect_list(F.struct(F.col(key), F.col("__json")))).alias("__items"),
    )
    return grouped.select(
        "op", "batch", "n_rows",
        F.concat(F.lit('{"items": ['), F.array_join(F.transform("__items", lambda x: x["__json"]), ", "),
                 F.lit("]}")).alias("items"),
    )


def changed_columns(planned_updates: DataFrame, target: DataFrame, columns: Sequence[str],
                    key: str = KEY) -> DataFrame:
    """For each update, the source columns whose value differs from the stored row."""
    t = target.select("id", *[F.col(c).alias(f"__t_{c}") for c in columns])
    j = planned_updates.join(t, "id")
    flags = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"__t_{c}")), F.lit(c)) for c in columns
    ])
    return (
        j.select(key, "id", F.filter(flags, lambda x: x.isNotNull()).alias("changed"))
        .where(F.size("changed") > 0)
    )
