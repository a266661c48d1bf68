"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def first_non_null(value, order) -> Column:
    """Aggregate: the value of the row with the least ``order`` among non-null values.

    ``min_by`` skips rows whose ordering is null, so nulling the ordering of
    null values gives "first non-null" rather than "value of the first row".
    """
    v = as_col(value)
    return F.min_by(v, F.when(v.isNotNull(), as_col(order)))


def last_non_null(value, order) -> Column:
    """Aggregate: the value of the row with the greatest ``order`` among non-null values."""
    v = as_col(value)
    return F.max_by(v, F.when(v.isNotNull(), as_col(order)))


def first_non_null_state(value, order) -> Column:
    """Mergeable form of :func:`first_non_null`: ``min(struct(order, value))``.

    Two partial results combine with ``min`` again, which lets streaming and
    two-phase jobs keep the state without the raw rows.  Read the value back
    with ``.v``.
    """
    v = as_col(value)
    return F.min(F.when(v.isNotNull(), F.struct(as_col(order).alias("o"), v.alias("v"))))


def source_rank(source, sources) -> Column:
    """Position of ``source`` in the configured source list; unknown sources rank last."""
    pos = F.array_position(F.array(*[F.lit(s) for s in sources]), as_col(source))
    return F.when(pos == 0, F.lit(len(sources) + 1)).otherwise(pos).cast("int")

