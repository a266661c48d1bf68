"""Strict-JSON cleaning and auditing of non-finite numbers at any depth.

The expressions are generated from the schema, so nested structs, arrays and
maps are handled without Python UDFs: doubles and floats become null when they
are NaN or infinite, containers are rebuilt with ``transform`` /
``transform_values`` and null containers stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def _has_floating(dt: T.DataType) -> bool:
    if isinstance(dt, _FLOATING):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_floating(dt.elementType)
    if isinstance(dt, T.MapType):
        return _has_floating(dt.valueType)
    if isinstance(dt, T.StructType):
        return any(_has_floating(f.dataType) for f in dt.fields)
    return False


def is_non_finite(c: Column) -> Column:
    """True for NaN, +infinity and -infinity; false for null and finite values."""
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(False))


def safe_value(c: Column, dt: T.DataType) -> Column:
    """Expression that nulls every non-finite number inside ``c`` of type ``dt``."""
    if not _has_floating(dt):
        return c
    if isinstance(dt, _FLOATING):
        return F.when(~is_non_finite(c), c)
    if isinstance(dt, T.ArrayType):
        return F.transform(c, lambda x: safe_value(x, dt.elementType))
    if isinstance(dt, T.MapType):
        return F.transform_values(c, lambda _k, v: safe_value(v, dt.valueType))
    if isinstance(dt, T.StructType):
        fields = [safe_value(c[f.name], f.dataType).alias(f.name) for f in dt.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    return c


def json_safe(df: DataFrame) -> DataFrame:
    """Every NaN and infinity in ``df`` turned into null; everything else unchanged."""
    cols = [
        safe_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name) if _has_floating(f.dataType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _number_text(c: Column) -> Column:
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c > 0, F.lit("inf"))
        .otherwise(F.lit("-inf"))
    )


def first_bad_path(c: Column, dt: T.DataType, path: Column) -> Column | None:
    """Path text of the first non-finite value inside ``c``, depth first, or null.

    Paths look like ``root.col``, ``root.col[2]`` or ``root.col.field``, followed
    by `` = nan``, `` = inf`` or `` = -inf``.  Returns None when the type cannot
    hold such a value.
    """
    if not _has_floating(dt):
        return None
    if isinstance(dt, _FLOATING):
        return F.when(is_non_finite(c), F.concat(path, F.lit(" = "), _number_text(c)))
    if isinstance(dt, T.ArrayType):
        def per_element(x, i):
            sub = first_bad_path(x, dt.elementType, F.concat(path, F.lit("["), i.cast("string"), F.lit("]")))
            return sub
        found = F.filter(F.transform(c, per_element), lambda p: p.isNotNull())
        return F.try_element_at(found, F.lit(1))
    if isinstance(dt, T.MapType):
        def per_entry(k, v):
            return first_bad_path(v, dt.valueType, F.concat(path, F.lit("."), k.cast("string")))
        found = F.filter(F.map_values(F.transform_values(c, per_entry)), lambda p: p.isNotNull())
        return F.try_element_at(found, F.lit(1))
    if isinstance(dt, T.StructType):
        subs = [
            first_bad_path(c[f.name], f.dataType, F.concat(path, F.lit("." + f.name)))
            for f in dt.fields
        ]
        subs = [s for s in subs if s is not None]
        return F.coalesce(*subs) if len(subs) > 1 else subs[0]
    return None


def bad_path_column(df: DataFrame) -> Column:
    """Row-level path of the first non-finite value, visiting columns in order."""
    subs = []
    for f in df.schema.fields:
        s = first_bad_path(F.col(f"`{f.name}`"), f.dataType, F.lit("root." + f.name))
        if s is not None:
            subs.append(s)
    if not subs:
        return F.lit(None).cast("string")
    return F.coalesce(*subs) if len(subs) > 1 else subs[0]


def finite_guard(df: DataFrame) -> Column:
    """String column that is ``""`` for a clean row and fails the job otherwise.

    ``raise_error`` is evaluated inside the plan, so concatenating the guard
    into a written column checks every row in the same pass and aborts the
    task before its writer commits.
    """
    path = bad_path_column(df)
    return F.when(
        path.isNotNull(),
        F.raise_error(F.concat(F.lit("non-finite number in payload at "), path)).cast("string"),
    ).otherwise(F.lit(""))
