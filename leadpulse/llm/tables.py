"""Access to the text tables and small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the variable TOKENIZER_DIR.

    The folder must exist under the same path on every executor.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new ``text`` and, where the column exists, a matching ``n_chars``."""
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs


def usable_vector(vector: Column) -> Column:
    """Whether a vector has a direction: false if it is null, empty, zero or holds null or non-finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def slices(values: list, chars: int) -> Iterator[list]:
    """``values`` (texts) in runs of about ``chars`` characters, so that work arrays stay small."""
    run, size = [], 0
    for v in values:
        run.append(v)
        size += len(v)
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run
