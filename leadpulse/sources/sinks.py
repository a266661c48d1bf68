"""Writers: CSV export, payload batches and versioned table snapshots.

A snapshot is never written over the folder it was read from: each write
goes to a new version folder, so a failed or retried job leaves the previous
version intact and readers never see a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.functions import bad_path_column
from leadpulse.session import ensure_checkpoint_dir


def _to_text(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text so the frame fits a CSV file."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> str:
    """A folder of CSV part files with a header; nested values as JSON text.

    Quotes inside fields are doubled (RFC 4180) rather than backslash-escaped,
    so spreadsheet tools and standard CSV readers get the JSON arrays back
    intact.
    """
    (
        _to_text(df).write.mode("errorifexists")
        .option("header", True).option("escape", '"').option("quoteAll", False)
        .csv(path)
    )
    return path


def fail_on_non_finite(df: DataFrame) -> None:
    """Raise before anything is written if a NaN or infinity is left anywhere in ``df``."""
    path = bad_path_column(df)
    bad = df.select(path.alias("p")).where(F.col("p").isNotNull()).limit(1).collect()
    if bad:
        raise ValueError(f"non-finite number left in payload: {bad[0]['p']}")


def write_payloads(payloads: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write update batches, then create batches, as JSON lines under ``path/<op>``.

    The batches are materialised once (checkpoint), so numbering them is not
    repeated for the second write; files are sorted by batch within each part.
    """
    ensure_checkpoint_dir(payloads.sparkSession)
    done = payloads.checkpoint(eager=True)
    for op in ("update", "create"):
        (
            done.where(F.col("op") == F.lit(op)).sortWithinPartitions("batch")
            .write.mode(mode).json(f"{path}/{op}")
        )
    return path


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version folder under ``root`` and return its path."""
    path = f"{root}/v-{uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").parquet(path)
    return path
