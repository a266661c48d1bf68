"""From landed documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the folder
of the landed tables.  Its result is written and read again before the next stage, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadpulse.llm import line_templates, packing, secrets, simhash, toxicity
from leadpulse.llm.tables import read
from leadpulse.session import new_work_dir

STAGES = [
    ("toxicity", toxicity.without_toxic),
    ("line_dedup", line_templates.drop_recurring_lines),
    ("near_dedup", simhash.one_of_each_group),
    ("secrets", secrets.without_secrets),
    ("packing", packing.packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the landed documents; returns the packed pieces."""
    work = new_work_dir(spark, "corpus")
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
