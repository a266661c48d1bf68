"""Scans of the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadpulse.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with the declared schema of ``name``.

    Projections and filters applied later reach the Parquet scan, so a job
    reading two columns only decodes those two.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
