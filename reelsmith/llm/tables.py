"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
