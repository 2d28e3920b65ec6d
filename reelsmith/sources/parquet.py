"""Read tables from a folder with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelsmith.model import (
    CATALOG_SCHEMAS,
    INPUT_SCHEMAS,
    Catalog,
    MissingTableError,
    schema_to_ddl,
)
from reelsmith.runtime import ensure_parallelism

_SCHEMAS = {**CATALOG_SCHEMAS, **INPUT_SCHEMAS}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    try:
        return spark.read.schema(schema_to_ddl(_SCHEMAS[table])).parquet(
            f"{folder}/{table}.parquet"
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingTableError(table, folder) from error
        raise


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw feed with enough partitions for downstream cleaning."""
    return ensure_parallelism(read_table(spark, folder, "movie_feed"))


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read catalog tables lazily from a folder. Only the tables that a job uses need to exist."""
    return Catalog(lambda table: read_table(spark, folder, table))
