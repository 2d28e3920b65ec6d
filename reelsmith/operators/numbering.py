"""Integer encoding of ids, for jobs that shuffle the same links many times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from reelsmith.runtime import materialize


def build_id_mapping(df: DataFrame, id_column: str) -> DataFrame:
    """Map each distinct non-null id to an integer ``number`` that preserves its sort order."""
    sorted_ids = (
        df.select(id_column)
        .dropna()
        .repartitionByRange(id_column)
        .distinct()
        .sortWithinPartitions(id_column)
    )
    return materialize(
        sorted_ids.withColumn("number", monotonically_increasing_id()), "id-numbers"
    )


def encode_ids(rows: DataFrame, *id_mappings: DataFrame) -> DataFrame:
    """Replace ids with their integer codes, keeping the column names. Rows with an unmapped id are dropped."""
    for id_mapping in id_mappings:
        id_column = id_mapping.columns[0]
        rows = (
            rows.join(id_mapping, id_column)
            .withColumn(id_column, col("number"))
            .select(*rows.columns)
        )
    return rows


def decode_ids(rows: DataFrame, id_mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the integer codes in the given columns with their original ids."""
    for column in columns:
        rows = (
            rows.join(id_mapping.toDF("_id", column), column)
            .withColumn(column, col("_id"))
            .select(*rows.columns)
        )
    return rows
