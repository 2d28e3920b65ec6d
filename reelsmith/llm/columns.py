"""Shared column expressions and helpers that prevent name collisions with a caller's columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    md5,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)


def stash_columns(original_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Give the original columns temporary names and append ``extra_cols``. Undo with :func:`restore_columns`."""
    temp_names = [f"_given{i}" for i in range(len(original_df.columns))]
    return original_df.select("*", *extra_cols.values()).toDF(*temp_names, *extra_cols)


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Select the stashed columns under their original names, then ``result_cols``, which replace same-named columns."""
    replaced_names = {name.lower() for name in result_cols}
    restored_cols = [
        col(f"_given{i}").alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in replaced_names
    ]
    return stashed_df.select(*restored_cols, *result_cols)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def fingerprint(value: Column) -> Column:
    """Return the 16-byte MD5 digest of a text, for use as a join or grouping key."""
    return unhex(md5(value))


def document_key() -> Column:
    """Return a join key of id and text fingerprint, which distinguishes documents even with null or duplicate ids."""
    return struct(
        col("doc_id").alias("doc_id"), fingerprint(text_or_empty()).alias("print")
    )


def group_key(columns: Iterable[str]) -> Column:
    """Combine columns into an array of strings, for use as a null-safe composite key."""
    return array(*(col(column).cast("string") for column in columns)).cast(
        "array<string>"
    )


def deterministic_uniform(salt: str, seed: int) -> Column:
    """Return a uniform value in the open interval (0, 1) per document, stable across runs and task retries."""
    hash_col = xxhash64(lit(salt), lit(seed), "doc_id", text_or_empty())
    return (shiftrightunsigned(hash_col, 12) + lit(0.5)) / float(2**52)
