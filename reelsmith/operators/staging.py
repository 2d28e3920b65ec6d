"""Stage cleaned rows for loading: add keys, cast to the movie table's schema, and validate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    unhex,
)

from reelsmith.functions.keys import movie_key
from reelsmith.functions.snapshots import snapshot_values, to_snapshot
from reelsmith.functions.text import split_list
from reelsmith.model import (
    ACTOR,
    CATALOG_SCHEMAS,
    DIRECTOR,
    FIRST_RECORD_COLUMNS,
    GENRE,
    KINDS,
    LAST_RECORD_COLUMNS,
    EntityKind,
)
from reelsmith.operators.cleaning import (
    CLEANED_SCHEMA,
    CleaningOptions,
    apply_cleaning_steps,
)
from reelsmith.runtime import add_optimizer_barrier, filter_computed

# Lowercase placeholders for a missing name. "Unknown" can be a valid genre name.
PLACEHOLDERS = {
    GENRE: ("nan",),
    DIRECTOR: ("nan", "unknown"),
    ACTOR: ("nan", "unknown"),
}

LOAD_COLUMNS = (
    "src_seq",
    "movie_key",
    *FIRST_RECORD_COLUMNS,
    *LAST_RECORD_COLUMNS,
    *(kind.list_column for kind in KINDS),
)

# Maps cleaned numeric columns to the narrower-typed movie table columns, in validation order.
_CAST_TARGET_COLUMNS = {
    "year_start": "year_start",
    "year_end": "year_end",
    "runtime": "runtime_min",
    "gross": "gross",
}


def with_name_lists(cleaned: DataFrame, max_cast: int | None) -> DataFrame:
    """Add array columns with each record's distinct genres, directors and actors.

    The cast list is truncated to ``max_cast`` first, so placeholders and duplicates count toward the limit.
    """

    def parse_names(kind: EntityKind, column: str) -> Column:
        names = split_list(column, blank_out=PLACEHOLDERS[kind])
        if kind == ACTOR and max_cast is not None:
            names = F.slice(names, 1, max_cast)
        return array_distinct(array_remove(names, ""))

    source_columns = {GENRE: "genre", DIRECTOR: "director", ACTOR: "stars"}
    return cleaned.withColumns(
        {
            kind.list_column: parse_names(kind, column)
            for kind, column in source_columns.items()
        }
    )


def _try_cast_sql(source_column: str) -> str:
    return f"try_cast({source_column} AS {CATALOG_SCHEMAS['movie'][_CAST_TARGET_COLUMNS[source_column]]})"


def _rejection_reason() -> Column:
    when_clauses = " ".join(
        f"WHEN {name} IS NOT NULL AND {_try_cast_sql(name)} IS NULL THEN '{name}'"
        for name in _CAST_TARGET_COLUMNS
    )
    return expr(f"CASE {when_clauses} END")


def fit_movie_table(cleaned: DataFrame) -> DataFrame:
    """Cast numeric columns to the movie table's types. ``reason`` names the first column whose cast fails."""
    columns = {
        target: expr(_try_cast_sql(source))
        for source, target in _CAST_TARGET_COLUMNS.items()
    }
    return cleaned.withColumns({**columns, "reason": _rejection_reason()}).drop(
        "runtime"
    )


def _clean_with_raw(feed: DataFrame, options: CleaningOptions) -> DataFrame:
    return apply_cleaning_steps(feed.selectExpr("*", "struct(*) AS raw"), options)


def _prepare_for_load(cleaned: DataFrame, options: CleaningOptions) -> DataFrame:
    return (
        cleaned.withColumn("movie_key", movie_key())
        .withColumn("raw_row", to_snapshot())
        .transform(fit_movie_table)
        .transform(with_name_lists, options.max_cast)
    )


def stage(feed: DataFrame, options: CleaningOptions = CleaningOptions()) -> DataFrame:
    """Return one load-ready row per feed record, without a shuffle.

    The output has the cleaned columns plus ``movie_key``, the ``raw_row`` snapshot, the name lists, the
    input row as the ``raw`` struct, and a ``reason`` for rejected rows. Unused columns are not computed.
    """
    return _prepare_for_load(_clean_with_raw(feed, options), options)


def stage_for_load(
    feed: DataFrame, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Return each record's cleaned columns, ``reason`` and a unique ``row_no``, with ``raw`` for rejected rows only.

    The rows hold no redundant data, so they are cheap to persist; :func:`prepare_load_rows` derives the rest.
    The optimizer barrier stops codegen from fusing all steps into one method too large for the JVM to compile.
    """
    validated = add_optimizer_barrier(_clean_with_raw(feed, options)).withColumn(
        "reason", _rejection_reason()
    )
    staged = validated.selectExpr(
        "src_seq", *CLEANED_SCHEMA, "reason", "if(reason IS NOT NULL, raw, NULL) AS raw"
    )
    return staged.withColumn("row_no", monotonically_increasing_id())


def prepare_load_rows(
    staged: DataFrame, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Return ``row_no`` and the ``LOAD_COLUMNS`` for the accepted rows from :func:`stage_for_load`.

    To reduce shuffle size, ``movie_key`` is a 16-byte binary and ``raw_row`` is a struct of snapshot values.
    """
    return (
        staged.filter("reason IS NULL")
        .withColumns({"movie_key": unhex(movie_key()), "raw_row": snapshot_values()})
        .transform(fit_movie_table)
        .transform(with_name_lists, options.max_cast)
        .select("row_no", *LOAD_COLUMNS)
    )


def get_accepted_rows(staged: DataFrame, *columns: str) -> DataFrame:
    """Return ``src_seq``, ``movie_key`` and the given columns for rows that passed validation."""
    return filter_computed(staged, isnull("reason"), "src_seq", "movie_key", *columns)


def get_rejected_rows(staged: DataFrame) -> DataFrame:
    """Return the input rows that failed validation, with their cleaned title and rejection reason."""
    return filter_computed(
        staged, isnotnull("reason"), "raw", "title", "reason"
    ).select("raw.*", "title", "reason")


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count staged rows as ``successful`` or ``errors``."""
    return [
        count_if(isnull("reason")).alias("successful"),
        count("reason").alias("errors"),
    ]


def explode_entities(
    staged: DataFrame, *columns: str, kinds: tuple[EntityKind, ...] = KINDS
) -> DataFrame:
    """Explode each row's name lists into one row per ``kind`` and ``name``, keeping the given columns."""
    structs_sql = ", ".join(
        f"named_struct('kind', '{kind.name}', 'names', {kind.list_column})"
        for kind in kinds
    )
    return staged.selectExpr(*columns, f"inline(array({structs_sql}))").selectExpr(
        *columns, "kind", "explode(names) AS name"
    )
