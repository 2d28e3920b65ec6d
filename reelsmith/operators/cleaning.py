"""Clean and parse raw feed columns into typed rows.

Every step is a projection that passes other columns through unchanged, so the steps need no shuffle,
can be chained with ``DataFrame.transform`` and also work on streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import NumericType

from reelsmith.functions.credits import (
    CreditLabels,
    extract_cast_credit,
    extract_director_credit,
)
from reelsmith.functions.numbers import lenient_number, number, whole_number
from reelsmith.functions.text import (
    repair_encoding,
    replace_whitespace,
    strip_or_missing,
)

RAW_TEXT_COLUMNS = ("movies", "year_text", "genre", "one_line", "stars")
RAW_NUMERIC_COLUMNS = ("rating", "votes", "runtime", "gross")
DEFAULTED_COLUMNS = ("year_start", "year_end", "runtime", "gross")

CLEANED_SCHEMA = {
    "title": "string",
    "year_start": "bigint",
    "year_end": "bigint",
    "genre": "string",
    "synopsis": "string",
    "director": "string",
    "stars": "string",
    "rating": "double",
    "votes": "bigint",
    "runtime": "bigint",
    "gross": "double",
}


@dataclass(frozen=True)
class CleaningOptions:
    """Source-specific cleaning options.

    Attributes:
        repair_shift: Treat a vote count with exactly one comma as shifted columns.
        missing_number: The default for an unparseable year, runtime or gross; ``None`` keeps null.
        labels: The labels used in the credits column.
        repair_encoding: Repair mis-decoded text before any other step.
        max_cast: The maximum number of cast list entries to link per record; ``None`` links all.
    """

    repair_shift: bool = True
    missing_number: int | None = 0
    labels: CreditLabels = CreditLabels()
    repair_encoding: bool = False
    max_cast: int | None = 20


def repair_text_cells(feed: DataFrame) -> DataFrame:
    """Repair mis-decoded text in each text column, and count the changed values per row in ``repaired_cells``."""
    repaired = feed.withColumns(
        {f"_{column}": repair_encoding(col(column)) for column in RAW_TEXT_COLUMNS}
    )
    changed_count = expr(
        " + ".join(f"int(NOT _{column} <=> {column})" for column in RAW_TEXT_COLUMNS)
    )
    return (
        repaired.withColumn("repaired_cells", changed_count)
        .drop(*RAW_TEXT_COLUMNS)
        .withColumnsRenamed({f"_{column}": column for column in RAW_TEXT_COLUMNS})
    )


def clean_texts(feed: DataFrame) -> DataFrame:
    """Trim title, genre and synopsis. Newlines are removed from genres and replaced with spaces in synopses."""
    newline = lit("\n")
    return feed.withColumns(
        {
            "title": strip_or_missing("movies"),
            "genre": strip_or_missing(replace("genre", newline, lit(""))),
            "synopsis": strip_or_missing(replace("one_line", newline, lit(" "))),
        }
    ).drop("movies", "one_line")


def parse_years(feed: DataFrame) -> DataFrame:
    """Parse ``year_start`` and ``year_end`` from the first parentheses, as in ``(2010–2022)``."""
    year_parts = split(regexp_extract("year_text", r"\(([^)\n]*+)\)", 1), "[–-]", 3)
    return (
        feed.withColumn("year_text", year_parts)
        .withColumns(
            {
                "year_start": get("year_text", 0),
                "year_end": replace_whitespace(get("year_text", 1), ""),
            }
        )
        .withColumns(
            {column: whole_number(col(column)) for column in ("year_start", "year_end")}
        )
        .drop("year_text")
    )


def split_credits(feed: DataFrame, labels: CreditLabels = CreditLabels()) -> DataFrame:
    """Split the combined ``stars`` column into ``director`` and ``stars``."""
    return feed.withColumn("stars", replace_whitespace("stars")).withColumns(
        {
            "director": extract_director_credit("stars", labels),
            "stars": extract_cast_credit("stars", labels),
        }
    )


def repair_shift(feed: DataFrame) -> DataFrame:
    """Realign shifted columns, and flag the affected rows in ``shifted``.

    A vote count with exactly one comma is treated as concatenated votes and runtime, with the gross
    in the runtime column. This also matches a valid count such as ``21,062``, so sources that use thousands
    separators should be cleaned with ``repair_shift=False``.
    """
    is_shifted = col("shifted")
    return (
        feed.withColumn(
            "_pieces", split(regexp_replace("votes", "[^0-9,]+", ""), ",", 3)
        )
        .withColumn("shifted", array_size("_pieces").eqNullSafe(2))
        .withColumns(
            {
                "votes": when(is_shifted, get("_pieces", 0)).otherwise(col("votes")),
                "runtime": when(is_shifted, get("_pieces", 1)).otherwise(
                    col("runtime")
                ),
                "gross": when(is_shifted, col("runtime")).otherwise(col("gross")),
            }
        )
        .drop("_pieces")
    )


def type_numbers(feed: DataFrame) -> DataFrame:
    """Parse rating and gross as doubles, and votes and runtime as integers."""
    parsers = {
        "rating": number,
        "votes": whole_number,
        "runtime": whole_number,
        "gross": number,
    }
    return feed.withColumns(
        {column: parse(col(column)) for column, parse in parsers.items()}
    )


def coerce_numeric_columns(
    feed: DataFrame, columns: tuple[str, ...] = RAW_NUMERIC_COLUMNS
) -> DataFrame:
    """Parse doubles from strings with currency symbols, separators or units. Numeric columns are cast directly."""
    numeric_cols = {
        field.name for field in feed.schema if isinstance(field.dataType, NumericType)
    }
    return feed.withColumns(
        {
            column: (
                col(column).cast("double")
                if column in numeric_cols
                else lenient_number(column)
            )
            for column in columns
        }
    )


def fill_defaults(rows: DataFrame, value: int | None = 0) -> DataFrame:
    """Fill nulls in the year, runtime and gross columns with a default value."""
    fill_cols = [column for column in DEFAULTED_COLUMNS if column in rows.columns]
    return rows if value is None else rows.fillna(value, fill_cols)


def apply_cleaning_steps(
    feed: DataFrame, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Apply all cleaning steps, converting the nine raw columns to ``CLEANED_SCHEMA``. No rows are dropped."""
    if options.repair_encoding:
        feed = repair_text_cells(feed).drop("repaired_cells")
    if options.repair_shift:
        feed = repair_shift(feed).drop("shifted")
    return (
        feed.transform(clean_texts)
        .transform(parse_years)
        .transform(split_credits, options.labels)
        .transform(type_numbers)
        .transform(fill_defaults, options.missing_number)
    )


def deduplicate_cleaned_rows(cleaned_rows: DataFrame) -> DataFrame:
    """Deduplicate cleaned rows, keeping the lowest ``src_seq`` and counting occurrences in ``copy_count``.

    Loads skip this step because they are last-write-wins: given records A, B, A, the final A must apply.
    """
    return cleaned_rows.groupBy(*CLEANED_SCHEMA).agg(
        F.min("src_seq").alias("src_seq"), count("*").alias("copy_count")
    )
