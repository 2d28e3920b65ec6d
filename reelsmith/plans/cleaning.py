"""Jobs that read and clean the feed, either end to end or one step at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.functions.credits import SINGULAR_AND_PLURAL_LABELS
from reelsmith.model import RAW_FEED_COLUMNS
from reelsmith.operators import cleaning, staging
from reelsmith.operators.cleaning import (
    CLEANED_SCHEMA,
    RAW_NUMERIC_COLUMNS,
    RAW_TEXT_COLUMNS,
    CleaningOptions,
)
from reelsmith.runtime import (
    scratch_path,
    ensure_parallelism,
    temporary_path,
    write_and_read,
)
from reelsmith.sources import csv_files
from reelsmith.sources.parquet import read_feed, read_table

UNSHIFTED_FEED_OPTIONS = CleaningOptions(
    repair_shift=False, missing_number=None, labels=SINGULAR_AND_PLURAL_LABELS
)


def extract_csv_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Extract the CSV files archived in ``feed_files`` to a temporary directory and return its path."""
    csv_dir = temporary_path(spark, "csv")
    csv_files.unpack_files(read_table(spark, data_dir, "feed_files"), csv_dir)
    return csv_dir


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of all well-formed CSV deliveries, with file and record numbers."""
    records = csv_files.get_valid_records(
        csv_files.parse_files(spark, extract_csv_deliveries(spark, data_dir))
    )
    return records.select(
        csv_files.file_number().alias("file_no"), "record_no", *RAW_FEED_COLUMNS
    )


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which CSV deliveries can be loaded and why the others are rejected."""
    return csv_files.audit_texts(
        ensure_parallelism(read_table(spark, data_dir, "feed_files"))
    )


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed record as a typed, cleaned row."""
    return cleaning.apply_cleaning_steps(read_feed(spark, data_dir)).select(
        "src_seq", *CLEANED_SCHEMA
    )


def clean_feed_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed without column-shift repair or zero defaults, accepting singular and plural credit labels."""
    cleaned = cleaning.apply_cleaning_steps(
        read_feed(spark, data_dir), UNSHIFTED_FEED_OPTIONS
    )
    return cleaned.select("src_seq", *CLEANED_SCHEMA).drop(
        "genre", "synopsis", "rating"
    )


def parse_year_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's start and end year."""
    return cleaning.parse_years(read_feed(spark, data_dir)).select(
        "src_seq", "year_start", "year_end"
    )


def split_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record's credits into director and cast."""
    return cleaning.split_credits(read_feed(spark, data_dir)).select(
        "src_seq", "director", "stars"
    )


def repair_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair column shifts, cast the numeric columns and fill in defaults."""
    typed = cleaning.type_numbers(cleaning.repair_shift(read_feed(spark, data_dir)))
    return cleaning.fill_defaults(typed).select(
        "src_seq", "shifted", *RAW_NUMERIC_COLUMNS
    )


def lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns, tolerating currency symbols, separators and units."""
    return cleaning.coerce_numeric_columns(read_feed(spark, data_dir)).select(
        "src_seq", *RAW_NUMERIC_COLUMNS
    )


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mis-decoded UTF-8 (mojibake) in the text columns."""
    return cleaning.repair_text_cells(read_feed(spark, data_dir)).select(
        "src_seq", *RAW_TEXT_COLUMNS, "repaired_cells"
    )


def drop_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned records, returning the first record and row count of each group."""
    deduplicated = cleaning.deduplicate_cleaned_rows(
        cleaning.apply_cleaning_steps(read_feed(spark, data_dir))
    )
    return deduplicated.select("src_seq", "title", "year_start", "copy_count")


def feed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record into one row per genre, director and actor."""
    return staging.explode_entities(
        staging.stage(read_feed(spark, data_dir)), "src_seq"
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records whose numeric values do not fit the movie schema, and return them with the reason."""
    rejected = staging.get_rejected_rows(staging.stage(read_feed(spark, data_dir)))
    return write_and_read(rejected, output or scratch_path(spark, "quarantine")).select(
        "src_seq", "title", "reason"
    )


def row_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned record as the JSON snapshot that a load stores for traceability."""
    return staging.stage(read_feed(spark, data_dir)).select("src_seq", "raw_row")
