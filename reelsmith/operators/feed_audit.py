"""Feed profiling and dry-run reports on what a load would insert or overwrite. The catalog is never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    regexp_replace,
    struct,
)

from reelsmith.functions.keys import movie_key
from reelsmith.functions.numbers import nan_to_null
from reelsmith.functions.text import strip
from reelsmith.model import RAW_FEED_COLUMNS, MEASURE_COLUMNS
from reelsmith.operators.cleaning import (
    RAW_NUMERIC_COLUMNS,
    CleaningOptions,
    apply_cleaning_steps,
    fill_defaults,
    repair_shift,
    type_numbers,
)
from reelsmith.operators.merge import aggregate_movie_records
from reelsmith.operators.staging import (
    get_accepted_rows,
    fit_movie_table,
    outcome_counts,
    stage,
)
from reelsmith.runtime import filter_computed, materialize, allow_skew_join


def profile_columns(
    feed: DataFrame, columns: tuple[str, ...] = RAW_FEED_COLUMNS
) -> DataFrame:
    """Profile string columns in one scan: exact null, blank and distinct counts, maximum length and mode."""
    grouped = (
        feed.select(*columns)
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
    )
    # Add a zero-count row per column so that an empty feed still produces a profile.
    placeholders = feed.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    return (
        grouped.agg(count("*").alias("cells"))
        .union(placeholders)
        .withColumn("blank", strip("value") == "")
        .groupBy("column_name")
        .agg(
            expr("sum(cells) AS row_count"),
            expr("sum(if(value IS NULL, cells, 0)) AS null_count"),
            expr("sum(if(blank, cells, 0)) AS blank_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min(if(value IS NOT NULL, struct(-cells, value), NULL)).value AS top_value"
            ),
            expr("max(if(value IS NOT NULL, cells, 0)) AS top_count"),
        )
    )


def summarize_parse_failures(feed: DataFrame) -> DataFrame:
    """Group non-blank year and numeric values that fail to parse by pattern, with a count and an example.

    The pattern (``shape``) replaces each run of digits with ``9`` and each run of letters with ``a``, so
    ``$75.47M`` becomes ``$9.9a``. Values are parsed without the column-shift repair.
    """
    raw_to_parsed = {
        "year_text": "year_start",
        **{column: column for column in RAW_NUMERIC_COLUMNS},
    }
    stack_args = ", ".join(
        f"'{raw}', if({parsed} IS NULL, raw.{raw}, NULL)"
        for raw, parsed in raw_to_parsed.items()
    )
    pattern = regexp_replace(
        regexp_replace(strip("cell"), "[0-9]+", "9"), r"\p{L}+", "a"
    )
    return (
        apply_cleaning_steps(
            feed.selectExpr("*", "struct(*) AS raw"),
            CleaningOptions(repair_shift=False, missing_number=None),
        )
        .selectExpr(f"stack({len(raw_to_parsed)}, {stack_args}) AS (column_name, cell)")
        .filter(strip("cell") != "")
        .groupBy("column_name", pattern.alias("shape"))
        .agg(count("*").alias("cell_count"), F.min("cell").alias("example"))
    )


def summarize_deliveries(staged: DataFrame) -> DataFrame:
    """Count successful rows, errors, inserts and updates per delivery, assuming an initial load."""
    per_movie = staged.groupBy("delivered_at", "movie_key").agg(
        *outcome_counts(), expr("min(if(reason IS NULL, src_seq, NULL)) AS first_seq")
    )
    per_movie = materialize(per_movie, "deliveries")
    inserts = (
        per_movie.filter("first_seq IS NOT NULL")
        .groupBy("movie_key")
        .agg(min_by("delivered_at", "first_seq").alias("delivered_at"))
        .selectExpr(
            "delivered_at", "0L AS successful", "0L AS errors", "1L AS inserted"
        )
    )
    return (
        per_movie.selectExpr("delivered_at", "successful", "errors", "0L AS inserted")
        .union(inserts)
        .groupBy("delivered_at")
        .agg(
            *(F.sum(name).alias(name) for name in ("successful", "errors", "inserted"))
        )
        .selectExpr("*", "successful - inserted AS updated")
    )


def preview_updates(staged: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """Return the stored movies a merge would change, flagging updates that replace a known value with a missing one."""
    values = struct(
        "movie_id", nan_to_null("rating").alias("rating"), "gross", "runtime_min"
    )
    existing = stored_movies.groupBy(movie_key().alias("movie_key")).agg(
        min_by(values, "movie_id").alias("old")
    )
    loses_value = """
        (old.rating IS NOT NULL AND rating IS NULL)
        OR (nvl(old.gross, 0) != 0 AND nvl(gross, 0) = 0)
        OR (nvl(old.runtime_min, 0) != 0 AND nvl(runtime_min, 0) = 0)
    """
    return (
        aggregate_movie_records(get_accepted_rows(staged, *MEASURE_COLUMNS))
        .join(existing, "movie_key")
        .filter(" OR ".join(f"NOT {name} <=> old.{name}" for name in MEASURE_COLUMNS))
        .selectExpr(
            "old.movie_id",
            "old.rating AS old_rating",
            "rating AS new_rating",
            "old.gross AS old_gross",
            "gross AS new_gross",
            "old.runtime_min AS old_runtime",
            "runtime_min AS new_runtime",
            f"({loses_value}) AS loses_value",
        )
    )


def stale_overwrites(staged: DataFrame) -> DataFrame:
    """Find movies whose last row in feed order overwrites a row with a later ``captured_at``."""
    last_write = expr("max_by(captured_at, src_seq) AS winning_at")
    latest_capture = expr("max(struct(captured_at, src_seq)) AS freshest")
    return (
        aggregate_movie_records(
            get_accepted_rows(staged, "title", "year_start", "captured_at"),
            last_write,
            latest_capture,
        )
        .filter("winning_at < freshest.captured_at")
        .selectExpr(
            "last_seq AS winning_seq",
            "title",
            "year_start",
            "freshest.src_seq AS freshest_seq",
            "winning_at",
            "freshest.captured_at AS freshest_at",
        )
    )


def measure_shift_repair_impact(
    feed: DataFrame, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Compare each director's total gross when the feed is loaded with and without the column-shift repair."""
    # Parse titles, years and credits once: they are expensive and identical in both loads.
    records = filter_computed(
        stage(feed, options),
        expr("(reason IN ('year_start', 'year_end')) IS NOT TRUE"),
        *("src_seq", "movie_key", "directors", "year_start", "year_end"),
        *(f"raw.{column}" for column in RAW_NUMERIC_COLUMNS),
    )
    records = materialize(records, "records")

    def simulate_load(df: DataFrame, repaired: bool) -> DataFrame:
        typed = fill_defaults(type_numbers(df), options.missing_number)
        return get_accepted_rows(
            fit_movie_table(typed), "gross", "directors"
        ).withColumn("repaired", lit(repaired))

    rows = simulate_load(repair_shift(records), True).union(
        simulate_load(records, False)
    )
    latest_gross = rows.groupBy("repaired", "movie_key").agg(
        max_by("gross", "src_seq").alias("gross")
    )
    return (
        rows.selectExpr("repaired", "movie_key", "explode(directors) AS director_name")
        .distinct()
        .join(allow_skew_join(latest_gross), ["repaired", "movie_key"])
        .groupBy("director_name")
        .agg(
            expr("sum(if(repaired, gross, NULL)) AS gross_with_repair"),
            expr("sum(if(repaired, NULL, gross)) AS gross_without_repair"),
        )
        .selectExpr(
            "*",
            "nvl(gross_with_repair, 0) - nvl(gross_without_repair, 0) AS gross_change",
        )
    )
