"""Extract, validate and backfill values using the JSON snapshots of stored movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lower,
    nvl2,
    when,
)

from reelsmith.functions.numbers import nan_to_null
from reelsmith.functions.snapshots import (
    get_integer_field,
    parse_json_with_duplicate_keys,
    unwrap_parsed_json,
    get_number_field,
    parse_json_with_sentinel,
    get_string_field,
)
from reelsmith.functions.text import MISSING_TEXT, split_list
from reelsmith.model import ACTOR, Catalog
from reelsmith.operators.cleaning import CleaningOptions

HAS_SYNOPSIS = f"synopsis NOT IN ('', '{MISSING_TEXT}')"


def with_snapshot(movies: DataFrame) -> DataFrame:
    """Add the parsed variant ``snapshot`` and its ``form``: ``object``, ``string`` (double-encoded) or ``absent``."""
    raw_row = col("raw_row")
    json_text = col("_text")
    form_sql = "CASE WHEN snapshot IS NULL THEN 'absent' WHEN _outer IS NULL THEN 'object' ELSE 'string' END"
    return (
        movies.withColumn(
            "_outer", parse_json_with_sentinel(when(raw_row.rlike(r'\A\s*"'), raw_row))
        )
        .withColumn("_text", coalesce(unwrap_parsed_json("_outer", "string"), raw_row))
        .withColumn("_text", when(json_text.rlike(r"\A\s*\{"), json_text))
        .withColumn("_inner", parse_json_with_sentinel(json_text))
        .withColumn(
            "snapshot",
            coalesce(
                unwrap_parsed_json("_inner", "variant"),
                parse_json_with_duplicate_keys(json_text),
            ),
        )
        .withColumn("form", expr(form_sql))
        .drop("_outer", "_text", "_inner")
    )


def with_snapshot_fields(movies: DataFrame) -> DataFrame:
    """Add ``form`` and the fields stored only in the snapshot: ``votes``, ``synopsis``, ``director``, ``stars``."""
    fields = {
        "votes": get_integer_field("snapshot", "votes"),
        "synopsis": get_string_field("snapshot", "one-line"),
        "director": get_string_field("snapshot", "director"),
        "stars": get_string_field("snapshot", "stars"),
    }
    return with_snapshot(movies).withColumns(fields).drop("snapshot")


def find_mismatches(movies: DataFrame) -> DataFrame:
    """Return one row per ``movie_id`` and ``field_name`` where the stored value differs from the snapshot."""
    rounded_gross = get_number_field("snapshot", "gross", "decimal(38,2)")
    match_conditions = {
        "title": equal_null(
            lower("title"), lower(get_string_field("snapshot", "movies"))
        ),
        "year_start": equal_null(
            "year_start", get_number_field("snapshot", "start_year")
        ),
        "runtime_min": equal_null(
            "runtime_min", get_number_field("snapshot", "runtime")
        ),
        "rating": equal_null(
            nan_to_null("rating"), get_number_field("snapshot", "rating")
        ),
        "gross": nvl2(
            "gross",
            equal_null("gross", rounded_gross),
            isnull(get_number_field("snapshot", "gross")),
        ),
    }
    mismatched_fields = array(
        *(when(~is_match, name) for name, is_match in match_conditions.items())
    )
    field_name = explode(when(isnotnull("snapshot"), mismatched_fields)).alias(
        "field_name"
    )
    return (
        with_snapshot(movies)
        .select("movie_id", field_name)
        .filter("field_name IS NOT NULL")
    )


def backfill_descriptions(movies: DataFrame) -> DataFrame:
    """Fill null descriptions with the snapshot's synopsis. Existing descriptions are preserved, even if empty."""
    description = expr(f"nvl(description, if({HAS_SYNOPSIS}, synopsis, NULL))")
    return (
        with_snapshot_fields(movies)
        .withColumn("description", description)
        .select(*movies.columns)
    )


def backfill_billing_order(
    catalog: Catalog, max_cast: int = CleaningOptions.max_cast
) -> DataFrame:
    """Fill null billing orders with the actor's position in the snapshot's cast list, and flag them ``was_filled``."""
    cast_list = F.slice(split_list("stars"), 1, max_cast).alias("cast_list")
    return (
        catalog.links(ACTOR)
        .join(catalog.entities(ACTOR), "actor_id", "left")
        .join(
            with_snapshot_fields(catalog.movie).select("movie_id", cast_list),
            "movie_id",
            "left",
        )
        .withColumn(
            "place", expr("smallint(nullif(array_position(cast_list, name), 0))")
        )
        .selectExpr(
            "movie_id",
            "actor_id",
            "nvl(billing_order, place) AS billing_order",
            "billing_order IS NULL AND place IS NOT NULL AS was_filled",
        )
    )
