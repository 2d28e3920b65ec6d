"""Diff two catalogs on natural keys (titles, years and names), since their surrogate ids may differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, lower, struct

from reelsmith.functions.keys import digest
from reelsmith.functions.numbers import nan_to_null
from reelsmith.model import (
    KINDS,
    MEASURE_COLUMNS,
    Catalog,
    conform_to_schema,
    union_all,
)
from reelsmith.runtime import allow_skew_join

COMPARED_FIELDS = ("title", "year_end", *MEASURE_COLUMNS)

_NATURAL_KEY_SCHEMA = {
    "table_name": "string",
    "title_key": "string",
    "year_start": "int",
    "name": "string",
}


def _build_comparison_rows(catalog: Catalog) -> DataFrame:
    """Return the natural key of every movie, entity and valid link, plus the movie ``fields`` to compare."""
    movies = catalog.movie.withColumns(
        {"title_key": lower("title"), "rating": nan_to_null("rating")}
    )
    tables = {"movie": movies.withColumn("fields", struct(*COMPARED_FIELDS))}
    movie_keys = movies.select(
        digest("movie_id").alias("movie"), "title_key", "year_start"
    )
    for kind in KINDS:
        links = allow_skew_join(catalog.digested_links(kind).distinct())
        tables[kind.name] = catalog.entities(kind)
        tables[kind.link_table] = links.join(
            catalog.digested_names(kind), "entity"
        ).join(movie_keys, "movie")
    schema = {
        **_NATURAL_KEY_SCHEMA,
        "fields": tables["movie"].schema["fields"].dataType.simpleString(),
    }
    return union_all(
        conform_to_schema(df.withColumn("table_name", lit(table)), schema)
        for table, df in tables.items()
    )


def diff_catalogs(stored: Catalog, loaded: Catalog) -> DataFrame:
    """Return one row per table and natural key on which two catalogs differ, or no rows if they match.

    Movies are keyed by lower-cased title and start year, entities by exact name, and links by all three.
    ``difference`` is ``only_stored``, ``only_loaded``, ``count`` or ``values``. ``values`` applies only to movies
    that appear once in each catalog, and ``changed_fields`` lists their mismatched columns.
    Comparisons are null-safe and treat NaN as null. Orphaned links are ignored.
    """
    sides = (
        _build_comparison_rows(side).withColumn("is_stored", lit(is_stored))
        for side, is_stored in ((stored, True), (loaded, False))
    )
    changed_exprs = ", ".join(
        f"if(old.{field} <=> new.{field}, NULL, '{field}')" for field in COMPARED_FIELDS
    )
    difference = """CASE WHEN loaded_rows = 0 THEN 'only_stored'
                         WHEN stored_rows = 0 THEN 'only_loaded'
                         WHEN stored_rows != loaded_rows THEN 'count'
                         WHEN stored_rows = 1 AND size(changed) > 0 THEN 'values' END"""
    return (
        union_all(sides)
        .groupBy(*_NATURAL_KEY_SCHEMA)
        .agg(
            expr("count_if(is_stored) AS stored_rows"),
            expr("count_if(NOT is_stored) AS loaded_rows"),
            expr("max(fields) FILTER (WHERE is_stored) AS old"),
            expr("max(fields) FILTER (WHERE NOT is_stored) AS new"),
        )
        .withColumn("changed", expr(f"array_compact(array({changed_exprs}))"))
        .withColumn("difference", expr(difference))
        .filter("difference IS NOT NULL")
        .withColumn(
            "changed_fields", expr("if(difference = 'values', changed, array())")
        )
        .select(
            *_NATURAL_KEY_SCHEMA,
            "difference",
            "stored_rows",
            "loaded_rows",
            "changed_fields",
        )
    )
