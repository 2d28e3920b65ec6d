"""Maintenance jobs that detect or fix data issues in the stored catalog.

Changed tables are written to ``output`` or a new path under the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.loader import utc_now
from reelsmith.model import (
    FIRST_RECORD_COLUMNS,
    KINDS,
    MEASURE_COLUMNS,
    conform_to_schema,
    union_by_kind,
    union_all,
)
from reelsmith.operators import constraints, maintenance, quality, snapshots, typos
from reelsmith.plans.loading import write_tables
from reelsmith.runtime import (
    materialize,
    scratch_path,
    allow_skew_join,
    ensure_parallelism,
)
from reelsmith.sources import documents
from reelsmith.sources.parquet import read_catalog, read_table


def guarded_insert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the pending rows that satisfy the constraints, quarantine the rest, and return each row's status."""
    catalog = read_catalog(spark, data_dir)
    validated = materialize(
        constraints.validate_inserts(
            catalog, read_table(spark, data_dir, "pending_inserts")
        ),
        "judged",
    )
    updated_catalog = constraints.append_pending_rows(
        catalog, validated.filter("status = 'accepted'"), created_at=utc_now()
    )
    write_tables(
        spark,
        {
            **updated_catalog.tables(),
            "refused_inserts": validated.filter("status != 'accepted'"),
        },
        output,
    )
    return validated.select("insert_no", "target_table", "status")


def cascade_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the requested movies and their links, and return the IDs of all remaining rows."""
    catalog = read_catalog(spark, data_dir)
    updated_catalog = catalog.with_tables(
        maintenance.delete_movies(
            catalog, read_table(spark, data_dir, "pending_deletes")
        )
    )
    id_renames = {kind.id_column: "entity_id" for kind in KINDS}
    schema = dict.fromkeys(("table_name", "movie_id", "entity_id"), "string")
    return union_all(
        conform_to_schema(
            rows.withColumnsRenamed(id_renames).selectExpr(
                "*", f"'{table}' AS table_name"
            ),
            schema,
        )
        for table, rows in write_tables(spark, updated_catalog.tables(), output)
        .tables()
        .items()
    )


def drop_dangling_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the link tables without orphaned links, and return each dropped link with its missing side."""
    catalog = read_catalog(spark, data_dir)
    write_tables(spark, maintenance.sound_links(catalog), output)
    return maintenance.dangling_links(catalog)


def merge_duplicate_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate movies by title and year, remap their links, and return the retained movies."""
    tables = maintenance.merge_duplicate_movies(read_catalog(spark, data_dir))
    updated_catalog = write_tables(spark, tables, output)
    deduplicated = tables["movie"].select(
        "movie_id", *FIRST_RECORD_COLUMNS, *MEASURE_COLUMNS, "merged_count"
    )
    return quality.with_link_counts(
        deduplicated,
        union_by_kind(lambda kind: updated_catalog.links(kind).select("movie_id")),
    )


def merge_name_variants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge names that differ only in case, remap their links, and return each name with its canonical form."""
    catalog = read_catalog(spark, data_dir)
    variants = materialize(maintenance.name_variants(catalog), "variants")
    updated_catalog = write_tables(
        spark, maintenance.merge_name_variants(catalog, variants), output
    )
    movie_counts = maintenance.links_per_entity(updated_catalog).toDF(
        "kind", "kept_id", "movie_count"
    )
    return (
        variants.join(allow_skew_join(movie_counts), ["kind", "kept_id"], "left")
        .select("kind", "entity_id", "name", "kept_id", "kept_name", "movie_count")
        .fillna(0, ["movie_count"])
    )


def backfill_descriptions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing descriptions from snapshot synopses, and return each description with its origin."""
    movies = read_table(spark, data_dir, "movie")
    backfilled = write_tables(
        spark,
        {"movie": snapshots.backfill_descriptions(ensure_parallelism(movies))},
        output,
    ).movie
    origin_expr = "CASE WHEN was_stored THEN 'stored' WHEN description IS NOT NULL THEN 'snapshot' ELSE 'none' END"
    stored_flags = movies.selectExpr(
        "movie_id", "description IS NOT NULL AS was_stored"
    )
    return backfilled.join(stored_flags, "movie_id").selectExpr(
        "movie_id", "description", f"{origin_expr} AS origin"
    )


def backfill_billing_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing billing orders from snapshot cast lists, and return all cast links."""
    backfilled = materialize(
        snapshots.backfill_billing_order(read_catalog(spark, data_dir)), "billing"
    )
    write_tables(spark, {"movie_actor": backfilled}, output)
    return backfilled


def export_movie_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export movies with their entity names as JSON documents partitioned by decade, and read them back."""
    path = output or scratch_path(spark, "documents")
    documents.write_documents(
        documents.build_movie_documents(read_catalog(spark, data_dir)), path
    )
    return documents.read_documents(spark, path)


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of same-year movies whose titles differ by a typo and so do not match on the natural key."""
    return typos.near_duplicate_titles(read_table(spark, data_dir, "movie"))


def actor_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster actor names that differ by case or a chain of typos and may refer to the same person."""
    return typos.find_spelling_clusters(
        read_table(spark, data_dir, "actor"), "actor_id"
    )
