"""Data quality jobs for the stored catalog, the pending rows and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.model import Catalog
from reelsmith.operators import (
    comparison,
    constraints,
    feed_audit,
    history,
    quality,
    snapshots,
)
from reelsmith.operators.ranges import compute_range_bounds
from reelsmith.operators.staging import stage
from reelsmith.plans.loading import create_loaded_store
from reelsmith.runtime import get_shuffle_partitions, ensure_parallelism
from reelsmith.sources.parquet import read_catalog, read_feed, read_table


def _read_catalog_with_pending(spark: SparkSession, data_dir: str) -> Catalog:
    return constraints.append_pending_rows(
        read_catalog(spark, data_dir), read_table(spark, data_dir, "pending_inserts")
    )


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three counts used to validate a load: movies, untitled movies and genre links."""
    return quality.quality_counts(read_catalog(spark, data_dir))


def catalog_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and link coverage for genres, directors and actors."""
    return quality.plausibility(read_catalog(spark, data_dir))


def snapshot_spot_check(
    spark: SparkSession, data_dir: str, seed: int | None = None
) -> DataFrame:
    """Load the feed, sample ten random movies, and return each snapshot with its raw record."""
    store = create_loaded_store(spark, data_dir)
    feed = read_table(spark, data_dir, "movie_feed")
    return quality.spot_check(
        store.read("movie"), store.read("load_trail"), feed, seed=seed
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the primary key and unique name violations that appending the pending rows would cause."""
    return constraints.find_duplicate_keys(_read_catalog_with_pending(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column, including the pending rows."""
    return constraints.count_required_nulls(_read_catalog_with_pending(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing movies or entities, with the pending rows appended."""
    return constraints.find_orphaned_ids(_read_catalog_with_pending(spark, data_dir))


def snapshot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's votes, synopsis and credits, which are stored only in its snapshot."""
    movies = snapshots.with_snapshot_fields(
        ensure_parallelism(read_table(spark, data_dir, "movie"))
    )
    return movies.select("movie_id", "form", "votes", "synopsis", "director", "stars")


def snapshot_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie fields that differ from the snapshot, for example after a manual edit."""
    return snapshots.find_mismatches(
        ensure_parallelism(read_table(spark, data_dir, "movie"))
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine raw feed columns."""
    return feed_audit.profile_columns(read_feed(spark, data_dir))


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unparseable year and number formats to show which cleaning rule would recover the most values."""
    return feed_audit.summarize_parse_failures(read_feed(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded rows, failed rows, movie inserts and movie updates per delivery."""
    return feed_audit.summarize_deliveries(stage(read_feed(spark, data_dir)))


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the feed upsert and return the stored movies it would change."""
    return feed_audit.preview_updates(
        stage(read_feed(spark, data_dir)), read_table(spark, data_dir, "movie")
    )


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each movie's rating, gross and runtime. A load keeps only the latest."""
    range_bounds = compute_range_bounds(
        read_table(spark, data_dir, "movie_feed"),
        "src_seq",
        4 * get_shuffle_partitions(spark),
    )
    return history.build_movie_versions(stage(read_feed(spark, data_dir)), range_bounds)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies whose loaded values come from a late-arriving row that overwrote newer data."""
    return feed_audit.stale_overwrites(stage(read_feed(spark, data_dir)))


def shift_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the column-shift repair changes each director's total gross."""
    return feed_audit.measure_shift_repair_impact(read_feed(spark, data_dir))


def compare_catalogs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report what rebuilding the stored catalog from the feed would remove, add or change."""
    rebuilt_catalog = create_loaded_store(spark, data_dir, output).catalog()
    return comparison.diff_catalogs(read_catalog(spark, data_dir), rebuilt_catalog)
