"""Analytics jobs for the stored catalog, its collaboration network and the feed's titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.operators import analytics, collaboration, estimates
from reelsmith.plans.reports import DEFAULT_REPORT_PARAMS
from reelsmith.runtime import scratch_path, write_and_read
from reelsmith.sources.parquet import read_catalog, read_table


def top_grossing_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-grossing films per genre."""
    return analytics.top_grossing_per_genre(read_catalog(spark, data_dir))


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each actor's filmography."""
    return analytics.summarize_actor_careers(read_catalog(spark, data_dir))


def genre_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, gross and rating by genre and year, with subtotals."""
    return analytics.rollup_by_genre_and_year(read_catalog(spark, data_dir))


def series_running_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the finished series that started, ran and ended in each year."""
    return analytics.series_running_by_year(read_table(spark, data_dir, "movie"))


def remakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies that reuse a title, each with its predecessor and both ratings."""
    return analytics.find_remakes(read_table(spark, data_dir, "movie"))


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director-actor pairs who made at least two movies together."""
    return collaboration.find_director_actor_pairs(read_catalog(spark, data_dir))


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of actors who appear together in at least two movies."""
    return collaboration.find_costar_pairs(read_catalog(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the five most similar movies that share at least three people with it."""
    return collaboration.similar_movies(read_catalog(spark, data_dir))


def costar_distance(
    spark: SparkSession, data_dir: str, actor: str = DEFAULT_REPORT_PARAMS.actor
) -> DataFrame:
    """Compute each actor's degrees of separation from the given actor."""
    return collaboration.compute_costar_distance(read_catalog(spark, data_dir), actor)


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies linked by shared people."""
    return collaboration.find_collaboration_groups(read_catalog(spark, data_dir))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank centrality in the co-star network."""
    return collaboration.compute_actor_influence(read_catalog(spark, data_dir))


def approx_unique_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one title sketch per delivery day, and estimate daily and cumulative distinct title counts."""
    sketches = estimates.build_daily_title_sketches(
        read_table(spark, data_dir, "movie_feed")
    )
    return estimates.estimate_cumulative_titles(
        write_and_read(sketches, output or scratch_path(spark, "title-sketches"))
    )


def approx_actors_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct actors per genre."""
    return estimates.estimate_actors_per_genre(read_catalog(spark, data_dir))


def approx_gross_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of gross per genre."""
    return estimates.estimate_gross_quantiles(read_catalog(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's most frequent titles (heavy hitters) with approximate row counts."""
    return estimates.find_frequent_titles(read_table(spark, data_dir, "movie_feed"))
