"""Jobs that publish and query the standard report views on the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.operators.reports import ReportSubjects, publish_view
from reelsmith.sources.parquet import read_catalog

DEFAULT_REPORT_PARAMS = ReportSubjects(
    actor="Marwen Quillory",
    genre="comedy",
    director="Oswick Tarrowby",
    directed_actor="Dovrin Haskelmoor",
)


def unique_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles."""
    return publish_view(
        read_catalog(spark, data_dir), "v_unique_titles", DEFAULT_REPORT_PARAMS
    )


def films_with_actor(
    spark: SparkSession, data_dir: str, about: ReportSubjects = DEFAULT_REPORT_PARAMS
) -> DataFrame:
    """Return the given actor's films with year and rating, ordered by year."""
    return publish_view(read_catalog(spark, data_dir), "v_films_with_actor", about)


def director_total_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total gross per director in descending order."""
    return publish_view(
        read_catalog(spark, data_dir), "v_director_total_gross", DEFAULT_REPORT_PARAMS
    )


def top_comedies_by_gross(
    spark: SparkSession, data_dir: str, about: ReportSubjects = DEFAULT_REPORT_PARAMS
) -> DataFrame:
    """Return the highest-grossing films in the given genre (the top five comedies by default)."""
    return publish_view(read_catalog(spark, data_dir), "v_top_grossing", about)


def director_actor_films(
    spark: SparkSession, data_dir: str, about: ReportSubjects = DEFAULT_REPORT_PARAMS
) -> DataFrame:
    """Return the films the given director and actor made together, ordered by year."""
    return publish_view(read_catalog(spark, data_dir), "v_director_actor_films", about)
