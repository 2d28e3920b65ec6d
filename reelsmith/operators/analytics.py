"""Catalog-wide aggregations by genre, actor, year and title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    lag,
    lower,
    row_number,
    struct,
    zeroifnull,
)

from reelsmith.functions.numbers import nan_to_null, positive_or_null
from reelsmith.functions.text import MISSING_TEXT
from reelsmith.model import ACTOR, GENRE, Catalog
from reelsmith.operators.reports import gross_sort_order
from reelsmith.runtime import allow_skew_join

PLAUSIBLE_YEARS = (1880, 2100)


def total_gross() -> Column:
    """Return an aggregate expression for the exact sum of non-null gross values."""
    return F.sum("gross").alias("total_gross")


def _mean_rating() -> Column:
    return avg(nan_to_null("rating")).alias("mean_rating")


def active_years() -> list[Column]:
    """Return aggregate expressions for the earliest and latest known start year."""
    year = positive_or_null("year_start")
    return [F.min(year).alias("first_year"), F.max(year).alias("last_year")]


def get_genre_keys(catalog: Catalog) -> DataFrame:
    """Return distinct ``movie_id`` and ``genre_key`` pairs, where the key is the lowercased genre name."""
    return (
        catalog.named_links(GENRE)
        .selectExpr("movie_id", "lower(name) AS genre_key")
        .distinct()
    )


def movies_by_genre(catalog: Catalog) -> DataFrame:
    """Return one row per movie and ``genre_key``."""
    return catalog.movie.join(get_genre_keys(catalog), "movie_id")


def top_grossing_per_genre(catalog: Catalog, top_n: int = 5) -> DataFrame:
    """Return the highest-grossing movies per genre. Each task keeps only its local top N before the shuffle."""
    return (
        movies_by_genre(catalog)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("genre_key").orderBy(*gross_sort_order())
            ),
        )
        .filter(f"place <= {top_n}")
        .selectExpr(
            "genre_key",
            "place",
            "movie_id",
            "title",
            "year_start AS year_of_release",
            "gross",
        )
    )


def summarize_actor_careers(catalog: Catalog) -> DataFrame:
    """Return each actor's movie count, active years, mean rating, total gross and highest-rated title."""
    best_title = "min(if(rating IS NULL OR isnan(rating), NULL, struct(-rating, title))).title AS best_title"
    career_stats = (
        catalog.links(ACTOR)
        .join(catalog.movie, "movie_id")
        .groupBy("actor_id")
        .agg(
            count("*").alias("movie_count"),
            *active_years(),
            _mean_rating(),
            total_gross(),
            expr(best_title),
        )
    )
    return (
        catalog.entities(ACTOR)
        .join(career_stats, "actor_id", "left")
        .fillna(0, ["movie_count"])
    )


def rollup_by_genre_and_year(catalog: Catalog) -> DataFrame:
    """Aggregate movie count, gross and rating by genre and year, with subtotals that count each movie once."""
    grain_expr = """
        CASE WHEN genre_key IS NOT NULL AND release_year IS NOT NULL THEN 'genre_year'
             WHEN genre_key IS NOT NULL THEN 'genre'
             WHEN release_year IS NOT NULL THEN 'year'
             ELSE 'all' END AS grain
    """
    return (
        movies_by_genre(catalog)
        .unionByName(catalog.movie, allowMissingColumns=True)
        .withColumn("release_year", zeroifnull("year_start"))
        .groupingSets(
            [["genre_key", "release_year"], ["genre_key"]], "genre_key", "release_year"
        )
        .agg(count("*").alias("movie_count"), total_gross(), _mean_rating())
        .selectExpr(grain_expr, "*")
    )


def series_running_by_year(
    movies: DataFrame, year_range: tuple[int, int] = PLAUSIBLE_YEARS
) -> DataFrame:
    """Count the finished series that started, ran and ended in each year, filling gaps with zeros."""
    spans = (
        movies.filter(
            f"{year_range[0]} <= year_start AND year_start <= year_end AND year_end <= {year_range[1]}"
        )
        .groupBy("year_start", "year_end")
        .agg(count("*").alias("series"))
    )
    # Add a zero-count span covering the whole period so that years without any series still appear.
    return (
        spans.union(spans.selectExpr("min(year_start)", "max(year_end)", "0"))
        .selectExpr("*", "explode(sequence(year_start, year_end)) AS calendar_year")
        .groupBy("calendar_year")
        .agg(
            expr("sum(series) AS running_count"),
            expr("sum(if(calendar_year = year_start, series, 0)) AS started_count"),
            expr("sum(if(calendar_year = year_end, series, 0)) AS ended_count"),
        )
    )


def find_remakes(movies: DataFrame) -> DataFrame:
    """Pair each movie that reuses a title with the most recent earlier movie of that title."""
    dated_movies = movies.withColumns(
        {"title_key": lower("title"), "rating": nan_to_null("rating")}
    ).filter(f"year_start > 0 AND title_key NOT IN ('', '{MISSING_TEXT}')")
    # Pre-aggregate so each window partition has one row per year, however many movies share the title.
    predecessors = (
        dated_movies.groupBy("title_key", "year_start")
        .agg(F.min(struct("movie_id", "year_start", "rating")).alias("previous"))
        .withColumn(
            "previous",
            lag("previous").over(Window.partitionBy("title_key").orderBy("year_start")),
        )
        .filter("previous IS NOT NULL")
    )
    return dated_movies.join(
        allow_skew_join(predecessors), ["title_key", "year_start"]
    ).selectExpr(
        "movie_id",
        "title",
        "year_start",
        "previous.movie_id AS previous_id",
        "previous.year_start AS previous_year",
        "rating",
        "previous.rating AS previous_rating",
    )
