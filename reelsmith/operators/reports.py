"""The five standard reports and the named views that expose them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_last,
    lit,
    lower,
)

from reelsmith.functions.text import string_literal
from reelsmith.model import ACTOR, DIRECTOR, GENRE, Catalog, EntityKind
from reelsmith.runtime import broadcast_if_small


@dataclass(frozen=True)
class ReportSubjects:
    """Filter values and top-N limit for the reports."""

    actor: str
    genre: str
    director: str
    directed_actor: str
    top: int = 5


def _get_links_by_name(catalog: Catalog, kind: EntityKind, name: str) -> DataFrame:
    """Return the ``movie_id`` of each link to an entity with the given name, matched case-insensitively."""
    entity_ids = (
        catalog.entities(kind)
        .filter(lower("name") == lower(lit(name)))
        .select(kind.id_column)
    )
    return (
        catalog.links(kind)
        .join(broadcast_if_small(entity_ids), kind.id_column)
        .select("movie_id")
    )


def _select_report_columns(movies: DataFrame, *extra_columns: str) -> DataFrame:
    return movies.selectExpr(
        "title", "year_start AS year_of_release", "rating", *extra_columns
    )


def gross_sort_order() -> list[Column]:
    """Return sort expressions for descending gross, with tie-breakers for deterministic results."""
    return [
        desc_nulls_last("gross"),
        asc("title"),
        asc_nulls_last("year_start"),
        asc("movie_id"),
    ]


def count_unique_titles(catalog: Catalog) -> DataFrame:
    """Return the exact count of distinct titles, without normalizing their spelling."""
    return catalog.movie.agg(count_distinct("title").alias("unique_titles_count"))


def films_with_actor(catalog: Catalog, actor: str) -> DataFrame:
    """Return an actor's films ordered by year. A film linked to two case variants of the name appears twice."""
    films = catalog.movie.join(_get_links_by_name(catalog, ACTOR, actor), "movie_id")
    return _select_report_columns(films).orderBy(asc_nulls_last("year_of_release"))


def gross_by_director(catalog: Catalog) -> DataFrame:
    """Return total gross per director name, descending. Each co-director is credited with a film's full gross."""
    totals = (
        catalog.links(DIRECTOR)
        .join(catalog.movie, "movie_id")
        .groupBy("director_id")
        .agg(F.sum("gross").alias("total_gross"))
    )
    return (
        totals.join(catalog.entities(DIRECTOR), "director_id")
        .groupBy(col("name").alias("director_name"))
        .agg(F.sum("total_gross").cast("decimal(24,2)").alias("total_gross"))
        .orderBy(desc_nulls_last("total_gross"), "director_name")
    )


def top_grossing(catalog: Catalog, genre: str, limit: int = 5) -> DataFrame:
    """Return a genre's highest-grossing films. A film linked to two case variants of the genre can appear twice."""
    films = catalog.movie.join(_get_links_by_name(catalog, GENRE, genre), "movie_id")
    return _select_report_columns(
        films.orderBy(*gross_sort_order()).limit(limit), "gross"
    )


def collaborations(catalog: Catalog, director: str, actor: str) -> DataFrame:
    """Return the distinct films that a director made with an actor, ordered by year."""
    shared_movie_ids = _get_links_by_name(catalog, DIRECTOR, director).join(
        _get_links_by_name(catalog, ACTOR, actor), "movie_id", "left_semi"
    )
    films = catalog.movie.join(shared_movie_ids, "movie_id", "left_semi")
    return (
        _select_report_columns(films)
        .distinct()
        .orderBy(asc_nulls_last("year_of_release"))
    )


VIEWS = {
    "v_unique_titles": lambda catalog, params: count_unique_titles(catalog),
    "v_films_with_actor": lambda catalog, params: films_with_actor(
        catalog, params.actor
    ),
    "v_director_total_gross": lambda catalog, params: gross_by_director(catalog),
    "v_top_grossing": lambda catalog, params: top_grossing(
        catalog, params.genre, params.top
    ),
    "v_director_actor_films": lambda catalog, params: collaborations(
        catalog, params.director, params.directed_actor
    ),
}


def publish_view(catalog: Catalog, view_name: str, params: ReportSubjects) -> DataFrame:
    """Create or replace a report's temporary view and return a DataFrame that reads from it."""
    report = VIEWS[view_name](catalog, params)
    report.createOrReplaceTempView(view_name)
    return report.sparkSession.table(view_name)


def build_report_queries(
    qualify: Callable[[str], str], params: ReportSubjects
) -> dict[str, str]:
    """Build the five reports as Spark SQL for metastore views. ``qualify`` returns a table's qualified name."""

    def build_links_query(kind: EntityKind, name: str) -> str:
        entity_ids_sql = f"SELECT {kind.id_column} FROM {qualify(kind.name)} WHERE lower(name) = lower({string_literal(name)})"
        links_sql = f"{qualify(kind.link_table)} JOIN ({entity_ids_sql}) namesakes USING ({kind.id_column})"
        return f"SELECT /*+ BROADCAST(namesakes) */ movie_id FROM {links_sql}"

    def build_from_clause(kind: EntityKind, name: str | None = None) -> str:
        if name is not None:
            return f"FROM {qualify('movie')} JOIN ({build_links_query(kind, name)}) USING (movie_id)"
        joins_sql = f"JOIN {qualify(kind.link_table)} USING (movie_id) JOIN {qualify(kind.name)} USING ({kind.id_column})"
        return f"FROM {qualify('movie')} {joins_sql}"

    select_list = "title, year_start AS year_of_release, rating"
    order_by_year = "ORDER BY year_of_release NULLS LAST"
    return {
        "unique_titles": f"SELECT count(DISTINCT title) AS unique_titles_count FROM {qualify('movie')}",
        "films_with_actor": f"SELECT {select_list} {build_from_clause(ACTOR, params.actor)} {order_by_year}",
        "director_total_gross": f"""
            SELECT name AS director_name, sum(gross) AS total_gross {build_from_clause(DIRECTOR)}
            GROUP BY name ORDER BY total_gross DESC NULLS LAST, director_name""",
        "top_comedies_by_gross": f"""
            SELECT {select_list}, gross {build_from_clause(GENRE, params.genre)}
            ORDER BY gross DESC NULLS LAST, title, year_of_release NULLS LAST, movie_id LIMIT {params.top:d}""",
        "director_actor_films": f"""
            SELECT DISTINCT {select_list} {build_from_clause(DIRECTOR, params.director)}
            WHERE movie_id IN ({build_links_query(ACTOR, params.directed_actor)}) {order_by_year}""",
    }
