"""Collaboration graph analytics: frequent pairs, similar movies, distances, connected components and centrality."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lower

from reelsmith.model import ACTOR, DIRECTOR, Catalog, union_by_kind, union_all
from reelsmith.operators import set_overlap
from reelsmith.operators.analytics import active_years, total_gross
from reelsmith.operators.components import assign_group_ids
from reelsmith.operators.numbering import build_id_mapping, decode_ids, encode_ids
from reelsmith.operators.walks import open_network
from reelsmith.runtime import materialize, run_concurrently, allow_skew_join


def _get_movie_people(catalog: Catalog) -> DataFrame:
    """Return a (``movie_id``, ``person``) row for each director and actor of each movie."""
    links = union_by_kind(
        lambda kind: catalog.valid_links(kind).toDF("movie_id", "id"), (DIRECTOR, ACTOR)
    )
    return links.selectExpr("movie_id", "id || ':' || kind AS person")


def find_director_actor_pairs(catalog: Catalog, min_movies: int = 2) -> DataFrame:
    """Find director-actor pairs sharing at least ``min_movies`` movies, with their year range and total gross."""
    spark = catalog.movie.sparkSession
    links = (
        catalog.valid_links(kind).toDF("element", "owner") for kind in (DIRECTOR, ACTOR)
    )
    sides = run_concurrently(
        spark, (partial(materialize, df, "members") for df in links)
    )
    frequencies = set_overlap.count_element_frequencies(*sides)
    indexes = run_concurrently(
        spark,
        (
            partial(set_overlap.index_sets, side, frequencies, min_movies)
            for side in sides
        ),
    )
    return (
        set_overlap.find_shared_elements(*indexes)
        .toDF("director_id", "actor_id", "movie_id")
        .join(catalog.movie, "movie_id")
        .groupBy("director_id", "actor_id")
        .agg(count("*").alias("movie_count"), *active_years(), total_gross())
        .filter(f"movie_count >= {min_movies}")
        .join(
            catalog.entities(DIRECTOR).withColumnRenamed("name", "director_name"),
            "director_id",
        )
        .join(
            catalog.entities(ACTOR).withColumnRenamed("name", "actor_name"), "actor_id"
        )
        .select(
            *("director_id", "actor_id", "director_name", "actor_name"),
            *("movie_count", "first_year", "last_year", "total_gross"),
        )
    )


def find_costar_pairs(catalog: Catalog, min_movies: int = 2) -> DataFrame:
    """Find actor pairs sharing at least ``min_movies`` movies, with the Jaccard similarity of their filmographies."""
    pairs = set_overlap.find_overlapping_pairs(
        catalog.valid_links(ACTOR).toDF("element", "owner"), min_movies
    )
    return pairs.toDF("first_id", "second_id", "shared_movies", "overlap")


def similar_movies(catalog: Catalog, min_people: int = 3, top_k: int = 5) -> DataFrame:
    """For each movie, find the ``top_k`` other movies with the most similar set of directors and actors."""
    movie_id_mapping = build_id_mapping(catalog.movie, "movie_id")
    memberships = []
    for kind_index, kind in enumerate((DIRECTOR, ACTOR)):
        links = encode_ids(
            catalog.links(kind),
            build_id_mapping(catalog.entities(kind), kind.id_column),
            movie_id_mapping,
        )
        memberships.append(
            links.selectExpr(
                "movie_id AS owner", f"2 * {kind.id_column} + {kind_index} AS element"
            )
        )
    nearest = set_overlap.find_nearest_sets(union_all(memberships), min_people, top_k)
    return decode_ids(nearest, movie_id_mapping, "left_id", "right_id").selectExpr(
        "left_id AS movie_id",
        "place",
        "right_id AS similar_id",
        "shared AS shared_people",
        "similarity",
    )


def compute_costar_distance(catalog: Catalog, actor_name: str) -> DataFrame:
    """Compute each actor's degrees of separation from ``actor_name``. The distance is null if unreachable."""
    actors = catalog.entities(ACTOR)
    sources = actors.filter(lower("name") == lower(lit(actor_name))).selectExpr(
        "actor_id AS person"
    )
    with open_network(catalog.valid_links(ACTOR).toDF("work", "person")) as network:
        return actors.join(
            network.distances(sources).toDF("actor_id", "distance"), "actor_id", "left"
        )


def compute_actor_influence(
    catalog: Catalog, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank-style centrality score for each linked actor from a random walk over shared movies."""
    with open_network(catalog.valid_links(ACTOR).toDF("work", "person")) as network:
        return catalog.entities(ACTOR).join(
            network.influence(iterations, damping).toDF("actor_id", "score"), "actor_id"
        )


def find_collaboration_groups(catalog: Catalog) -> DataFrame:
    """Group movies into connected components, where a shared director or actor connects two movies."""
    people = materialize(_get_movie_people(catalog), "people")
    min_movie_ids = people.groupBy("person").agg(F.min("movie_id").alias("b"))
    edges = (
        people.join(allow_skew_join(min_movie_ids), "person")
        .selectExpr("movie_id AS a", "b")
        .filter("a != b")
    )
    return assign_group_ids(
        catalog.movie.selectExpr("movie_id", "movie_id AS node"), edges, "movie_id"
    )
