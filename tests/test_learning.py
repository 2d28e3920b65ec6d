"""Test the rating, genre and casting models for holdout leakage and edge cases."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from reelsmith.learning import casting, genres, ratings
from reelsmith.learning.split import TRAINING_END, is_before_cutoff
from reelsmith.operators.staging import stage
from reelsmith.sources.parquet import read_catalog
from reelsmith.sources.store import TableStore
from tests.helpers import assert_same_rows, make_cast_catalog, make_catalog, rows

TRAIN_SPLIT_CONDITION = "coalesce(created_at < '2023-06-01', false)"
OLD = datetime(2021, 1, 1)
NEW = datetime(2023, 12, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def rmse(pairs) -> float:
    return math.sqrt(
        sum((actual - predicted) ** 2 for actual, predicted in pairs) / len(pairs)
    )


def read_recorded_score(spark, output_dir) -> tuple:
    (score,) = rows(
        TableStore(spark, str(output_dir)).read("model_scores"), "score", "tested"
    )
    return score


def make_training_catalog(spark, casts, crews):
    catalog = make_cast_catalog(spark, casts, crews)
    return catalog.with_tables(
        {"movie": catalog.movie.withColumn("created_at", lit("2021-01-01"))}
    )


def test_held_out_ratings_do_not_influence_predictions(spark, awkward_dir):
    catalog = read_catalog(spark, awkward_dir)
    altered_df = catalog.movie.withColumn(
        "rating", when(is_before_cutoff(TRAINING_END), col("rating")).otherwise(2.0)
    )
    results = (
        ratings.predict_ratings(variant)
        for variant in (catalog, catalog.with_tables({"movie": altered_df}))
    )
    assert_same_rows(
        *(rows(predictions, "movie_id", "predicted_rating") for predictions in results)
    )


@pytest.mark.parametrize(
    "created_at, rating, genre", [(OLD, 7.0, "noir"), (NEW, None, None)]
)
def test_predictions_with_single_row_or_empty_training_set(
    spark, created_at, rating, genre
):
    snapshot = '{"one-line": "A port town."}'
    labeled_movie = {
        "movie_id": "known",
        "title": "A",
        "rating": 7.0,
        "raw_row": snapshot,
        "created_at": created_at,
    }
    movies = [
        labeled_movie,
        {"movie_id": "open", "title": "B", "raw_row": '{"one-line": "?!"}'},
    ]
    catalog = make_catalog(
        spark, movie=movies, genre=[("g", "Noir")], movie_genre=[("known", "g")]
    )
    assert ("open", None, pytest.approx(rating)) in rows(
        ratings.predict_ratings(catalog)
    )
    assert ("open", False, genre) in rows(genres.predict_genres(catalog))


def test_suggests_remaining_actors_when_director_has_cast_all_popular_ones(spark):
    popular = [f"a{n:02d}" for n in range(60)]
    remaining = ["x", "y", "z"]
    catalog = make_training_catalog(
        spark,
        {"one": popular, "two": popular + remaining},
        {"one": ["busy"], "two": ["busier"]},
    )
    suggestions = rows(casting.suggest_cast(catalog), "director_id", "actor_id")
    assert sorted(suggestions) == [("busy", actor) for actor in remaining]


def test_large_crew_and_cast_do_not_cause_join_explosion(spark):
    crew, cast = ([f"{role}{number}" for number in range(30_000)] for role in "da")
    catalog = make_training_catalog(
        spark,
        {"epic": cast, "short": list("klmnopqrstuv")},
        {"epic": crew, "short": ["indie"]},
    )
    suggestions = casting.suggest_cast(catalog)
    assert suggestions.count() == 10 * (len(crew) + 1)
    assert rows(
        suggestions.filter("actor_id LIKE 'a%'").select("director_id").distinct()
    ) == [("indie",)]
    assert (
        casting.compute_pair_recall(suggestions, catalog, date(2020, 1, 1)).tested
        == len(crew) * len(cast) + 12
    )


def test_suggests_next_ranked_actors_when_director_has_cast_top_ones(spark):
    ranked_actors = [f"a{rank:02d}" for rank in range(1, 51)]
    casts = {f"m{size}": ranked_actors[:size] for size in range(30, 51)}
    catalog = make_training_catalog(
        spark,
        casts,
        {movie: ["choosy" if movie == "m30" else "busy"] for movie in casts},
    )
    suggestions = casting.suggest_cast(catalog).orderBy("place")
    assert rows(suggestions, "director_id", "actor_id") == [
        ("choosy", actor) for actor in ranked_actors[30:40]
    ]


def test_movie_clustering_uses_all_co_directors(spark):
    crews = {
        "north 1": ["n1"],
        "north 2": ["n2"],
        **{f"joint {n}": ["n1", f"guest {n}"] for n in range(20)},
    }
    casts = {
        movie: ["regular" if movie.startswith("north") else f"face of {movie}"]
        for movie in crews
    }
    catalog = make_cast_catalog(spark, casts, crews)
    clusters = dict(
        rows(casting.movie_circles(catalog["movie_director"], catalog["movie_actor"]))
    )
    assert clusters.keys() == crews.keys() and len(set(clusters.values())) == 1


def test_candidates_are_capped_for_director_in_many_clusters(spark):
    crews = {
        f"m{n}": ["everywhere", *(f"d{n}-{i}" for i in range(5))] for n in range(200)
    }
    crews |= {f"own{n}": [f"solo{n}"] for n in range(200)}
    casts = {f"m{n}": [f"a{n}"] for n in range(200)} | {
        f"own{n}": [f"a{n}", f"b{n}"] for n in range(200)
    }
    catalog = make_cast_catalog(spark, casts, crews)
    candidates = casting.get_top_new_actors(
        catalog["movie_director"], catalog["movie_actor"].drop("billing_order")
    )
    assert (
        candidates.filter("director_id = 'everywhere'").count()
        <= 2 * casting.MAX_FREQUENT_ACTORS
    )
