"""Recommend new actors to each director using communities in the collaboration graph.

Label propagation (Raghavan, Albert and Kumara, 2007) assigns directors to communities (``circle``).
Actors are ranked by castings per director, both within each community and globally. For each director,
both rankings are scanned until they yield enough actors the director has not worked with.

To avoid cross-joining a movie's directors with its full cast, labels propagate through its set of
directors (``crew``), and people with identical movie sets are grouped into one ``cohort``.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from reelsmith.learning.split import TRAINING_END, is_before_cutoff
from reelsmith.model import ACTOR, DIRECTOR, Catalog, union_all
from reelsmith.operators.numbering import build_id_mapping, decode_ids, encode_ids
from reelsmith.runtime import (
    materialize,
    run_concurrently,
    get_shuffle_partitions,
    allow_skew_join,
    ensure_parallelism,
)

PROPAGATION_STEPS = 3

# Initial scan depth per ranking, and its multiplier for cohorts that still need more candidates.
MAX_FREQUENT_ACTORS = 30
DEPTH_GROWTH_FACTOR = 16

# Pseudo-count added to the number of directors to smooth casting rates.
PRIOR_DIRECTORS = 2

_PAIR_COLUMNS = ["director_id", "actor_id"]


def _get_credit_links(
    catalog: Catalog, movie_id_map: DataFrame, actor_id_map: DataFrame
) -> list[DataFrame]:
    """Return the distinct director links and actor links for movies in ``movie_id_map`` that have both.

    Movie and actor ids are integer-encoded.
    """
    directed = encode_ids(
        catalog.named_links(DIRECTOR).select("movie_id", "director_id"), movie_id_map
    )
    acted = encode_ids(
        catalog.links(ACTOR).select("movie_id", "actor_id"), actor_id_map, movie_id_map
    )
    directed = materialize(directed.distinct(), "directed")
    acted = materialize(
        acted.distinct().join(directed.select("movie_id").distinct(), "movie_id"),
        "credits",
    )
    return [
        materialize(
            directed.join(acted.select("movie_id").distinct(), "movie_id"), "credits"
        ),
        acted,
    ]


def _set_digest(column: str) -> Column:
    """Aggregate a set of distinct values into an order-independent 128-bit hash."""
    return struct(
        *(bit_xor(xxhash64(lit(half), column)).alias(half) for half in ("high", "low"))
    )


def _build_cohorts(links: DataFrame, person: str) -> tuple[DataFrame, DataFrame]:
    """Return each person's ``cohort``, and each cohort's movies with its ``members`` count."""
    person_cohorts = materialize(
        links.groupBy(person).agg(_set_digest("movie_id").alias("cohort")), "cohorts"
    )
    cohort_movies = (
        links.join(person_cohorts, person)
        .groupBy("cohort", "movie_id")
        .agg(count("*").alias("members"))
    )
    return person_cohorts, materialize(cohort_movies, "cohort-movies")


def _select_top_community(
    votes: DataFrame, node_col: str, weight_expr: str
) -> DataFrame:
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    vote_totals = votes.groupBy(node_col, "circle").agg(
        expr(f"sum(CAST({weight_expr} AS decimal(24,9))) AS votes")
    )
    top_communities = vote_totals.groupBy(node_col).agg(
        expr("max(struct(votes, circle)) AS best")
    )
    return allow_skew_join(
        top_communities.select(node_col, "best.circle", "best.votes")
    )


def movie_circles(directed: DataFrame, acted: DataFrame) -> DataFrame:
    """Assign each movie a community (``circle``) by a weighted vote of all its directors.

    Each iteration propagates labels from actors to crews, from crews to directors, and back to crews.
    An actor's weight is divided by their number of crews, so prolific actors do not merge communities.
    """
    crews = materialize(
        directed.groupBy("movie_id").agg(
            bit_xor(xxhash64("director_id")).alias("crew")
        ),
        "crews",
    )
    crew_directors = materialize(
        directed.join(crews, "movie_id").select("crew", "director_id").distinct(),
        "seats",
    )
    casting_counts = (
        acted.join(crews, "movie_id")
        .groupBy("crew", xxhash64("actor_id").alias("actor"))
        .count()
    )
    actor_degrees = (
        casting_counts.groupBy("actor")
        .agg(count("*").alias("crews"))
        .filter("crews > 1")
    )
    shared_actors = materialize(
        casting_counts.join(allow_skew_join(actor_degrees), "actor"), "shared-actors"
    )
    votes = shared_actors.withColumn("circle", col("crew"))
    for _ in range(PROPAGATION_STEPS):
        actor_labels = _select_top_community(votes, "actor", "count")
        crew_votes = _select_top_community(
            shared_actors.join(actor_labels, "actor"), "crew", "count / crews"
        )
        director_labels = _select_top_community(
            crew_directors.join(crew_votes, "crew"), "director_id", "votes"
        )
        crew_labels = materialize(
            _select_top_community(
                crew_directors.join(director_labels, "director_id"), "crew", "votes"
            ),
            "circles",
        )
        votes = shared_actors.join(crew_labels, "crew")
    return materialize(
        crews.join(crew_labels, "crew").select("movie_id", "circle"), "circles"
    )


def _get_top_ranked_actors(rankings: DataFrame, depth: int) -> DataFrame:
    """Return the top ``depth`` actors per ranking. Prune salted buckets first so no task processes a full ranking."""
    salt = pmod(F.hash("actor_id"), lit(get_shuffle_partitions(rankings.sparkSession)))
    for window in (Window.partitionBy("ranking", salt), Window.partitionBy("ranking")):
        rank = row_number().over(window.orderBy(desc("score"), "actor_id"))
        rankings = rankings.withColumn("place", rank).filter(f"place <= {depth}")
    return materialize(rankings, "leading")


def _read(
    cohort_rankings: DataFrame,
    top_actors: DataFrame,
    cohort_movies: DataFrame,
    acted: DataFrame,
) -> DataFrame:
    """Return the top actors in each cohort's rankings, flagging those it has not worked with as ``is_new``.

    Each movie is joined only to its own directors' rankings, regardless of how many others contain its actors.
    """
    movie_rankings = cohort_movies.join(cohort_rankings, "cohort")
    top_actor_credits = acted.join(top_actors, "actor_id", "left_semi")
    ranked_credits = (
        movie_rankings.select("movie_id", "ranking")
        .distinct()
        .join(top_actor_credits, "movie_id")
    )
    ranked_credits = ranked_credits.join(
        top_actors, ["ranking", "actor_id"], "left_semi"
    )
    existing_pairs = (
        movie_rankings.join(ranked_credits, ["movie_id", "ranking"])
        .select("cohort", "actor_id")
        .distinct()
    )
    candidates = ensure_parallelism(cohort_rankings).join(top_actors, "ranking")
    candidates = candidates.join(
        existing_pairs.withColumn("is_new", lit(False)), ["cohort", "actor_id"], "left"
    )
    return materialize(candidates.fillna(True, ["is_new"]), "offers")


def get_top_new_actors(
    directed: DataFrame, acted: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` actors each director has not worked with, by highest community or global ``score``."""
    communities, (cohorts, cohort_movies) = run_concurrently(
        directed.sparkSession,
        [
            partial(movie_circles, directed, acted),
            partial(_build_cohorts, directed, "director_id"),
        ],
    )
    cohort_communities = _select_top_community(
        cohort_movies.join(communities, "movie_id"), "cohort", "1"
    )

    def explode_rankings(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", "explode(array('all', string(circle))) AS ranking"
        ).filter("ranking IS NOT NULL")

    cohort_rankings = explode_rankings(
        cohorts.groupBy("cohort").count().join(cohort_communities, "cohort", "left")
    )
    cohort_rankings = materialize(
        cohort_rankings.select("cohort", "ranking", "count"), "readers"
    )
    casting_rates = allow_skew_join(
        explode_rankings(acted.join(communities, "movie_id", "left"))
        .groupBy("ranking", "actor_id")
        .count()
        .join(
            allow_skew_join(
                cohort_rankings.groupBy("ranking").agg(
                    F.sum("count").alias("directors")
                )
            ),
            "ranking",
        )
        .selectExpr(
            "ranking", "actor_id", f"count / (directors + {PRIOR_DIRECTORS}) AS score"
        )
    )

    candidate_batches = []
    depth = MAX_FREQUENT_ACTORS
    cohort_rankings = cohort_rankings.drop("count")
    while not candidate_batches or not cohort_rankings.isEmpty():
        candidate_batches.append(
            _read(
                cohort_rankings,
                _get_top_ranked_actors(casting_rates, depth),
                cohort_movies,
                acted,
            )
        )
        progress = candidate_batches[-1].groupBy("cohort", "ranking")
        progress = progress.agg(
            expr(f"count_if(is_new) < {top_k} AND max(place) = {depth} AS reads_on")
        )
        cohort_rankings = materialize(
            progress.filter("reads_on").drop("reads_on"), "readers"
        )
        casting_rates = casting_rates.join(
            cohort_rankings.select("ranking").distinct(), "ranking", "left_semi"
        )
        depth *= DEPTH_GROWTH_FACTOR

    rank = row_number().over(
        Window.partitionBy("cohort").orderBy(desc("score"), "actor_id")
    )
    # An actor appears at most twice per cohort in each batch, so this limit retains every top actor's best score.
    candidates = (
        union_all(candidate_batches)
        .filter("is_new")
        .select("cohort", "actor_id", "score", rank.alias("place"))
    )
    candidates = candidates.filter(f"place <= {2 * len(candidate_batches) * top_k}")
    candidates = candidates.groupBy("cohort", "actor_id").agg(
        F.max("score").alias("score")
    )
    top_candidates = allow_skew_join(
        candidates.withColumn("place", rank).filter(f"place <= {top_k}")
    )
    return top_candidates.join(cohorts, "cohort").select(
        "director_id", "place", "actor_id", "score"
    )


def suggest_cast(
    catalog: Catalog, training_end: date = TRAINING_END, top_k: int = 10
) -> DataFrame:
    """For each director in the training period, recommend the ``top_k`` actors they have not worked with."""
    movie_id_map = build_id_mapping(
        catalog.movie.filter(is_before_cutoff(training_end)), "movie_id"
    )
    actor_id_map = build_id_mapping(catalog.entities(ACTOR), "actor_id")
    recommendations = get_top_new_actors(
        *_get_credit_links(catalog, movie_id_map, actor_id_map), top_k
    )
    return materialize(
        decode_ids(recommendations, actor_id_map, "actor_id"), "suggestions"
    )


def compute_pair_recall(
    recommendations: DataFrame, catalog: Catalog, training_end: date = TRAINING_END
) -> Row:
    """Return the exact recall (``share``) and count (``tested``) of director-actor pairs first seen in the test period.

    Pairs are counted at the cohort level and multiplied by the cohort sizes.
    """
    movie_id_map = build_id_mapping(catalog.movie, "movie_id")
    actor_id_map = build_id_mapping(catalog.entities(ACTOR), "actor_id")
    directed, acted = _get_credit_links(catalog, movie_id_map, actor_id_map)
    movie_splits = encode_ids(
        catalog.movie.select("movie_id", is_before_cutoff(training_end).alias("older")),
        movie_id_map,
    )
    recommendations = encode_ids(recommendations.select(*_PAIR_COLUMNS), actor_id_map)
    (_, director_cohort_movies), (_, actor_cohort_movies) = run_concurrently(
        recommendations.sparkSession,
        [
            partial(_build_cohorts, directed, "director_id"),
            partial(_build_cohorts, acted, "actor_id"),
        ],
    )
    pair_counts = (
        director_cohort_movies.join(movie_splits, "movie_id")
        .join(actor_cohort_movies.toDF("troupe", "movie_id", "actors"), "movie_id")
        .groupBy("cohort", "troupe")
        .agg(expr("if(max(older), 0, max(members * actors)) AS pairs"))
    )
    test_director_links = directed.join(movie_splits.filter("NOT older"), "movie_id")
    hits = recommendations.join(test_director_links, "director_id").join(
        acted, ["movie_id", "actor_id"], "left_semi"
    )
    return (
        pair_counts.selectExpr("0 AS hits", "pairs")
        .union(hits.select(*_PAIR_COLUMNS).distinct().selectExpr("1", "0"))
        .selectExpr(
            "try_divide(sum(hits), sum(pairs)) AS share", "nvl(sum(pairs), 0) AS tested"
        )
        .first()
    )
