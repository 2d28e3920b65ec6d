"""Predict a movie's genre from its synopsis using naive Bayes with feature selection.

Most words are unrelated to genre, and their noise would outweigh the few informative ones. A word is
therefore selected for a genre only if a log-likelihood ratio test (Dunning, 1993) shows an association.
The model is stored as a table, so neither the vocabulary size nor the number of genres is limited.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, desc, expr, struct, when

from reelsmith.functions.text import tokenize_words
from reelsmith.learning.split import TRAINING_END, is_before_cutoff
from reelsmith.model import Catalog
from reelsmith.operators.analytics import get_genre_keys
from reelsmith.operators.snapshots import HAS_SYNOPSIS, with_snapshot_fields
from reelsmith.runtime import filter_computed, materialize, ensure_parallelism

# Chi-squared critical value for p = 0.001 with one degree of freedom.
MIN_CHI_SQUARED = 10.83

# Minimum log-odds increase per word, since even tiny effects are significant with enough movies.
MIN_WEIGHT = 0.2

# Pseudo-count of movies used to smooth a word's genre rate toward the genre prior.
PRIOR_MOVIES = 2


def _log_odds(probability_col: str) -> str:
    # Decimal sums are order-independent, so identical synopses always get identical scores.
    return f"CAST(ln({probability_col} / (1 - {probability_col})) AS decimal(9,6))"


def _build_synopsis_features(catalog: Catalog, training_end: date) -> DataFrame:
    """Return distinct ``words``, ``has_genre`` and a training-set flag (``learned``) for each movie with a synopsis."""
    labelled_movies = (
        get_genre_keys(catalog).selectExpr("movie_id", "true AS has_genre").distinct()
    )
    return (
        with_snapshot_fields(
            ensure_parallelism(
                catalog.movie.select("movie_id", "raw_row", "created_at")
            )
        )
        .transform(
            filter_computed, expr(HAS_SYNOPSIS), "movie_id", "created_at", "synopsis"
        )
        .select(
            "movie_id",
            is_before_cutoff(training_end).alias("older"),
            array_distinct(tokenize_words("synopsis")).alias("words"),
        )
        .join(labelled_movies, "movie_id", "left")
        .fillna(False, ["has_genre"])
        .selectExpr("movie_id", "words", "has_genre", "older AND has_genre AS learned")
    )


def _fit_word_weights(
    train_df: DataFrame, examples: DataFrame, genre_priors: DataFrame
) -> DataFrame:
    """Return the genre's ``prior`` log odds and the word's additive ``weight`` for each selected word-genre pair."""
    doc_frequencies = (
        train_df.selectExpr("explode(words) AS word")
        .groupBy("word")
        .agg(count("*").alias("movies"))
    )
    negative_class_term = (
        "nvl((movies - hits) * ln((movies - hits) / (movies * (1 - share))), 0)"
    )
    return (
        examples.selectExpr("genre_key", "explode(words) AS word")
        .groupBy("word", "genre_key")
        .agg(count("*").alias("hits"))
        .filter("hits > 1")
        .join(doc_frequencies, "word")
        .join(genre_priors, "genre_key")
        .filter(
            f"2 * (hits * ln(hits / (movies * share)) + {negative_class_term}) > {MIN_CHI_SQUARED}"
        )
        .withColumn(
            "rate", expr(f"(hits + {PRIOR_MOVIES} * share) / (movies + {PRIOR_MOVIES})")
        )
        .selectExpr(
            "word", "genre_key", "prior", f"{_log_odds('rate')} - prior AS weight"
        )
        .filter(f"weight > {MIN_WEIGHT}")
    )


def predict_genres(catalog: Catalog, training_end: date = TRAINING_END) -> DataFrame:
    """Return ``has_genre`` and ``predicted_genre`` for every movie with a synopsis, excluding the training set.

    Trains on movies before the cutoff that have a genre. Falls back to the most common genre if no selected word matches.
    """
    features_df = materialize(
        _build_synopsis_features(catalog, training_end), "synopses"
    )
    train_df = features_df.filter("learned")
    inference_df = features_df.filter("NOT learned")
    train_count = train_df.count()
    if not train_count:
        return inference_df.selectExpr(
            "movie_id", "has_genre", "string(NULL) AS predicted_genre"
        )

    examples = train_df.join(get_genre_keys(catalog), "movie_id")
    genre_priors = examples.groupBy("genre_key").agg(
        expr(f"count(*) / {train_count + 1} AS share")
    )
    genre_priors = materialize(
        genre_priors.withColumn("prior", expr(_log_odds("share"))), "genre-shares"
    )
    weights = materialize(
        _fit_word_weights(train_df, examples, genre_priors), "word-weights"
    )
    most_common_genre = genre_priors.orderBy(desc("share"), "genre_key").first()
    prediction = when(
        col("best.score") > most_common_genre.prior, col("best.genre_key")
    ).otherwise(most_common_genre.genre_key)
    return (
        inference_df.selectExpr("movie_id", "has_genre", "explode_outer(words) AS word")
        .join(weights, "word", "left")
        .groupBy("movie_id", "has_genre", "genre_key")
        .agg(expr("max(prior) + sum(weight) AS score"))
        .groupBy("movie_id", "has_genre")
        .agg(F.max(struct("score", "genre_key")).alias("best"))
        .select("movie_id", "has_genre", prediction.alias("predicted_genre"))
    )


def compute_genre_hit_rate(predictions: DataFrame, catalog: Catalog) -> Row:
    """Return the number of labelled movies (``tested``) and the fraction predicted as one of their genres (``hit_rate``)."""
    ground_truth_df = get_genre_keys(catalog).selectExpr(
        "movie_id", "genre_key AS predicted_genre", "1 AS hit"
    )
    eval_df = predictions.filter("has_genre").join(
        ground_truth_df, ["movie_id", "predicted_genre"], "left"
    )
    return eval_df.selectExpr(
        "avg(nvl(hit, 0)) AS hit_rate", "count(*) AS tested"
    ).first()
