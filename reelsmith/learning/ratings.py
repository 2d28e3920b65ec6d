"""Predict ratings from a movie's numeric features and target encodings of its genres, directors and cast."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from reelsmith.functions.snapshots import get_integer_field
from reelsmith.learning.split import TRAINING_END, is_before_cutoff
from reelsmith.model import KINDS, Catalog, union_by_kind
from reelsmith.operators.snapshots import with_snapshot
from reelsmith.runtime import materialize, allow_skew_join

LOWEST, HIGHEST = 1.0, 10.0

# Target encodings are smoothed toward the global mean by adding this many pseudo-observations.
PRIOR_MOVIES = 3

RIDGE_PENALTY = 0.001

_NUMERIC_FEATURES = {
    "popularity": "ln(1 + double(greatest(votes, 0)))",
    "has_votes": "double(votes IS NOT NULL)",
    "decades": "if(year_start BETWEEN 1880 AND 2100, (year_start - 2000) / 10, 0)",
    "has_year": "if(year_start BETWEEN 1880 AND 2100, 1D, 0D)",
    "is_series": "if(year_end > 0, 1D, 0D)",
    "length": "ln(1 + least(greatest(runtime_min, 0), 1000))",
    "has_length": "if(runtime_min > 0, 1D, 0D)",
    "is_episode_length": "if(runtime_min BETWEEN 1 AND 65, 1D, 0D)",
    "is_feature_length": "if(runtime_min BETWEEN 66 AND 200, 1D, 0D)",
    "takings": "ln(1 + greatest(gross, 0))",
    "has_takings": "if(gross > 0, 1D, 0D)",
}

_TARGET_ENCODING_COLUMNS = [f"{kind.name}_record" for kind in KINDS]


def _compute_target_encodings(
    catalog: Catalog, labels_df: DataFrame, global_mean: float
) -> DataFrame:
    """Return the mean target encoding per movie and entity kind, as a smoothed offset from the global mean.

    Encodings are leave-one-out: a training movie's own rating is excluded to avoid target leakage.
    """
    links_df = union_by_kind(
        lambda kind: catalog.links(kind).selectExpr(
            "movie_id", f"{kind.id_column} AS entity_id"
        )
    )
    residuals_df = links_df.join(
        labels_df.select("movie_id", (col("label") - global_mean).alias("excess")),
        "movie_id",
        "left",
    )
    entity_totals_df = residuals_df.groupBy("kind", "entity_id").agg(
        F.sum("excess").alias("total"), count("excess").alias("movies")
    )
    encoding_sql = f"(nvl(total, 0) - nvl(excess, 0)) / (movies - nvl2(excess, 1, 0) + {PRIOR_MOVIES})"
    agg_exprs = (
        F.expr(f"avg(if(kind = '{kind.name}', {encoding_sql}, NULL)) AS {name}")
        for kind, name in zip(KINDS, _TARGET_ENCODING_COLUMNS)
    )
    return (
        residuals_df.join(allow_skew_join(entity_totals_df), ["kind", "entity_id"])
        .groupBy("movie_id")
        .agg(*agg_exprs)
    )


def predict_ratings(catalog: Catalog, training_end: date = TRAINING_END) -> DataFrame:
    """Train on rated movies created before the cutoff; return ``actual_rating`` and ``predicted_rating`` for the rest."""
    movies_df = (
        with_snapshot(catalog.movie)
        .withColumn("votes", get_integer_field("snapshot", "votes"))
        .withColumn(
            "actual_rating",
            F.expr(f"if(rating BETWEEN {LOWEST} AND {HIGHEST}, rating, NULL)"),
        )
        .withColumn("label", when(is_before_cutoff(training_end), col("actual_rating")))
        .selectExpr(
            "movie_id",
            "actual_rating",
            "label",
            *(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()),
        )
    )
    movies_df = materialize(movies_df, "rating-inputs")
    global_mean = movies_df.agg(avg("label")).first()[0]
    if global_mean is None:
        return movies_df.selectExpr(
            "movie_id", "actual_rating", "double(NULL) AS predicted_rating"
        )

    features_df = movies_df.join(
        _compute_target_encodings(catalog, movies_df, global_mean), "movie_id", "left"
    ).fillna(0.0, _TARGET_ENCODING_COLUMNS)
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, *_TARGET_ENCODING_COLUMNS], outputCol="features"
    )
    assembled_df = assembler.transform(materialize(features_df, "rating-features"))
    regression = LinearRegression(
        regParam=RIDGE_PENALTY, standardization=False, solver="normal"
    )
    model = regression.fit(assembled_df.filter("label IS NOT NULL"))
    return model.transform(assembled_df.filter("label IS NULL")).selectExpr(
        "movie_id",
        "actual_rating",
        f"least(greatest(prediction, {LOWEST}D), {HIGHEST}D) AS predicted_rating",
    )


def compute_rating_rmse(predictions_df: DataFrame) -> Row:
    """Return the root mean squared error (``rmse``) and the number of movies with an actual rating (``tested``)."""
    rmse_sql = "sqrt(avg(pow(predicted_rating - actual_rating, 2))) AS rmse"
    return predictions_df.selectExpr(rmse_sql, "count(actual_rating) AS tested").first()
