"""Approximate aggregations using fixed-size sketches, so tasks shuffle summaries instead of raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    percentile_approx,
    to_date,
    xxhash64,
)

from reelsmith.functions.text import strip_or_missing
from reelsmith.model import ACTOR, Catalog
from reelsmith.operators.analytics import get_genre_keys, movies_by_genre

# HyperLogLog sketches of 2 ** 15 buckets have a standard error of about 0.6 percent.
HLL_LG_CONFIG_K = 15

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _distinct_sketch(value: Column | str) -> Column:
    # Hash the value first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(value), HLL_LG_CONFIG_K)


def build_daily_title_sketches(feed: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog ``sketch`` of titles for each delivery day."""
    return feed.groupBy(to_date("delivered_at").alias("delivery_day")).agg(
        count("*").alias("row_count"),
        _distinct_sketch(strip_or_missing("movies")).alias("sketch"),
    )


def estimate_cumulative_titles(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct title counts from one sketch per day."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("delivery_day"))
    return sketches.select(
        "delivery_day",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_titles"),
        hll_sketch_estimate(cumulative_sketch).alias("titles_to_date"),
    )


def estimate_actors_per_genre(catalog: Catalog) -> DataFrame:
    """Estimate the number of distinct actors in each genre."""
    return (
        catalog.valid_links(ACTOR)
        .join(get_genre_keys(catalog), "movie_id")
        .groupBy("genre_key")
        .agg(hll_sketch_estimate(_distinct_sketch("actor_id")).alias("actor_estimate"))
    )


def estimate_gross_quantiles(catalog: Catalog, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median and upper quantiles of positive gross values per genre, without interpolation."""
    cents = percentile_approx(
        expr("bigint(gross * 100)"), list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    quantile_exprs = (
        f"CAST(cents[{i}] * 0.01 AS decimal(14,2)) AS {name}"
        for i, name in enumerate(QUANTILES)
    )
    return (
        movies_by_genre(catalog)
        .filter("gross > 0")
        .groupBy("genre_key")
        .agg(count("*").alias("movie_count"), cents.alias("cents"))
        .selectExpr("genre_key", "movie_count", *quantile_exprs)
    )


def find_frequent_titles(feed: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find all lower-cased titles that appear in at least a ``min_support`` fraction of the rows.

    False positives are possible, but none has a frequency below half of ``min_support``.
    The frequent-items sketch is sized to keep the frequency error below a quarter of ``min_support``.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(16 / min_support)
    return (
        feed.select(lower(strip_or_missing("movies")).alias("title_key"))
        .selectExpr(
            f"approx_top_k(title_key, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(top) AS (title_key, row_estimate)", "total_rows")
        .filter(f"row_estimate >= {0.75 * min_support}D * total_rows")
    )
