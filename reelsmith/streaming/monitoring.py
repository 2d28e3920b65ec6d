"""Streaming aggregations over the feed: daily row counts by outcome, and total gross per director."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, to_date
from pyspark.sql.streaming import StreamingQuery

from reelsmith.operators.cleaning import CleaningOptions
from reelsmith.operators.merge import SMALL_KEY_COUNT_THRESHOLD
from reelsmith.operators.staging import get_accepted_rows, outcome_counts, stage
from reelsmith.runtime import (
    PARTITIONS_SETTING,
    broadcast_if_small,
    materialize,
    run_concurrently,
    session_settings,
)
from reelsmith.sources.store import Batch, TableStore, Version
from reelsmith.streaming.sink import start_idempotent_sink

# Partial aggregation emits one row per day per task, so a few state partitions suffice for any cluster size.
DAY_PARTITIONS = 4

COUNT_SCHEMAS = {
    "load_counts": {
        "capture_day": "date",
        "successful": "bigint",
        "errors": "bigint",
        "late_rows": "bigint",
    },
}

GROSS_SCHEMAS = {
    "director_gross": {"director_name": "string", "total_gross": "decimal(24,2)"},
    "movie_amounts": {
        "movie_key": "string",
        "src_seq": "bigint",
        "gross": "decimal(14,2)",
    },
    "movie_credits": {"movie_key": "string", "director_name": "string"},
}


def compute_daily_counts(
    feed: DataFrame, options: CleaningOptions = CleaningOptions(), late_hours: int = 24
) -> DataFrame:
    """Count accepted, rejected and late rows per capture date."""
    late_count = expr(
        f"count_if(delivered_at - captured_at > INTERVAL {late_hours} HOURS) AS late_rows"
    )
    return (
        stage(feed, options)
        .groupBy(to_date("captured_at").alias("capture_day"))
        .agg(*outcome_counts(), late_count)
    )


def start_daily_counts(
    feed: DataFrame,
    store: TableStore,
    checkpoint: str,
    options: CleaningOptions = CleaningOptions(),
) -> StreamingQuery:
    """Maintain ``load_counts``. State is only one row per day, so no watermark is needed and late rows are kept."""
    store.create(COUNT_SCHEMAS)

    def commit_batch(counts: DataFrame, base_version: Version, batch: Batch) -> None:
        store.commit(base_version, overwrite={"load_counts": counts}, batch=batch)

    with session_settings(feed.sparkSession, {PARTITIONS_SETTING: DAY_PARTITIONS}):
        return start_idempotent_sink(
            compute_daily_counts(feed, options),
            store,
            checkpoint,
            commit_batch,
            output_mode="complete",
        )


def _get_latest_gross(rows: DataFrame) -> DataFrame:
    return rows.groupBy("movie_key").agg(
        F.max("src_seq").alias("src_seq"), max_by("gross", "src_seq").alias("gross")
    )


def _compute_gross_deltas(rows: DataFrame, existing_amounts: DataFrame) -> DataFrame:
    """Return the updated gross and its delta from the stored value for each movie in a batch."""
    return (
        _get_latest_gross(rows)
        .join(
            existing_amounts.toDF("movie_key", "old_seq", "old_gross"),
            "movie_key",
            "left",
        )
        .withColumn("replaces", expr("(src_seq > old_seq) IS NOT FALSE"))
        .withColumn("gross", expr("nvl(if(replaces, gross, old_gross), 0)"))
        .selectExpr(
            "movie_key",
            "src_seq",
            "replaces",
            "gross",
            "gross - nvl(old_gross, 0) AS difference",
        )
    )


def start_director_gross(
    feed: DataFrame,
    store: TableStore,
    checkpoint: str,
    options: CleaningOptions = CleaningOptions(),
) -> StreamingQuery:
    """Maintain ``director_gross`` incrementally, handling updates to the gross of movies already counted.

    Each batch adds a movie's gross delta to its existing directors and its full gross to newly
    credited directors. Only the affected movies and directors are read and written.
    """
    store.create(GROSS_SCHEMAS)

    def commit_batch(rows: DataFrame, base_version: Version, batch: Batch) -> None:
        rows = materialize(rows, "batch")
        affected_keys = broadcast_if_small(
            materialize(rows.select("movie_key").distinct(), "touched"),
            SMALL_KEY_COUNT_THRESHOLD,
        )
        existing_amounts, existing_credits = (
            store.read(table, base_version, keys=affected_keys)
            for table in ("movie_amounts", "movie_credits")
        )
        batch_credits = rows.selectExpr(
            "movie_key", "explode(directors) AS director_name"
        ).distinct()
        changes = _compute_gross_deltas(rows, existing_amounts), batch_credits.join(
            existing_credits, batch_credits.columns, "left_anti"
        )
        amounts, new_credits = run_concurrently(
            store.spark, (partial(materialize, df, "changes") for df in changes)
        )
        existing_credit_deltas = existing_credits.join(
            amounts.filter("difference != 0"), "movie_key"
        ).select("director_name", "difference")
        new_credit_deltas = new_credits.join(amounts, "movie_key").select(
            "director_name", "gross"
        )
        director_deltas = materialize(
            existing_credit_deltas.union(new_credit_deltas), "terms"
        )
        totals = store.read(
            "director_gross",
            base_version,
            keys=broadcast_if_small(
                director_deltas.select("director_name"), SMALL_KEY_COUNT_THRESHOLD
            ),
        )
        totals = (
            totals.union(director_deltas)
            .groupBy("director_name")
            .agg(F.sum("total_gross").alias("total_gross"))
        )
        store.commit(
            base_version,
            upsert={
                "director_gross": totals,
                "movie_amounts": amounts.filter("replaces"),
            },
            append={"movie_credits": new_credits},
            batch=batch,
        )

    return start_idempotent_sink(
        get_accepted_rows(stage(feed, options), "gross", "directors"),
        store,
        checkpoint,
        commit_batch,
    )
