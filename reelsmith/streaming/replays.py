"""Prebuilt jobs that replay an archived feed through the streaming queries and return the resulting tables.

A replay backfills a stream's tables from history. The rows arrive out of order in several deliveries,
and jobs that support checkpoint recovery are restarted between deliveries. Tables are written to ``output``,
or to a new folder in the shared checkpoint folder; the inbox and the checkpoint are removed at the end.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsmith.loader import create_catalog, import_catalog
from reelsmith.operators.cleaning import CLEANED_SCHEMA
from reelsmith.operators.quality import merge_overview
from reelsmith.runtime import scratch_path, scratch_scope
from reelsmith.sources.csv_files import file_number
from reelsmith.sources.parquet import read_catalog, read_feed, read_table
from reelsmith.sources.store import TableStore
from reelsmith.streaming.first_seen import (
    cached_movie_keys,
    deduplicate_records,
    new_movies,
    start_appending,
)
from reelsmith.streaming.loading import start_csv_staging, start_upserts, unstaged_files
from reelsmith.streaming.monitoring import start_daily_counts, start_director_gross
from reelsmith.streaming.source import (
    Delivery,
    make_csv_deliveries,
    make_feed_deliveries,
    read_feed_stream,
    replay,
)

log = logging.getLogger(__name__)

NUM_DELIVERIES = 3


@contextmanager
def _feed_stream(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, str, list[Delivery]]]:
    """Yield the feed as a streaming DataFrame, its checkpoint path, and the deliveries that populate its inbox."""
    with scratch_scope(spark):
        inbox = scratch_path(spark, "inbox")
        deliveries = make_feed_deliveries(
            read_feed(spark, data_dir), inbox, NUM_DELIVERIES
        )
        yield read_feed_stream(spark, inbox), scratch_path(
            spark, "checkpoint"
        ), deliveries


def stream_csv_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream CSV files into staging, restarting between deliveries, and return the cleaned records.

    All rejected files, including empty ones, are listed in the ``unstaged_files`` table.
    """
    store = TableStore(spark, output or scratch_path(spark, "csv-staging"))
    with scratch_scope(spark):
        inbox = scratch_path(spark, "inbox")
        checkpoint = scratch_path(spark, "checkpoint")
        deliveries = make_csv_deliveries(
            read_table(spark, data_dir, "feed_files"), inbox, NUM_DELIVERIES
        )
        replay(
            partial(start_csv_staging, inbox, store, checkpoint),
            *([delivery] for delivery in deliveries),
        )
        store.commit(
            store.current(), overwrite={"unstaged_files": unstaged_files(inbox, store)}
        )
    if rejected_counts := dict(
        store.read("unstaged_files").groupBy("status").count().collect()
    ):
        log.warning(
            "Refused files: %s; see the table unstaged_files in %s",
            rejected_counts,
            store.root.path,
        )
    return store.read("staging").select(
        file_number().alias("file_no"), "record_no", *CLEANED_SCHEMA
    )


def stream_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the streamed feed into the stored catalog, with one restart, and return the catalog's movies."""
    store = create_catalog(spark, output or scratch_path(spark, "upserts"))
    import_catalog(store, read_catalog(spark, data_dir))
    with _feed_stream(spark, data_dir) as (feed, checkpoint, deliveries):
        replay(
            partial(start_upserts, feed, store, checkpoint),
            deliveries[:1],
            deliveries[1:],
        )
    return merge_overview(store.catalog(), store.read("load_trail")).drop(
        "movie_id", "applied_rows", "skipped_rows"
    )


def stream_load_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return accepted, rejected and late row counts per capture date, updated after each micro-batch."""
    store = TableStore(spark, output or scratch_path(spark, "load-counts"))
    with _feed_stream(spark, data_dir) as (feed, checkpoint, deliveries):
        replay(partial(start_daily_counts, feed, store, checkpoint), deliveries)
    return store.read("load_counts")


def stream_director_gross(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the total gross per director, updated after each micro-batch."""
    store = TableStore(spark, output or scratch_path(spark, "director-gross"))
    with _feed_stream(spark, data_dir) as (feed, checkpoint, deliveries):
        replay(partial(start_director_gross, feed, store, checkpoint), deliveries)
    return store.read("director_gross")


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the raw records, even when duplicates arrive on both sides of a restart."""
    output = output or scratch_path(spark, "distinct-records")
    with _feed_stream(spark, data_dir) as (feed, checkpoint, deliveries):
        records = deduplicate_records(feed)
        replay(
            partial(start_appending, records, output, checkpoint),
            deliveries[:1],
            deliveries[1:],
        )
    return spark.read.schema(records.schema).parquet(output)


def stream_new_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one event for each streamed movie that is not in the stored catalog."""
    output = output or scratch_path(spark, "new-movies")
    with (
        _feed_stream(spark, data_dir) as (feed, checkpoint, deliveries),
        cached_movie_keys(read_table(spark, data_dir, "movie")) as stored_keys,
    ):
        new_movie_events = new_movies(feed, stored_keys)
        replay(
            partial(start_appending, new_movie_events, output, checkpoint), deliveries
        )
    return spark.read.schema(new_movie_events.schema).parquet(output)
