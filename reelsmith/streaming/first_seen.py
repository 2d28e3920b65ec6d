"""Streaming deduplication that emits each record, or each new movie, exactly once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from reelsmith.functions.keys import movie_key
from reelsmith.model import RAW_FEED_COLUMNS
from reelsmith.operators.cleaning import CleaningOptions
from reelsmith.operators.staging import get_accepted_rows, stage
from reelsmith.runtime import PARTITIONS_SETTING, session_settings

# Deduplication state never expires, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_by_key(stream: DataFrame, key_column: str) -> DataFrame:
    """Keep one row per key, regardless of how late duplicates arrive.

    Spark shuffles every row to its key's state partition. Deduplicating each Arrow batch first
    prevents a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch[key_column]), batch[key_column])
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [key_column]
    )


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Deduplicate on the nine raw feed columns. The state stores a digest of each record instead of its text."""
    digest = unhex(sha2(to_json(array(*RAW_FEED_COLUMNS)), 256))
    return deduplicate_by_key(
        feed.select(*RAW_FEED_COLUMNS, "src_seq", digest.alias("digest")), "digest"
    ).drop("digest")


@contextmanager
def cached_movie_keys(stored_movies: DataFrame) -> Iterator[DataFrame]:
    """Yield the stored movie keys, cached in sorted partitions to avoid reshuffling them in every micro-batch."""
    keys = (
        stored_movies.select(movie_key().alias("movie_key"))
        .distinct()
        .sortWithinPartitions("movie_key")
        .persist()
    )
    try:
        yield keys
    finally:
        keys.unpersist()


def new_movies(
    feed: DataFrame,
    stored_keys: DataFrame,
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Return one row per accepted movie whose ``movie_key`` is not in ``stored_keys``."""
    return (
        deduplicate_by_key(
            get_accepted_rows(stage(feed, options), "title", "year_start"), "movie_key"
        )
        .join(stored_keys, "movie_key", "left_anti")
        .selectExpr("lower(title) AS title_key", "year_start", "src_seq")
    )


def start_appending(rows: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics across restarts.

    Unless overridden in the session config, state is stored in RocksDB with one partition per core.
    """
    spark = rows.sparkSession
    defaults = {
        **STATE_SETTINGS,
        PARTITIONS_SETTING: spark.sparkContext.defaultParallelism,
    }
    with session_settings(
        spark, {key: spark.conf.get(key, str(value)) for key, value in defaults.items()}
    ):
        return rows.writeStream.start(
            output, format="parquet", checkpointLocation=checkpoint
        )
