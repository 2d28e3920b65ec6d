"""Streaming ingestion of CSV deliveries into a staging table, and of feed rows into the catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelsmith.loader import LoadOptions, load_feed
from reelsmith.operators.cleaning import (
    CLEANED_SCHEMA,
    CleaningOptions,
    apply_cleaning_steps,
)
from reelsmith.runtime import materialize
from reelsmith.sources import csv_files
from reelsmith.sources.store import Batch, TableStore, Version
from reelsmith.streaming.sink import start_idempotent_sink
from reelsmith.streaming.source import UNLIMITED_FILE_AGE_OPTIONS

STAGING_SCHEMAS = {
    "staging": {"file_name": "string", "record_no": "bigint", **CLEANED_SCHEMA},
    "unstaged_files": {"file_name": "string", "status": "string"},
}

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _stream_file_names(
    spark: SparkSession, inbox: str, max_batch_files: int
) -> DataFrame:
    """Return a stream with the ``file_name`` of each new file.

    A file source lists each batch's files using the current config of the session that defined it. The source
    is therefore defined in an isolated session and shared with the caller's through a global temp view.
    """
    source_session = spark.newSession()
    view_name = f"arrivals_{uuid.uuid4().hex}"
    for key, value in {
        **spark.conf.getAll,
        **csv_files.get_listing_settings(spark),
    }.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            source_session.conf.set(key, value)
    reader = source_session.readStream.options(
        maxFilesPerTrigger=max_batch_files, **UNLIMITED_FILE_AGE_OPTIONS
    )
    reader.load(inbox, "binaryFile", _FILE_SCHEMA).select(
        csv_files.scanned_file_name()
    ).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("file_name")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def start_csv_staging(
    inbox: str,
    store: TableStore,
    checkpoint: str,
    options: CleaningOptions = CleaningOptions(),
    max_batch_files: int = 10_000,
) -> StreamingQuery:
    """Watch a folder, append each new file's cleaned records to ``staging``, and record rejected files.

    The stream contains only file names, so that large files can be parsed in chunks.
    """
    store.create(STAGING_SCHEMAS)

    def commit_batch(files: DataFrame, base_version: Version, batch: Batch) -> None:
        file_names = [row.file_name for row in files.collect()]
        parsed = materialize(
            csv_files.parse_files(store.spark, inbox, only=file_names), "parsed"
        )
        tables = {
            "staging": apply_cleaning_steps(
                csv_files.get_valid_records(parsed), options
            ),
            "unstaged_files": csv_files.get_rejected_files(parsed),
        }
        store.commit(base_version, append=tables, batch=batch)

    return start_idempotent_sink(
        _stream_file_names(store.spark, inbox, max_batch_files),
        store,
        checkpoint,
        commit_batch,
    )


def unstaged_files(inbox: str, store: TableStore) -> DataFrame:
    """Return the files rejected by the stream, plus the zero-byte and hidden files that Spark skips."""
    non_empty_files = store.spark.read.load(inbox, "binaryFile").select(
        csv_files.scanned_file_name()
    )
    empty_files = csv_files.list_files(store.spark, inbox).join(
        non_empty_files, "file_name", "left_anti"
    )
    skipped_files = empty_files.selectExpr("file_name", "'empty'").union(
        csv_files.list_hidden_files(store.spark, inbox)
    )
    return store.read("unstaged_files").union(skipped_files).distinct()


def start_upserts(
    feed: DataFrame,
    store: TableStore,
    checkpoint: str,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Upsert each micro-batch into the store's catalog.

    With the ``merge`` policy, the result depends only on ``src_seq``, not on arrival order, batch
    boundaries or restarts. ``skip_overlap`` requires rows to arrive in order.
    """
    return start_idempotent_sink(
        feed,
        store,
        checkpoint,
        lambda rows, _, batch: load_feed(store, rows, options, batch),
    )
