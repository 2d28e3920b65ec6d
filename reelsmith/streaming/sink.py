"""Exactly-once sink that commits micro-batches to a table store by batch ID."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelsmith.runtime import scratch_scope
from reelsmith.sources.store import Batch, TableStore, Version


def start_idempotent_sink(
    stream: DataFrame,
    store: TableStore,
    checkpoint: str,
    commit: Callable[[DataFrame, Version, Batch], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``commit`` for each micro-batch not yet committed to the store.

    Batch IDs are scoped to the query ID, which is persisted in the checkpoint. A restarted query therefore
    detects a replayed batch, while a query with a new checkpoint starts a new batch sequence.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(f"stream-{query_id}", batch_id)
        base_version = store.current()
        if base_version.includes(batch):
            # Force evaluation: stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            commit(batch_df, base_version, batch)

    return stream.writeStream.foreachBatch(process_batch).start(
        outputMode=output_mode, checkpointLocation=checkpoint
    )
