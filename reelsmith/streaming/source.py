"""Streaming file source, with helpers to replay an archived feed through its input folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from reelsmith.model import INPUT_SCHEMAS, schema_to_ddl
from reelsmith.runtime import HIGH_COMPRESSION_CODEC, temporary_path
from reelsmith.sources.csv_files import unpack_files
from reelsmith.sources.filesystem import Location

Delivery = Callable[[], None]

# By default Spark ignores files over a week older than the newest one, which would skip moved or restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def read_feed_stream(
    spark: SparkSession, inbox: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream feed rows from Parquet files that arrive in ``inbox`` or its subfolders."""
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(max_batch_bytes),
        **UNLIMITED_FILE_AGE_OPTIONS,
    }
    return (
        spark.readStream.schema(schema_to_ddl(INPUT_SCHEMAS["movie_feed"]))
        .options(**options)
        .parquet(inbox)
    )


def _delivery_no(key_column: str, num_deliveries: int) -> Column:
    return pmod(xxhash64(key_column), lit(num_deliveries))


def make_feed_deliveries(
    feed: DataFrame, inbox: str, num_deliveries: int
) -> list[Delivery]:
    """Hash-partition the feed into out-of-order deliveries. Calling one moves its files into the inbox."""
    spark = feed.sparkSession
    staging_dir = Location(spark, temporary_path(spark, "deliveries"))
    inbox_dir = Location(spark, inbox)
    inbox_dir.make_folder()
    assigned_df = feed.withColumn("delivery", _delivery_no("src_seq", num_deliveries))
    assigned_df.write.partitionBy("delivery").parquet(
        staging_dir.path, compression=HIGH_COMPRESSION_CODEC
    )

    def deliver(delivery_no: int) -> None:
        if (partition_dir := staging_dir / f"delivery={delivery_no}").exists():
            partition_dir.move_to(inbox_dir / f"delivery-{delivery_no}")

    return [partial(deliver, delivery_no) for delivery_no in range(num_deliveries)]


def make_csv_deliveries(
    archive: DataFrame, inbox: str, num_deliveries: int
) -> list[Delivery]:
    """Hash-partition archived CSV files into out-of-order deliveries. Calling one unpacks it into the inbox."""
    Location(archive.sparkSession, inbox).make_folder()
    delivery_no = _delivery_no("file_no", num_deliveries)
    return [
        partial(unpack_files, archive.filter(delivery_no == index), inbox)
        for index in range(num_deliveries)
    ]


def replay(
    start_query: Callable[[], StreamingQuery], *runs: Sequence[Delivery]
) -> None:
    """For each run, start the query, process the run's deliveries in order, and stop the query."""
    for deliver_first, *remaining_deliveries in runs:
        deliver_first()
        query = start_query()
        try:
            query.processAllAvailable()
            for deliver in remaining_deliveries:
                deliver()
                query.processAllAvailable()
        finally:
            query.stop()
