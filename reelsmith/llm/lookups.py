"""Skew-tolerant lookup joins that attach per-group results to each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    spark_partition_id,
)

from reelsmith.runtime import get_shuffle_partitions

# Broadcast narrow lookup tables with up to this many rows.
BROADCAST_ROWS = 100_000


def join_lookup_table(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` to a materialized lookup table with one narrow row per key.

    The lookup table's ``load`` column holds each key's data volume in ``rows``. Large tables use a salted
    shuffle join in which each key gets one salt per partition's worth of load. Only the hot keys (those with
    multiple salts) are broadcast, and there are fewer of them than partitions. A row's salt is derived from
    its input partition id, so a retried task sends it to the same shuffle partition.
    """
    num_keys, total_load = lookup_df.agg(count("*"), F.sum("load")).first()
    if num_keys <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df.drop("load")), key, "left")

    num_salts = greatest(
        ceil(
            col("load") / (total_load or 1) * get_shuffle_partitions(rows.sparkSession)
        ),
        lit(1),
    )
    hot_keys_df = lookup_df.select(key, num_salts.alias("salts")).filter("salts > 1")
    salted_df = rows.withColumn("salt", spark_partition_id()).join(
        broadcast(hot_keys_df), key, "left"
    )
    salted_df = salted_df.withColumn("salt", expr("salt % nvl(salts, 1)")).drop("salts")
    replicated_lookup_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("load")
    return salted_df.join(replicated_lookup_df, [key, "salt"], "left").drop("salt")
