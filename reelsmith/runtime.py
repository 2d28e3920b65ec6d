"""Session management, shared scratch storage and tuning helpers for Spark jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, struct, when

from reelsmith.sources.filesystem import Location

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Unlike Spark's default codec, zstd uses entropy coding, which is needed to compress hex IDs and short names.
HIGH_COMPRESSION_CODEC = "zstd"

# Make adaptive query execution (AQE) split skewed join partitions even if that adds a shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    **SKEW_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` local threads, or on the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("reelsmith").config(map=SESSION_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            PARTITIONS_SETTING, local_cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        Location(spark, tempfile.gettempdir()).subfolder_until_exit("reelsmith").path
    )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    parent = _work_folder.get() or _get_checkpoint_dir(spark)
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a dedicated directory and delete it on exit."""
    with Location(spark, _get_checkpoint_dir(spark)).temporary_subfolder(
        "work"
    ) as work_dir:
        token = _work_folder.set(work_dir.path)
        try:
            yield
        finally:
            _work_folder.reset(token)


@cache
def _get_session_dir(spark: SparkSession, parent: str) -> str:
    return Location(spark, parent).subfolder_until_exit("session").path


def write_and_read(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def temporary_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, deleted when the enclosing :func:`scratch_scope` (or the application) exits."""
    parent = _work_folder.get() or _get_session_dir(spark, _get_checkpoint_dir(spark))
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and write it to a scratch table on shared storage.

    The table survives executor loss, supports column pruning, and gives Spark accurate size statistics for
    join planning. It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    return write_and_read(rows, temporary_path(rows.sparkSession, label))


def materialize_dense(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but with stronger compression for large tables of IDs and names."""
    return write_and_read(
        rows, temporary_path(rows.sparkSession, label), HIGH_COMPRESSION_CODEC
    )


def materialize_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step computation and keep only its final result, stored as in :func:`materialize`.

    Each step's shuffle files are deleted once its table is written, and intermediate tables are deleted at the
    end. Skew join optimization is enabled even if the session was not created by :func:`build_session`.
    """
    path = temporary_path(spark, label)
    with scratch_scope(spark), session_settings(
        spark, {SHUFFLE_CLEANUP_SETTING: "true", **SKEW_SETTINGS}
    ):
        return write_and_read(compute(), path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks overlap with other work."""
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the block keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions to parallelize text parsing."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() <= cores else rows


def broadcast_if_small(rows: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Count a narrow DataFrame and mark it for broadcast if within ``max_rows``; otherwise joins shuffle it."""
    return broadcast(rows) if rows.count() <= max_rows else rows


def add_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator expression that Spark cannot optimize across."""
    return rows.selectExpr("inline(array(struct(*)))")


def allow_skew_join(rows: DataFrame) -> DataFrame:
    """Allow skew optimization for the join that consumes or produces this DataFrame.

    AQE splits skewed partitions only if both sides come directly from a shuffle and no downstream step relies
    on the join's partitioning. Hiding the partitioning ensures that. Select columns before calling this.
    """
    return add_optimizer_barrier(rows)


def filter_computed(rows: DataFrame, condition: Column, *columns: str) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown, and select ``columns``.

    Spark would push a plain filter below the projections and repeat their parsing for every column
    reference. A generator that yields zero or one row is not pushed down.
    """
    return rows.select(inline(when(condition, array(struct(*columns)))))
