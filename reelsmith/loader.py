"""Clean a feed, quarantine invalid rows and atomically merge the valid rows into a catalog."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, lower, xxhash64

from reelsmith.functions.keys import key_to_hex
from reelsmith.model import (
    CATALOG_SCHEMAS,
    RAW_FEED_COLUMNS,
    KINDS,
    Catalog,
    deduplicate_links,
)
from reelsmith.operators import staging
from reelsmith.operators.cleaning import CleaningOptions
from reelsmith.operators.merge import (
    SMALL_KEY_COUNT_THRESHOLD,
    BatchChanges,
    build_initial_changes,
    build_merge_changes,
)
from reelsmith.operators.overlap import mark_applied
from reelsmith.operators.ranges import compute_range_bounds
from reelsmith.runtime import (
    broadcast_if_small,
    materialize,
    materialize_dense,
    run_concurrently,
    scratch_scope,
    ensure_parallelism,
)
from reelsmith.sources import csv_files
from reelsmith.sources.database import Database
from reelsmith.sources.store import Batch, Tables, TableStore, Version
from reelsmith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DUPLICATE_POLICIES = ("merge", "skip_overlap")

# A load is sparse if its accepted row count is below this fraction of the stored movie count.
SPARSE_SHARE = 0.1

# Audit tables, stored alongside the catalog, that record the outcome of each load.
LEDGER_SCHEMAS = {
    "load_reports": {
        "version": "bigint",
        "source": "string",
        **dict.fromkeys(("successful", "errors", "refused_files"), "bigint"),
    },
    "load_trail": {
        "version": "bigint",
        "source": "string",
        "movie_id": "string",
        "is_new": "boolean",
        **dict.fromkeys(
            ("first_seq", "last_seq", "applied_rows", "skipped_rows"), "bigint"
        ),
    },
    "rejected_rows": {
        "version": "bigint",
        "src_seq": "bigint",
        "file_name": "string",
        "record_no": "bigint",
        **dict.fromkeys((*RAW_FEED_COLUMNS, "title", "reason"), "string"),
    },
    "refused_files": {"version": "bigint", "file_name": "string", "status": "string"},
    "refused_inserts": {
        "insert_no": "bigint",
        **dict.fromkeys(
            ("target_table", "movie_id", "title", "entity_id", "name", "status"),
            "string",
        ),
    },
}

STORE_SCHEMAS = {**CATALOG_SCHEMAS, **LEDGER_SCHEMAS}


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading a feed.

    Attributes:
        cleaning: Source-specific cleaning rules.
        on_repeat: ``merge`` applies every accepted row. ``skip_overlap`` skips any row that
            duplicates one of its movie's links, like a database rolling back on a key violation.
        loaded_at: The creation timestamp for new movies. Defaults to the current UTC time.
    """

    cleaning: CleaningOptions = CleaningOptions()
    on_repeat: str = "merge"
    loaded_at: datetime | None = None

    def __post_init__(self):
        if self.on_repeat not in DUPLICATE_POLICIES:
            raise ValueError(
                f"on_repeat must be one of {DUPLICATE_POLICIES}, not {self.on_repeat!r}"
            )


@dataclass(frozen=True)
class LoadReport:
    """Load metrics. Skipped rows count as successful; an already loaded batch reports zero counts."""

    successful: int = 0
    errors: int = 0
    refused_files: int = 0
    already_loaded: bool = False


@dataclass(frozen=True)
class _StagedFeed:
    """A parsed feed: its accepted rows, load metrics and audit records, including rejected rows and files."""

    rows: DataFrame
    report: LoadReport
    ledger: dict[str, DataFrame]

    def ledger_rows(
        self, changes: BatchChanges, base: Version, batch: Batch | None = None
    ) -> Tables:
        """Return the rows to append to each audit table, tagged with the source and the version after ``base``."""
        audit_cols = {
            "version": lit(base.number + 1),
            "source": lit(batch.source if batch else None),
        }
        return {
            table: df.withColumns(audit_cols)
            for table, df in {**self.ledger, "load_trail": changes.movies}.items()
        }


def utc_now() -> datetime:
    """Return the current UTC time, used as the creation timestamp for new movies."""
    return datetime.now(timezone.utc)


def create_catalog(spark: SparkSession, location: str) -> TableStore:
    """Create the catalog and audit tables if they do not exist."""
    return TableStore(spark, location).create(STORE_SCHEMAS)


def _has_catalog(version: Version) -> bool:
    return any(table in version.folders for table in CATALOG_SCHEMAS)


def _prepare_imported_catalog(
    store: TableStore, base: Version, catalog: Catalog
) -> Catalog:
    if _has_catalog(base):
        raise FileExistsError(f"{store.root.path} already holds a catalog")
    return catalog.with_tables(
        {
            kind.link_table: deduplicate_links(catalog.links(kind), kind)
            for kind in KINDS
        }
    )


def import_catalog(store: TableStore, catalog: Catalog) -> TableStore:
    """Copy an existing catalog into a new store, deduplicating its links."""
    base = store.current()
    store.commit(
        base, overwrite=_prepare_imported_catalog(store, base, catalog).tables()
    )
    return store


def _stage_feed(
    feed: DataFrame, options: LoadOptions, refused_files: DataFrame | None
) -> _StagedFeed:
    """Parse and materialize a feed once, separating accepted rows from rejected rows."""
    spark = feed.sparkSession
    staged = materialize_dense(staging.stage_for_load(feed, options.cleaning), "staged")
    counts = staged.agg(*staging.outcome_counts()).first()
    report = LoadReport(
        *counts, refused_files=0 if refused_files is None else refused_files.count()
    )

    metric_cols = {name: lit(value) for name, value in asdict(report).items()}
    ledger = {"load_reports": spark.range(1, numPartitions=1).withColumns(metric_cols)}
    if report.errors:
        ledger["rejected_rows"] = staging.get_rejected_rows(
            staged.filter("reason IS NOT NULL")
        ).hint("rebalance")
    if report.refused_files:
        ledger["refused_files"] = refused_files
    return _StagedFeed(
        staging.prepare_load_rows(staged, options.cleaning), report, ledger
    )


def _compute_catalog_changes(
    rows: DataFrame,
    catalog: Catalog | None,
    options: LoadOptions,
    load_history: DataFrame | None = None,
    sparse: bool = False,
) -> BatchChanges:
    """Compute the changes that accepted rows make to a catalog, or an initial load if ``catalog`` is None."""
    if options.on_repeat == "skip_overlap":
        rows = mark_applied(rows, catalog)
    loaded_at = options.loaded_at or utc_now()
    return (
        build_initial_changes(rows, loaded_at)
        if catalog is None
        else build_merge_changes(rows, catalog, loaded_at, load_history, sparse)
    )


def _read_candidate_movies(
    store: TableStore, base: Version, rows: DataFrame
) -> DataFrame:
    """Read the stored movies that may match incoming rows by title or collide with a new movie's id."""
    join_keys = rows.select(
        explode(array(lower("title"), key_to_hex("movie_key"))).alias("clue")
    )
    join_keys = join_keys.select(xxhash64("clue").alias("clue"))
    join_keys = broadcast_if_small(
        materialize(join_keys.distinct(), "clues"), SMALL_KEY_COUNT_THRESHOLD
    )
    stored_keys = store.read_unpatched("movie", base).selectExpr(
        "movie_id", "explode(array(xxhash64(lower(title)), xxhash64(movie_id))) AS clue"
    )
    ids = materialize(
        stored_keys.join(join_keys, "clue", "left_semi").select("movie_id"),
        "reached-ids",
    )
    return materialize(
        store.read(
            "movie", base, keys=broadcast_if_small(ids, SMALL_KEY_COUNT_THRESHOLD)
        ),
        "reached-movies",
    )


def _log_report(report: LoadReport) -> LoadReport:
    log.info(
        "Loaded %d rows; rejected %d rows and %d files",
        report.successful,
        report.errors,
        report.refused_files,
    )
    return report


def load_feed(
    store: TableStore,
    feed: DataFrame,
    options: LoadOptions = LoadOptions(),
    batch: Batch | None = None,
    refused_files: DataFrame | None = None,
) -> LoadReport:
    """Merge feed rows, ordered by a unique ``src_seq``, into the store's catalog.

    For incremental loads, pass a ``batch`` with each increment. Reloading a batch is then a no-op,
    and ``src_seq`` also determines row precedence across batches.

    Only new entities and links are appended. The movie table is overwritten, or upserted if the feed
    is small relative to it.
    """
    base = store.current()
    store.require(base, STORE_SCHEMAS)
    if base.includes(batch):
        log.info("Batch %d of %s is already in the catalog", batch.number, batch.source)
        return LoadReport(already_loaded=True)
    catalog = store.catalog(base) if _has_catalog(base) else None
    load_history = None
    if batch and batch.source in base.batches:
        load_history = store.read("load_trail", base).filter(
            col("source") == batch.source
        )

    with scratch_scope(store.spark):
        staged = _stage_feed(feed, options, refused_files)
        stored_movie_count = (
            0 if catalog is None else store.read_unpatched("movie", base).count()
        )
        sparse = staged.report.successful < SPARSE_SHARE * stored_movie_count
        if sparse:
            catalog = catalog.with_tables(
                {"movie": _read_candidate_movies(store, base, staged.rows)}
            )
        changes = _compute_catalog_changes(
            staged.rows, catalog, options, load_history, sparse
        )
        movies = (
            changes.inserts
            if catalog is None
            else changes.apply_to(catalog.movie, sparse)
        )
        append_tables = {
            **changes.additions,
            **staged.ledger_rows(changes, base, batch),
        }
        if sparse:
            store.commit(base, batch, upsert={"movie": movies}, append=append_tables)
        else:
            store.commit(base, batch, overwrite={"movie": movies}, append=append_tables)
    return _log_report(staged.report)


def load_merged_copy(
    store: TableStore,
    source_catalog: Catalog,
    feed: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Merge a feed with an existing catalog into a new store, writing each table only once."""
    base = store.current()
    store.require(base, STORE_SCHEMAS)
    imported_catalog = _prepare_imported_catalog(store, base, source_catalog)
    with scratch_scope(store.spark):
        staged = _stage_feed(feed, options, None)
        changes = _compute_catalog_changes(staged.rows, source_catalog, options)
        tables = {"movie": changes.apply_to(source_catalog.movie)}
        for table, new_rows in changes.additions.items():
            tables[table] = imported_catalog[table].unionByName(
                new_rows, allowMissingColumns=True
            )
        store.commit(base, overwrite=tables, append=staged.ledger_rows(changes, base))
    return _log_report(staged.report)


def load_in_increments(
    store: TableStore,
    source: str,
    feed: DataFrame,
    max_batches: int,
    options: LoadOptions = LoadOptions(),
) -> list[LoadReport]:
    """Load a feed in up to ``max_batches`` ascending ranges of ``src_seq``, committing each separately.

    Each increment's batch number is its last ``src_seq``, which serves as the source's high-water mark.
    A rerun after an interruption or after the feed has grown loads only the rows above that mark.
    """

    def get_rows_after(watermark: int | None) -> DataFrame:
        return feed if watermark is None else feed.filter(col("src_seq") > watermark)

    watermark, reports = store.current().batches.get(source), []
    for upper_bound in compute_range_bounds(
        get_rows_after(watermark), "src_seq", max_batches
    ):
        increment = ensure_parallelism(
            get_rows_after(watermark).filter(col("src_seq") <= upper_bound)
        )
        reports.append(load_feed(store, increment, options, Batch(source, upper_bound)))
        watermark = upper_bound
    return reports


def load_csv(
    spark: SparkSession,
    input_path: str,
    catalog_location: str,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load a CSV file, or a directory of CSV files ordered by file number and name.

    Nothing is written if the input or a catalog table is missing. Malformed files are rejected in full
    and recorded in the ``refused_files`` table.
    """
    store = TableStore(spark, catalog_location)
    store.require(store.current(), STORE_SCHEMAS)
    with scratch_scope(spark):
        feed, refused_files = csv_files.read_delivery(spark, input_path)
        return load_feed(store, feed, options, refused_files=refused_files)


def load_into_database(
    database: Database,
    feed: DataFrame,
    ledger_location: str,
    options: LoadOptions = LoadOptions(),
    refused_files: DataFrame | None = None,
) -> LoadReport:
    """Merge feed rows into a database-backed catalog. Audit tables go to a store at ``ledger_location``."""
    catalog = database.catalog()
    ledger = TableStore(database.spark, ledger_location).create(LEDGER_SCHEMAS)
    base = ledger.current()
    with scratch_scope(database.spark):
        staged = _stage_feed(feed, options, refused_files)
        # Matching needs only three movie columns. Materialize each table so it is read from the database once.
        tables = {
            **catalog.tables(),
            "movie": catalog.movie.select("movie_id", "title", "year_start"),
        }
        materialized = run_concurrently(
            database.spark,
            (partial(materialize, df, table) for table, df in tables.items()),
        )
        changes = _compute_catalog_changes(
            staged.rows, catalog.with_tables(dict(zip(tables, materialized))), options
        )
        pending_version = ledger.write(base, append=staged.ledger_rows(changes, base))
        database.apply({"movie": changes.inserts, **changes.additions}, changes.updates)
        ledger.publish(pending_version)
    return _log_report(staged.report)


def get_warehouse_ledger(warehouse: Warehouse) -> TableStore:
    """Return the store for the audit tables, located under the metastore schema's directory."""
    return TableStore(warehouse.spark, (warehouse.location() / "ledger").path)


def load_into_warehouse(
    warehouse: Warehouse,
    feed: DataFrame,
    options: LoadOptions = LoadOptions(),
    refused_files: DataFrame | None = None,
) -> LoadReport:
    """Merge feed rows into a metastore schema's tables. Nothing is written if the schema or a table is missing."""
    catalog = warehouse.catalog()
    ledger = get_warehouse_ledger(warehouse).create(LEDGER_SCHEMAS)
    base = ledger.current()
    with scratch_scope(warehouse.spark):
        staged = _stage_feed(feed, options, refused_files)
        changes = _compute_catalog_changes(staged.rows, catalog, options)
        pending_version = ledger.write(base, append=staged.ledger_rows(changes, base))
        warehouse.apply(changes.apply_to(catalog.movie), changes.additions)
        ledger.publish(pending_version)
    return _log_report(staged.report)
