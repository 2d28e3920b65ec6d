"""Jobs that build or update a catalog and read back the result.

Each writes to ``output`` or a new path under the shared checkpoint directory. Inputs are never modified.
Each load's successful and failed row counts are written to the ``load_reports`` table at that location.
"""

from __future__ import annotations

import uuid
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from reelsmith import loader
from reelsmith.loader import LoadOptions
from reelsmith.model import KINDS, PRIMARY_KEYS, Catalog, conform_to_schema, union_all
from reelsmith.operators import merge, quality, reports, staging
from reelsmith.plans.cleaning import extract_csv_deliveries
from reelsmith.plans.reports import DEFAULT_REPORT_PARAMS
from reelsmith.runtime import (
    PARTITIONS_SETTING,
    materialize,
    run_concurrently,
    scratch_path,
    scratch_scope,
    get_shuffle_partitions,
    write_and_read,
)
from reelsmith.sources.database import Database, embedded_database
from reelsmith.sources.parquet import read_catalog, read_feed
from reelsmith.sources.store import Tables, TableStore
from reelsmith.sources.warehouse import Warehouse

DATABASE_SETTING = "spark.reelsmith.database.url"
SCHEMA_SETTING = "spark.reelsmith.schema"

SKIP_OVERLAP = LoadOptions(on_repeat="skip_overlap")

_REPORT_SCHEMA = {
    "report": "string",
    "label": "string",
    "year_of_release": "int",
    "rating": "double",
    "amount": "decimal(24,2)",
}

# View name -> (report name, label expression, amount expression) for the combined report.
_REPORT_COLUMNS = {
    "v_unique_titles": (
        "unique_titles",
        "'unique_titles_count'",
        "unique_titles_count",
    ),
    "v_films_with_actor": ("films_with_actor", "title", "NULL"),
    "v_director_total_gross": ("director_total_gross", "director_name", "total_gross"),
    "v_top_grossing": ("top_comedies_by_gross", "title", "gross"),
    "v_director_actor_films": ("director_actor_films", "title", "NULL"),
}


def create_store(spark: SparkSession, output: str | None = None) -> TableStore:
    """Create a store with all its tables at ``output`` or in a new directory."""
    return loader.create_catalog(spark, output or scratch_path(spark, "catalog"))


def write_tables(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> Catalog:
    """Write the tables in one commit to ``output`` or a new directory, and return the committed version."""
    store = TableStore(spark, output or scratch_path(spark, "tables"))
    base_version = store.create(
        {table: loader.STORE_SCHEMAS[table] for table in tables}
    ).current()
    return Catalog(
        partial(store.read, version=store.commit(base_version, overwrite=tables))
    )


def create_loaded_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> TableStore:
    """Create a store and load the feed into it."""
    store = create_store(spark, output)
    loader.load_feed(store, read_feed(spark, data_dir), options)
    return store


def create_merged_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> TableStore:
    """Create a store containing a copy of the stored catalog with the feed merged into it."""
    store = create_store(spark, output)
    loader.load_merged_copy(
        store, read_catalog(spark, data_dir), read_feed(spark, data_dir), options
    )
    return store


def _as_report(rows: DataFrame, report: str, label: str, amount: str) -> DataFrame:
    report_rows = rows.withColumns(
        {"report": lit(report), "label": expr(label), "amount": expr(amount)}
    )
    return conform_to_schema(report_rows, _REPORT_SCHEMA)


def _resolve_warehouse(
    spark: SparkSession, schema: str | None, location: str
) -> Warehouse:
    default_schema = f"films_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
    return Warehouse(spark, schema or spark.conf.get(SCHEMA_SETTING, default_schema))


def _merge_overview(store: TableStore) -> DataFrame:
    return quality.merge_overview(store.catalog(), store.read("load_trail"))


def catalog_setup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Create a metastore schema if missing, populate its empty tables, rerun the setup, and describe every column.

    The name comes from ``schema``, then the ``spark.reelsmith.schema`` setting, or is derived from the location.
    """
    location = output or scratch_path(spark, "warehouse")
    warehouse = (
        _resolve_warehouse(spark, schema, location)
        .create(location)
        .fill(read_catalog(spark, data_dir))
    )
    return quality.column_inventory(warehouse.create(location).catalog())


def load_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV deliveries from a directory into an empty catalog and return its movies."""
    store = create_store(spark, output)
    with scratch_scope(spark):
        loader.load_csv(spark, extract_csv_deliveries(spark, data_dir), store.root.path)
    return quality.movie_overview(store.catalog())


def load_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed into an empty catalog and return its movies with their link counts."""
    return quality.movie_overview(
        create_loaded_store(spark, data_dir, output).catalog()
    )


def load_skip_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`load_feed`, but skip rows that duplicate one of their movie's links."""
    return _merge_overview(
        create_loaded_store(spark, data_dir, output, SKIP_OVERLAP)
    ).drop("stored_id", "action")


def upsert_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored catalog and return every movie marked as inserted, updated or kept."""
    return _merge_overview(create_merged_store(spark, data_dir, output)).drop(
        "movie_id", "applied_rows", "skipped_rows"
    )


def upsert_skip_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`upsert_feed`, but skip rows that duplicate a link from the catalog or an earlier row."""
    return _merge_overview(
        create_merged_store(spark, data_dir, output, SKIP_OVERLAP)
    ).drop("movie_id")


def upsert_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Get or create the genres, directors and actors in the feed, and return all entities."""
    catalog = read_catalog(spark, data_dir)
    rows = staging.get_accepted_rows(
        staging.stage(read_feed(spark, data_dir)), *(kind.list_column for kind in KINDS)
    )
    resolved = materialize(
        merge.resolve_entities(rows, catalog, loader.utc_now()), "fed-names"
    )
    tables = {
        table: catalog[table].unionByName(new_rows)
        for table, new_rows in merge.get_new_entities(resolved).items()
    }
    return (
        merge.get_stored_entities(write_tables(spark, tables, output))
        .toDF("kind", "id", "name")
        .join(resolved, ["kind", "name"], "left")
        .selectExpr(
            "kind",
            "name",
            "if(is_new, NULL, id) AS stored_id",
            "id AS entity_id",
            "feed_rows",
        )
        .fillna(0, ["feed_rows"])
    )


def upsert_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored catalog and return every link by name, marked as stored or new."""
    return quality.link_overview(
        create_merged_store(spark, data_dir, output).catalog(),
        read_catalog(spark, data_dir),
    )


def database_upsert(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Copy the stored catalog into an empty database, upsert the feed there, and return its movies.

    The JDBC URL comes from ``url`` or the ``spark.reelsmith.database.url`` setting. If neither is set, an
    embedded database is used, which is only accessible in local mode.
    """
    url = url or spark.conf.get(DATABASE_SETTING, None)
    output = output or scratch_path(spark, "database-load")
    with (
        nullcontext(Database(spark, url)) if url else embedded_database(spark)
    ) as database:
        database.create().copy_from(read_catalog(spark, data_dir))
        loader.load_into_database(database, read_feed(spark, data_dir), output)
        overview = quality.merge_overview(
            database.catalog(), TableStore(spark, output).read("load_trail")
        )
        return write_and_read(
            overview.drop("movie_id", "applied_rows", "skipped_rows"),
            f"{output}/overview",
        )


def feed_to_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    about: reports.ReportSubjects = DEFAULT_REPORT_PARAMS,
) -> DataFrame:
    """Load the feed into a new catalog, publish the five reports, and union them with the quality counts."""
    catalog = create_loaded_store(spark, data_dir, output).catalog()
    counts = quality.quality_counts(catalog).unpivot([], None, "label", "amount")

    def publish_report(view: str) -> DataFrame:
        return _as_report(
            reports.publish_view(catalog, view, about), *_REPORT_COLUMNS[view]
        )

    report_dfs = run_concurrently(
        spark, (partial(publish_report, view) for view in reports.VIEWS)
    )
    return union_all(
        [_as_report(counts, "quality_counts", "label", "amount"), *report_dfs]
    )


def _query_warehouse_state(warehouse: Warehouse, stage: str) -> DataFrame:
    """Materialize the schema's current view rows and distinct key count per table, queried with plain SQL."""
    sql = warehouse.spark.sql
    qualified = warehouse.qualified
    report_dfs = [
        _as_report(sql(f"SELECT * FROM {qualified(view)}"), view, label, amount)
        for view, label, amount in _REPORT_COLUMNS.values()
    ]
    for table, key_columns in PRIMARY_KEYS.items():
        key_expr = " || ".join(
            f"octet_length({column}) || ':' || {column}" for column in key_columns
        )
        key_counts = sql(
            f"SELECT count(DISTINCT unhex(md5({key_expr}))) AS key_count FROM {qualified(table)}"
        )
        report_dfs.append(
            _as_report(key_counts, "table_keys", f"'{table}'", "key_count")
        )
    return materialize(
        union_all(report_dfs).selectExpr(f"'{stage}' AS stage", "*"), "reading"
    )


def lasting_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: str | None = None,
    about: reports.ReportSubjects = DEFAULT_REPORT_PARAMS,
) -> DataFrame:
    """Persist the catalog and report views in a metastore schema, and query them before and after a load.

    The views are created once. After the feed is merged and the setup is rerun, a second session queries
    them again. The schema name is resolved as in :func:`catalog_setup`.
    """
    location = output or scratch_path(spark, "warehouse")
    warehouse = (
        _resolve_warehouse(spark, schema, location)
        .create(location)
        .fill(read_catalog(spark, data_dir))
    )
    warehouse.store_views(reports.build_report_queries(warehouse.qualified, about))
    state_before = _query_warehouse_state(warehouse, "before")

    loader.load_into_warehouse(warehouse, read_feed(spark, data_dir))
    warehouse.create(location).fill(read_catalog(spark, data_dir))

    second_session = spark.newSession()
    second_session.conf.set(PARTITIONS_SETTING, get_shuffle_partitions(spark))
    return state_before.union(
        _query_warehouse_state(Warehouse(second_session, warehouse.schema), "after")
    )
