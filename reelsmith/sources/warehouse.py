"""Expose the catalog to SQL users as tables and persistent views in a Spark metastore schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsmith.functions.text import string_literal
from reelsmith.model import (
    CATALOG_SCHEMAS,
    KINDS,
    Catalog,
    MissingTableError,
    conform_to_schema,
    schema_to_ddl,
)
from reelsmith.runtime import HIGH_COMPRESSION_CODEC, run_concurrently
from reelsmith.sources.filesystem import Location


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A metastore schema containing the seven catalog tables. Supports only one writer at a time.

    Table data is stored in ``<location>/<table>/<version>``. An overwrite writes the next version and then
    updates the table location, so readers never see a partial write. Old versions are retained.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.schema = schema

    def qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(name)}"

    def location(self) -> Location:
        """Return the schema's storage location."""
        schema_info = self.spark.sql(
            f"DESCRIBE SCHEMA {_quote_identifier(self.schema)}"
        ).collect()
        return Location(self.spark, dict(schema_info)["Location"])

    def create(self, location: str) -> Warehouse:
        """Create the schema and tables if they do not exist, preserving existing tables and data files."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.schema)} LOCATION {string_literal(location)}"
        )
        root = self.location()
        for table, schema in CATALOG_SCHEMAS.items():
            version_folders = (
                root / table / name for name in reversed((root / table).names("[0-9]*"))
            )
            folder = next(
                (
                    candidate
                    for candidate in version_folders
                    if (candidate / "_SUCCESS").exists()
                ),
                root / table / f"{0:06}",
            )
            folder.make_folder()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema_to_ddl(schema)}) "
                f"USING parquet OPTIONS (compression '{HIGH_COMPRESSION_CODEC}') LOCATION {string_literal(folder.path)}"
            )
        return self

    def catalog(self) -> Catalog:
        """Refresh and return the catalog tables, raising ``MissingTableError`` for the first missing one."""
        for table in CATALOG_SCHEMAS:
            if not self.spark.catalog.tableExists(self.qualified(table)):
                raise MissingTableError(table, f"schema {self.schema}")
            self.spark.catalog.refreshTable(self.qualified(table))
        return Catalog(lambda table: self.spark.table(self.qualified(table)))

    def _append(self, tables: Mapping[str, DataFrame]) -> None:
        def append_table(table: str) -> None:
            conform_to_schema(tables[table], CATALOG_SCHEMAS[table]).write.insertInto(
                self.qualified(table)
            )

        run_concurrently(self.spark, (partial(append_table, table) for table in tables))

    def fill(self, source: Catalog) -> Warehouse:
        """Populate each empty table with an exact copy of its rows in ``source``. Non-empty tables are unchanged."""
        self._append(
            {
                table: source[table]
                for table, rows in self.catalog().tables().items()
                if rows.isEmpty()
            }
        )
        return self

    def apply(self, movies: DataFrame, inserts: Mapping[str, DataFrame]) -> None:
        """Overwrite the movie table, then append new entities, then append new links.

        Parquet has no multi-table transactions. This order preserves referential integrity, and an
        interrupted load can be completed by rerunning it.
        """
        table_root = self.location() / "movie"
        folder = (
            table_root
            / f"{max(map(int, table_root.names('[0-9]*')), default=0) + 1:06}"
        )
        conform_to_schema(movies, CATALOG_SCHEMAS["movie"]).write.parquet(
            folder.path, compression=HIGH_COMPRESSION_CODEC
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified('movie')} SET LOCATION {string_literal(folder.path)}"
        )
        self._append({kind.name: inserts[kind.name] for kind in KINDS})
        self._append({kind.link_table: inserts[kind.link_table] for kind in KINDS})

    def store_views(self, queries: Mapping[str, str]) -> None:
        """Create or replace a view in the schema for each query. The views persist across sessions."""
        for view, query in queries.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
