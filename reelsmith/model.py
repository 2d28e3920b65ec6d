"""The data model: raw feed columns, the seven catalog tables and the three kinds of linked entities."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelsmith.functions.keys import digest
from reelsmith.runtime import allow_skew_join

Schema = Mapping[str, str]


class MissingTableError(LookupError):
    """Raised when a required table is missing from a catalog."""

    def __init__(self, table: str, location: str):
        super().__init__(f"Table '{table}' is missing from {location}")
        self.table = table


@dataclass(frozen=True)
class EntityKind:
    """A kind of entity that movies link to. ``name`` is also its table name."""

    name: str

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def link_table(self) -> str:
        return f"movie_{self.name}"

    @property
    def list_column(self) -> str:
        """The array column that holds a record's entity names of this kind."""
        return f"{self.name}s"


GENRE, DIRECTOR, ACTOR = KINDS = (
    EntityKind("genre"),
    EntityKind("director"),
    EntityKind("actor"),
)

RAW_FEED_COLUMNS = (
    "movies",
    "year_text",
    "genre",
    "rating",
    "one_line",
    "stars",
    "votes",
    "runtime",
    "gross",
)

CATALOG_SCHEMAS: Mapping[str, Schema] = {
    "movie": {
        "movie_id": "string",
        "title": "string",
        "year_start": "int",
        "year_end": "int",
        "rating": "double",
        "gross": "decimal(14,2)",
        "runtime_min": "int",
        "description": "string",
        "raw_row": "string",
        "created_at": "timestamp_ntz",
    },
    "genre": {"genre_id": "string", "name": "string"},
    "director": {"director_id": "string", "name": "string"},
    "actor": {"actor_id": "string", "name": "string"},
    "movie_genre": {"movie_id": "string", "genre_id": "string"},
    "movie_director": {"movie_id": "string", "director_id": "string"},
    "movie_actor": {
        "movie_id": "string",
        "actor_id": "string",
        "billing_order": "smallint",
    },
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "movie_feed": {
        "src_seq": "bigint",
        "delivered_at": "timestamp_ntz",
        "captured_at": "timestamp_ntz",
        **dict.fromkeys(RAW_FEED_COLUMNS, "string"),
    },
    "feed_files": {"file_no": "bigint", "file_name": "string", "csv_text": "string"},
    "pending_inserts": {
        "insert_no": "bigint",
        **dict.fromkeys(
            ("target_table", "movie_id", "title", "entity_id", "name"), "string"
        ),
    },
    "pending_deletes": {"movie_id": "string", "requested_at": "timestamp_ntz"},
}

PRIMARY_KEYS: Mapping[str, tuple[str, ...]] = {
    "movie": ("movie_id",),
    **{kind.name: (kind.id_column,) for kind in KINDS},
    **{kind.link_table: ("movie_id", kind.id_column) for kind in KINDS},
}

REQUIRED_COLUMNS: Mapping[str, tuple[str, str]] = {
    "movie": ("movie_id", "title"),
    **{kind.name: (kind.id_column, "name") for kind in KINDS},
    **{kind.link_table: ("movie_id", kind.id_column) for kind in KINDS},
}

# A movie's first record sets FIRST_RECORD_COLUMNS; each later record overwrites LAST_RECORD_COLUMNS.
FIRST_RECORD_COLUMNS = ("title", "year_start", "year_end")
LAST_RECORD_COLUMNS = ("rating", "gross", "runtime_min", "raw_row")
MEASURE_COLUMNS = ("rating", "gross", "runtime_min")


def schema_to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match a schema exactly, filling missing columns with null."""
    existing_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in existing_cols else 'NULL'} AS {type_}) AS {name}"
            for name, type_ in schema.items()
        )
    )


def union_all(dfs) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_by_kind(
    get_rows: Callable[[EntityKind], DataFrame], kinds: tuple[EntityKind, ...] = KINDS
) -> DataFrame:
    """Union the rows for each entity kind, adding a leading ``kind`` column."""
    return union_all(
        get_rows(kind).select(lit(kind.name).alias("kind"), "*") for kind in kinds
    )


def deduplicate_links(links: DataFrame, kind: EntityKind) -> DataFrame:
    """Deduplicate links by primary key, keeping the lowest ``billing_order`` for cast links."""
    key_cols = PRIMARY_KEYS[kind.link_table]
    links = allow_skew_join(links.select(*CATALOG_SCHEMAS[kind.link_table]))
    agg_exprs = [
        F.min(name).alias(name) for name in links.columns if name not in key_cols
    ]
    return links.groupBy(*key_cols).agg(*agg_exprs) if agg_exprs else links.distinct()


class Catalog:
    """The seven catalog tables as DataFrames, each opened lazily on first access."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = cache(read_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    @property
    def movie(self) -> DataFrame:
        return self["movie"]

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, with parent tables before link tables."""
        return {table: self[table] for table in CATALOG_SCHEMAS}

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Catalog:
        """Return a new catalog with the given tables replaced."""
        return Catalog(lambda table: tables[table] if table in tables else self[table])

    def entities(self, kind: EntityKind) -> DataFrame:
        return self[kind.name]

    def links(self, kind: EntityKind) -> DataFrame:
        """Return all links of a kind, including orphaned links."""
        return self[kind.link_table]

    def named_links(self, kind: EntityKind) -> DataFrame:
        """Inner join links to their entities to add the entity name."""
        return self.links(kind).join(self.entities(kind), kind.id_column)

    def digested_links(self, kind: EntityKind) -> DataFrame:
        """Return all links of a kind as ``movie`` and ``entity`` hash keys, which are cheaper to shuffle than ids."""
        return self.links(kind).select(
            digest("movie_id").alias("movie"), digest(kind.id_column).alias("entity")
        )

    def digested_names(self, kind: EntityKind) -> DataFrame:
        """Return each entity's ``name`` with its hashed id as ``entity``."""
        return self.entities(kind).select(
            digest(kind.id_column).alias("entity"), "name"
        )

    def linked_names(self) -> DataFrame:
        """Return ``kind``, the ``movie`` hash key and ``name`` for every link whose entity exists."""
        return union_by_kind(
            lambda kind: self.digested_links(kind)
            .join(self.digested_names(kind), "entity")
            .drop("entity")
        )

    def valid_links(self, kind: EntityKind) -> DataFrame:
        """Return the id pairs of links whose movie and entity both exist."""
        links = self.links(kind).select("movie_id", kind.id_column)
        links_with_entity = links.join(self.entities(kind), kind.id_column, "left_semi")
        return allow_skew_join(
            links_with_entity.join(self.movie, "movie_id", "left_semi")
        )
