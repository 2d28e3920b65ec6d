"""Set-based upserts that compute how a batch of staged rows changes the seven catalog tables.

Rows are aggregated by movie and by name, with map-side partial aggregation, before they are joined to
stored data. A heavily skewed title or name therefore reaches those joins as a single row. Name lists
are joined to their movie without pre-aggregation, in a join that adaptive query execution can split.

To reduce shuffle size, keys are 16-byte binaries, and an id that is just the hex encoding of its key
is omitted until a table is written.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from reelsmith.functions.keys import (
    KEY_LENGTH,
    digest,
    entity_key,
    hash_key,
    key_to_hex,
    movie_key,
)
from reelsmith.functions.snapshots import snapshot_from_values
from reelsmith.functions.text import LIST_DELIMITERS, split_list
from reelsmith.model import (
    CATALOG_SCHEMAS,
    FIRST_RECORD_COLUMNS,
    KINDS,
    LAST_RECORD_COLUMNS,
    Catalog,
    EntityKind,
    conform_to_schema,
    union_by_kind,
)
from reelsmith.operators.masks import MASK_BITS, bit_masks, with_membership
from reelsmith.operators.staging import explode_entities
from reelsmith.runtime import (
    SKEW_SETTINGS,
    broadcast_if_small,
    materialize,
    materialize_dense,
    session_settings,
)

# Maximum number of batch keys to broadcast for filtering stored rows at scan time.
SMALL_KEY_COUNT_THRESHOLD = 1_000_000

# Maximum number of name-to-id mappings to broadcast per entity kind.
SMALL_NAME_COUNT_THRESHOLD = 10_000


def _build_snapshot(
    values_column: str = "raw_row", key_column: str = "movie_key"
) -> Column:
    return snapshot_from_values(values_column, key_to_hex(key_column))


@dataclass(frozen=True)
class BatchChanges:
    """The inserts and updates produced by one batch.

    Attributes:
        movies: One row per movie in the batch, with the columns of :func:`aggregate_movie_records`,
            ``movie_id``, ``created_at``, ``is_new``, and flags for overwriting a stored movie's
            first-record columns (``sets_first``) or last-record columns (``sets_last``).
        additions: Rows to insert into the three entity tables and the three link tables.
        new_movies: The new ``movies``, with ``movie_key`` and the movie table's columns.
    """

    movies: DataFrame
    additions: dict[str, DataFrame]
    new_movies: DataFrame

    @property
    def inserts(self) -> DataFrame:
        """Rows to insert into the movie table."""
        return conform_to_schema(
            self.new_movies.withColumn("raw_row", _build_snapshot()),
            CATALOG_SCHEMAS["movie"],
        )

    @property
    def _overwriting(self) -> DataFrame:
        return self.movies.filter("NOT is_new AND (sets_first OR sets_last)")

    @property
    def updates(self) -> DataFrame:
        """Movies in the batch that update a stored row."""
        return self._overwriting.withColumn("raw_row", _build_snapshot())

    def apply_to(
        self, stored_movies: DataFrame, only_changed: bool = False
    ) -> DataFrame:
        """Return the upserted movie table, or just its inserted and updated rows if ``only_changed`` is set.

        Overwrites are controlled by flags, so a null can replace a stored value. Stored movies skip the
        join unless their id hash is present in a bounded-size bitmask filter.
        """
        overwrite_flags = {
            **dict.fromkeys(FIRST_RECORD_COLUMNS, "sets_first"),
            **dict.fromkeys(LAST_RECORD_COLUMNS, "sets_last"),
        }
        update_struct = struct(
            "movie_key", "sets_first", "sets_last", *overwrite_flags
        ).alias("fed")
        updates = self._overwriting.select("movie_id", update_struct)
        passthrough_rows = self.inserts
        if not only_changed:
            bit_index = pmod(
                xxhash64("movie_id"), lit(MASK_BITS * SMALL_KEY_COUNT_THRESHOLD)
            )
            masks = broadcast(bit_masks(self.movies.filter("NOT is_new"), bit_index))
            flagged_movies = with_membership(
                stored_movies, masks, bit_index, "may_change"
            )
            stored_movies = flagged_movies.filter("may_change").drop("may_change")
            passthrough_rows = (
                flagged_movies.filter("NOT may_change")
                .drop("may_change")
                .unionByName(passthrough_rows)
            )
        return (
            stored_movies.join(updates, "movie_id", "inner" if only_changed else "left")
            .withColumn(
                "fed",
                col("fed").withField(
                    "raw_row", _build_snapshot("fed.raw_row", "fed.movie_key")
                ),
            )
            .withColumns(
                {
                    name: expr(f"if(fed.{flag}, fed.{name}, {name})")
                    for name, flag in overwrite_flags.items()
                }
            )
            .drop("fed")
            .unionByName(passthrough_rows)
        )


def aggregate_movie_records(rows: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``movie_key``, using its first and last applied rows by ``src_seq``.

    Aggregates the first-record and last-record columns present in the input, and adds ``first_seq``,
    ``last_seq``, ``applied_rows``, ``skipped_rows`` and any ``extra_aggregates``. Rows where
    ``applied`` is false are only counted.
    """
    applied_seq = expr(
        "if(applied, src_seq, NULL)" if "applied" in rows.columns else "src_seq"
    )
    first_columns = [name for name in FIRST_RECORD_COLUMNS if name in rows.columns]
    last_columns = [name for name in LAST_RECORD_COLUMNS if name in rows.columns]
    return (
        rows.groupBy("movie_key")
        .agg(
            min_by(struct(*first_columns), applied_seq).alias("_first"),
            max_by(struct(*last_columns), applied_seq).alias("_last"),
            F.min(applied_seq).alias("first_seq"),
            F.max(applied_seq).alias("last_seq"),
            count(applied_seq).alias("applied_rows"),
            count_if(isnull(applied_seq)).alias("skipped_rows"),
            *extra_aggregates,
        )
        .select("*", "_first.*", "_last.*")
        .drop("_first", "_last")
    )


def map_keys_to_movie_ids(stored_movies: DataFrame) -> DataFrame:
    """Map each binary ``movie_key`` to its stored ``movie_id``, taking the smallest if several match."""
    return stored_movies.groupBy(unhex(movie_key()).alias("movie_key")).agg(
        F.min("movie_id").alias("movie_id")
    )


def _assign_ids(
    incoming: DataFrame,
    stored: DataFrame,
    key_column: str,
    loaded_at: datetime,
    sparse: bool,
) -> DataFrame:
    """Add ``stored_id``, ``is_new`` and ``assigned_id`` to rows with distinct binary keys.

    A new row uses its hex-encoded key as its id. If that collides with the id of a stored row that
    has since been renamed, the key is rehashed with the load timestamp.
    """
    has_key_format = (
        f"length(stored_id) = {KEY_LENGTH} AND NOT stored_id RLIKE '[^0-9a-f]'"
    )
    reserved_key = f"if(NOT is_own AND {has_key_format}, unhex(stored_id), NULL)"
    stored_keys = stored.withColumn(
        "is_own", col("stored_id") == key_to_hex(key_column)
    ).selectExpr(
        f"stack(2, {key_column}, if(is_own, NULL, stored_id), is_own, {reserved_key}, NULL, false) AS ({key_column}, other_id, is_own)"
    )
    if sparse:
        incoming = materialize(incoming, "fed")
        stored_keys = stored_keys.join(
            broadcast_if_small(incoming.select(key_column), SMALL_KEY_COUNT_THRESHOLD),
            key_column,
            "left_semi",
        )
    id_lookup = (
        stored_keys.filter(isnotnull(key_column))
        .groupBy(key_column)
        .agg(
            least(
                F.min("other_id"), when(F.max("is_own"), key_to_hex(key_column))
            ).alias("stored_id")
        )
        .withColumn(
            "assigned_id",
            coalesce(
                "stored_id",
                hash_key(key_to_hex(key_column), lit(loaded_at.isoformat())),
            ),
        )
    )
    return incoming.join(id_lookup, key_column, "left").withColumns(
        {
            "assigned_id": coalesce("assigned_id", key_to_hex(key_column)),
            "is_new": isnull("stored_id"),
        }
    )


def get_stored_entities(catalog: Catalog) -> DataFrame:
    """Return ``kind``, ``stored_id`` and ``name`` for all stored genres, directors and actors."""
    return union_by_kind(
        lambda kind: catalog.entities(kind).withColumnRenamed(
            kind.id_column, "stored_id"
        )
    )


def _with_entity_ids(
    names: DataFrame, catalog: Catalog, loaded_at: datetime, sparse: bool
) -> DataFrame:
    keyed_dfs = (
        df.withColumn("entity_key", unhex(entity_key()))
        for df in (names, get_stored_entities(catalog))
    )
    return _assign_ids(*keyed_dfs, "entity_key", loaded_at, sparse).withColumnRenamed(
        "assigned_id", "entity_id"
    )


def resolve_entities(
    rows: DataFrame, catalog: Catalog, loaded_at: datetime, sparse: bool = False
) -> DataFrame:
    """Get or create an ``entity_id`` for each kind and name in the rows, and count its ``feed_rows``."""
    entity_counts = (
        explode_entities(rows)
        .groupBy("kind", "name")
        .agg(count("*").alias("feed_rows"))
    )
    return _with_entity_ids(entity_counts, catalog, loaded_at, sparse)


def get_new_entities(resolved_entities: DataFrame) -> dict[str, DataFrame]:
    """Return the rows to insert into each entity table, keyed by table name."""
    return {
        kind.name: resolved_entities.filter(
            f"is_new AND kind = '{kind.name}'"
        ).selectExpr(f"entity_id AS {kind.id_column}", "name")
        for kind in KINDS
    }


def _with_overwrite_flags(
    movies: DataFrame, previous_batches: DataFrame | None
) -> DataFrame:
    """Add the ``sets_first`` and ``sets_last`` flags, accounting for previous batches from the same source."""
    if previous_batches is None:
        return movies.selectExpr(
            "*", "false AS sets_first", "applied_rows > 0 AS sets_last"
        )
    load_history = previous_batches.groupBy("movie_id").agg(
        F.max("is_new").alias("was_inserted"),
        F.min("first_seq").alias("seen_first"),
        F.max("last_seq").alias("seen_last"),
    )
    return movies.join(load_history, "movie_id", "left").selectExpr(
        *movies.columns,
        "(was_inserted AND first_seq < seen_first) IS TRUE AS sets_first",
        "applied_rows > 0 AND (last_seq > seen_last) IS NOT FALSE AS sets_last",
    )


def _filter_applied_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("applied") if "applied" in rows.columns else rows


def _distinct_links(
    singleton_rows: DataFrame, other_rows: DataFrame, kind: EntityKind
) -> DataFrame:
    """Return the distinct movie-entity links of the given kind.

    ``singleton_rows`` need no deduplication: each is its movie's only applied row, and names are
    unique within a row.
    """
    singleton_links, other_links = (
        explode_entities(_filter_applied_rows(df), "movie_key", kinds=(kind,))
        for df in (singleton_rows, other_rows)
    )
    links = singleton_links.union(other_links.distinct())
    return links.select(
        key_to_hex("movie_key").alias("movie_id"), entity_key().alias(kind.id_column)
    )


def created_at_literal(loaded_at: datetime) -> Column:
    """Return the wall-clock time as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return lit(loaded_at.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def build_initial_changes(rows: DataFrame, loaded_at: datetime) -> BatchChanges:
    """Build the changes for loading accepted rows into an empty catalog. Ids are hashes, so no joins are needed.

    Movies marked ``one_applied`` and their links are written without a shuffle.
    """
    one_applied = col("one_applied") if "one_applied" in rows.columns else lit(False)
    singleton_rows = _filter_applied_rows(rows).filter(one_applied)
    other_rows = rows.filter(~one_applied)
    movie_columns = ["movie_key", *FIRST_RECORD_COLUMNS, *LAST_RECORD_COLUMNS]
    insert_columns = {
        "movie_id": key_to_hex("movie_key"),
        "is_new": lit(True),
        "created_at": created_at_literal(loaded_at),
    }
    movies = aggregate_movie_records(rows).withColumns(insert_columns)
    new_movies = (
        singleton_rows.select(movie_columns)
        .union(aggregate_movie_records(other_rows).select(movie_columns))
        .withColumns(insert_columns)
    )
    additions = {}
    for kind in KINDS:
        names = explode_entities(_filter_applied_rows(rows), kinds=(kind,)).distinct()
        additions[kind.name] = names.select(entity_key().alias(kind.id_column), "name")
        additions[kind.link_table] = _distinct_links(singleton_rows, other_rows, kind)
    return BatchChanges(_with_overwrite_flags(movies, None), additions, new_movies)


def _get_feed_links(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the distinct ``kind`` and ``name`` per movie, identified by ``other_id`` if set, else ``movie_key``."""
    movie_lookup = movies.filter("NOT is_new OR other_id IS NOT NULL").select(
        "movie_key", "other_id", "is_new"
    )
    # A delimited string is smaller than an array, and is safe because names never contain a delimiter.
    list_columns = [kind.list_column for kind in KINDS]
    delimiter = LIST_DELIMITERS[0]
    serialized_lists = _filter_applied_rows(rows).select(
        "movie_key",
        *(array_join(column, delimiter).alias(column) for column in list_columns),
    )
    name_lists = serialized_lists.join(movie_lookup, "movie_key", "left").withColumns(
        {column: split_list(column) for column in list_columns}
    )
    links = explode_entities(name_lists, *movie_lookup.columns).distinct()
    links = links.withColumn(
        "movie_key", expr("if(other_id IS NULL, movie_key, NULL)")
    ).fillna(True, ["is_new"])
    with session_settings(rows.sparkSession, SKEW_SETTINGS):
        return materialize_dense(links, "fed-links")


def build_merge_changes(
    rows: DataFrame,
    catalog: Catalog,
    loaded_at: datetime,
    previous_batches: DataFrame | None = None,
    sparse: bool = False,
) -> BatchChanges:
    """Build the changes for upserting accepted rows into a catalog, preserving stored ids and links.

    Without ``previous_batches``, the batch is treated as newer than all stored data. When it holds the
    ``movies`` of the source's previous batches, ``src_seq`` determines precedence regardless of arrival order.

    For a ``sparse`` batch (small relative to the catalog), stored keys are filtered at scan time
    instead of being shuffled.
    """
    default_id = key_to_hex("movie_key")
    stored_keys = catalog.movie.select(
        unhex(movie_key()).alias("movie_key"), col("movie_id").alias("stored_id")
    )
    movies = (
        _assign_ids(
            aggregate_movie_records(rows), stored_keys, "movie_key", loaded_at, sparse
        )
        .withColumn(
            "other_id", when(col("assigned_id") != default_id, col("assigned_id"))
        )
        .drop("assigned_id", "stored_id")
        .transform(materialize_dense, "fed-movies")
        .withColumns(
            {
                "movie_id": coalesce("other_id", default_id),
                "created_at": created_at_literal(loaded_at),
            }
        )
    )
    links = _get_feed_links(rows, movies)
    entities = (
        _with_entity_ids(
            links.select("kind", "name").distinct(), catalog, loaded_at, sparse
        )
        .select(
            "kind",
            "name",
            "is_new",
            when(col("entity_id") != entity_key(), col("entity_id")).alias("id"),
        )
        .transform(materialize_dense, "fed-names")
    )
    # Only ids that differ from their key need a lookup; a catalog built entirely by loads has none.
    lookup_counts = dict(entities.groupBy("kind").agg(count("id")).collect())
    movie_id = coalesce("other_id", default_id)
    entity_id = coalesce("id", entity_key())
    batch_movie_ids = (
        broadcast_if_small(movies.select("movie_id"), SMALL_KEY_COUNT_THRESHOLD)
        if sparse
        else None
    )

    def prune_if_sparse(df: DataFrame) -> DataFrame:
        return df.join(batch_movie_ids, "movie_id", "left_semi") if sparse else df

    def get_new_links(kind: EntityKind) -> DataFrame:
        id_lookup = entities.filter(f"kind = '{kind.name}' AND id IS NOT NULL").select(
            "name", "id"
        )
        incoming_links = (
            links.filter(f"kind = '{kind.name}'")
            .join(
                (
                    broadcast(id_lookup)
                    if lookup_counts.get(kind.name, 0) <= SMALL_NAME_COUNT_THRESHOLD
                    else id_lookup
                ),
                "name",
                "left",
            )
            .withColumn("name", expr("if(id IS NULL, name, NULL)"))
        )
        stored_links = prune_if_sparse(catalog.links(kind)).select(
            digest("movie_id", kind.id_column).alias("pair")
        )
        missing_links = incoming_links.filter("NOT is_new").join(
            stored_links, digest(movie_id, entity_id) == col("pair"), "left_anti"
        )
        return (
            incoming_links.filter("is_new")
            .union(missing_links)
            .select(movie_id.alias("movie_id"), entity_id.alias(kind.id_column))
        )

    new_entities = get_new_entities(entities.withColumn("entity_id", entity_id))
    movies = _with_overwrite_flags(
        movies, None if previous_batches is None else prune_if_sparse(previous_batches)
    )
    return BatchChanges(
        movies,
        {**new_entities, **{kind.link_table: get_new_links(kind) for kind in KINDS}},
        movies.filter("is_new"),
    )
