"""Unique, not-null and foreign key constraints. Parquet does not enforce them, so they are checked with queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnull

from reelsmith.model import (
    CATALOG_SCHEMAS,
    KINDS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    Catalog,
    conform_to_schema,
    union_all,
)
from reelsmith.operators.merge import created_at_literal
from reelsmith.runtime import materialize

UNIQUE_KEYS = {
    table: {
        "primary": key,
        **({"name": ("name",)} if "name" in CATALOG_SCHEMAS[table] else {}),
    }
    for table, key in PRIMARY_KEYS.items()
}

# Each entry is (link table, foreign key column, referenced parent table).
FOREIGN_KEYS = [
    (kind.link_table, column, parent)
    for kind in KINDS
    for column, parent in (("movie_id", "movie"), (kind.id_column, kind.name))
]

_KEY_VALUE_COLUMNS = ["table_name", "key_name", "first_value", "second_value"]


def _to_pending_column_name(column: str) -> str:
    """Map a catalog column to its name in pending rows, where all three entity kinds share ``entity_id``."""
    return "entity_id" if column in {kind.id_column for kind in KINDS} else column


def get_pending_rows(
    pending: DataFrame, table: str, created_at: datetime | None = None
) -> DataFrame:
    """Return the pending rows that target ``table``, conformed to its schema."""
    rows = pending.filter(f"target_table = '{table}'").selectExpr(
        *(
            f"{_to_pending_column_name(column)} AS {column}"
            for column in REQUIRED_COLUMNS[table]
        )
    )
    if created_at is not None:
        rows = rows.withColumn("created_at", created_at_literal(created_at))
    return conform_to_schema(rows, CATALOG_SCHEMAS[table])


def append_pending_rows(
    catalog: Catalog, pending: DataFrame, created_at: datetime | None = None
) -> Catalog:
    """Return a new catalog with all pending rows appended to their target tables."""
    return Catalog(
        lambda table: catalog[table].unionByName(
            get_pending_rows(pending, table, created_at)
        )
    )


def _build_unique_keys_expr(table: str, column=str) -> str:
    """Build a SQL array expression with one struct per unique key of ``table``."""
    key_structs = []
    for key_name, columns in UNIQUE_KEYS[table].items():
        first, second = [*map(column, columns), "string(NULL)"][:2]
        not_null_expr = " AND ".join(f"{column(name)} IS NOT NULL" for name in columns)
        key_structs.append(
            f"struct('{table}' AS table_name, '{key_name}' AS key_name, "
            f"{first} AS first_value, {second} AS second_value, {not_null_expr} AS complete)"
        )
    return f"array({', '.join(key_structs)})"


def _get_key_values(catalog: Catalog) -> DataFrame:
    values = union_all(
        catalog[table].selectExpr(f"inline({_build_unique_keys_expr(table)})")
        for table in UNIQUE_KEYS
    )
    return values.filter("complete").select(*_KEY_VALUE_COLUMNS)


def find_duplicate_keys(catalog: Catalog) -> DataFrame:
    """Find duplicate primary keys and names. Keys containing a null are skipped."""
    return (
        _get_key_values(catalog)
        .groupBy(*_KEY_VALUE_COLUMNS)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def count_required_nulls(catalog: Catalog) -> DataFrame:
    """Count the rows and nulls in every required column, scanning each table once."""

    def count_nulls(table: str, columns: tuple[str, ...]) -> DataFrame:
        map_args = ", ".join(
            f"'{column}', count_if({column} IS NULL)" for column in columns
        )
        return catalog[table].selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"map({map_args}) AS nulls",
        )

    return (
        union_all(
            count_nulls(table, columns) for table, columns in REQUIRED_COLUMNS.items()
        )
        .selectExpr("*", "explode(nulls) AS (column_name, null_count)")
        .select("table_name", "column_name", "row_count", "null_count")
    )


def _get_parent_ids(catalog: Catalog) -> DataFrame:
    id_columns = {parent: column for _, column, parent in FOREIGN_KEYS}
    return union_all(
        catalog[parent].selectExpr(f"'{parent}' AS parent", f"{column} AS id")
        for parent, column in id_columns.items()
    )


def find_orphaned_ids(catalog: Catalog) -> DataFrame:
    """Find foreign key values missing from their parent table, with the number of links referencing each."""

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', '{parent}', {column}"
            for link, column, parent in FOREIGN_KEYS
            if link == table
        )
        return catalog[table].selectExpr(
            f"'{table}' AS table_name",
            f"stack(2, {stack_args}) AS (column_name, parent, id)",
        )

    return (
        union_all(unpivot_foreign_keys(kind.link_table) for kind in KINDS)
        .filter("id IS NOT NULL")
        .groupBy("table_name", "column_name", "parent", "id")
        .count()
        .join(_get_parent_ids(catalog).distinct(), ["parent", "id"], "left_anti")
        .selectExpr(
            "table_name", "column_name", "id AS missing_id", "count AS link_count"
        )
    )


def _build_target_case_expr(branches: dict[str, str], otherwise: str = "NULL") -> str:
    cases = " ".join(
        f"WHEN '{table}' THEN {value}" for table, value in branches.items()
    )
    return f"CASE target_table {cases} ELSE {otherwise} END"


def _find_first_inserts_per_key(catalog: Catalog, candidates: DataFrame) -> DataFrame:
    """Return the ``insert_no`` of each candidate that shares no unique key with a stored row or earlier candidate."""
    keys_expr = _build_target_case_expr(
        {
            table: _build_unique_keys_expr(table, _to_pending_column_name)
            for table in UNIQUE_KEYS
        }
    )
    key_count_expr = _build_target_case_expr(
        {table: str(len(keys)) for table, keys in UNIQUE_KEYS.items()}
    )
    return (
        candidates.selectExpr("insert_no", f"inline({keys_expr})")
        .unionByName(_get_key_values(catalog), allowMissingColumns=True)
        .groupBy(*_KEY_VALUE_COLUMNS)
        .agg(
            F.min("insert_no").alias("insert_no"),
            bool_or(isnull("insert_no")).alias("stored"),
        )
        .filter("NOT stored")
        .groupBy("insert_no", col("table_name").alias("target_table"))
        .count()
        .filter(f"count = {key_count_expr}")
        .select("insert_no")
    )


def _find_orphaned_links(catalog: Catalog, candidates: DataFrame) -> DataFrame:
    """Return the ``insert_no`` of each link referencing an id missing from both the catalog and ``candidates``."""
    foreign_key_exprs = {
        kind.link_table: f"map('movie', movie_id, '{kind.name}', entity_id)"
        for kind in KINDS
    }
    return (
        candidates.selectExpr(
            "insert_no",
            f"explode({_build_target_case_expr(foreign_key_exprs)}) AS (parent, id)",
        )
        .join(
            _get_parent_ids(append_pending_rows(catalog, candidates)),
            ["parent", "id"],
            "left_anti",
        )
        .select("insert_no")
        .distinct()
    )


def validate_inserts(catalog: Catalog, pending: DataFrame) -> DataFrame:
    """Validate pending rows and add a ``status`` column with the first value that applies.

    * ``unknown_table``: the target is not a catalog table.
    * ``null_value``: a required column is null.
    * ``duplicate``: a unique key matches a stored row or an earlier row that passed the null check, even if rejected.
    * ``dangling``: a foreign key matches no stored or accepted row, regardless of insert order.
    * ``accepted``: all checks passed.
    """
    null_checks = {
        table: f"if({' OR '.join(f'{_to_pending_column_name(name)} IS NULL' for name in columns)}, 'null_value', NULL)"
        for table, columns in REQUIRED_COLUMNS.items()
    }
    null_checked = pending.withColumn(
        "status", expr(_build_target_case_expr(null_checks, "'unknown_table'"))
    )

    def fill_status(
        df: DataFrame, insert_numbers: DataFrame, if_matched: str, if_unmatched: str
    ) -> DataFrame:
        flagged = df.join(
            insert_numbers.selectExpr("*", "true AS listed"), "insert_no", "left"
        )
        return flagged.withColumn(
            "status", expr(f"nvl(status, if(listed, {if_matched}, {if_unmatched}))")
        ).drop("listed")

    first_inserts = _find_first_inserts_per_key(
        catalog, null_checked.filter("status IS NULL")
    )
    key_checked = materialize(
        fill_status(null_checked, first_inserts, "NULL", "'duplicate'"), "screened"
    )
    return fill_status(
        key_checked,
        _find_orphaned_links(catalog, key_checked.filter("status IS NULL")),
        "'dangling'",
        "'accepted'",
    )
