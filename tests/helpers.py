"""Helpers for building small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reelsmith.model import CATALOG_SCHEMAS, RAW_FEED_COLUMNS, INPUT_SCHEMAS, Catalog

SCHEMAS = {**CATALOG_SCHEMAS, **INPUT_SCHEMAS}

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(table: str, records) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Omitted columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[type_]) for name, type_ in SCHEMAS[table].items()]
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records],
        schema,
    )


def make_table(spark, table: str, records):
    return spark.createDataFrame(_to_arrow_table(table, records))


def make_feed(spark, records):
    """Build a feed DataFrame from dicts or tuples. ``src_seq`` defaults to the 1-based row number."""
    row_dicts = (
        r if isinstance(r, dict) else dict(zip(RAW_FEED_COLUMNS, r)) for r in records
    )
    return make_table(
        spark,
        "movie_feed",
        [{"src_seq": seq, **r} for seq, r in enumerate(row_dicts, start=1)],
    )


def make_catalog(spark, **tables) -> Catalog:
    return Catalog(lambda table: make_table(spark, table, tables.get(table, [])))


def make_cast_catalog(
    spark, casts: dict[str, list[str]], directors: dict[str, list[str]] | None = None
) -> Catalog:
    """Build a catalog from each movie's actors and directors. IDs are reused as titles and names."""
    tables = {"movie": [(movie, movie) for movie in {**casts, **(directors or {})}]}
    for kind, people_by_movie in (("actor", casts), ("director", directors or {})):
        links = sorted(
            {
                (movie, person)
                for movie, people in people_by_movie.items()
                for person in people
            }
        )
        tables[f"movie_{kind}"] = links
        tables[kind] = sorted({(person, person) for _, person in links})
    return make_catalog(spark, **tables)


def write_folder(data_dir: Path, **tables) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def read_folder(data_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    cursor = connection.execute(sql)
    return [column[0] for column in cursor.description], cursor.fetchall()


def rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row) -> tuple[str, str]:
    non_floats = [None if isinstance(value, float) else value for value in row]
    return repr(non_floats), repr(
        [f"{value + 0.0:.6g}" if isinstance(value, float) else None for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_catalog(catalog: Catalog) -> dict[str, list[str]]:
    """Collect each catalog table as a sorted list of row reprs for comparison."""
    return {
        table: sorted(map(repr, rows(df))) for table, df in catalog.tables().items()
    }
