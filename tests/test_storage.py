"""Test the table store, metastore tables and JSON export."""

import json

import pytest

from reelsmith.loader import create_catalog, load_into_database
from reelsmith.model import CATALOG_SCHEMAS, MissingTableError
from reelsmith.plans import maintenance
from reelsmith.sources import store as store_module
from reelsmith.sources.parquet import read_catalog
from reelsmith.sources.store import Batch, TableStore
from reelsmith.sources.warehouse import Warehouse
from tests.helpers import collect_catalog, rows

NUMBERS_SCHEMAS = {"numbers": {"id": "bigint"}}


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store")).create(NUMBERS_SCHEMAS)


def test_appends_accumulate_and_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    versions = [
        store.commit(store.current(), append={"numbers": spark.range(n, n + 1)})
        for n in range(8)
    ]
    assert [version.number for version in versions] == list(range(2, 10))
    assert max(len(version.folders["numbers"]) for version in versions) == 3
    assert sorted(rows(store.create(NUMBERS_SCHEMAS).read("numbers"))) == [
        (n,) for n in range(8)
    ]
    assert sorted(rows(store.read("numbers", versions[1]))) == [(0,), (1,)]


def test_upserts_replace_rows_by_key_and_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store.create({"marks": {"id": "bigint", "mark": "int"}})
    expected = {}
    for n in range(5):
        store.commit(
            store.current(),
            upsert={"marks": spark.range(n, n + 3).selectExpr("id", f"{n} AS mark")},
        )
        expected |= dict.fromkeys(range(n, n + 3), n)
        assert sorted(rows(store.read("marks"))) == sorted(expected.items())
    assert len(store.current().patches["marks"]) == 1


def test_uncommitted_write_is_invisible_and_conflicts_with_concurrent_commit(
    spark, store
):
    pending_version = store.write(
        store.current(), overwrite={"numbers": spark.range(5)}
    )
    assert store.read("numbers").isEmpty()
    store.commit(store.current(), overwrite={"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        store.publish(pending_version)
    assert rows(store.read("numbers")) == [(0,)]


def test_batches_are_tracked_per_source(store):
    store.commit(store.current(), batch=Batch("north", 2))
    included = [
        store.current().includes(Batch(*args))
        for args in [("north", 2), ("north", 3), ("south", 0)]
    ]
    assert included == [True, False, False]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    partial_schemas = {
        table: schema
        for table, schema in CATALOG_SCHEMAS.items()
        if table != "movie_actor"
    }
    with pytest.raises(MissingTableError, match="movie_actor"):
        TableStore(spark, str(tmp_path)).create(partial_schemas).catalog()
    assert create_catalog(spark, str(tmp_path)).catalog()["movie_actor"].isEmpty()
    with pytest.raises(MissingTableError, match="director"):
        read_catalog(spark, str(tmp_path))["director"]


def test_warehouse_round_trips_rows_and_reports_missing_table(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, "test_films")
    stored = read_catalog(spark, awkward_dir)
    for _ in range(2):
        warehouse.create(str(tmp_path / "it's here")).fill(stored)
    assert collect_catalog(warehouse.catalog()) == collect_catalog(stored)
    spark.sql("DROP TABLE test_films.director")
    with pytest.raises(MissingTableError, match="'director'"):
        warehouse.catalog()


def test_export_writes_one_line_per_movie_partitioned_by_decade(
    spark, awkward, awkward_dir, tmp_path
):
    exported_df = maintenance.export_movie_documents(
        spark, awkward_dir, f"{tmp_path}/out"
    )
    decades = dict(rows(exported_df, "movie_id", "decade"))
    lines = [
        (json.loads(line)["movie_id"], path.parent.name)
        for path in (tmp_path / "out").glob("*/*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert sorted(lines) == sorted(
        (m["movie_id"], f"decade={decades[m['movie_id']]}") for m in awkward["movie"]
    )
