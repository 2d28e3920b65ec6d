"""Warehouse tests: setting up a metastore schema, loading into it and querying it through persistent views."""

import pytest

from reelsmith import loader
from reelsmith.model import MissingTableError
from reelsmith.operators import reports
from reelsmith.plans import loading
from reelsmith.sources.parquet import read_catalog, read_table
from reelsmith.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, collect_catalog, make_feed, rows
from tests.test_loader import NOON_LOAD_OPTIONS, FEED_RECORDS


@pytest.mark.parametrize("schema", [None, "set_up_twice"])
def test_catalog_setup_is_idempotent(spark, awkward_dir, tmp_path, schema):
    first, second = (
        rows(loading.catalog_setup(spark, awkward_dir, str(tmp_path), schema))
        for _ in range(2)
    )
    assert_same_rows(second, first)


def test_persistent_views_reflect_each_load_in_other_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, "viewed").create(str(tmp_path))
    params = reports.ReportSubjects("BO REED", "comedy", "ada vale", "Bo Reed", top=3)
    queries = reports.build_report_queries(warehouse.qualified, params)
    warehouse.store_views(queries)

    for records in (FEED_RECORDS[:2], FEED_RECORDS):
        loader.load_into_warehouse(warehouse, make_feed(spark, records))
        for view, report in zip(queries, reports.VIEWS.values()):
            assert (
                rows(spark.newSession().table(f"viewed.{view}"))
                == rows(report(warehouse.catalog(), params))
                != []
            )
    counts = rows(
        loader.get_warehouse_ledger(warehouse).read("load_reports"),
        "successful",
        "errors",
    )
    assert sorted(counts) == [(2, 0), (10, 1)]


def test_warehouse_merge_matches_table_store_and_files_can_be_reattached(
    spark, awkward_dir, tmp_path
):
    store = loader.import_catalog(
        loader.create_catalog(spark, f"{tmp_path}/store"),
        read_catalog(spark, awkward_dir),
    )
    warehouse = (
        Warehouse(spark, "merged").create(f"{tmp_path}/schema").fill(store.catalog())
    )
    feed = read_table(spark, awkward_dir, "movie_feed")
    assert loader.load_into_warehouse(
        warehouse, feed, NOON_LOAD_OPTIONS
    ) == loader.load_feed(store, feed, NOON_LOAD_OPTIONS)

    attached = Warehouse(spark, "attached").create(f"{tmp_path}/schema")
    assert (
        collect_catalog(attached.catalog())
        == collect_catalog(warehouse.catalog())
        == collect_catalog(store.catalog())
    )


def test_load_fails_without_writing_when_schema_or_table_is_missing(spark, tmp_path):
    warehouse = Warehouse(spark, "incomplete")
    feed = make_feed(spark, FEED_RECORDS)
    with pytest.raises(MissingTableError, match="schema incomplete"):
        loader.load_into_warehouse(warehouse, feed)
    warehouse.create(str(tmp_path))
    spark.sql("DROP TABLE incomplete.actor")
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(MissingTableError, match="'actor'"):
        loader.load_into_warehouse(warehouse, feed)
    assert sorted(tmp_path.rglob("*")) == paths_before
