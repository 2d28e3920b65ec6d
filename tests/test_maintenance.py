"""Test the output and idempotency of the maintenance jobs."""

import json

import pytest

from reelsmith.model import RAW_FEED_COLUMNS, Catalog
from reelsmith.operators import constraints, snapshots
from reelsmith.plans import checks
from reelsmith.plans import maintenance as jobs
from reelsmith.sources.parquet import read_catalog, read_table
from reelsmith.sources.store import TableStore
from reelsmith.statements import get_statement
from tests.helpers import assert_same_rows, collect_catalog, make_catalog, rows, run_sql


def read_output_catalog(spark, output_dir) -> Catalog:
    return Catalog(TableStore(spark, str(output_dir)).read)


def assert_unchanged(catalog, tables):
    for table, df in tables.items():
        assert_same_rows(rows(df, *catalog[table].columns), rows(catalog[table]))


def test_guarded_insert_enforces_constraints(spark, awkward_dir, tmp_path):
    statuses = [
        status
        for *_, status in rows(jobs.guarded_insert(spark, awkward_dir, str(tmp_path)))
    ]
    store = TableStore(spark, str(tmp_path))
    stored = read_catalog(spark, awkward_dir)
    written = store.catalog()

    num_inserted = sum(map(len, collect_catalog(written).values())) - sum(
        map(len, collect_catalog(stored).values())
    )
    assert (
        num_inserted
        == statuses.count("accepted")
        == len(statuses) - store.read("refused_inserts").count()
    )
    assert constraints.find_duplicate_keys(written).isEmpty()
    assert set(rows(constraints.find_orphaned_ids(written))) <= set(
        rows(constraints.find_orphaned_ids(stored))
    )
    new_movies = rows(
        written.movie.join(stored.movie, "movie_id", "left_anti"), "created_at"
    )
    assert new_movies and all(created_at for (created_at,) in new_movies)


def test_only_dangling_links_are_dropped(spark, awkward, awkward_dir, tmp_path):
    dangling_df = jobs.drop_dangling_links(spark, awkward_dir, str(tmp_path))
    dropped_keys = set(
        rows(dangling_df.filter("kind = 'actor'"), "movie_id", "entity_id")
    )
    expected = [
        tuple(link.values())
        for link in awkward["movie_actor"]
        if tuple(link.values())[:2] not in dropped_keys
    ]
    assert_same_rows(
        rows(read_output_catalog(spark, tmp_path)["movie_actor"]), expected
    )


def test_description_backfill_preserves_other_columns_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    jobs.backfill_descriptions(spark, awkward_dir, str(tmp_path))
    written = read_output_catalog(spark, tmp_path)
    stored = read_catalog(spark, awkward_dir)
    assert_same_rows(
        rows(written.movie.drop("description")), rows(stored.movie.drop("description"))
    )
    assert_unchanged(written, {"movie": snapshots.backfill_descriptions(written.movie)})


def test_backfilled_billing_order_is_written(spark, awkward_dir, tmp_path):
    result = jobs.backfill_billing_order(spark, awkward_dir, str(tmp_path))
    assert_unchanged(read_output_catalog(spark, tmp_path), {"movie_actor": result})


def test_spot_check_joins_snapshots_to_raw_records(spark, awkward, awkward_dir):
    records_by_seq = {record["src_seq"]: record for record in awkward["movie_feed"]}
    sql = f"SELECT max(src_seq), arg_max(title, src_seq) FROM ({get_statement('accepted_rows')}) GROUP BY movie_key"
    latest_titles = dict(run_sql(awkward_dir, sql)[1])
    sampled_rows = checks.snapshot_spot_check(spark, awkward_dir).collect()

    assert len(sampled_rows) == len({row.src_seq for row in sampled_rows}) == 10
    for row in sampled_rows:
        assert all(
            row[column] == records_by_seq[row.src_seq][column]
            for column in RAW_FEED_COLUMNS
        )
        assert json.loads(row.raw_row)["movies"] == latest_titles[row.src_seq]


@pytest.mark.parametrize("lenient", ["false", "true"])
def test_snapshot_parsing_accepts_duplicate_keys_and_rejects_malformed_json(
    spark, settings, lenient
):
    settings("spark.sql.variant.allowDuplicateKeys", lenient)
    texts = [
        '{"votes":1,"votes":2}',
        '{"votes":1,"votes":"2"}',
        '{"votes":3,"other":{"a":1,"a":2}}',
    ]
    texts += [
        '{"votes":1},"end of text"',
        '{"votes":1,"votes":2} x',
        "{'votes':1}",
        '{"votes":NaN}',
        '{"votes":1',
    ]
    catalog = make_catalog(
        spark,
        movie=[{"movie_id": str(n), "raw_row": text} for n, text in enumerate(texts)],
    )
    parsed_df = snapshots.with_snapshot_fields(catalog.movie).orderBy("movie_id")
    assert rows(parsed_df, "form", "votes") == [
        ("object", 2),
        ("object", None),
        ("object", 3),
        *[("absent", None)] * 5,
    ]
