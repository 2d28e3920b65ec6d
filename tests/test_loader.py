"""Test initial loads, merges, incremental loads and recovery after a failure."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from reelsmith import loader
from reelsmith.loader import LoadOptions, create_catalog, import_catalog, load_feed
from reelsmith.model import KINDS
from reelsmith.operators import constraints
from reelsmith.operators.cleaning import CleaningOptions
from reelsmith.sources.parquet import read_catalog, read_table
from reelsmith.sources.store import Batch, TableStore
from tests.helpers import collect_catalog, make_catalog, make_feed, rows

NOON = datetime(2024, 4, 1, 12)
NOON_LOAD_OPTIONS = LoadOptions(loaded_at=NOON)

_CREDITS = "\n Director:\nAda Vale\n| \n Stars:\nBo Reed, \nCy Moss\n"
_PLURAL_CREDITS = "Directors: Ada Vale, Eli Stone | Stars: Cy Moss, Bo Reed"
_DUPLICATE_CREDITS = "Director: Ada Vale | Stars: Di Park, Di Park"
_OVERLAPPING_CREDITS = "Director: Ada Vale | Stars: Fay Lund, Bo Reed"

# The sixth record duplicates the first movie's key and some of its links; the last duplicates only the second's key.
FEED_RECORDS = [
    (
        "Harbor Lights",
        "(2001)",
        "\nComedy, Drama  ",
        "7.5",
        "\nA port\ntown.",
        _CREDITS,
        "900",
        "101",
        "5000.25",
    ),
    (
        " Night Shift",
        "(2010–2022)",
        "Drama; Horror",
        "8.2",
        "Long.",
        "Stars:\nBo Reed, Di Park",
        "885,805",
        "44",
        None,
    ),
    (
        "Open Road",
        "(2013– )",
        "Comedy|Unknown",
        None,
        None,
        _DUPLICATE_CREDITS,
        "1,234,567",
        None,
        "$75.47M",
    ),
    (
        "Twin Helm",
        "(I) (2019)",
        "comedy, Comedy",
        "6.0",
        "x",
        _PLURAL_CREDITS,
        "12",
        "90",
        "700",
    ),
    (
        "Solo Act",
        "(2020 TV Movie)",
        None,
        "5.1",
        "x",
        "Director: Eli Stone | Star: Bo Reed",
        None,
        "60.9",
        "10",
    ),
    (
        "HARBOR LIGHTS",
        "(2001–2003)",
        "Drama, Crime",
        "7.9",
        "x",
        _OVERLAPPING_CREDITS,
        "950",
        "105",
        "6000",
    ),
    ("Harbor Lights", "(1975)", "Drama", "6.6", "x", None, "5", "88", None),
    (None, None, None, None, None, None, None, None, "1"),
    ("  ", "(1999)"),
    (
        "Too Big",
        "(2005)",
        "Western",
        "4.0",
        "x",
        "Director: Gus Hart",
        "1",
        "95",
        "1000000000000",
    ),
    ("night shift", "(2010)", "Mystery", "8.4", "x", None, "7", "50", "80"),
]


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return create_catalog(spark, str(tmp_path / "catalog"))


@pytest.fixture(scope="module")
def one_load(spark, awkward_dir, tmp_path_factory) -> TableStore:
    store = create_catalog(spark, str(tmp_path_factory.mktemp("one-load")))
    load_feed(store, read_table(spark, awkward_dir, "movie_feed"), NOON_LOAD_OPTIONS)
    return store


def test_loads_example_feed_with_skip_overlap(spark, store):
    report = load_feed(
        store, make_feed(spark, FEED_RECORDS), LoadOptions(on_repeat="skip_overlap")
    )
    assert (report.successful, report.errors) == (10, 1)
    assert [table.count() for table in store.catalog().tables().values()] == [
        8,
        6,
        3,
        3,
        10,
        4,
        7,
    ]
    assert rows(store.read("movie").filter("year_start = 2001"), "rating", "gross") == [
        (7.5, Decimal("5000.25"))
    ]


def test_load_satisfies_all_constraints(one_load):
    catalog = one_load.catalog()
    assert constraints.find_duplicate_keys(catalog).isEmpty()
    assert constraints.find_orphaned_ids(catalog).isEmpty()
    assert constraints.count_required_nulls(catalog).filter("null_count > 0").isEmpty()


def test_merge_preserves_existing_rows_and_is_idempotent(spark, awkward_dir, store):
    stored = read_catalog(spark, awkward_dir)
    feed = read_table(spark, awkward_dir, "movie_feed")
    load_feed(import_catalog(store, stored), feed, NOON_LOAD_OPTIONS)
    before = collect_catalog(stored)
    merged = collect_catalog(store.catalog())

    preserved_columns = (
        "movie_id",
        "title",
        "year_start",
        "year_end",
        "description",
        "created_at",
    )
    assert set(rows(stored.movie, *preserved_columns)) < set(
        rows(store.read("movie"), *preserved_columns)
    )
    assert all(
        set(before[table]) < set(merged[table]) for table in before if table != "movie"
    )
    matched_df = store.read("movie").join(
        store.read("load_trail").filter("NOT is_new"), "movie_id"
    )
    assert all(
        json.loads(row.raw_row)["runtime"] == row.runtime_min
        for row in matched_df.collect()
    )
    assert constraints.find_duplicate_keys(store.catalog()).isEmpty()

    load_feed(store, feed.repartition(5))
    assert collect_catalog(store.catalog()) == merged


@pytest.mark.parametrize(
    "share", [loader.SPARSE_SHARE, 1000], ids=["rewriting", "patching"]
)
def test_incremental_load_handles_failure_and_replay(
    spark, awkward_dir, one_load, store, monkeypatch, share
):
    monkeypatch.setattr(loader, "SPARSE_SHARE", share)
    feed = read_table(spark, awkward_dir, "movie_feed")
    initial_feed = feed.filter("src_seq < 0")
    reports = loader.load_in_increments(
        store, "feed", initial_feed, 1, NOON_LOAD_OPTIONS
    )
    first_batch = Batch("feed", store.current().batches["feed"])
    after_first_batch = collect_catalog(store.catalog())

    def fail_after_partial_write(base, overwrite=None, append=None, upsert=None):
        TableStore.write(store, base, overwrite, dict(list(append.items())[:3]), upsert)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "write", fail_after_partial_write)
        loader.load_in_increments(store, "feed", feed, 5, NOON_LOAD_OPTIONS)
    assert collect_catalog(store.catalog()) == after_first_batch

    reports += loader.load_in_increments(
        TableStore(spark, store.root.path), "feed", feed, 2, NOON_LOAD_OPTIONS
    )
    assert len(reports) == 3
    assert sum(report.successful + report.errors for report in reports) == feed.count()
    assert loader.load_in_increments(store, "feed", feed, 2) == []
    assert load_feed(store, initial_feed, batch=first_batch).already_loaded
    assert store.read("rejected_rows").count() == one_load.read("rejected_rows").count()

    load_feed(store, initial_feed, batch=Batch("feed", 2**62))
    assert collect_catalog(store.catalog()) == collect_catalog(one_load.catalog())


def test_merged_copy_writes_once_and_matches_import_then_merge(
    spark, awkward_dir, store, tmp_path
):
    stored = read_catalog(spark, awkward_dir)
    feed = read_table(spark, awkward_dir, "movie_feed")
    load_feed(import_catalog(store, stored), feed, NOON_LOAD_OPTIONS)
    copy_store = create_catalog(spark, str(tmp_path / "copy"))
    loader.load_merged_copy(copy_store, stored, feed, NOON_LOAD_OPTIONS)
    assert collect_catalog(copy_store.catalog()) == collect_catalog(store.catalog())
    assert len(list((tmp_path / "copy" / "movie").iterdir())) == 1


def test_small_feed_writes_only_changed_movies(
    spark, awkward_dir, tmp_path, monkeypatch
):
    batches = [
        [
            {"src_seq": 7, "movies": "tide", "year_text": "(2001)", "genre": "Noir"},
            {"src_seq": 8, "movies": "NEW"},
        ],
        [
            {"src_seq": 9, "movies": "Tide", "year_text": "(2001)", "rating": "3"},
            {"src_seq": 1, "movies": "New"},
        ],
    ]

    def load_batches(store_name: str) -> TableStore:
        store = import_catalog(
            create_catalog(spark, str(tmp_path / store_name)),
            read_catalog(spark, awkward_dir),
        )
        for batch_id, records in enumerate(batches):
            load_feed(
                store,
                make_feed(spark, records),
                NOON_LOAD_OPTIONS,
                Batch("feed", batch_id),
            )
        return store

    patched_store = load_batches("patched")
    monkeypatch.setattr(loader, "SPARSE_SHARE", 0)
    assert collect_catalog(patched_store.catalog()) == collect_catalog(
        load_batches("rewritten").catalog()
    )
    patch_dirs = patched_store.current().patches["movie"]
    assert [
        spark.read.parquet(f"{patched_store.root.path}/{patch_dir}").count()
        for patch_dir in patch_dirs
    ] == [2, 2]


@pytest.mark.parametrize("seqs", [[], [5], [-(2**63), 0, 2**63 - 1], list(range(10))])
def test_incremental_load_processes_each_row_once_in_order(
    spark, store, monkeypatch, seqs
):
    monkeypatch.setattr(
        loader,
        "load_feed",
        lambda _, increment, *args: sorted(rows(increment, "src_seq")),
    )
    increments = loader.load_in_increments(
        store, "feed", make_feed(spark, [{"src_seq": seq} for seq in seqs]), 3
    )
    assert len(increments) == min(3, len(seqs))
    assert [seq for increment in increments for (seq,) in increment] == seqs


def test_new_row_does_not_reuse_id_of_renamed_row(spark, store):
    feed = make_feed(spark, FEED_RECORDS[:1])
    load_feed(store, feed)
    replacements = {"Harbor Lights": "Dock", "Bo Reed": "B. Reed"}
    renamed = {
        table: df.replace(replacements)
        for table, df in store.catalog().tables().items()
    }
    store.commit(store.current(), overwrite=renamed)

    load_feed(store, feed)

    catalog = store.catalog()
    assert constraints.find_duplicate_keys(catalog).isEmpty()
    assert sorted(
        rows(
            catalog.named_links(KINDS[2]).join(catalog.movie, "movie_id"),
            "title",
            "name",
        )
    ) == [
        ("Dock", "B. Reed"),
        ("Dock", "Cy Moss"),
        ("Harbor Lights", "Bo Reed"),
        ("Harbor Lights", "Cy Moss"),
    ]


def test_year_match_is_null_safe_when_defaults_are_disabled(spark, store):
    import_catalog(
        store,
        make_catalog(spark, movie=[("undated", "Tide", None), ("zero", "Tide", 0)]),
    )
    load_feed(
        store,
        make_feed(spark, [("tide", None, None, "8")]),
        LoadOptions(CleaningOptions(missing_number=None)),
    )
    assert sorted(rows(store.read("movie"), "movie_id", "rating")) == [
        ("undated", 8.0),
        ("zero", None),
    ]


def test_unknown_on_repeat_policy_raises():
    with pytest.raises(ValueError, match="on_repeat"):
        LoadOptions(on_repeat="replace")
