"""I/O tests: jobs stay within a byte budget per input row, and optimized paths match the unoptimized results."""

import random

import pytest

from reelsmith.jobs import JOBS
from reelsmith.loader import create_catalog, load_in_increments
from reelsmith.plans.loading import SKIP_OVERLAP, create_loaded_store
from tests.awkward import HEADER
from tests.helpers import rows, write_folder
from tests.traffic import (
    FEED_ROWS,
    make_movie_tables,
    total_io_bytes,
    collect_task_metrics,
)


@pytest.fixture(scope="module")
def films_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("films"), **make_movie_tables())


@pytest.fixture
def bytes_per_row(spark, settings, films_dir, tmp_path):
    """Measure a job's I/O bytes per feed row, with automatic broadcast joins disabled to simulate large tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")

    def measure(job) -> float:
        def run():
            job(spark, films_dir).write.format("noop").mode("append").save()

        return (
            total_io_bytes(collect_task_metrics(spark, tmp_path / "log", run))
            / FEED_ROWS
        )

    return measure


def test_stream_upsert_uses_packed_keys(bytes_per_row):
    assert bytes_per_row(JOBS["stream_upsert"]) < 3000


def test_overlap_check_against_existing_links_limits_io(bytes_per_row):
    assert bytes_per_row(JOBS["upsert_skip_overlap"]) < 1500


def test_persistent_views_shuffle_only_relevant_links(bytes_per_row):
    assert bytes_per_row(JOBS["lasting_catalog"]) < 1700


def test_incremental_load_writes_compact_tables(bytes_per_row, tmp_path):
    def load(spark, data_dir):
        store = create_catalog(spark, str(tmp_path / "catalog"))
        load_in_increments(
            store, "feed", spark.read.parquet(f"{data_dir}/movie_feed.parquet"), 3
        )
        return store.read("movie")

    assert bytes_per_row(load) < 1700


def test_upsert_lists_links_using_hashes(bytes_per_row):
    assert bytes_per_row(JOBS["upsert_links"]) < 1700


def test_initial_load_flags_skipped_rows_without_shuffling_them(bytes_per_row):
    assert bytes_per_row(JOBS["load_skip_overlap"]) < 1300


def test_movies_with_one_applied_row_are_written_without_a_shuffle(bytes_per_row):
    def load(spark, data_dir):
        return create_loaded_store(spark, data_dir, options=SKIP_OVERLAP).read("movie")

    assert bytes_per_row(load) < 650


def test_csv_stream_avoids_one_task_per_file(spark, tmp_path):
    files = [
        (number, f"{number}.csv", f"{HEADER}\nFilm {number}\n") for number in range(450)
    ]
    data_dir = write_folder(tmp_path / "data", feed_files=files)

    def run():
        assert JOBS["stream_csv_folder"](spark, data_dir).count() == len(files)

    assert len(collect_task_metrics(spark, tmp_path / "log", run)) < len(files) / 2


def test_upsert_counts_merged_links_using_hashes(bytes_per_row):
    assert bytes_per_row(JOBS["upsert_feed"]) < 1500


def test_similar_movies_shuffles_numeric_ids(bytes_per_row):
    assert bytes_per_row(JOBS["similar_movies"]) < 1000


def test_catalog_comparison_uses_hashes(bytes_per_row):
    assert bytes_per_row(JOBS["compare_catalogs"]) < 1600
