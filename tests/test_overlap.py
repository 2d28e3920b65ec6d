"""Test the ``skip_overlap`` policy against a row-by-row reference implementation."""

import random

import pytest
from reelsmith.plans import loading
from reelsmith.statements import get_statement
from tests import brute_force
from tests.helpers import assert_same_rows, read_folder, rows, run_sql, write_folder

SCHEMA = "src_seq bigint, movie_key string, genres array<string>, directors array<string>, actors array<string>"


def write_without_skipped_rows(data_dir, tmp_path, with_stored):
    skipped_seqs, counts = brute_force.find_skipped_rows(data_dir, with_stored)
    tables = read_folder(data_dir)
    tables["movie_feed"] = [
        record
        for record in tables["movie_feed"]
        if record["src_seq"] not in skipped_seqs
    ]
    return write_folder(tmp_path, **tables), counts


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_initial_load_matches_reference(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    filtered_dir, counts = write_without_skipped_rows(
        data_dir, tmp_path, with_stored=False
    )
    expected = [
        (*row, *counts[row[0]])
        for row in run_sql(filtered_dir, get_statement("load_feed"))[1]
    ]
    assert_same_rows(rows(loading.load_skip_overlap(spark, data_dir)), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_upsert_matches_reference(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    filtered_dir, counts = write_without_skipped_rows(
        data_dir, tmp_path, with_stored=True
    )
    sql = f"SELECT stored_id, title, year_start, movie_key FROM ({get_statement('merged_movies')})"
    keys = {row[:3]: row[3] for row in run_sql(data_dir, sql)[1]}
    expected = [
        (*row, *counts[keys[row[0], row[2], row[3]]])
        for row in run_sql(filtered_dir, get_statement("upsert_feed"))[1]
    ]
    assert_same_rows(rows(loading.upsert_skip_overlap(spark, data_dir)), expected)
