"""Test the CLI end to end, from setup to reports."""

import pytest

from reelsmith.cli import main
from reelsmith.jobs import JOBS
from reelsmith.sources.store import TableStore
from tests.awkward import HEADER

SAMPLE_CSV = f'{HEADER}\nTide,(2001),Comedy,7.5,,"Directors: Ada Vale | Stars: Bo Reed","21,062",90,5000\n'


def test_published_views_can_be_queried(spark, awkward_dir, tmp_path, capsys):
    store_args = [f"metastore:{tmp_path}", "--schema", "published"]
    publish_args = [
        "publish",
        *store_args[1:],
        "--actor",
        "O'Hara",
        "--genre",
        "comedy",
        "--together",
        "a",
        "b",
    ]
    assert main(publish_args) == 2
    assert (
        main(["setup", *store_args, "--take-over", awkward_dir])
        == main(publish_args)
        == 0
    )
    assert main(["sql", *store_args, "SELECT * FROM published.unique_titles"]) == 0
    assert "unique_titles_count" in capsys.readouterr().out


def test_check_fails_on_dangling_links_and_setup_refuses_to_overwrite(
    spark, awkward_dir, tmp_path, capsys
):
    setup_args = ["setup", str(tmp_path), "--take-over", awkward_dir]
    assert main(setup_args) == 0
    assert main(["check", str(tmp_path)]) == 1
    assert "Dangling links" in capsys.readouterr().out
    assert main(setup_args) == 2


def test_run_saves_job_tables_and_result(spark, awkward_dir, tmp_path):
    output_args = ["--output", f"{tmp_path}/out", "--save", f"{tmp_path}/rows"]
    assert main(["run", "cascade_delete", awkward_dir, *output_args]) == 0
    movies_df = spark.read.parquet(f"{tmp_path}/rows").filter("table_name = 'movie'")
    assert (
        movies_df.count()
        == TableStore(spark, f"{tmp_path}/out").read("movie").count()
        > 0
    )


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
