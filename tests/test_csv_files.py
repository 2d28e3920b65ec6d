"""Test CSV ingestion against a character-by-character reference parser. The malformed files are synthetic."""

import gzip
import random

import pytest

from reelsmith.loader import create_catalog, load_csv
from reelsmith.model import RAW_FEED_COLUMNS, MissingTableError
from reelsmith.plans import cleaning, loading
from reelsmith.sources import csv_files
from reelsmith.sources.parquet import read_table
from reelsmith.statements import get_statement
from tests import brute_force
from tests.awkward import HEADER, make_csv_text
from tests.helpers import assert_same_rows, read_folder, rows, run_sql, write_folder


def random_csv_texts(count: int, max_tokens: int) -> list[str]:
    rng = random.Random(3)
    tokens = [
        "a",
        "\t",
        " ",
        ",",
        ",",
        '"',
        '""',
        ',"',
        '",',
        '"\n',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "é",
        "NA",
    ]
    return [
        HEADER + "\n" + "".join(rng.choices(tokens, k=rng.randrange(max_tokens)))
        for _ in range(count)
    ]


def check_parsed(parsed_df, texts: dict[str, str]):
    expected = {name: brute_force.read_csv(text) for name, text in texts.items()}
    assert_same_rows(
        rows(parsed_df.filter("record_no = 0"), "file_name", "status", "record_count"),
        [
            (name, status, len(records) if status == "ok" else None)
            for name, (status, records) in expected.items()
        ],
    )
    assert_same_rows(
        rows(
            csv_files.get_valid_records(parsed_df),
            "file_name",
            "record_no",
            *RAW_FEED_COLUMNS,
        ),
        [
            (name, number, *fields)
            for name, (_, records) in expected.items()
            for number, fields in enumerate(records, 1)
        ],
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_archived_files_match_reference_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = read_folder(data_dir)["feed_files"]
    expected = [
        (file["file_no"], file["file_name"], *brute_force.read_csv(file["csv_text"]))
        for file in files
    ]
    assert_same_rows(
        rows(cleaning.audit_csv_files(spark, data_dir)),
        [
            (number, name, status, len(records) if status == "ok" else None)
            for number, name, status, records in expected
        ],
    )
    assert_same_rows(
        rows(cleaning.read_csv_files(spark, data_dir)), brute_force.read_csv_feed(files)
    )


def test_fuzzed_csv_matches_reference_parser(spark):
    texts = {
        str(number): text for number, text in enumerate(random_csv_texts(2000, 25))
    }
    files_df = spark.createDataFrame(
        list(texts.items()), "file_name string, csv_text string"
    )
    check_parsed(csv_files.parse_texts(files_df), texts)


def test_parses_large_fields_with_many_quotes(spark):
    texts = {
        "big": f'{HEADER}\n"'
        + 'line ""quoted""\n' * 20_000
        + '",'
        + "x\r" * 20_000
        + "\n" * 50_000
        + "last"
    }
    files_df = spark.createDataFrame(
        list(texts.items()), "file_name string, csv_text string"
    )
    check_parsed(csv_files.parse_texts(files_df), texts)


@pytest.mark.parametrize("chunk_lines", [1, 7])
def test_large_files_are_read_in_chunks(
    spark, settings, awkward, tmp_path, chunk_lines
):
    settings("spark.sql.files.maxPartitionBytes", "8000")
    settings("spark.sql.files.openCostInBytes", "1")
    texts = [file["csv_text"] for file in awkward["feed_files"] if file["csv_text"]]
    texts += [make_csv_text(random.Random(1), 200), *random_csv_texts(120, 60)]
    endings = ["A,(2000)\r", "A,(2000)\r\n", "A\n\r", '"A\nB"\r', " \t\nA\n\t"]
    texts += [
        "\ufeff" * bom_count + f"{HEADER}\n{ending}"
        for bom_count in range(3)
        for ending in endings
    ]
    texts_by_name = {f"{number} +%é.csv": text for number, text in enumerate(texts)}
    for name, text in texts_by_name.items():
        (tmp_path / name).write_bytes(text.encode())
    check_parsed(
        csv_files.parse_files(
            spark, str(tmp_path), whole_file_bytes=4, chunk_lines=chunk_lines
        ),
        texts_by_name,
    )


@pytest.mark.parametrize("whole_file_bytes", [4, 10**6])
def test_size_threshold_does_not_affect_undecodable_or_compressed_files(
    spark, tmp_path, whole_file_bytes
):
    (tmp_path / "open.csv").write_bytes(f'{HEADER}\n"Café\n'.encode("latin-1"))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f'{HEADER}\n"A\nB"\nC\n'.encode())
    )
    parsed_df = csv_files.parse_files(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes, chunk_lines=1
    )
    assert rows(csv_files.get_rejected_files(parsed_df)) == [
        ("open.csv", "bad_encoding")
    ]
    assert sorted(
        rows(csv_files.get_valid_records(parsed_df), "record_no", "movies")
    ) == [(1, "A\nB"), (2, "C")]


def test_files_are_unpacked_byte_for_byte(spark, awkward, awkward_dir, tmp_path):
    output_dir = tmp_path / "with space"
    csv_files.unpack_files(
        read_table(spark, awkward_dir, "feed_files"), str(output_dir)
    )
    assert {path.name: path.read_bytes().decode() for path in output_dir.iterdir()} == {
        f"{file['file_no']}.csv": file["csv_text"]
        for file in awkward["feed_files"]
        if file["csv_text"] is not None
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_csv_load_matches_equivalent_feed_load(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    records = brute_force.read_csv_feed(read_folder(data_dir)["feed_files"])
    feed_dir = write_folder(
        tmp_path,
        movie_feed=[
            (seq, None, None, *record[2:]) for seq, record in enumerate(records)
        ],
    )
    assert_same_rows(
        rows(loading.load_csv_files(spark, data_dir)),
        run_sql(feed_dir, get_statement("load_feed"))[1],
    )


def test_loader_reports_rejected_files_and_records(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "9.csv").write_text(
        f"{HEADER}\nTide,(2001),,1\nHuge,(2001),,,,,,,1e12\n"
    )
    (input_dir / "10.csv").write_text(f"{HEADER}\nTIDE,(2001),,2\n")
    (input_dir / "late é+.csv").write_text(f"{HEADER}\ntide,(2001),,3\n")
    (input_dir / "nothing.csv").write_text("")
    (input_dir / "_5.csv").write_text(f"{HEADER}\nHidden\n")
    (input_dir / "_SUCCESS").write_text("")
    (input_dir / "latin.csv").write_bytes(f"{HEADER}\nCafé\n".encode("latin-1"))
    store = create_catalog(spark, str(tmp_path / "catalog"))

    report = load_csv(spark, str(input_dir), store.root.path)

    assert (report.successful, report.errors, report.refused_files) == (3, 1, 3)
    assert rows(store.read("movie"), "title", "rating") == [("Tide", 3.0)]
    assert rows(store.read("rejected_rows"), "file_name", "record_no", "gross") == [
        ("9.csv", 2, "1e12")
    ]
    rejected = rows(store.read("refused_files"), "file_name", "status")
    assert sorted(rejected) == [
        ("_5.csv", "hidden_name"),
        ("latin.csv", "bad_encoding"),
        ("nothing.csv", "empty"),
    ]

    load_csv(spark, str(input_dir / "10.csv"), store.root.path)
    assert rows(store.read("movie"), "title", "rating") == [("Tide", 2.0)]


def test_loader_writes_nothing_without_input_or_tables(spark, tmp_path):
    store = create_catalog(spark, str(tmp_path / "catalog"))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileNotFoundError, match="absent"):
        load_csv(spark, str(tmp_path / "absent"), store.root.path)
    with pytest.raises(MissingTableError, match="'movie'"):
        load_csv(spark, str(tmp_path), str(tmp_path / "never set up"))
    assert sorted(tmp_path.rglob("*")) == paths_before
