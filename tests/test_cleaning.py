"""Test cleaning steps on hand-picked values. The mojibake examples are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelsmith.functions.credits import SINGULAR_AND_PLURAL_LABELS, CreditLabels
from reelsmith.functions.numbers import lenient_number, number, whole_number
from reelsmith.functions.snapshots import SNAPSHOT_KEYS
from reelsmith.functions.text import repair_encoding, split_list, strip
from reelsmith.operators import cleaning, staging
from reelsmith.operators.cleaning import RAW_TEXT_COLUMNS, CleaningOptions
from reelsmith.plans import cleaning as jobs
from reelsmith.statements import get_statement
from tests.helpers import assert_same_rows, make_feed, read_folder, rows, run_sql


def evaluate(spark, function, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in rows(df.select(function(col("text"))))]


def check_step(spark, step, input_column, cases, *output_columns):
    result_df = step(make_feed(spark, [{input_column: text} for text in cases]))
    assert dict(zip(cases, rows(result_df, *output_columns))) == cases


def repair_mojibake(text):
    try:
        return text and text.encode("cp1252").decode()
    except UnicodeError:
        return text


def test_parses_year_ranges(spark):
    cases = {
        "(2010–2022)": (2010, 2022),
        "(2010-2012)": (2010, 2012),
        "(2013– )": (2013, None),
        "(2021)": (2021, None),
        "( 1948 –\u00a019 49–1952)": (1948, 1949),
        "(\n1948) (1950)": (1950, None),
        "(–1945)": (None, 1945),
        "(I) (2019)": (None, None),
        "(2020 TV Movie)": (None, None),
        "(2010â€“2022)": (None, None),
        "(2010—2022)": (None, None),
        "2019": (None, None),
        None: (None, None),
    }
    check_step(
        spark, cleaning.parse_years, "year_text", cases, "year_start", "year_end"
    )


def test_cleans_text_columns(spark):
    feed = make_feed(
        spark,
        [
            {
                "movies": " ",
                "genre": "\nAction, Sci\nFi  ",
                "one_line": "\nA port\ntown. ",
            },
            {},
        ],
    )
    assert rows(cleaning.clean_texts(feed), "title", "genre", "synopsis") == [
        ("", "Action, SciFi", "A port town."),
        ("nan", "nan", "nan"),
    ]


def test_splits_credits(spark):
    cases = {
        "\n Director:\nAda Vale\n| \n Stars:\nBo Reed, \nCy Moss\n": (
            "Ada Vale",
            "Bo Reed, Cy Moss",
        ),
        "director: Ada\u00a0 Vale STARS: Bo Reed": ("Ada Vale", "Bo Reed"),
        "Director: Ada Vale": ("Ada Vale", "Unknown"),
        "Directors: Ada Vale, Eli Stone | Stars: Bo Reed": ("Unknown", "Bo Reed"),
        "Director: Eli Stone | Star: Bo Reed": ("Eli Stone | Star: Bo Reed", "Unknown"),
        "Director: | Stars: Bo Reed": ("", "Bo Reed"),
        "Director: A || Stars:": ("A |", ""),
        "Stars: B Director: A |": ("A |", "B Director: A |"),
        None: ("Unknown", "Unknown"),
    }
    check_step(spark, cleaning.split_credits, "stars", cases, "director", "stars")


@pytest.mark.parametrize(
    "labels, credits",
    [
        (SINGULAR_AND_PLURAL_LABELS, "Directors: A, B | Star: C"),
        (
            CreditLabels(director=("Réalisé (par)",), cast=("Avec",)),
            "RÉALISÉ (PAR): A, B avec: C",
        ),
    ],
)
def test_splits_credits_with_custom_labels(spark, labels, credits):
    result_df = cleaning.split_credits(make_feed(spark, [{"stars": credits}]), labels)
    assert rows(result_df, "director", "stars") == [("A, B", "C")]


def test_repairs_shifted_columns_and_casts_numbers(spark):
    cases = {
        ("21,062", "121", "9"): (True, 21, 62, 121.0),
        ("1,500 votes", None, "9"): (True, 1, 500, 0.0),
        (",", "5", "9"): (True, None, 0, 5.0),
        ("1,234,567", "60.9", "$75.47M"): (False, None, 60, 0.0),
        (None, None, "5f"): (False, None, 0, 0.0),
    }
    feed = make_feed(
        spark, [dict(zip(("votes", "runtime", "gross"), values)) for values in cases]
    )
    typed_df = cleaning.fill_defaults(
        cleaning.type_numbers(cleaning.repair_shift(feed))
    )
    assert rows(typed_df, "shifted", "votes", "runtime", "gross") == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            number,
            {
                "7.": 7.0,
                ".5": 0.5,
                " -1e2\n": -100.0,
                "5f": None,
                "nan": None,
                "٣": None,
                "\u00a07": None,
            },
        ),
        (
            whole_number,
            {
                "12.7": 12,
                "-12.7": -12,
                "1e-999999999": 0,
                "1e999999999": None,
                "1e18": 10**18,
            },
        ),
        (
            whole_number,
            {
                "2019." + "9" * 17: 2019,
                "-2019." + "9" * 40: -2019,
                "0." + "9" * 30: 0,
                " 7\n": 7,
            },
        ),
        (
            whole_number,
            {
                f"{2**63 - 1}": 2**63 - 1,
                f"{2**63}": None,
                f"{-(2**63)}.9": -(2**63),
                "": None,
            },
        ),
        (
            lenient_number,
            {
                "$75.47M": 75.47,
                "1,234": 1234.0,
                " -3.5 kg": -3.5,
                "1e3": 13.0,
                "1.2.3": None,
                "-": None,
            },
        ),
        (
            split_list,
            {
                "a; b|c,, a ": ["a", "b", "c", "a"],
                "Sam Roe, Jr.": ["Sam Roe", "Jr."],
                "\u3000": [],
                None: [],
            },
        ),
        (lambda text: split_list(text, "]^/"), {"a, b/c]d^": ["a, b", "c", "d"]}),
    ],
)
def test_scalar_functions(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_numeric_coercion_leaves_numeric_columns_unchanged(spark):
    df = spark.createDataFrame([(1e20, "1e20")], "gross double, votes string")
    assert rows(cleaning.coerce_numeric_columns(df, ("gross", "votes"))) == [
        (1e20, 120.0)
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=40), st.lists(st.binary(max_size=5), min_size=40))
def test_text_functions_match_python_reference(spark, texts, noise):
    mojibake_texts = [
        raw.decode("cp1252", "ignore")
        for raw in (*noise, *(text.encode() for text in texts))
    ]
    texts = [*texts, *mojibake_texts, *(f"\u2003\x85{text}\u00a0\n" for text in texts)]
    assert evaluate(spark, strip, texts) == [text.strip() for text in texts]
    assert evaluate(spark, repair_encoding, texts) == [
        repair_mojibake(text) for text in texts
    ]


def test_repairs_encoding_across_entire_feed(spark, sample_dir):
    expected = [
        (
            r["src_seq"],
            *(repair_mojibake(r[column]) for column in RAW_TEXT_COLUMNS),
            sum(repair_mojibake(r[c]) != r[c] for c in RAW_TEXT_COLUMNS),
        )
        for r in read_folder(sample_dir)["movie_feed"]
    ]
    assert_same_rows(rows(jobs.repair_encoding(spark, sample_dir)), expected)


def test_cleaning_repairs_encoding_when_enabled(spark):
    feed = make_feed(spark, [("CafÃ©", "(2010â€“2022)")])
    cleaned_df = cleaning.apply_cleaning_steps(
        feed, CleaningOptions(repair_encoding=True)
    )
    assert rows(cleaned_df, "title", "year_start", "year_end") == [("Café", 2010, 2022)]


def test_cast_list_is_truncated_before_removing_placeholders_and_duplicates(spark):
    names = ["N0", "N0", "unknown", *(f"N{i}" for i in range(1, 20))]
    feed = make_feed(spark, [{"stars": "Stars: " + ", ".join(names)}])
    assert rows(staging.stage(feed), "actors") == [([f"N{i}" for i in range(18)],)]
    assert len(staging.stage(feed, CleaningOptions(max_cast=None)).first().actors) == 20


def test_long_values_are_cleaned_without_truncation(spark):
    title = "t" * 300_000 + " " * 100_000 + "end"
    name = "n " * 200_000 + "last"
    feed = make_feed(
        spark,
        [{"movies": f" {title} ", "stars": f"Director: {name} | Stars: {name}, B"}],
    )
    assert rows(staging.stage(feed), "title", "directors", "actors") == [
        (title, [name], [name, "B"])
    ]


def test_gross_is_validated_after_rounding_to_cents(spark):
    amounts = ["1.005", "-1.005", "999999999999.994", "-999999999999.995", "1e999"]
    assert rows(
        staging.stage(make_feed(spark, [{"gross": amount} for amount in amounts])),
        "gross",
        "reason",
    ) == [
        (Decimal("1.01"), None),
        (Decimal("-1.01"), None),
        (Decimal("999999999999.99"), None),
        (None, "gross"),
        (None, "gross"),
    ]


def test_quarantine_preserves_raw_values(spark, awkward, awkward_dir, tmp_path):
    rejected_seqs = {
        row.src_seq
        for row in jobs.rejected_rows(
            spark, awkward_dir, str(tmp_path / "bad")
        ).collect()
    }
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "bad")).drop("title", "reason").collect()
    )
    assert {row.src_seq: row.asDict() for row in quarantined_rows} == {
        record["src_seq"]: record
        for record in awkward["movie_feed"]
        if record["src_seq"] in rejected_seqs
    }


def test_snapshots_contain_cleaned_values(spark, awkward_dir):
    columns, cleaned_rows = run_sql(awkward_dir, get_statement("clean_feed"))
    snapshots_by_seq = dict(rows(jobs.row_snapshots(spark, awkward_dir)))
    assert len(snapshots_by_seq) == len(cleaned_rows)
    assert any("Été" in snapshot_json for snapshot_json in snapshots_by_seq.values())
    for record in (dict(zip(columns, row)) for row in cleaned_rows):
        snapshot = json.loads(snapshots_by_seq[record["src_seq"]])
        assert snapshot.pop("movie_id")
        assert snapshot == {
            key: record[column]
            for key, column in SNAPSHOT_KEYS.items()
            if key != "movie_id"
        }
