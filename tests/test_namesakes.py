"""Test catalogs where different IDs share a name or the same movies have different IDs."""

from decimal import Decimal

import pytest

from reelsmith.operators import reports
from reelsmith.operators.comparison import diff_catalogs
from reelsmith.sources.documents import build_movie_documents
from tests.helpers import make_catalog, rows


@pytest.fixture
def two_anns(spark):
    return make_catalog(
        spark,
        movie=[
            ("m1", "Tide", None, 0, float("nan"), Decimal(10)),
            ("m2", "Dock", 2001, 0, 5.0, Decimal(5)),
        ],
        director=[("d1", "Ann"), ("d2", "Ann")],
        movie_director=[("m1", "d1"), ("m2", "d1"), ("m2", "d2"), ("m2", "gone")],
    )


def test_gross_is_summed_by_name(two_anns):
    assert rows(reports.gross_by_director(two_anns)) == [("Ann", 20)]


def test_catalogs_are_compared_by_content(spark, two_anns):
    other_catalog = make_catalog(
        spark,
        movie=[
            ("x", "Tide", None, 0, None, Decimal(10)),
            ("y", "DOCK", 2001, None, 5.0, Decimal(5)),
        ],
        director=[("a", "Ann")],
        movie_director=[("x", "a"), ("x", "a")],
        genre=[("g", "Noir")],
    )
    assert diff_catalogs(two_anns, two_anns).isEmpty()
    assert sorted(rows(diff_catalogs(two_anns, other_catalog))) == [
        ("director", None, None, "Ann", "count", 2, 1, []),
        ("genre", None, None, "Noir", "only_loaded", 0, 1, []),
        ("movie", "dock", 2001, None, "values", 1, 1, ["title", "year_end"]),
        ("movie_director", "dock", 2001, "Ann", "only_stored", 2, 0, []),
    ]
