"""Test that approximate aggregates stay within their documented error bounds."""

from collections import Counter

import pytest

from reelsmith.operators import estimates
from reelsmith.plans import analytics
from reelsmith.statements import get_statement
from tests.helpers import read_folder, rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def titles_by_day(data_dir: str) -> list[tuple]:
    feed = read_folder(data_dir)["movie_feed"]
    return [
        (
            r["delivered_at"].date(),
            "nan" if r["movies"] is None else r["movies"].strip(),
        )
        for r in feed
    ]


def check_frequent(reported: list[tuple], exact_counts: Counter):
    total = exact_counts.total()
    assert {
        title for title, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in reported}
    for title, estimate, total_rows in reported:
        assert total_rows == total
        assert (
            exact_counts[title] >= 0.001 * total >= abs(estimate - exact_counts[title])
        )


def test_unique_titles(spark, data_dir):
    titles = titles_by_day(data_dir)
    result = rows(analytics.approx_unique_titles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        Counter(day for day, _ in titles).items()
    )
    for delivery_date, _, daily_count, cumulative_count in result:
        assert close(
            daily_count, len({title for day, title in titles if day == delivery_date})
        )
        assert close(
            cumulative_count,
            len({title for day, title in titles if day <= delivery_date}),
        )


def test_frequent_titles(spark, data_dir):
    exact_counts = Counter(title.lower() for _, title in titles_by_day(data_dir))
    check_frequent(
        rows(analytics.approx_frequent_titles(spark, data_dir)), exact_counts
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 500 = 0 THEN 'at the bound' WHEN id % 1001 = 1 THEN 'below' ELSE string(id) END AS movies"
    feed = spark.range(300_000, numPartitions=6).selectExpr(title_expr)
    check_frequent(
        rows(estimates.find_frequent_titles(feed)),
        Counter(feed.toArrow()["movies"].to_pylist()),
    )


def test_actors_per_genre(spark, data_dir):
    join_sql = f"({get_statement('genre_movies')}) JOIN ({get_statement('roles')}) USING (movie_id)"
    exact = dict(
        run_sql(
            data_dir,
            f"SELECT genre_key, count(DISTINCT actor_id) FROM {join_sql} GROUP BY ALL",
        )[1]
    )
    estimated = dict(rows(analytics.approx_actors_per_genre(spark, data_dir)))
    assert estimated.keys() == exact.keys()
    assert all(close(estimated[genre], exact[genre]) for genre in exact)


def test_gross_quantiles(spark, data_dir):
    sql = f"SELECT genre_key, list(gross ORDER BY gross) FROM ({get_statement('genre_movies')}) WHERE gross > 0 GROUP BY 1"
    gross_by_genre = dict(run_sql(data_dir, sql)[1])
    result = rows(analytics.approx_gross_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        genre: len(values) for genre, values in gross_by_genre.items()
    }
    for genre, count, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, gross in enumerate(gross_by_genre[genre], start=1)
                if gross == value
            ]
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )
