"""Version history (SCD Type 2) of the movie measures that a load overwrites.

A window partitioned only by movie would send all rows of a hot key, such as a long series, to one task.
To avoid this skew, the feed is split into ``src_seq`` ranges, indexed by ``part``. A *run* is a sequence of
a movie's consecutive rows with equal values within one range. A *version* is a run plus any runs that
continue it at the start of later ranges. Merging runs into versions needs only one summary row per
movie and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    equal_null,
    expr,
    first,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    zeroifnull,
)

from reelsmith.model import MEASURE_COLUMNS
from reelsmith.operators.ranges import range_index
from reelsmith.operators.staging import get_accepted_rows
from reelsmith.runtime import materialize


def _find_runs_within_ranges(staged: DataFrame, boundaries: list[int]) -> DataFrame:
    """Return the first row of each run of equal values per movie and range, with its row number."""
    range_window = Window.partitionBy("movie_key", "part")
    ordered_window = range_window.orderBy("src_seq")
    return (
        get_accepted_rows(staged, "title", "year_start", *MEASURE_COLUMNS)
        .select(
            "movie_key",
            "src_seq",
            "title",
            "year_start",
            struct(*MEASURE_COLUMNS).alias("measures"),
        )
        .withColumn("part", range_index("src_seq", boundaries))
        .withColumns(
            {
                "row_no": row_number().over(ordered_window),
                "repeats": equal_null(lag("measures").over(ordered_window), "measures"),
                "part_rows": count("*").over(range_window),
            }
        )
        .filter("NOT repeats")
        .withColumns(
            {
                "run_no": row_number().over(ordered_window),
                "next_run": lead(struct("src_seq", "row_no")).over(ordered_window),
            }
        )
    )


def _resolve_range_boundaries(runs: DataFrame) -> DataFrame:
    """Summarize each movie and range so that runs can be merged across range boundaries.

    Each row records whether the first run continues the previous version (``carries_on``), the row and
    version counts of earlier ranges, and the next version that starts in a later range.
    """
    ordered_window = Window.partitionBy("movie_key").orderBy("part")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy("movie_key")
        .orderBy(desc("part"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Find the first version that starts in a range, if any, then offset its row number by the movie's earlier rows.
    first_version_expr = (
        "if(carries_on, opening.next_run, struct(opening.src_seq, opening.row_no))"
    )
    offset_version_expr = "if(starter IS NULL, NULL, struct(starter.src_seq, rows_before + starter.row_no AS row_no))"
    return (
        runs.groupBy("movie_key", "part")
        .agg(
            min_by(
                struct("title", "measures", "src_seq", "row_no", "next_run"), "run_no"
            ).alias("opening"),
            max_by("measures", "run_no").alias("closing"),
            F.max("part_rows").alias("part_rows"),
            count("*").alias("run_count"),
        )
        .withColumn(
            "carries_on",
            equal_null(lag("closing").over(ordered_window), "opening.measures"),
        )
        .withColumns(
            {
                "first_title": first("opening.title").over(ordered_window),
                "movie_rows": F.sum("part_rows").over(Window.partitionBy("movie_key")),
                "rows_before": zeroifnull(F.sum("part_rows").over(preceding_window)),
                "versions_before": zeroifnull(
                    F.sum(expr("run_count - int(carries_on)")).over(preceding_window)
                ),
                "starter": expr(first_version_expr),
            }
        )
        .withColumn(
            "later_version",
            last(expr(offset_version_expr), ignorenulls=True).over(following_window),
        )
        .drop("opening", "closing", "part_rows", "run_count", "starter")
    )


def build_movie_versions(staged: DataFrame, boundaries: list[int]) -> DataFrame:
    """Build the history of each movie's rating, gross and runtime, collapsing consecutive equal rows into one version.

    The range ``boundaries`` affect only how work is balanced across tasks, not the result.
    """
    runs = materialize(_find_runs_within_ranges(staged, boundaries), "runs")
    return (
        runs.join(_resolve_range_boundaries(runs), ["movie_key", "part"])
        .filter("NOT (carries_on AND run_no = 1)")
        .selectExpr(
            "src_seq AS from_seq",
            "first_title AS title",
            "year_start",
            "versions_before + run_no - int(carries_on) AS version_no",
            "nvl(next_run.src_seq, later_version.src_seq) AS to_seq",
            "coalesce(rows_before + next_run.row_no, later_version.row_no, movie_rows + 1)"
            " - rows_before - row_no AS row_count",
            "measures.*",
        )
    )
