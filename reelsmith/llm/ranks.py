"""Exact ranks and order statistics without shuffling an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct

from reelsmith.operators.ranges import compute_range_bounds, range_index
from reelsmith.runtime import get_shuffle_partitions

# Each selection pass builds a histogram with about 2 ** HISTOGRAM_BITS bins.
HISTOGRAM_BITS = 12


def kth_largest(rows: DataFrame, column: str, k: int) -> int:
    """Find an integer column's ``k``-th largest value (1-based) by histogram refinement. Scans the input repeatedly."""
    value = col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        shift = max((high - low).bit_length() - HISTOGRAM_BITS, 0)
        bins = rows.filter(value.between(low, high)).groupBy(shiftright(value, shift))
        for _, count, low, high in sorted(
            bins.agg(F.count("*"), F.min(value), F.max(value)).collect(), reverse=True
        ):
            if k <= count:
                break
            k -= count
    return low


def number_rows(
    rows: DataFrame, group_cols: Sequence[str], order_col: str, tie_break_col: str
) -> DataFrame:
    """Add ``number``, a consecutive 0-based row number per group, ordered by a well-distributed integer column.

    Groups are range-partitioned on that column. Each range is numbered independently, then offset by the
    row count of the preceding ranges. Scans the input three times.
    """
    bounds = compute_range_bounds(
        rows, order_col, get_shuffle_partitions(rows.sparkSession)
    )
    bucketed = rows.withColumns(
        {"group": struct(lit(0), *group_cols), "range": range_index(order_col, bounds)}
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("group").orderBy("range")
    ) - col("count")
    offsets = (
        bucketed.groupBy("group", "range")
        .count()
        .select("group", "range", preceding_count.alias("earlier"))
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy("group", "range").orderBy(order_col, tie_break_col)
    )
    row_number = (col("earlier") + rank_in_range - 1).alias("number")
    return bucketed.join(offsets, ["group", "range"]).select(*rows.columns, row_number)
