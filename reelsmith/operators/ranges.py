"""Range partitioning of an integer column into ranges with roughly equal row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx


def compute_range_bounds(rows: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return up to ``num_ranges`` inclusive upper bounds in ascending order, ending with the column's maximum."""
    quantiles = expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges + 1))})"
    )
    bounds, max_value = rows.agg(
        percentile_approx(column, quantiles, max(1000, 10 * num_ranges)), F.max(column)
    ).first()
    return sorted({*bounds[:-1], max_value}) if bounds else []


def range_index(column: str, bounds: list[int]) -> Column:
    """Return the zero-based index of the range containing each value, using binary search."""
    bounds_sql = (
        f"CAST(array({', '.join(f'{bound}L' for bound in bounds)}) AS array<bigint>)"
    )
    steps_sql = ", ".join(
        str(2**power) for power in range(len(bounds).bit_length(), -1, -1)
    )
    next_index_sql = (
        f"if(get({bounds_sql}, found + step - 1) < {column}, found + step, found)"
    )
    return expr(f"aggregate(array({steps_sql}), 0, (found, step) -> {next_index_sql})")
