"""Regex-based CSV parsing for a text column.

Spark's CSV reader applies one header to a whole directory and silently repairs malformed records. Each
input file has its own header and must be rejected if malformed, so files are parsed here instead.
The patterns avoid backtracking: matching takes linear time and constant stack space for any cell size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from reelsmith.functions.text import strip

# Cell values that upstream sources use to represent null.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_PATTERN = r'"(?>[^"]+|"")*+"'
_CELL_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))(?>[^,\r\n]+|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_NEXT_RECORD_PATTERN = (
    rf"\G(?:\A\ufeff)?+(?:[ \t]*+\r?\n)*+(?:({_RECORD_PATTERN})\r?\n|(?s:.+))"
)


def split_records(text: Column | str) -> Column:
    """Split text into records, skipping lines of only spaces and tabs. An unclosed quote makes the last record ``''``."""
    return regexp_extract_all(concat(text, lit("\r\n")), lit(_NEXT_RECORD_PATTERN), 1)


def extract_first_record(lines: Column | str) -> Column:
    """Return the first record in a block of complete lines, or ``''`` if there is none."""
    return regexp_extract(lines, _NEXT_RECORD_PATTERN, 1)


def split_cells(record: Column | str) -> Column:
    """Split a record into cells, preserving their quotes."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G((?:{_QUOTED_PATTERN})?+[^,]*),"), 1
    )


def unquote(cell: Column) -> Column:
    """Remove a cell's enclosing quotes and unescape doubled quotes. Text after the closing quote is preserved."""
    next_quote_pattern = r'(?s)\G(?:\A")?+([^"]*+)"("|.*+)'
    return when(
        cell.startswith('"'), regexp_replace(cell, next_quote_pattern, "$1$2")
    ).otherwise(cell)


def column_name(cell: Column) -> Column:
    """Normalize a header cell: unquote, strip, lowercase and replace spaces with underscores. Hyphens are preserved."""
    return translate(lower(strip(unquote(cell))), " ", "_")


def null_if_missing(value: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~value.isin(*MISSING_MARKERS), value)


def ends_inside_quotes(lines: Column | str, starts_inside: bool) -> Column:
    """Check whether a block of complete lines ends inside a quoted cell, given whether it starts inside one."""
    return ~concat(lit('"' if starts_inside else ""), lines).rlike(
        rf"\A(?:{_RECORD_PATTERN}\r?\n)*+\z"
    )


def remaining_record_length(lines: Column | str) -> Column:
    """For lines that start inside a quoted cell, return the length to that record's end, or null if it is incomplete."""
    length = F.length(
        regexp_extract(concat(lit('"'), lines), rf"\A{_RECORD_PATTERN}\r?\n", 0)
    )
    return when(length > 0, length - 1)
