"""Parse numbers from text. Invalid input returns null and never fails the job, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    regexp_replace,
    regexp_substr,
    when,
)

# Spark's cast also accepts '5f', 'nan' and 'Infinity', so validate the text before casting.
_DIGITS_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = rf"\A\s*+[+-]?{_DIGITS_PATTERN}(?:[eE][+-]?\d++)?\s*+\z"


def number(text: Column) -> Column:
    """Parse a double, allowing an optional sign, decimal point, exponent and surrounding ASCII whitespace."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse like :func:`number` and truncate toward zero. Return null on 64-bit overflow.

    Casts through decimal because a double would lose precision.
    """
    # Truncate digits beyond the decimal's scale first, since the cast would round them.
    exact_value = (
        regexp_replace(text, r"(?<=\.\d{18})\d++(?![eE])", "")
        .try_cast("decimal(38,18)")
        .try_cast("bigint")
    )
    magnitude = F.abs(text.try_cast("double"))
    integer_value = when(magnitude < 1, 0).when(
        magnitude < 1e19, coalesce(text.try_cast("bigint"), exact_value)
    )
    return when(text.rlike(_NUMBER_PATTERN), integer_value)


def lenient_number(text: Column | str) -> Column:
    """Parse a double after removing everything except digits, decimal points and minus signs. Units are not scaled."""
    numeric_text = regexp_replace(text, r"[^0-9.\-]+", "")
    return regexp_substr(numeric_text, lit(rf"\A-?{_DIGITS_PATTERN}\z")).try_cast(
        "double"
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Older loads stored unknown ratings as NaN."""
    return nanvl(value, lit(None))


def positive_or_null(column: str) -> Column:
    """Return the value if it is positive, otherwise null. A stored 0 means unknown."""
    value = col(column)
    return when(value > 0, value)
