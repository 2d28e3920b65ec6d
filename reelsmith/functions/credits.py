"""Extract the director and cast from a credits field such as ``Director: A | Stars: B, C``."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, substr, trim

# Default director or cast value when its label is missing.
UNKNOWN_CREDIT = "Unknown"


@dataclass(frozen=True)
class CreditLabels:
    """Case-insensitive labels that precede the colon in the director and cast sections."""

    director: tuple[str, ...] = ("Director",)
    cast: tuple[str, ...] = ("Stars",)


SINGULAR_AND_PLURAL_LABELS = CreditLabels(
    director=("Director", "Directors"), cast=("Stars", "Star")
)


def _build_label_pattern(labels: tuple[str, ...]) -> str:
    return "(?:" + "|".join(map(re.escape, labels)) + ")"


def _extract_credit(credits: Column | str, pattern: str) -> Column:
    # The capture group includes the label's colon to distinguish an empty credit from a missing one.
    matched_text = nullif(regexp_extract(credits, f"(?ius){pattern}", 1), lit(""))
    return coalesce(trim(substr(matched_text, lit(2))), lit(UNKNOWN_CREDIT))


def extract_director_credit(
    credits: Column | str, labels: CreditLabels = CreditLabels()
) -> Column:
    """Extract the text between the director and cast labels. Expects whitespace to be collapsed already."""
    return _extract_credit(
        credits,
        rf"{_build_label_pattern(labels.director)}(:.*?)(?:\|? ?{_build_label_pattern(labels.cast)}:|\z)",
    )


def extract_cast_credit(
    credits: Column | str, labels: CreditLabels = CreditLabels()
) -> Column:
    """Extract all text after the first cast label. Expects whitespace to be collapsed already."""
    return _extract_credit(credits, f"{_build_label_pattern(labels.cast)}(:.*)")
