"""Text helpers for normalizing whitespace, splitting delimited lists and repairing encoding errors."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    try_validate_utf8,
    when,
)

# Placeholder for a missing title, genre or synopsis after cleaning.
MISSING_TEXT = "nan"

# Unicode whitespace and the four ASCII separator controls, as a string and as a regex character class body.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_CHAR_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# The characters that separate names in a list.
LIST_DELIMITERS = ";|,"

# Windows-1252 differs from Latin-1 only in these bytes; five others in their range are unassigned.
_CP1252_BYTES = bytes(
    byte for byte in range(0x80, 0xA0) if byte not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)
)
_CP1252_CHARACTERS = _CP1252_BYTES.decode("cp1252")


def string_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def strip_or_missing(text: Column | str) -> Column:
    """Strip whitespace and replace null with ``MISSING_TEXT``."""
    return coalesce(strip(text), lit(MISSING_TEXT))


def replace_whitespace(text: Column | str, replacement: str = " ") -> Column:
    """Replace each run of whitespace with ``replacement``."""
    return regexp_replace(text, f"[{_WHITESPACE_CHAR_CLASS}]+", replacement)


def split_list(
    text: Column | str,
    delimiters: str = LIST_DELIMITERS,
    blank_out: tuple[str, ...] = (),
) -> Column:
    """Split a list into stripped, non-empty items, preserving order and duplicates. Null returns an empty array.

    Items that match a word in ``blank_out`` (case-insensitive) are replaced with ``''`` and keep their position.
    """
    escaped_delimiters = "".join(
        rf"\x{{{ord(delimiter):x}}}" for delimiter in delimiters
    )
    boundary_char = f"[^{escaped_delimiters}{_WHITESPACE_CHAR_CLASS}]"
    item_pattern = f"({boundary_char}(?:[^{escaped_delimiters}]*{boundary_char})?)"
    if blank_out:
        item_pattern = rf"(?iu:{'|'.join(map(re.escape, blank_out))})[{_WHITESPACE_CHAR_CLASS}]*+(?![^{escaped_delimiters}])|{item_pattern}"
    return regexp_extract_all(coalesce(text, lit("")), lit(item_pattern), 1)


def repair_encoding(text: Column) -> Column:
    """Repair mojibake caused by decoding UTF-8 as Windows-1252. Other text is left unchanged."""
    # Run the cheap checks first: the text has a non-ASCII character and a possible UTF-8 lead byte.
    is_candidate = (octet_length(text) > length(text)) & text.rlike(
        r"[\xc2-\xf4][^\x00-\x7f]"
    )
    is_mojibake = is_candidate & ~text.rlike(
        rf"[^\x00-\x7f](?<![\xa0-\xff{_CP1252_CHARACTERS}])"
    )
    original_bytes = encode(
        translate(text, _CP1252_CHARACTERS, _CP1252_BYTES.decode("latin-1")),
        "ISO-8859-1",
    )
    return coalesce(
        when(is_mojibake, try_validate_utf8(original_bytes.cast("string"))), text
    )


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
