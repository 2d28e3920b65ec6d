"""Fixed-width hashes of natural keys.

Used as join keys and as surrogate keys for new rows. Unlike random ids, they are deterministic across
task retries, and a link row can be written without looking up either row it references.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    octet_length,
    unhex,
)

KEY_LENGTH = 32


def hash_key(*parts: Column | str) -> Column:
    """Hash the given parts, which must be non-null, into a 32-character hex key."""
    return md5(concat_ws("\x1f", *parts))


def movie_key(title: Column | str = "title", year: str = "year_start") -> Column:
    """Build a movie key from the lowercased title and start year. A null year matches only another null year."""
    return hash_key(
        lit("movie"), lower(title), coalesce(col(year).cast("string"), lit(""))
    )


def entity_key(kind: Column | str = "kind", name: Column | str = "name") -> Column:
    """Build a genre, director or actor key from the entity kind and exact name."""
    return hash_key(kind, name)


def key_to_hex(binary_key: Column | str) -> Column:
    """Convert a 16-byte key produced by ``unhex`` back to a lowercase hex string."""
    return lower(F.hex(binary_key))


def digest(first_id: Column | str, second_id: Column | str | None = None) -> Column:
    """Return a 16-byte digest of an id or pair of ids, for comparisons only. Null input returns null."""
    text = (
        first_id
        if second_id is None
        else concat(
            octet_length(first_id).cast("string"), lit(":"), first_id, second_id
        )
    )
    return unhex(md5(text))
