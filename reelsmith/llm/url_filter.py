"""Allow or block pages by host and path rules, using Bloom filter cascades.

A URL's lookup keys are its host suffixes concatenated with its path prefixes. The keys of all pages form
the universe of a cascade over the rules, so lookups are exact and run map-side, without a join and
without broadcasting the rules themselves.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    expr,
    from_json,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from reelsmith.llm.bloom_cascade import BloomCascade
from reelsmith.llm.columns import (
    fingerprint,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from reelsmith.runtime import allow_skew_join

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Cascades over this many rules take about 100 MB. Larger rule sets fall back to a join.
MAX_CASCADE_RULES = 20_000_000


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_lookup_keys(rules: DataFrame) -> Column:
    """Build keys from ``host`` and ``path`` in priority order, using only the rules' label counts and path lengths."""
    shape = struct(
        size(split("host", r"\.")).alias("labels"), length("path").alias("length")
    )
    shapes_json = rules.agg(to_json(collect_set(shape))).first()[0]

    def build_ranked_key(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        key = concat(host, left("path", shape["length"]))
        return struct(
            length(key).alias("length"),
            length(host).alias("host_length"),
            key.alias("key"),
        )

    keys = transform(
        from_json(lit(shapes_json), "array<struct<labels: int, length: int>>"),
        build_ranked_key,
    )
    return array_distinct(sort_array(keys, asc=False)["key"])


def _match_in_cascades(
    df: DataFrame, verdicts: DataFrame, hashes: int | None
) -> DataFrame:
    """Add ``rule`` and ``blocks``. One cascade tests whether a key is a rule, and another whether that rule blocks."""
    fingerprints = transform("keys", fingerprint)
    rule_keys = verdicts.select(fingerprint(col("rule")).alias("key"), "blocks")
    rule_cascade = BloomCascade(
        rule_keys, df.select(explode(fingerprints).alias("key")), hashes
    )
    block_cascade = BloomCascade(rule_keys.filter("blocks"), rule_keys, hashes)
    df = df.withColumns(
        {
            "fitting": rule_cascade.contains(fingerprints),
            "blocking": block_cascade.contains(fingerprints),
        }
    )
    best_idx = array_position("fitting", True).cast("int") - 1
    return df.withColumns(
        {"rule": get("keys", best_idx), "blocks": get("blocking", best_idx)}
    )


def _match_by_join(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    candidates = (
        df.select("keys")
        .distinct()
        .select("keys", posexplode("keys").alias("rank", "rule"))
    )
    matches = candidates.join(allow_skew_join(verdicts), "rule")
    best_matches = matches.groupBy("keys").agg(
        expr("min(struct(rank, rule, blocks)) AS best")
    )
    return df.join(
        allow_skew_join(best_matches.select("keys", "best.rule", "best.blocks")),
        "keys",
        "left",
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    hashes: int | None = None,
    max_cascade_rules: int = MAX_CASCADE_RULES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and its ``verdict``.

    ``rules`` has ``host``, ``path`` (empty or starting with a slash) and ``verdict`` (``allow`` or ``block``).
    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule wins,
    with ties broken by the longer host, and a rule listed with both verdicts blocks. If no rule matches,
    ``rule`` is null and the verdict is ``default``. ``hashes`` is passed to :class:`BloomCascade`.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased.
    A null URL, or one without ``://``, has an empty host and path. Rules without a host or a known verdict
    are ignored, a null rule path matches every path, and duplicate pages get the same verdict.
    """
    rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    rules = rules.filter("host != '' AND verdict IN ('allow', 'block')")
    verdicts = rules.groupBy(concat("host", "path").alias("rule")).agg(
        expr("any(verdict = 'block') AS blocks")
    )

    host, path = (
        regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    df = stash_columns(pages, host=_lower_ascii(host), path=path).withColumn(
        "keys", _build_lookup_keys(rules)
    )
    fits_in_memory = rules.count() <= max_cascade_rules
    df = (
        _match_in_cascades(df, verdicts, hashes)
        if fits_in_memory
        else _match_by_join(df, verdicts)
    )
    verdict = (
        when(col("blocks"), "block").when(~col("blocks"), "allow").otherwise(default)
    )
    return restore_columns(
        df.withColumn("verdict", verdict), pages, "host", "path", "rule", "verdict"
    )
