"""Detect benchmark contamination in documents with size-partitioned MinHash (based on Zhu et al., VLDB 2016).

A short item has near-zero Jaccard similarity with a long document that contains it, so no single signature
length works for all documents. Documents are partitioned by size in powers of two, and each partition uses
one-permutation signatures (Li, Owen and Zhang, NIPS 2012) with a bin count based on its upper size bound.
Items are sketched once per partition. Pairs that match in enough bins become candidates and are verified
by computing their exact containment. The implementation uses only the DataFrame API.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
)

from reelsmith.llm.columns import (
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from reelsmith.runtime import (
    broadcast_if_small,
    add_optimizer_barrier,
    materialize,
    materialize_result,
    allow_skew_join,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Broadcast item signatures up to this many values (28 bytes each); use a shuffle join above that.
BROADCAST_VALUES = 2_000_000
# Ensures that a containment equal to the threshold passes despite floating-point rounding.
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ContainmentOptions:
    """Containment search options. ``miss_rate`` bounds the false negative rate for pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5


def _with_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, its sorted distinct shingle hashes. Drop rows with no shingles."""
    tokenized_df = add_optimizer_barrier(
        rows.withColumn(
            "words", regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
        ).drop("text")
    )
    shingle_sql = ", ".join(f"words[at + {offset}]" for offset in range(width))
    shingle_hashes = expr(
        f"transform(sequence(0, size(words) - {width}), at -> xxhash64({shingle_sql}))"
    )
    shingled_df = tokenized_df.filter(size("words") >= width).withColumn(
        "shingles", sort_array(array_distinct(shingle_hashes))
    )
    return add_optimizer_barrier(shingled_df.drop("words"))


def _minhash_signature(extra_bits: int) -> Column:
    """Return the minimum hash in each non-empty bin. Partition p (sizes up to 2^p) has 2^(p + extra_bits) bins."""
    shift_sql = f"64 - least(greatest(part + {extra_bits}, 1), 64)"
    return expr(
        f"filter(shingles, (value, at) -> at = 0 OR shiftrightunsigned(value ^ shingles[at - 1], {shift_sql}) != 0)"
    )


def _find_candidate_pairs(
    texts_df: DataFrame, items_df: DataFrame, options: ContainmentOptions
) -> DataFrame:
    """Return the (document ``key``, ``item``) pairs whose signatures match in enough bins.

    A shared shingle produces a match unless a smaller hash in its bin masks it, which has a probability of at
    most half the load factor. The load factor is chosen so that the shortest item is fully masked at no more
    than the miss rate. Longer items must match in more bins, as many as Hoeffding's bound allows at that rate.
    """
    min_required_shingles = items_df.agg(F.min("needed")).first()[0] or 1
    load_factor = 2 * options.miss_rate ** (1 / min_required_shingles)
    extra_bits = math.ceil(-math.log2(load_factor * options.threshold))
    masking_prob = 2.0**-extra_bits / options.threshold / 2
    margin = sqrt(col("needed") * -math.log(options.miss_rate) / 2)
    min_matching_bins = greatest(
        floor(col("needed") * (1 - masking_prob) - margin), lit(1)
    )

    max_text_bytes = texts_df.agg(F.max(octet_length("text"))).first()[0] or 1
    size_partitions = F.filter(
        sequence(lit(0), lit(max_text_bytes.bit_length())),
        lambda p: F.pow(lit(2), p) >= col("needed"),
    )
    index_df = items_df.select(
        "item",
        "shingles",
        min_matching_bins.alias("quorum"),
        explode(size_partitions).alias("part"),
    )
    signature_value = explode(_minhash_signature(extra_bits)).alias("value")
    index_df = materialize(
        index_df.select("item", "quorum", "part", signature_value), "index"
    )

    doc_shingles_df = _with_shingles(texts_df, options.shingle_words).withColumn(
        "part", expr("int(ceil(log2(size(shingles))))")
    )
    bin_matches_df = doc_shingles_df.select("key", "part", signature_value).join(
        broadcast_if_small(index_df, BROADCAST_VALUES), ["part", "value"]
    )
    return (
        bin_matches_df.groupBy("key", "item", "quorum")
        .count()
        .filter("count >= quorum")
        .select("key", "item")
    )


def _find_contained_items(
    docs_df: DataFrame, benchmark_df: DataFrame, options: ContainmentOptions
) -> DataFrame:
    """Return the ``key`` of each contaminated document and the benchmark ``items`` it contains."""

    def compute_matches() -> DataFrame:
        texts_df = docs_df.select(
            document_key().alias("key"), text_or_empty().alias("text")
        )
        items_df = _with_shingles(
            benchmark_df.select("item_id", "text"), options.shingle_words
        ).distinct()
        required_shingles = ceil(
            size("shingles") * (options.threshold - FLOAT_TOLERANCE)
        )
        items_df = materialize(
            items_df.withColumns(
                {"item": monotonically_increasing_id(), "needed": required_shingles}
            ),
            "items",
        )
        candidates_df = materialize(
            _find_candidate_pairs(texts_df, items_df, options), "candidates"
        )

        candidate_docs_df = texts_df.join(
            broadcast_if_small(candidates_df.select("key")), "key", "left_semi"
        )
        candidate_docs_df = _with_shingles(
            candidate_docs_df, options.shingle_words
        ).withColumnRenamed("shingles", "present")
        # Join on the document key to avoid sending the shingles of all texts that quote an item to one task.
        pairs_df = allow_skew_join(candidates_df.join(items_df, "item")).join(
            candidate_docs_df, "key"
        )
        pairs_df = pairs_df.withColumn(
            "shared", size(array_intersect("present", "shingles"))
        ).filter("shared >= needed")
        matches = struct(
            "item_id", (col("shared") / size("shingles")).alias("containment")
        )
        matches = pairs_df.select("key", matches.alias("found")).distinct()
        return matches.groupBy("key").agg(
            sort_array(collect_list("found")).alias("items")
        )

    return materialize_result(docs_df.sparkSession, "contamination", compute_matches)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    options: ContainmentOptions = ContainmentOptions(),
) -> DataFrame:
    """Add ``benchmark_items``, the ``item_id`` and ``containment`` of each benchmark item found in a document.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Containment is the fraction of an item's distinct
    word shingles that occur anywhere in the document, and must meet the threshold. Matching ignores case,
    punctuation and whitespace. Items and documents that are null, empty or shorter than a shingle never match.
    Duplicate items are listed once, duplicate documents get identical lists, and ids on either side may be
    null or non-unique.
    """
    stashed_df = stash_columns(docs_df, key=document_key()).join(
        _find_contained_items(docs_df, benchmark_df, options), "key", "left"
    )
    return restore_columns(
        stashed_df.withColumn("benchmark_items", coalesce("items", array())),
        docs_df,
        "benchmark_items",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    options: ContainmentOptions = ContainmentOptions(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, as defined by :func:`find_contamination`."""
    contaminated_keys_df = broadcast_if_small(
        _find_contained_items(docs_df, benchmark_df, options).select("key")
    )
    return restore_columns(
        stash_columns(docs_df, key=document_key()).join(
            contaminated_keys_df, "key", "left_anti"
        ),
        docs_df,
    )
