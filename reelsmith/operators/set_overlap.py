"""Exact set-overlap joins that avoid comparing every pair of sets with a common element.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With elements ordered by ascending
frequency, two sets that share ``n`` elements must share one outside the ``n - 1`` most frequent of
either set. Only those *prefixes* are joined, so a huge cast or a very frequent actor does not generate
candidate pairs by itself. The few remaining elements are then looked up for each candidate pair.

When many small sets draw on the same elements, most prefix matches are false positives. The
nearest-neighbour search therefore joins small sets on ``n``-element combinations, which only match
sets with enough overlap.
"""

from __future__ import annotations

from itertools import count
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    desc,
    expr,
    lit,
    row_number,
    when,
    xxhash64,
)

from reelsmith.model import union_all
from reelsmith.runtime import materialize, get_shuffle_partitions, allow_skew_join

# The join on each element is salted across tasks, with about this many sets per salt bucket (tile).
OWNERS_PER_TILE = 512

# Sets larger than this are never collected into a single window partition.
LARGE_SET_THRESHOLD = 1000

# A set is small if it has at most this many combinations: 16 elements with a minimum overlap of 3.
MAX_COMBINATIONS = 560


def count_element_frequencies(*memberships: DataFrame) -> DataFrame:
    """Count the occurrences of each ``element`` as ``holders``, dropping elements that occur only once."""
    counts = (
        union_all(df.select("element") for df in memberships).groupBy("element").count()
    )
    return allow_skew_join(
        counts.filter("count > 1").withColumnRenamed("count", "holders")
    )


def index_sets(members: DataFrame, holders: DataFrame, min_shared: int) -> DataFrame:
    """Index distinct (``owner``, ``element``) rows with a frequency ``rank`` and the owner's ``prefix_end``."""
    ranked = members.join(holders, "element").selectExpr(
        "owner", "struct(holders, element) AS rank"
    )
    position_from_end = row_number().over(
        Window.partitionBy("owner").orderBy(desc("rank"))
    )
    prefix_ends = (
        ranked.withColumn("place", position_from_end)
        .filter(f"place = {min_shared}")
        .selectExpr("owner", "rank AS prefix_end")
    )
    return materialize(ranked.join(allow_skew_join(prefix_ends), "owner"), "set-index")


def find_shared_elements(
    left: DataFrame, right: DataFrame, pair_filter: Column | str = "true"
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and each shared ``element`` for indexed sets with overlapping prefixes.

    The candidates include every pair that meets the overlap threshold. Callers must count the shared
    elements and drop pairs below it.
    """
    num_salts_sql = f"int(least(ceil(rank.holders / {OWNERS_PER_TILE}), {get_shuffle_partitions(left.sparkSession)}))"

    def select_prefixes(index: DataFrame, side: str, salt_sql: str) -> DataFrame:
        columns = (
            f"owner AS {side}_id",
            f"prefix_end AS {side}_end",
            "rank.element",
            f"{salt_sql} AS tile",
        )
        return index.filter("rank <= prefix_end").selectExpr(*columns)

    prefix_matches = (
        select_prefixes(left, "left", f"pmod(hash(owner), {num_salts_sql})")
        .join(
            select_prefixes(
                right, "right", f"explode(sequence(0, {num_salts_sql} - 1))"
            ),
            ["element", "tile"],
        )
        .filter(pair_filter)
        .selectExpr(
            "left_id", "right_id", "element", "left_end <= right_end AS is_left"
        )
    )
    # Any other shared elements come after the prefix that ends first, so only that set's suffix is checked.
    combined_index = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    suffixes = combined_index.filter("rank > prefix_end").selectExpr(
        "is_left", "owner", "rank.element"
    )
    partner_elements = combined_index.selectExpr(
        "NOT is_left AS is_left", "owner AS partner", "rank.element"
    )
    suffix_matches = (
        prefix_matches.drop("element")
        .distinct()
        .selectExpr(
            "*",
            "if(is_left, left_id, right_id) AS owner",
            "if(is_left, right_id, left_id) AS partner",
        )
        .join(suffixes, ["is_left", "owner"])
        .join(partner_elements, ["is_left", "partner", "element"], "left_semi")
    )
    return union_all(
        df.select("left_id", "right_id", "element")
        for df in (prefix_matches, suffix_matches)
    )


def _hash_combinations(sets: DataFrame, combination_size: int) -> DataFrame:
    """Return each ``owner`` with the hash of every element combination that starts in its prefix."""
    combinations = sets.selectExpr(
        "owner", "elements", "0L AS hash", "explode(sequence(1, prefix_size)) AS last"
    )
    for _ in range(combination_size - 1):
        combinations = combinations.filter("last < size(elements)").selectExpr(
            "owner",
            "elements",
            "xxhash64(hash, element_at(elements, last)) AS hash",
            "explode(sequence(last + 1, size(elements))) AS next",
        )
        combinations = combinations.withColumnRenamed("next", "last")
    return combinations.selectExpr(
        "owner", "xxhash64(hash, element_at(elements, last)) AS combination"
    )


def find_small_set_overlaps(
    left: DataFrame, right: DataFrame, min_shared: int
) -> DataFrame:
    """Return the shared elements of small sets that overlap by at least ``min_shared``, excluding self-pairs.

    The output schema matches :func:`find_shared_elements`.
    """

    def aggregate_sets(index: DataFrame) -> DataFrame:
        elements = expr("sort_array(collect_list(rank)).element AS elements")
        sets = index.groupBy("owner").agg(
            elements, expr("int(count_if(rank <= prefix_end)) AS prefix_size")
        )
        return materialize(sets, "small-sets")

    left = aggregate_sets(left)
    right = aggregate_sets(right)
    return (
        _hash_combinations(left, min_shared)
        .withColumnRenamed("owner", "left_id")
        .join(
            _hash_combinations(right, min_shared).withColumnRenamed(
                "owner", "right_id"
            ),
            "combination",
        )
        .filter("left_id != right_id")
        .select("left_id", "right_id")
        .distinct()
        .join(
            left.selectExpr("owner AS left_id", "elements AS left_elements"), "left_id"
        )
        .join(right.selectExpr("owner AS right_id", "elements"), "right_id")
        .selectExpr(
            "left_id",
            "right_id",
            "explode(array_intersect(left_elements, elements)) AS element",
        )
    )


def _prune_prefixes_for_top_k(
    index: DataFrame, sizes: DataFrame, top_k: int
) -> DataFrame:
    """Truncate each prefix at the last element where the set can still be among another set's ``top_k`` matches.

    Sets with the same suffix have equal overlap with any set that first matches them at the start of that
    suffix, so only size and id decide their ranking. Keeping just the best ``top_k`` makes the number of
    candidate pairs linear in the number of duplicate sets.
    """
    elements_hash = bit_xor(xxhash64("rank.element"))
    set_hashes = (
        index.groupBy("owner").agg(elements_hash.alias("whole")).join(sizes, "owner")
    )
    is_large = col("size") > LARGE_SET_THRESHOLD
    suffix_window = Window.partitionBy("owner", when(is_large, col("rank"))).orderBy(
        desc("rank")
    )
    prefix_ends = (
        allow_skew_join(index.join(allow_skew_join(set_hashes), "owner"))
        .withColumn(
            "rest",
            when(is_large, col("whole")).otherwise(elements_hash.over(suffix_window)),
        )
        .filter("rank <= prefix_end")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("rest", "rank").orderBy("size", "owner")
            ),
        )
        .filter(f"place <= {top_k}")
        .groupBy("owner")
        .agg(F.max("rank").alias("prefix_end"))
    )
    return materialize(
        index.drop("prefix_end").join(allow_skew_join(prefix_ends), "owner"),
        "set-targets",
    )


def _compute_jaccard(
    shared_elements: DataFrame, sizes: DataFrame, min_shared: int
) -> DataFrame:
    return (
        shared_elements.groupBy("left_id", "right_id")
        .agg(F.count("*").alias("shared"))
        .filter(f"shared >= {min_shared}")
        .join(allow_skew_join(sizes.toDF("left_id", "left_size")), "left_id")
        .join(allow_skew_join(sizes.toDF("right_id", "right_size")), "right_id")
        .selectExpr(
            "left_id",
            "right_id",
            "shared",
            "shared / (left_size + right_size - shared) AS similarity",
        )
    )


def _compute_set_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("owner").agg(F.count("*").alias("size"))


def find_overlapping_pairs(members: DataFrame, min_shared: int) -> DataFrame:
    """Return each unordered pair of sets sharing at least ``min_shared`` elements, with its Jaccard ``similarity``."""
    members = materialize(members, "members")
    index = index_sets(members, count_element_frequencies(members), min_shared)
    return _compute_jaccard(
        find_shared_elements(index, index, "left_id < right_id"),
        _compute_set_sizes(members),
        min_shared,
    )


def find_nearest_sets(members: DataFrame, min_shared: int, top_k: int) -> DataFrame:
    """Return the ``top_k`` neighbours of each set (``left_id``), ranked (``place``) by Jaccard similarity, then id."""
    members = materialize(members, "members")
    sizes = materialize(_compute_set_sizes(members), "set-sizes")
    index = index_sets(members, count_element_frequencies(members), min_shared)
    targets = _prune_prefixes_for_top_k(index, sizes, top_k + 1)

    size_cutoff = next(
        size for size in count(min_shared) if comb(size, min_shared) > MAX_COMBINATIONS
    )
    large_set_ids = sizes.filter(f"size >= {size_cutoff}").select("owner")
    small_sets, small_targets = (
        df.join(large_set_ids, "owner", "left_anti") for df in (index, targets)
    )
    large_sets, large_targets = (
        df.join(large_set_ids, "owner", "left_semi") for df in (index, targets)
    )
    shared_elements = union_all(
        [
            find_small_set_overlaps(small_sets, small_targets, min_shared),
            find_shared_elements(small_sets, large_targets),
            find_shared_elements(large_sets, targets, "left_id != right_id"),
        ]
    )
    similarity_rank = row_number().over(
        Window.partitionBy("left_id").orderBy(desc("similarity"), "right_id")
    )
    return (
        _compute_jaccard(shared_elements, sizes, min_shared)
        .withColumn("place", similarity_rank)
        .filter(f"place <= {top_k}")
    )
