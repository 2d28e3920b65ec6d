"""Near-duplicate detection using BagMinHash, LSH banding and exact weighted Jaccard verification.

Identical texts are deduplicated first. Each bucket's members are then compared with a single pivot, which
resolves clusters of near-copies in linear time. Only buckets that still contain multiple classes are processed
further: members with too little overlap with other classes are pruned, and the rest are compared in bounded
block pairs (tiles). Bucket size is not capped, so the classes match an all-pairs comparison within every bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from reelsmith.llm.bag_minhash import bag_tokens, band_buckets
from reelsmith.llm.batches import factorize, map_texts
from reelsmith.llm.columns import (
    document_key,
    fingerprint,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from reelsmith.llm.lookups import join_lookup_table
from reelsmith.operators.components import connected_components, find_component_roots
from reelsmith.runtime import materialize, materialize_result, allow_skew_join

# Floating-point tolerance, so that a similarity exactly at the threshold passes despite rounding.
ROUNDING = 1e-9
# Per-text overhead, in shingles, added when sizing blocks. Bounds the number of texts per block pair.
TEXT_OVERHEAD_COST = 256
# Shingles per matrix multiplication within a block pair.
PRODUCT_COLUMNS = 4096


@dataclass(frozen=True)
class NearDuplicateOptions:
    """Similarity and LSH settings. By default, banding misses 1 in 20 million pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    block_shingles: int = 1 << 17


def _is_similar(intersection_size, total_size, threshold: float):
    """Check if two bags of combined size ``total_size`` meet the Jaccard threshold. Accepts columns or arrays."""
    return intersection_size >= (threshold - ROUNDING) * (
        total_size - intersection_size
    )


def _find_candidate_texts(texts: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """Return the distinct texts that share a bucket, with their shared ``buckets`` and total bucket size (``pull``)."""
    compute_sketch = partial(
        band_buckets,
        width=options.shingle_words,
        bands=options.bands,
        rows=options.band_rows,
    )
    sketches = texts.withColumn(
        "sketch",
        map_texts(col("text"), compute_sketch, "weight long, buckets array<long>"),
    )
    sketches = materialize(
        sketches.select("print", "sketch.*").dropDuplicates(["print"]), "sketches"
    )
    members = sketches.select("print", "weight", explode("buckets").alias("bucket"))
    bucket_sizes = allow_skew_join(
        members.groupBy("bucket").count().filter("count > 1")
    )
    candidates = members.join(bucket_sizes, "bucket").groupBy("print", "weight")
    return materialize(
        candidates.agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("pull")
        ),
        "mates",
    )


def _build_candidate_bags(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    candidate_texts = allow_skew_join(
        texts.join(candidates, "print", "left_semi")
    ).dropDuplicates(["print"])
    tokens = map_texts(col("text"), partial(bag_tokens, width=width), "array<long>")
    return materialize(candidate_texts.select("print", tokens.alias("tokens")), "bags")


def _assign_bucket_pivots(candidates: DataFrame) -> DataFrame:
    """Pair each bucket's ``pivot`` (the member with the highest ``pull``, often the original) with its other members."""
    members = candidates.select(
        "print", "weight", "pull", explode("buckets").alias("bucket")
    )
    pivots = members.groupBy("bucket").agg(
        F.max(struct("pull", "print", "weight")).alias("pivot")
    )
    return materialize(
        members.join(allow_skew_join(pivots), "bucket").filter("print != pivot.print"),
        "followers",
    )


def _find_pivot_links(
    non_pivots: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    total_size = col("weight") + col("pivot.weight")
    pairs = non_pivots.filter(
        _is_similar(least("weight", "pivot.weight"), total_size, threshold)
    )
    pairs = pairs.select(
        col("print").alias("a"),
        col("pivot.print").alias("b"),
        total_size.alias("total"),
    ).distinct()
    pairs = pairs.join(bags.toDF("a", "a_tokens"), "a").join(
        bags.toDF("b", "b_tokens"), "b"
    )
    intersection_size = size(array_intersect("a_tokens", "b_tokens"))
    return materialize(
        pairs.filter(_is_similar(intersection_size, col("total"), threshold)).select(
            "a", "b"
        ),
        "links",
    )


def _filter_multi_class_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets that contain multiple classes, deduplicating buckets with identical members."""
    buckets = members.groupBy("bucket").agg(
        (F.min("class") != F.max("class")).alias("mixed"),
        struct(*(bit_xor(xxhash64(lit(seed), "print")) for seed in range(2))).alias(
            "roster"
        ),
    )
    selected_buckets = (
        buckets.filter("mixed").groupBy("roster").agg(F.min("bucket").alias("bucket"))
    )
    return materialize(members.join(selected_buckets, "bucket", "left_semi"), "mixed")


def _prune_candidates(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Drop texts with too many shingles unique to their own class, such as texts that only share boilerplate."""
    member_bags = members.select("print", "class").distinct().join(bags, "print")
    tokens = member_bags.select("print", "class", explode("tokens").alias("token"))
    cross_class_tokens = (
        tokens.groupBy("token")
        .agg((F.min("class") != F.max("class")).alias("spans"))
        .filter("spans")
    )
    flagged_tokens = tokens.join(allow_skew_join(cross_class_tokens), "token", "left")
    overlap_ratios = flagged_tokens.groupBy("print").agg(
        (count("spans") / count("*")).alias("share")
    )
    return members.join(
        overlap_ratios.filter(col("share") >= threshold - ROUNDING),
        "print",
        "left_semi",
    )


def _build_block_pairs(members: DataFrame, block_shingles: int) -> DataFrame:
    """Split buckets into blocks and pair the blocks, skipping pairs within a bucket's largest class."""
    class_costs = members.groupBy("bucket", "class").agg(
        F.sum(col("weight") + TEXT_OVERHEAD_COST).alias("load")
    )
    layout = class_costs.groupBy("bucket").agg(
        F.max(struct("load", "class"))["class"].alias("main_class"),
        ceil(F.max("load") / block_shingles).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / block_shingles).alias("other_blocks"),
    )
    blocks = members.join(allow_skew_join(layout), "bucket").selectExpr(
        "bucket",
        "print",
        "class",
        """if(class = main_class, other_blocks + pmod(xxhash64(print), main_blocks),
              pmod(xxhash64(print), other_blocks)) AS block""",
        "sequence(0, other_blocks + if(class = main_class, 0, main_blocks) - 1) AS partners",
    )
    block_pairs_sql = "transform(partners, partner -> array(bucket, least(block, partner), greatest(block, partner)))"
    return blocks.selectExpr("print", "class", f"{block_pairs_sql} AS tiles")


def _link_block_pair(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Return a minimal set of links connecting the classes that contain similar texts in a block pair."""
    bags = block_pair["tokens"].combine_chunks()
    text_indices = pc.list_parent_indices(bags).to_numpy()
    token_ids = factorize(bags.flatten())
    is_shared = np.bincount(token_ids)[token_ids] > 1
    text_indices = text_indices[is_shared]
    token_ids = factorize(token_ids[is_shared])

    intersection_sizes = np.zeros((len(bags), len(bags)))
    for start in range(0, token_ids.max(initial=-1) + 1, PRODUCT_COLUMNS):
        in_chunk = (token_ids >= start) & (token_ids < start + PRODUCT_COLUMNS)
        incidence = np.zeros(
            (len(bags), token_ids[in_chunk].max() - start + 1), np.float32
        )
        incidence[text_indices[in_chunk], token_ids[in_chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T

    bag_sizes = pc.list_value_length(bags).to_numpy()
    left, right = np.nonzero(
        _is_similar(intersection_sizes, np.add.outer(bag_sizes, bag_sizes), threshold)
    )
    _, first_rows, classes = np.unique(
        block_pair["class"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = find_component_roots(classes[left], classes[right], len(first_rows))
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "a": block_pair["print"].take(first_rows[merged]),
            "b": block_pair["print"].take(first_rows[roots[merged]]),
        }
    )


def _find_similarity_components(
    texts: DataFrame, options: NearDuplicateOptions
) -> DataFrame:
    """Return the connected ``component`` of each fingerprint (``print``) whose text is similar to another."""
    threshold = options.threshold
    candidates = _find_candidate_texts(texts, options)
    bags = _build_candidate_bags(texts, candidates, options.shingle_words)
    non_pivots = _assign_bucket_pivots(candidates)
    pivot_links = _find_pivot_links(non_pivots, bags, threshold)
    components = connected_components(pivot_links).toDF("print", "component")

    members = non_pivots.join(components, "print", "left").withColumn(
        "class", expr("xxhash64(nvl(component, print))")
    )
    members = _filter_multi_class_buckets(
        members.select("bucket", "print", "weight", "class")
    )
    if members.isEmpty():
        return components
    members = _filter_multi_class_buckets(
        materialize(_prune_candidates(members, bags, threshold), "able")
    )
    block_pairs = _build_block_pairs(members, options.block_shingles).join(
        bags, "print"
    )
    block_pairs = block_pairs.select(
        "print", "class", "tokens", explode("tiles").alias("tile")
    ).groupBy("tile")
    block_links = materialize(
        block_pairs.applyInArrow(
            lambda pair: _link_block_pair(pair, threshold), "a binary, b binary"
        ),
        "links",
    )
    return (
        components
        if block_links.isEmpty()
        else connected_components(pivot_links.union(block_links)).toDF(
            "print", "component"
        )
    )


def _build_duplicate_classes(
    docs: DataFrame, options: NearDuplicateOptions
) -> DataFrame:
    """Return each fingerprint's row count (``load``), class representative key (``leader``) and ``class_size``."""

    def compute_classes() -> DataFrame:
        texts = docs.select(
            fingerprint(text_or_empty()).alias("print"), text_or_empty().alias("text")
        )
        exact_groups = docs.select(document_key().alias("key")).groupBy(
            col("key.print").alias("print")
        )
        exact_groups = exact_groups.agg(
            expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first"),
            count("*").alias("n"),
        )
        assignments = exact_groups.join(
            _find_similarity_components(texts, options), "print", "left"
        )
        assignments = materialize(
            assignments.withColumn("component", coalesce("component", "print")),
            "placed",
        )
        classes = assignments.groupBy("component").agg(
            F.min("first")["key"].alias("leader"), F.sum("n").alias("class_size")
        )
        return assignments.join(allow_skew_join(classes), "component").selectExpr(
            "print", "n AS load", "leader", "class_size"
        )

    return materialize_result(docs.sparkSession, "classes", compute_classes)


def classify_near_duplicates(
    docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Add ``class_id``, the smallest id in the document's connected component of similar texts, and ``class_size``.

    Texts are similar if the multisets of their lower-cased word shingles have a weighted Jaccard
    similarity of at least the threshold. A text shorter than a shingle only matches texts with the same words,
    and all texts without words, including nulls, form one class. Duplicate rows are all counted and
    returned. ``class_id`` is null only if every id in the class is null.
    """
    df = join_lookup_table(
        stash_columns(docs, print=fingerprint(text_or_empty())),
        _build_duplicate_classes(docs, options),
        "print",
    )
    return restore_columns(
        df.withColumn("class_id", col("leader.doc_id")), docs, "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Keep exactly one row per :func:`classify_near_duplicates` class, choosing the smallest id."""
    representatives = (
        _build_duplicate_classes(docs, options)
        .filter("print = leader.print")
        .selectExpr("leader AS key")
    )
    return restore_columns(
        stash_columns(docs, key=document_key())
        .join(representatives, "key", "left_semi")
        .dropDuplicates(["key"]),
        docs,
    )
