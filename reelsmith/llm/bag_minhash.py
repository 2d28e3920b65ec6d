"""BagMinHash signatures (Ertl, KDD 2018) of the multiset of a text's word shingles.

The probability that two signatures match in a component equals the weighted Jaccard similarity of the
multisets: the sum of the element-wise minimum counts divided by the sum of the maximum counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsmith.llm.batches import (
    GOLDEN_GAMMA,
    count_per_owner,
    expand_counts,
    hash_ngrams,
    hash_words,
    mix64,
    split_words,
)

# When few Poisson processes remain active, each draws several points per iteration, up to this total.
POINTS_PER_STEP = 1 << 16


def build_shingle_bags(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each lowercased shingle. Short texts are padded to one shingle."""
    text_idx, words = split_words(pc.utf8_lower(texts))
    word_counts = np.bincount(text_idx, minlength=len(texts))
    padded_text_idx, positions = expand_counts(np.maximum(word_counts, width))
    padded_hashes = np.zeros(len(positions), np.uint64)
    padded_hashes[positions < word_counts[padded_text_idx]] = hash_words(words)
    return count_per_owner(*hash_ngrams(padded_text_idx, padded_hashes, width))


def compute_signatures(
    bag_idx: np.ndarray, elements: np.ndarray, weights: np.ndarray, signature_size: int
) -> np.ndarray:
    """Return one row of ``signature_size`` components per bag. Bag indices ascend from 0; weights are positive integers.

    Each weight level of each element has a rate-1 Poisson process whose points are assigned to random
    components. A component stores the hash of its earliest point among the levels covered by the bag's weights.
    Levels are merged into tiers of size 1, 2, 4, ... with one process each, and each point is assigned to one
    level of its tier, so the cost per element is logarithmic in its weight. A process stops once its time passes
    the earliest arrival of every component in its bag, which takes one point for most elements of a large bag.
    """
    num_bags = int(bag_idx[-1]) + 1
    element_idx, tiers = expand_counts(np.frexp(weights)[1])
    seeds = mix64(elements[element_idx] + tiers.astype(np.uint64))
    process_bag_idx, tier_sizes = bag_idx[element_idx], 1 << tiers
    covered_levels = weights[element_idx] - tier_sizes + 1
    current_times = np.zeros(len(seeds))

    min_times = np.full(num_bags * signature_size, np.inf)
    signatures = np.zeros(num_bags * signature_size, np.uint64)
    num_drawn = 0
    while len(seeds):
        num_steps = max(1, min(num_drawn // 2, POINTS_PER_STEP // len(seeds)))
        point_hashes = mix64(
            seeds
            + GOLDEN_GAMMA
            * np.arange(num_drawn, num_drawn + num_steps, dtype=np.uint64)[:, None]
        )
        times = (
            current_times
            - np.cumsum(
                np.log(((point_hashes >> 12).view(np.int64) + 0.5) / 2**52), axis=0
            )
            / tier_sizes
        )
        random_bits = (mix64(point_hashes) >> 1).view(np.int64)
        is_accepted = random_bits & (tier_sizes - 1) < covered_levels
        component_idx = (
            process_bag_idx * signature_size
            + ((random_bits >> 32) * signature_size >> 31)
        )[is_accepted]
        arrival_times = times[is_accepted]
        np.minimum.at(min_times, component_idx, arrival_times)
        is_earliest = min_times[component_idx] == arrival_times
        signatures[component_idx[is_earliest]] = point_hashes[is_accepted][is_earliest]

        active_idx = np.flatnonzero(
            times[-1]
            < min_times.reshape(num_bags, signature_size).max(axis=1)[process_bag_idx]
        )
        seeds, process_bag_idx, tier_sizes, covered_levels, current_times = (
            state[active_idx]
            for state in (seeds, process_bag_idx, tier_sizes, covered_levels, times[-1])
        )
        num_drawn += num_steps
    return signatures.reshape(num_bags, signature_size)


def band_buckets(texts: pa.Array, width: int, bands: int, rows: int) -> pa.Array:
    """Return each text's shingle count (``weight``) and LSH ``buckets``, one hash per signature band."""
    text_idx, shingles, counts = build_shingle_bags(texts, width)
    buckets = (
        compute_signatures(text_idx, shingles, counts, bands * rows)
        .reshape(-1, rows)
        .sum(axis=1)
        .view(np.int64)
    )
    bucket_lists = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * bands, buckets
    )
    return pa.StructArray.from_arrays(
        [np.bincount(text_idx, counts).astype(np.int64), bucket_lists],
        ["weight", "buckets"],
    )


def bag_tokens(texts: pa.Array, width: int) -> pa.Array:
    """Return a distinct hash per shingle occurrence in each text, so that set overlap equals multiset overlap."""
    text_idx, shingles, counts = build_shingle_bags(texts, width)
    shingle_idx, occurrence_idx = expand_counts(counts)
    tokens = shingles[shingle_idx].view(np.int64) + occurrence_idx
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx[shingle_idx], np.arange(len(texts) + 1)).astype(
            np.int32
        ),
        tokens,
    )
