"""Tests for BagMinHash estimates, and for near-duplicate classes against an all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelsmith.llm.bag_minhash import compute_signatures
from reelsmith.llm.batches import mix64
from reelsmith.llm.near_duplicates import (
    NearDuplicateOptions,
    classify_near_duplicates,
    drop_near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    replace_random_words,
    make_docs,
    make_df,
    prose,
    random_words,
)


def sign(bags, signature_size):
    bag_ids, element_ids = np.nonzero(bags)
    return compute_signatures(
        bag_ids,
        mix64(element_ids),
        np.array(bags)[bag_ids, element_ids],
        signature_size,
    )


def brute_force_duplicates(texts):
    doc_tokens = [(text or "").lower().split() for text in texts]
    bags = [
        Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
        for tokens in doc_tokens
    ]
    class_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


@pytest.mark.parametrize(
    "bags",
    [
        [[1], [3]],
        [[5, 0, 2], [6, 1, 2]],
        [[1_000_000, 7], [600_000, 90_000]],
        [[1] * 300 + [0] * 100, [0] * 100 + [1] * 300],
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(bags):
    first, second = sign(bags, 8192)
    assert np.mean(first == second) == pytest.approx(
        np.min(bags, 0).sum() / np.max(bags, 0).sum(), abs=0.02
    )


def test_signature_does_not_depend_on_the_batch():
    assert (
        sign([[3, 0, 9]], 128)[0] == sign([[1, 1, 1], [3, 0, 9], [0, 500, 2]], 128)[1]
    ).all()


@pytest.mark.parametrize("block_shingles", [1 << 17, 1500])
def test_classes_match_brute_force(spark, block_shingles):
    boilerplate = prose("notice", 100)
    sliding_window_words = random_words("sliding", 400)
    texts = [
        *(prose(seed, 80) for seed in range(10)),
        *[prose("copied", 60)] * 40,
        *(
            replace_random_words(prose("family", 120), 1 + seed % 5, seed)
            for seed in range(60)
        ),
        *(
            replace_random_words(
                replace_random_words(prose("family", 120), 4, seed // 2), 1, -seed
            )
            for seed in range(200, 230)
        ),
        *(f"{boilerplate} {prose(seed, 5 + seed % 40)}" for seed in range(100, 180)),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 10)
        ),
        *("ho " * count for count in (50, 55, 200)),
        *(
            prose("copied", 60).upper(),
            "one two",
            "One  two",
            "one three",
            "",
            None,
            " \n",
        ),
    ]
    result = classify_near_duplicates(
        make_docs(spark, texts), NearDuplicateOptions(block_shingles=block_shingles)
    )
    expected = brute_force_duplicates(texts)
    assert collect_by_id(result, "class_id") == expected
    assert collect_by_id(result, "class_size") == [
        expected.count(class_id) for class_id in expected
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(count))
        for prefix, count in zip("aabb", (104, 84, 104, 83))
    ]
    assert collect_by_id(
        classify_near_duplicates(make_docs(spark, texts)), "class_id"
    ) == [0, 0, 2, 3]


def test_keeps_one_row_per_duplicate_class(spark):
    text = prose(1, 200)
    records = [
        (5, text),
        (5, text),
        (None, text),
        (7, replace_random_words(text, 1, 0)),
        (None, prose(2, 30)),
        (7, prose(3, 30)),
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, DOCUMENT_SCHEMA, records))
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter([records[0], *records[-2:]])
