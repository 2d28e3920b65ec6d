"""Test the run-length index and repeated substring removal against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsmith.llm.repeats import WINDOWS_PER_CHUNK, remove_repeats
from reelsmith.llm.run_index import RunLengthIndex
from tests.llm.corpus import collect_by_id, replace_random_words, make_docs, prose

TEXTS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes),
    min_size=1,
    max_size=5,
)


def build(texts, copy_counts=None):
    offsets = np.r_[0, np.cumsum([len(text) for text in texts])]
    return RunLengthIndex.build(
        np.frombuffer(b"".join(texts), np.uint8),
        offsets,
        np.array(copy_counts or [1] * len(texts)),
    )


def brute_force_repeats(texts, width):
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + width]
        for data in encoded_texts
        for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded_texts:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                removed_mask[i : i + width] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def collect_repeat_removals(spark, texts, **options):
    result_rows = (
        remove_repeats(make_docs(spark, texts), **options).orderBy("doc_id").collect()
    )
    return [
        ([tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in result_rows
    ]


@given(TEXTS)
@settings(deadline=None)
def test_runs_encode_burrows_wheeler_transform(texts):
    symbols = [
        symbol
        for text_index, text in enumerate(texts)
        for symbol in [*text, text_index - len(texts)]
    ]
    suffix_array = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    index = build(texts)
    assert np.repeat(index.run_symbols, index.run_lengths).tolist() == [
        symbols[i - 1] for i in suffix_array
    ]
    assert index.last_samples.tolist() == [
        suffix_array[end - 1] for end in np.cumsum(index.run_lengths)
    ]


@given(TEXTS, st.lists(st.sampled_from([1, 1, 2]), min_size=5, max_size=5))
@settings(deadline=None)
def test_matching_statistics_equal_longest_repeat_lengths(texts, copies):
    copies = copies[: len(texts)]
    substring_counts = Counter(
        text[start:end]
        for text, n in zip(texts, copies)
        for _ in range(n)
        for end in range(len(text) + 1)
        for start in range(end)
    )
    expected = [
        max(
            [
                0,
                *(
                    end - start
                    for end in range(start + 1, len(text) + 1)
                    if substring_counts[text[start:end]] > 1
                ),
            ]
        )
        for text in texts
        for start in range(len(text) + 1)
    ]
    assert build(texts, copies).matching_statistics().tolist() == expected


def test_duplicate_texts_add_few_runs():
    text = prose(1, 300).encode()
    assert len(build([text] * 20).run_lengths) < len(build([text]).run_lengths) + 40


def test_removes_injected_repeats_at_default_width(spark):
    ascii_text = prose(1, 200).encode("ascii", "ignore").decode()
    long_text = prose(2, 25_000)
    cross_chunk_text = long_text.encode()[
        WINDOWS_PER_CHUNK - 250 : WINDOWS_PER_CHUNK + 600
    ].decode(errors="ignore")
    texts = [
        *(f"{delimiter}{ascii_text[:400]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{ascii_text[450:849]}{delimiter}" for delimiter in "<>"),
        *[prose(3, 150)] * 3,
        *(replace_random_words(prose(4, 500), 3, seed) for seed in range(4)),
        f"{prose(5, 90)} | {prose(6, 50)} / {prose(5, 90)}",
        prose(7, 100)[:300],
        prose(7, 100)[300:],
        prose(7, 100),
        *(f"{prefix}{prose(8, 100)}" for prefix in "é©"),
        *("a" * 400, "b" * 401, "xyz" * 3000, "", None, long_text, cross_chunk_text),
    ]
    assert collect_repeat_removals(spark, texts) == brute_force_repeats(texts, 400)


@pytest.mark.parametrize("width, block_bytes", [(1, 1000), (9, 60), (70, 300)])
def test_splitting_skewed_anchors_preserves_matches(spark, width, block_bytes):
    rng = random.Random(width)
    fragments = [
        "".join(rng.choices("abé", k=rng.randint(1, 2 * width))) for _ in range(25)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(80)]
    assert collect_repeat_removals(
        spark, texts, min_bytes=width, block_bytes=block_bytes
    ) == brute_force_repeats(texts, width)


def test_removes_boilerplate_and_preserves_surrounding_text(spark):
    texts = [
        f"{prose(seed, 40)} {seed}{prose('notice', 100)}{seed} {prose(-seed, 40)}"
        for seed in range(1, 400)
    ]
    assert collect_repeat_removals(
        spark, texts, block_bytes=20_000
    ) == brute_force_repeats(texts, 400)


def test_distinct_texts_are_unchanged(spark):
    texts = [prose(seed, 300) for seed in range(5)]
    assert collect_by_id(remove_repeats(make_docs(spark, texts)), "kept_bytes") == [
        text.encode() for text in texts
    ]
