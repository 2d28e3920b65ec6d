"""Tests for containment search against a brute-force, all-pairs shingle comparison."""

import re

import pytest

from reelsmith.llm import decontamination
from reelsmith.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    ITEM_SCHEMA,
    collect_by_id,
    replace_random_words,
    make_docs,
    make_df,
    prose,
)


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def brute_force_contamination(text, items):
    doc_shingles = shingles(text)
    scores = (
        (i, len(item & doc_shingles) / len(item))
        for i, item in enumerate(map(shingles, items))
        if item
    )
    return [
        (item_id, containment) for item_id, containment in scores if containment >= 0.8
    ]


@pytest.mark.parametrize(
    "shortest, broadcast_values", [(5, 10**6), (14, 0), (60, 10**6)]
)
def test_search_matches_brute_force(spark, monkeypatch, shortest, broadcast_values):
    monkeypatch.setattr(decontamination, "BROADCAST_VALUES", broadcast_values)
    items = [prose(f"item{n}", shortest + 3 * n) for n in range(30)]
    texts = [
        f"{prose(n, 3 ** (n % 10))} {item} {prose(-n, n)}"
        for n, item in enumerate(items)
    ]
    texts += [
        f"{prose(n, 200)} {replace_random_words(item, 1 + n % 3, n)}"
        for n, item in enumerate(items)
    ]
    texts += [
        f"{prose(n, 200)} {item[: len(item) // 2]}" for n, item in enumerate(items)
    ]
    texts += [
        items[3],
        items[4].upper().replace(" ", ",\n"),
        " ".join(items[5:9]),
        prose("clean", 5000),
        "",
        None,
    ]
    items += ["too short", "", None]

    result = find_contamination(
        make_docs(spark, texts),
        make_df(spark, ITEM_SCHEMA, [*enumerate(items), (3, items[3])]),
    )
    expected = [brute_force_contamination(text, items) for text in texts]
    assert [
        list(map(tuple, matches))
        for matches in collect_by_id(result, "benchmark_items")
    ] == expected
    assert sum(map(bool, expected)) > 40


def test_drops_only_contaminated_rows(spark):
    item = " ".join(f"w{n}" for n in range(14))
    docs = make_docs(
        spark,
        [f"{prose(1, 50)} {item.rsplit(' ', num_removed)[0]}" for num_removed in (2, 3)]
        + [None],
    )
    assert collect_by_id(
        drop_contaminated(docs, make_df(spark, ITEM_SCHEMA, [(None, item)])), "doc_id"
    ) == [1, 2]
    assert drop_contaminated(docs, make_df(spark, ITEM_SCHEMA, [])).count() == 3
