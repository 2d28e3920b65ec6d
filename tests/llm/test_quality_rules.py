"""Test quality counts against a pure-Python reference, and per-group adaptive limits."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelsmith.llm.quality_rules import (
    COUNT_COLUMNS,
    compute_adaptive_limits,
    apply_quality_rules,
    build_quality_sketches,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    make_docs,
    make_df,
    prose,
    random_words,
)


def plain_counts(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def make_text_with_symbols(seed, symbol_ratio):
    """Generate 100 words and append a symbol to the given fraction of them."""
    return " ".join(
        word + "#" * (i < 100 * symbol_ratio)
        for i, word in enumerate(random_words(seed, 100))
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "é#",
        "😀",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\x0c",
        "\xa0",
        "\x1c",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(400)]
    texts += ["a a a", "a a a a", prose(1, 100_000)]
    counts_df = (
        apply_quality_rules(make_docs(spark, texts))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
    )
    assert list(map(tuple, counts_df.collect())) == list(map(plain_counts, texts))


def test_base_rule_boundary_values(spark):
    def make_text(num_unique, num_repeated):
        return " ".join(
            [*(f"u{n:03}" for n in range(num_unique)), *["same"] * num_repeated]
        )

    result_df = apply_quality_rules(
        make_docs(
            spark,
            [
                make_text(49, 0),
                make_text(50, 0),
                make_text(25, 25),
                make_text(25, 26),
                None,
            ],
        )
    )
    assert collect_by_id(result_df, "base_failed") == [True, False, False, True, True]
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_limits_adapt_per_source_with_fallback_for_small_groups(spark):
    records = [(n, make_text_with_symbols(n, 0), "en", "news") for n in range(10, 130)]
    records += [
        (n, make_text_with_symbols(n, 0.4 + n % 20 / 100), None, "code")
        for n in range(130, 250)
    ]
    groups = [("en", "news"), (None, "code"), ("en", "tiny"), (None, None)]
    records += [
        (n, make_text_with_symbols("probe", 0.5), *group)
        for n, group in enumerate(groups)
    ]
    result_df = apply_quality_rules(make_df(spark, DOCUMENT_SCHEMA, records))
    assert {
        row.doc_id: row.failed_rules for row in result_df.filter("NOT kept").collect()
    } == {
        0: ["symbols"],
        2: ["symbols"],
    }


def test_sketches_are_mergeable_and_approximate_exact_quartiles(spark):
    symbol_ratios = [n % 60 / 100 for n in range(300)]
    docs = make_docs(
        spark,
        [
            make_text_with_symbols(seed, ratio)
            for seed, ratio in enumerate(symbol_ratios)
        ],
    )
    partial_sketches = build_quality_sketches(docs.filter("doc_id < 100")).union(
        build_quality_sketches(docs.filter("doc_id >= 100"))
    )
    merged_limits = compute_adaptive_limits(partial_sketches).collect()
    assert (
        merged_limits == compute_adaptive_limits(build_quality_sketches(docs)).collect()
    )
    q1, q3 = np.quantile(symbol_ratios, [0.25, 0.75], method="inverted_cdf")
    upper_limit = {limit.rule: limit.high for limit in merged_limits[0].limits}[
        "symbols"
    ]
    assert upper_limit == pytest.approx(q3 + 3 * (q3 - q1), rel=0.04)
