"""Test word-level shared passage detection against a brute-force reference."""

import random
from collections import Counter
from hashlib import md5

import numpy as np
import pyarrow.parquet as pq
import pytest
from reelsmith.llm.shared_passages import list_shared_passages
from tests.helpers import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    make_docs,
    make_df,
    prose,
)


def brute_force_shared_spans(texts, width):
    words_by_doc = [tuple((text or "").encode().split()) for text in texts]
    ngrams_by_doc = [
        [words[i : i + width] for i in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    doc_frequencies = Counter(
        ngram for ngrams in ngrams_by_doc for ngram in set(ngrams)
    )
    results = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        shared_mask = np.zeros(len(words), bool)
        for i, ngram in enumerate(ngrams):
            if doc_frequencies[ngram] > 1:
                shared_mask[i : i + width] = True
        boundaries = np.flatnonzero(
            np.diff(shared_mask, prepend=False, append=False)
        ).tolist()
        results.append(list(zip(boundaries[::2], boundaries[1::2])))
    return results


def assert_equals_brute_force(docs, texts, width):
    actual = list_shared_passages(docs, width).collect()
    expected = {
        text: spans
        for text, spans in zip(texts, brute_force_shared_spans(texts, width))
        if spans
    }
    assert sorted(
        (bytes(row.print), row.copies, list(map(tuple, row.shared_spans)))
        for row in actual
    ) == sorted(
        (md5(text.encode()).digest(), texts.count(text), spans)
        for text, spans in expected.items()
    )


@pytest.mark.parametrize("width", [1, 9, 51])
def test_merges_overlapping_and_adjacent_passages(spark, width):
    rng = random.Random(width)
    passages = [prose(seed, rng.randint(1, 2 * width)) for seed in range(120)]
    texts = [
        rng.choice([" ", "\t\n"]).join(rng.choices(passages, k=rng.randint(0, 6)))
        for _ in range(80)
    ]
    assert_equals_brute_force(make_docs(spark, texts), texts, width)


def test_handles_edge_case_ids_duplicate_rows_and_long_texts(spark):
    long_text = prose("long", 60_000)
    records = [
        *[(1, prose(1, 60))] * 2,
        *[(2, prose(2, 50))] * 2,
        (1, prose(3, 60)),
        (None, long_text),
        (None, replace_random_words(long_text, 40, 1)),
        *enumerate(["la " * 200, "la " * 51, "lu " * 200, "", " ", None], 3),
    ]
    assert_equals_brute_force(
        make_df(spark, DOCUMENT_SCHEMA, records), [text for _, text in records], 51
    )


@pytest.mark.parametrize("texts", [[], [None, "", "word"]])
def test_empty_or_short_input_has_no_shared_passages(spark, texts):
    assert list_shared_passages(make_docs(spark, texts)).collect() == []
