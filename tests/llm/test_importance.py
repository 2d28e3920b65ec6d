"""Tests for importance resampling: held-out accuracy, exact sample size and sampling distribution."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from reelsmith.llm.importance import fit_toxicity_model, resample, select_by_labels
from reelsmith.llm.ranks import kth_largest
from reelsmith.llm.tables import read_corpus_table
from tests.llm.corpus import (
    LABEL_SCHEMA,
    collect_by_id,
    replace_random_words,
    make_docs,
    make_df,
    prose,
    random_words,
)

# Synthetic insults used as toxic tokens.
INSULTS = ["grobnik", "snarfel", "Blurgish,", "WRETCHLE!!"]


def abusive(seed, count: int) -> str:
    """Generate prose with two words, plus one per sixty words, replaced by insults."""
    rng = random.Random(seed)
    words = random_words(seed, count)
    for i in rng.sample(range(count), 2 + count // 60):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def test_quality_selection_generalises_to_unlabelled_documents(spark):
    # Deliberately corrupt the synthetic text to produce low-quality documents.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
    ]
    is_clean = [doc_id % 5 > 0 for doc_id in range(600)]
    texts = [
        (
            prose(n, 60 + 37 * (n % 23))
            if is_clean[n]
            else corruptions[n % 2](prose(n, 150))
        )
        for n in range(600)
    ]
    labels = [(n, int(is_clean[n]), 0) for n in range(300)] + [
        (0, 0, 0),
        (None, 1, 0),
        (599, None, None),
    ]
    result = select_by_labels(
        make_docs(spark, texts), make_df(spark, LABEL_SCHEMA, labels), max_targets=200
    )
    assert collect_by_id(result, "selected") == is_clean


def test_rejects_unlabelled_toxic_documents_but_allows_isolated_toxic_token(spark):
    is_toxic = [doc_id % 8 == 0 for doc_id in range(800)]
    texts = [
        (abusive if is_toxic[n] else prose)(n, 60 + 37 * (n % 11)) for n in range(800)
    ]
    texts += [
        abusive("long", 30_000),
        f"{prose('case', 40)} (Grobnik) blurgish wretchle.",
    ]
    texts += [f"{prose('stray', 3000)} grobnik", "!!", "", None]
    labels = [(n, 1, int(is_toxic[n])) for n in range(400)]
    result = select_by_labels(
        make_docs(spark, texts), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert collect_by_id(result, "toxic") == is_toxic + [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert collect_by_id(result, "selected") == [not flag for flag in is_toxic] + [
        False,
        False,
        True,
        True,
        False,
        False,
    ]


def test_near_duplicates_count_as_one_toxic_example(spark):
    near_duplicates = [
        replace_random_words(abusive("flood", 300), n % 3, n) for n in range(600)
    ]
    toxic_docs = make_docs(
        spark, [abusive(n, 200) for n in range(60)] + near_duplicates
    )
    model = fit_toxicity_model(
        toxic_docs, make_docs(spark, [prose(n, 200) for n in range(100, 500)])
    )
    assert np.count_nonzero(model.log_ratios > 0) == len(INSULTS)
    assert model.prior == pytest.approx(np.log(61 / 400), abs=0.1)


def test_fit_returns_none_without_discriminative_words(spark):
    toxic, clean = (
        make_docs(spark, [prose(n, 100) for n in range(start, start + 80)])
        for start in (0, 80)
    )
    assert fit_toxicity_model(toxic, clean) is None
    assert fit_toxicity_model(toxic, make_docs(spark, [None, ""])) is None


def test_selection_rates_on_held_out_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = pmod(xxhash64("doc_id"), lit(4)) == 0
    result = select_by_labels(docs, labels.filter(~is_held_out)).selectExpr(
        "doc_id", "int(selected) AS kept"
    )
    category = expr(
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 1 THEN 'clean' ELSE 'junk' END"
    )
    selection_rates = dict(
        result.join(labels.filter(is_held_out), "doc_id")
        .groupBy(category)
        .avg("kept")
        .collect()
    )
    assert (
        selection_rates["clean"] > 0.97
        and selection_rates["toxic"] < 0.1
        and selection_rates["junk"] < 0.15
    )


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    texts = [prose(n, 30) for n in range(200)]
    target = make_docs(spark, [prose("target", 500)])
    first, second = (
        collect_by_id(resample(make_docs(spark, texts, n), target, 0.35), "selected")
        for n in (1, 5)
    )
    assert first == second and sum(first) == 70


def test_small_sample_follows_the_target_distribution(spark):
    docs = make_docs(spark, ["rare"] * 4000 + ["usual"] * 16_000)
    sample = resample(docs, make_docs(spark, ["rare", "usual"] * 2000), 0.03).filter(
        "selected"
    )
    assert sample.filter("text = 'rare'").count() / 600 == pytest.approx(0.5, abs=0.07)


def test_selects_all_non_blank_documents_when_labels_are_empty(spark):
    result = select_by_labels(
        make_docs(spark, [*random_words(1, 3), " ", None]),
        make_df(spark, LABEL_SCHEMA, []),
    )
    assert collect_by_id(result, "selected") == [True, True, True, False, False]


def test_kth_largest_with_ties_and_wide_gaps(spark):
    rng = random.Random(3)
    values = [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(18)
        for _ in range(30)
    ] + [7] * 300
    df = spark.createDataFrame(pa.table({"value": values}))
    for k in (1, 200, 400, len(values)):
        assert kth_largest(df, "value", k) == np.sort(values)[-k]
