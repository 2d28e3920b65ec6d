"""Tests that raked sampling probabilities and the resulting sample match the target marginals."""

import random

import pyarrow as pa
import pytest

from reelsmith.llm.mixing import RakingOptions, add_tokens_and_topics, mix_to_targets
from tests.llm.corpus import DOCUMENT_SCHEMA, collect_by_id, make_docs, make_df

ANNOTATED_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("topic", pa.int32())).append(
    pa.field("n_tokens", pa.int64())
)
TARGETS = {
    "topic": 0.0,
    "lang": 1.0,
    "source": {"web": 2, "books": 1, "code": 1, "absent": 5},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, records = random.Random(6), []
    for doc_id in range(8000):
        source = rng.choices(["web", "books", "code", "spam"], [12, 4, 3, 1])[0]
        lang = rng.choices(["en", "de", None], [8 if source == "code" else 2, 2, 1])[0]
        records.append(
            (doc_id, "", lang, source, rng.choice([0, 0, 1, 2]), rng.randint(1, 200))
        )
    return make_df(spark, ANNOTATED_SCHEMA, records)


def token_share_by(pdf, column, weight):
    return (pdf.n_tokens * weight).groupby(
        pdf[column].fillna("none")
    ).sum() / pdf.n_tokens.sum()


def test_matches_all_target_marginals(docs):
    mixed = mix_to_targets(docs, TARGETS, 0.4).toPandas()
    expected_shares = {"web": 0.2, "books": 0.1, "code": 0.1, "spam": 0}
    assert token_share_by(
        mixed, "source", mixed.probability
    ).to_dict() == pytest.approx(expected_shares, abs=1e-5)
    assert token_share_by(mixed, "topic", mixed.probability).tolist() == pytest.approx(
        [0.4 / 3] * 3, abs=1e-5
    )
    assert (
        token_share_by(mixed, "lang", mixed.probability)
        - token_share_by(mixed, "lang", 0.4)
    ).abs().max() < 1e-5
    assert token_share_by(mixed, "source", mixed.sampled).to_dict() == pytest.approx(
        expected_shares, abs=0.015
    )


def test_distributed_raking_matches_in_memory_raking(docs):
    local, distributed = (
        mix_to_targets(docs, TARGETS, 0.5, RakingOptions(sweeps=2, local_cells=n))
        for n in (100, 0)
    )
    assert collect_by_id(distributed, "probability") == pytest.approx(
        collect_by_id(local, "probability")
    )


def test_source_smaller_than_target_is_fully_sampled(docs):
    mixed = mix_to_targets(docs, {"source": {"web": 1, "spam": 1}}, 0.5).toPandas()
    assert mixed.sampled[mixed.source == "spam"].all()
    assert token_share_by(mixed, "source", mixed.probability)["web"] == pytest.approx(
        0.25
    )


def test_topic_is_derived_from_most_frequent_long_word(spark):
    texts = [
        "Lighthouse keepers and a lighthouse",
        "the the the lighthouse",
        "so is it",
        None,
    ]
    annotated = add_tokens_and_topics(make_docs(spark, texts), topics=1000)
    first, second, *others = collect_by_id(annotated, "topic")
    assert first == second and first is not None and others == [None, None]
    assert collect_by_id(annotated, "n_tokens") == [5, 4, 3, 0]
