"""End-to-end tests for the prebuilt jobs and the full pipeline on the sample tables."""

import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import rows
from tests.llm import test_decontamination


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def contaminated(sample_dir, texts) -> set[int]:
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    return {
        doc_id
        for doc_id, text in texts.items()
        if test_decontamination.brute_force_contamination(text, items)
    }


def test_pipeline_deduplicates_decontaminates_and_balances_shards(
    spark, sample_dir, texts, contaminated
):
    result = corpus_pipeline.run(spark, sample_dir).collect()
    assert len(texts) / 4 < len(result) == len({row.text for row in result})
    assert all(
        row.text == texts[row.doc_id] and row.doc_id not in contaminated
        for row in result
    )
    shard_sizes = Counter(row.shard for row in result)
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
