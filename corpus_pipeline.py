"""Training data pipeline: quality filtering, deduplication, decontamination, data mixing and sharding.

Each stage takes a Spark session, the previous stage's output and the data directory. Stages preserve the
input columns; the last one adds ``shard`` and ``slot``. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelsmith.llm.columns import restore_columns, stash_columns
from reelsmith.llm.decontamination import drop_contaminated
from reelsmith.llm.importance import select_by_labels
from reelsmith.llm.jobs import MIX_BUDGET, MIX_TARGETS
from reelsmith.llm.mixing import add_tokens_and_topics, mix_to_targets
from reelsmith.llm.near_duplicates import drop_near_duplicates
from reelsmith.llm.sharding import assign_shards, link_shared_paragraphs
from reelsmith.llm.tables import read_corpus_table
from reelsmith.runtime import materialize_result


def _select_visible_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only the given columns and stash the rest so an operator's output cannot overwrite them."""
    return stash_columns(docs, **{column: col(column) for column in columns})


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling toward documents labelled high quality. Drop texts that are toxic or have no words."""
    scored_df = select_by_labels(
        _select_visible_columns(docs, "doc_id", "text"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return restore_columns(scored_df.filter("selected"), docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def keep_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions. A null source or language is its own category."""
    annotated_df = add_tokens_and_topics(
        _select_visible_columns(docs, "doc_id", "text", "lang", "source")
    )
    return restore_columns(
        mix_to_targets(annotated_df, MIX_TARGETS, MIX_BUDGET).filter("sampled"), docs
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot``. Duplicates are already removed, so link documents by shared paragraphs."""
    return assign_shards(docs, link_shared_paragraphs(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", keep_target_mix),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
