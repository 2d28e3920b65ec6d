"""Select documents that resemble a target corpus by importance resampling (Xie et al., NeurIPS 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one to the target and one to the
whole corpus. A document's weight is its likelihood ratio. Taking the documents with the largest log
weights plus Gumbel noise (Gumbel top-k) gives a weighted sample without replacement.

A few abusive words in fluent prose barely affect that ratio, because noise from the other words dominates.
Toxicity therefore uses a second pair of models, for toxic and harmless text, which differ only in words
with strong evidence in the examples. Documents more likely toxic than not are excluded from sampling.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    log,
    when,
    xxhash64,
)

from reelsmith.llm.bag_minhash import band_buckets
from reelsmith.llm.batches import (
    chunk_slices,
    count_per_owner,
    hash_ngrams,
    hash_words,
    map_texts,
    split_words,
)
from reelsmith.llm.columns import (
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
    deterministic_uniform,
)
from reelsmith.llm.ranks import kth_largest
from reelsmith.model import union_all
from reelsmith.runtime import broadcast_if_small, materialize, scratch_scope

# Sampling keys are quantized to integers with this many steps per unit of log weight.
SAMPLING_KEY_SCALE = 2.0**36
# Number of MinHash bands, of two values each. Examples that match in any band are treated as duplicates.
DEDUP_BANDS = 4
# Label predicates that select the training examples for each model.
ROLE_FILTERS = {
    "target": "quality = 1 AND toxic IS DISTINCT FROM 1",
    "toxic": "toxic = 1",
    "harmless": "toxic = 0",
}

# Maps texts and a bucket count to the text index and bucket index of each feature.
FeatureExtractor = Callable[[pa.Array, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ResamplingOptions:
    """Importance resampling options. ``buckets`` sets the model size, independent of the corpus size.

    ``prior_count`` smooths the ratios of rare buckets towards 1. Log weights of documents longer than
    ``passage_ngrams`` are normalized to that length, so that length alone does not drive selection.
    A word is a toxicity marker if it is over ``marker_lift`` times as frequent in toxic as in harmless text,
    with a log-likelihood ratio of at least ``marker_evidence`` against the null hypothesis of exactly that lift.
    """

    buckets: int = 1 << 18
    prior_count: float = 5.0
    passage_ngrams: int = 256
    marker_lift: float = 4.0
    marker_evidence: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier: a text's log odds are ``prior`` plus the sum of ``log_ratios`` over its words' buckets."""

    prior: float
    log_ratios: np.ndarray


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> 33).view(np.int64) * buckets >> 31


def _extract_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed unigrams and bigrams. Case and punctuation are kept because they signal low-quality text."""
    text_idx, words = split_words(texts)
    word_hashes = hash_words(words)
    bigram_text_idx, bigram_hashes = hash_ngrams(text_idx, word_hashes, 2)
    return np.r_[text_idx, bigram_text_idx], _hash_to_bucket(
        np.r_[word_hashes, bigram_hashes], buckets
    )


def _extract_word_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed words, lowercased and stripped of surrounding punctuation."""
    text_idx, words = split_words(texts)
    encoded = words.dictionary_encode()
    normalized_words = pc.ascii_trim(
        pc.utf8_lower(encoded.dictionary), string.punctuation
    )
    word_hashes = hash_words(
        pc.if_else(pc.equal(normalized_words, ""), encoded.dictionary, normalized_words)
    )
    return text_idx, _hash_to_bucket(word_hashes, buckets)[encoded.indices.to_numpy()]


def _extract_distinct_word_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract each normalized word once per text, so that a single text cannot make it a toxicity marker."""
    text_idx, bucket_idx = _extract_word_features(texts, buckets)
    text_idx, bucket_idx, _ = count_per_owner(text_idx, bucket_idx.view(np.uint64))
    return text_idx, bucket_idx.view(np.int64)


def _count_features_by_bucket(
    docs_df: DataFrame, extract_features: FeatureExtractor, buckets: int
) -> np.ndarray:
    """Count the features in each bucket across all documents."""

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                np.add.at(counts, extract_features(batch["text"][chunk], buckets)[1], 1)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_idx, "n": counts[nonzero_idx]})

    partial_counts_df = docs_df.select(text_or_empty().alias("text")).mapInArrow(
        count_partition_features, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def fit_log_ratios(
    docs_df: DataFrame,
    target_df: DataFrame,
    options: ResamplingOptions = ResamplingOptions(),
) -> np.ndarray:
    """Return the smoothed log ratio of target probability to corpus probability for each bucket."""
    corpus_counts, target_counts = (
        _count_features_by_bucket(df, _extract_ngram_features, options.buckets)
        for df in (docs_df, target_df)
    )
    expected_counts = corpus_counts * target_counts.sum() / max(corpus_counts.sum(), 1)
    return np.log(
        (target_counts + options.prior_count) / (expected_counts + options.prior_count)
    )


def _deduplicate_examples(examples_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the examples with the smallest key in all their MinHash buckets, and their count. Only keys are shuffled."""
    compute_sketch = partial(band_buckets, width=5, bands=DEDUP_BANDS, rows=2)
    keyed_df = examples_df.select(
        document_key().alias("key"), text_or_empty().alias("text")
    )
    sketches_df = keyed_df.select(
        "key",
        map_texts(
            col("text"), compute_sketch, "weight long, buckets array<long>"
        ).alias("sketch"),
    )
    bucket_members_df = sketches_df.select(
        "key", explode("sketch.buckets").alias("bucket")
    )
    min_key_counts_df = (
        bucket_members_df.groupBy("bucket")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
    )
    canonical_keys_df = materialize(
        min_key_counts_df.filter(col("count") == DEDUP_BANDS).select("key"), "firsts"
    )
    return (
        keyed_df.join(broadcast_if_small(canonical_keys_df), "key", "left_semi"),
        canonical_keys_df.count(),
    )


def _find_toxic_buckets(
    toxic_counts: np.ndarray, harmless_counts: np.ndarray, options: ResamplingOptions
) -> np.ndarray:
    """Return a mask of buckets that pass a one-sided likelihood ratio test (Dunning, 1993) against the minimum lift."""
    total_counts = toxic_counts + harmless_counts
    scaled_toxic_total = options.marker_lift * toxic_counts.sum()
    expected_toxic_counts = (
        total_counts * scaled_toxic_total / (scaled_toxic_total + harmless_counts.sum())
    )

    def compute_llr_term(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return observed * np.log(
            np.divide(
                observed, expected, out=np.ones(len(observed)), where=observed > 0
            )
        )

    log_likelihood_ratio = compute_llr_term(
        toxic_counts, expected_toxic_counts
    ) + compute_llr_term(harmless_counts, total_counts - expected_toxic_counts)
    return (toxic_counts > expected_toxic_counts) & (
        log_likelihood_ratio >= options.marker_evidence
    )


def fit_toxicity_model(
    toxic_df: DataFrame,
    harmless_df: DataFrame,
    options: ResamplingOptions = ResamplingOptions(),
) -> ToxicityModel | None:
    """Fit a toxicity model to example documents. Return None if no marker is found or either class has no words.

    Non-marker words are pooled into one feature that slightly favors the harmless class, so an isolated
    marker does not flag a long text as toxic. Each group of exact or near duplicates counts as one example.
    """
    with scratch_scope(toxic_df.sparkSession):
        (toxic_df, num_toxic), (harmless_df, num_harmless) = _deduplicate_examples(
            toxic_df
        ), _deduplicate_examples(harmless_df)
        toxic_counts, harmless_counts = (
            _count_features_by_bucket(
                df, _extract_distinct_word_features, options.buckets
            )
            for df in (toxic_df, harmless_df)
        )
    if not (
        toxic_counts.any()
        and harmless_counts.any()
        and (
            is_marker := _find_toxic_buckets(toxic_counts, harmless_counts, options)
        ).any()
    ):
        return None
    toxic_fraction = toxic_counts.sum() / (toxic_counts.sum() + harmless_counts.sum())
    toxic_counts, harmless_counts = (
        np.where(is_marker, counts, counts[~is_marker].sum())
        for counts in (toxic_counts, harmless_counts)
    )
    return ToxicityModel(
        math.log(num_toxic / num_harmless),
        np.log1p(toxic_counts / toxic_fraction)
        - np.log1p(harmless_counts / (1 - toxic_fraction)),
    )


def _score_texts(
    spark: SparkSession,
    log_ratios: np.ndarray,
    toxicity_model: ToxicityModel | None,
    passage_ngrams: int,
) -> Column:
    """Return a struct column with each text's ``log_weight`` and ``toxic`` flag."""
    broadcast_models = spark.sparkContext.broadcast((log_ratios, toxicity_model))

    def score_batch(texts: pa.Array) -> pa.Array:
        log_ratios, toxicity_model = broadcast_models.value
        text_idx, bucket_idx = _extract_ngram_features(texts, len(log_ratios))
        ngram_counts = np.bincount(text_idx, minlength=len(texts))
        log_ratio_sums = np.bincount(text_idx, log_ratios[bucket_idx], len(texts))
        log_weights = pa.array(
            log_ratio_sums * passage_ngrams / np.maximum(ngram_counts, passage_ngrams),
            mask=ngram_counts == 0,
        )
        is_toxic = np.zeros(len(texts), bool)
        if toxicity_model:
            text_idx, bucket_idx = _extract_word_features(
                texts, len(toxicity_model.log_ratios)
            )
            is_toxic = np.bincount(
                text_idx, toxicity_model.log_ratios[bucket_idx], len(texts)
            ) > max(-toxicity_model.prior, 0)
        return pa.StructArray.from_arrays(
            [log_weights, is_toxic], ["log_weight", "toxic"]
        )

    return map_texts(text_or_empty(), score_batch, "log_weight double, toxic boolean")


def resample(
    docs_df: DataFrame,
    target_df: DataFrame,
    share: float,
    options: ResamplingOptions = ResamplingOptions(),
    toxicity_model: ToxicityModel | None = None,
) -> DataFrame:
    """Add ``log_weight``, ``toxic`` and ``selected``, which flags the rows sampled to resemble ``target_df``.

    A text is ``toxic`` if its summed log ratios under ``toxicity_model`` are positive both with and without the
    prior. Toxic texts are never selected, and ``share`` is the fraction of the remaining rows to sample.

    The cutoff is exact and the noise is a hash of seed, id and text, so runs are reproducible and no text is
    shuffled. Rows tied at the cutoff, such as duplicates, are all selected. A text that is null or has no words
    gets a null weight and is neither toxic nor selected. An empty target gives a uniform sample.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    spark = docs_df.sparkSession
    scores = _score_texts(
        spark,
        fit_log_ratios(docs_df, target_df, options),
        toxicity_model,
        options.passage_ngrams,
    )
    gumbel_noise = -log(-log(deterministic_uniform("resampling", options.seed)))
    scored_df = stash_columns(docs_df, scores=scores, gumbel=gumbel_noise).select(
        "*", "scores.*"
    )
    sampling_key = floor((col("log_weight") + col("gumbel")) * SAMPLING_KEY_SCALE)
    scored_df = scored_df.withColumn("sampling_key", when(~col("toxic"), sampling_key))

    with scratch_scope(spark):
        keys_df = materialize(
            scored_df.filter("NOT toxic").select("sampling_key"), "keys"
        )
        num_non_toxic, num_eligible = keys_df.agg(
            count("*"), count("sampling_key")
        ).first()
        sample_size = min(round(share * num_non_toxic), num_eligible)
        is_selected = (
            col("sampling_key") >= kth_largest(keys_df, "sampling_key", sample_size)
            if sample_size
            else lit(False)
        )
    scored_df = scored_df.withColumn("selected", coalesce(is_selected, lit(False)))
    return restore_columns(scored_df, docs_df, "log_weight", "toxic", "selected")


def _sample_labeled_examples(
    docs_df: DataFrame, labels_df: DataFrame, limit: int
) -> dict[str, DataFrame]:
    """Sample the documents of up to ``limit`` ids per role in ``ROLE_FILTERS``, in a single scan of the corpus."""
    role_id_dfs = (
        labels_df.filter(condition)
        .select("doc_id", lit(role).alias("role"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        for role, condition in ROLE_FILTERS.items()
    )
    roles_df = (
        union_all(ids_df.limit(limit) for ids_df in role_id_dfs)
        .groupBy("doc_id")
        .agg(collect_set("role").alias("roles"))
    )
    examples_df = materialize(
        docs_df.select("doc_id", "text").join(broadcast(roles_df), "doc_id"), "examples"
    )
    return {
        role: examples_df.filter(array_contains("roles", role)) for role in ROLE_FILTERS
    }


def select_by_labels(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_targets: int = 100_000,
    options: ResamplingOptions = ResamplingOptions(),
) -> DataFrame:
    """Run :func:`resample` with documents labeled ``quality`` 1 as the target, excluding ``toxic`` documents.

    The target, toxic and harmless models are each fitted to at most ``max_targets`` labeled ids, sampled by
    hash. The selected share equals the fraction of high-quality documents among the labeled non-toxic ones.
    Null labels are treated as unknown. With no labels at all, every document that has words is selected.
    """
    labels_df = (
        labels_df.select("doc_id", "quality", "toxic")
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    share = (
        labels_df.filter("toxic IS DISTINCT FROM 1")
        .agg(avg((col("quality") == 1).cast("int")))
        .first()[0]
    )
    with scratch_scope(docs_df.sparkSession):
        examples_by_role = _sample_labeled_examples(docs_df, labels_df, max_targets)
        toxicity_model = fit_toxicity_model(
            examples_by_role["toxic"], examples_by_role["harmless"], options
        )
        return resample(
            docs_df,
            examples_by_role["target"],
            1.0 if share is None else share,
            options,
            toxicity_model,
        )
