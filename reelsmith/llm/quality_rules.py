"""Quality rules with adaptive limits fitted per language and source.

Each metric's distribution is stored as a DDSketch (Masson, Rim and Lee, VLDB 2019): counts in buckets of
geometrically increasing width. Sketches merge by adding counts, so the result is independent of
partitioning and row order, and sketches from separate batches can simply be unioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    log,
    map_from_arrays,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from reelsmith.llm.batches import factorize, flatten_text_bytes, map_texts, split_words
from reelsmith.llm.columns import (
    group_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from reelsmith.llm.lookups import join_lookup_table
from reelsmith.runtime import materialize, materialize_result, allow_skew_join

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Ratio between adjacent bucket boundaries, which keeps quantile estimates within 1% relative error.
BUCKET_GROWTH = 1.02
MIN_SKETCH_VALUE = 1e-9


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two counts, based on the group's quartiles.

    ``min_spread`` is a lower bound on the interquartile range (IQR), for groups where most documents have the same value.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityOptions:
    """Quality filter settings. Limits are set ``spreads`` times the IQR beyond the quartiles (Tukey fences).

    Unlike a fixed percentile, this rejects nothing from a clean source. A group with fewer than
    ``min_group`` documents falls back to its parent group: first its language, then the whole corpus.
    """

    groups: tuple[str, ...] = ("lang", "source")
    rules: tuple[QualityRule, ...] = QUALITY_RULES
    spreads: float = 3.0
    min_group: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50


def _flag_repeated_trigram_words(
    text_indices: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Flag each word that belongs to a trigram occurring at least twice in its text."""
    codes = factorize(words)
    ngram_ids = factorize(
        text_indices[:-2] * len(codes) ** 2 + codes[:-2] * len(codes) + codes[1:-1]
    )
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = factorize((ngram_ids * len(codes) + codes[2:])[starts])
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = (
        True
    )
    return is_repeated


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    word_text_indices, words = split_words(texts)
    data, offsets = flatten_text_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])

    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    line_text_indices = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    distinct_lines = np.unique(
        factorize(lines.flatten().filter(is_nonblank)) * len(texts) + line_text_indices
    )

    counts = {
        "n_words": count_per_text(word_text_indices),
        "word_chars": count_per_text(
            word_text_indices, pc.utf8_length(words).to_numpy()
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": count_per_text(line_text_indices)
        - count_per_text(distinct_lines % len(texts)),
        "n_repeat_words": count_per_text(
            word_text_indices[_flag_repeated_trigram_words(word_text_indices, words)]
        ),
        "n_lines": count_per_text(line_text_indices),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _compute_quality_metrics(docs: DataFrame, options: QualityOptions) -> DataFrame:
    """Stash the input columns and add ``group``, the count columns and a ``ratios`` map keyed by rule name."""
    counts = map_texts(
        text_or_empty(),
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    rule_names = lit([rule.name for rule in options.rules])
    ratios = array(
        *(try_divide(rule.numerator, rule.denominator) for rule in options.rules)
    )
    df = stash_columns(docs, group=group_key(options.groups), counts=counts).select(
        "*", "counts.*"
    )
    return df.withColumn("ratios", map_from_arrays(rule_names, ratios))


def build_quality_sketches(
    docs: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Return the ``count`` of documents with words per ``group``, ``rule`` and ``bucket``. Merge sketches by union."""
    values = (
        _compute_quality_metrics(docs, options)
        .select("group", explode("ratios").alias("rule", "value"))
        .dropna(subset="value")
    )
    bucket = ceil(
        log(greatest("value", lit(MIN_SKETCH_VALUE))) / math.log(BUCKET_GROWTH)
    )
    return values.groupBy("group", "rule", bucket.alias("bucket")).count()


def _estimate_quantile(fraction: float) -> Column:
    bucket = F.min(when(col("so_far") >= fraction * col("documents"), col("bucket")))
    return F.pow(lit(BUCKET_GROWTH), bucket) * 2 / (1 + BUCKET_GROWTH)


def compute_adaptive_limits(
    sketches: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Compute ``limits`` for each ``group`` in the sketches: an array of ``rule``, ``low`` (nullable) and ``high``."""
    scope = expr(
        "explode(transform(sequence(0, size(group)), depth -> slice(group, 1, depth))) AS scope"
    )
    merged = (
        sketches.select("*", scope)
        .groupBy("scope", "rule", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    sketch_window = Window.partitionBy("scope", "rule")
    cumulative = merged.withColumns(
        {
            "so_far": F.sum("count").over(sketch_window.orderBy("bucket")),
            "documents": F.sum("count").over(sketch_window),
        }
    )
    eligible = cumulative.filter(
        (col("documents") >= options.min_group) | (size("scope") == 0)
    )
    quartiles = eligible.groupBy("scope", "rule").agg(
        _estimate_quantile(0.25).alias("lower"), _estimate_quantile(0.75).alias("upper")
    )

    min_spread = coalesce(
        *(when(col("rule") == rule.name, rule.min_spread) for rule in options.rules)
    )
    margin = options.spreads * greatest(col("upper") - col("lower"), min_spread)
    low = when(
        col("rule").isin([rule.name for rule in options.rules if rule.two_sided]),
        col("lower") - margin,
    )
    limit = struct("rule", low.alias("low"), (col("upper") + margin).alias("high"))
    limits = quartiles.groupBy("scope").agg(
        sort_array(collect_list(limit)).alias("limits")
    )

    candidate_limits = (
        sketches.select("group")
        .distinct()
        .select("group", scope)
        .join(allow_skew_join(limits), "scope")
    )
    return candidate_limits.groupBy("group").agg(
        max_by("limits", size("scope")).alias("limits")
    )


def apply_quality_rules(
    docs: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``base_failed``, ``failed_rules`` (the adaptive limits violated) and ``kept``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in trigrams that occur at least twice. A text fails the
    base check if it is too short (including null or empty) or too repetitive, and is kept if it passes every check.
    Limits are inclusive. A null language or source forms its own group. Duplicate rows are each counted
    and get the same result. Metrics are computed twice to avoid shuffling the texts.
    """

    def fit_limits() -> DataFrame:
        sketches = materialize(build_quality_sketches(docs, options), "sketches")
        group_counts = sketches.groupBy("group").agg(F.sum("count").alias("load"))
        return compute_adaptive_limits(sketches, options).join(group_counts, "group")

    limits = materialize_result(docs.sparkSession, "limits", fit_limits)
    out_of_bounds_sql = (
        "ratios[limit.rule] < limit.low OR ratios[limit.rule] > limit.high"
    )
    is_repetitive = 100 * col("n_repeat_words") > options.max_repeat_percent * col(
        "n_words"
    )
    df = join_lookup_table(_compute_quality_metrics(docs, options), limits, "group")
    df = df.withColumns(
        {
            "base_failed": (col("n_words") < options.min_words) | is_repetitive,
            "failed_rules": expr(
                f"nvl(filter(limits, limit -> {out_of_bounds_sql}).rule, array())"
            ),
        }
    )
    df = df.withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    return restore_columns(
        df, docs, *COUNT_COLUMNS, "base_failed", "failed_rules", "kept"
    )
