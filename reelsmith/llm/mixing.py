"""Sample a corpus to target token shares across multiple dimensions using iterative proportional fitting.

Tokens are summed per *cell*, a combination of dimension values. Raking (Deming and Stephan, 1940)
scales the cell weights to each dimension's targets in turn until they converge. Each weight,
capped at 1, is then the sampling probability for the documents in its cell.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    least,
    lit,
    try_element_at,
    when,
)

from reelsmith.llm.batches import (
    count_per_owner,
    hash_words,
    map_texts,
    mix64,
    split_words,
)
from reelsmith.llm.columns import (
    group_key,
    restore_columns,
    stash_columns,
    text_or_empty,
    deterministic_uniform,
)
from reelsmith.llm.lookups import join_lookup_table
from reelsmith.runtime import materialize, materialize_result, allow_skew_join

# Minimum keyword length. Shorter words are mostly function words and do not indicate a topic.
KEYWORD_CHARACTERS = 7
# Cap the weights, which would otherwise grow without bound when a target is unreachable.
MAX_WEIGHT = 1e12

# Relative weights by value, or an exponent applied to each value's token count.
Target = Mapping[str, float] | float


@dataclass(frozen=True)
class RakingOptions:
    """Raking settings. Up to ``local_cells`` cells are raked in memory; more use Spark joins, with the same result."""

    sweeps: int = 100
    tolerance: float = 1e-6
    local_cells: int = 100_000
    seed: int = 0


def add_tokens_and_topics(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` (the word count) and ``topic`` to a corpus that has neither column.

    A text's keyword is its most frequent long word, with ties broken by hash. Keywords are hashed into
    ``topics`` buckets. Texts without a long word, including null and empty texts, get a null topic.
    """

    def compute_features(texts: pa.Array) -> pa.Array:
        text_indices, words = split_words(pc.utf8_lower(texts))
        is_long = pc.utf8_length(words).to_numpy() >= KEYWORD_CHARACTERS
        keyword_text_indices, word_hashes, counts = count_per_owner(
            text_indices[is_long], hash_words(words.filter(is_long))
        )
        top_keywords = np.zeros(len(texts), np.int64)
        np.maximum.at(
            top_keywords,
            keyword_text_indices,
            counts << 32 | (word_hashes >> 32).view(np.int64),
        )
        topic = pa.array(
            (mix64(top_keywords & 0xFFFFFFFF) % topics).astype(np.int32),
            mask=top_keywords == 0,
        )
        return pa.StructArray.from_arrays(
            [np.bincount(text_indices, minlength=len(texts)), topic],
            ["n_tokens", "topic"],
        )

    df = stash_columns(
        docs,
        found=map_texts(text_or_empty(), compute_features, "n_tokens long, topic int"),
    )
    return restore_columns(df.select("*", "found.*"), docs, "n_tokens", "topic")


def _relative_weight(target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.pow("tokens", lit(float(target)))
    if any(weight < 0 for weight in target.values()):
        raise ValueError("Target weights must not be negative")
    return try_element_at(
        from_json(lit(json.dumps(dict(target))), "map<string, double>"), col("value")
    )


def _with_target_tokens(
    cells: DataFrame, targets: list[Target], budget: float
) -> DataFrame:
    """Add a ``goal<N>`` column per dimension: the target number of sampled tokens for the cell's value."""
    result = cells
    for axis, target in enumerate(targets):
        marginals = cells.groupBy(col("cell")[axis].alias("value")).agg(
            F.sum("tokens").alias("tokens")
        )
        weight = coalesce(when(col("tokens") > 0, _relative_weight(target)), lit(0.0))
        total_weight, total_tokens = marginals.agg(
            F.sum(weight), F.sum("tokens")
        ).first()
        target_tokens = marginals.select(
            "value",
            (
                weight * (budget * total_tokens / total_weight if total_weight else 0)
            ).alias(f"goal{axis}"),
        )
        result = result.join(
            allow_skew_join(target_tokens), expr(f"cell[{axis}] <=> value")
        ).drop("value")
    return result


def _rake_in_memory(cells: DataFrame, axes: int, options: RakingOptions) -> DataFrame:
    table = cells.orderBy("cell").toArrow()
    tokens = table["tokens"].to_numpy()
    weights = np.ones(len(table))
    values = [
        pc.list_element(table["cell"].combine_chunks(), axis) for axis in range(axes)
    ]
    codes_by_axis = [
        value.dictionary_encode(null_encoding="encode").indices.to_numpy()
        for value in values
    ]
    for _ in range(options.sweeps):
        previous_probabilities = np.minimum(weights, 1)
        for axis, codes in enumerate(codes_by_axis):
            marginals = np.bincount(codes, tokens * np.minimum(weights, 1))[codes]
            factor = np.divide(
                table[f"goal{axis}"].to_numpy(),
                marginals,
                out=np.zeros(len(codes)),
                where=marginals > 0,
            )
            weights = np.minimum(weights * factor, MAX_WEIGHT)
        if (
            np.abs(np.minimum(weights, 1) - previous_probabilities).max(initial=0)
            < options.tolerance
        ):
            break
    raked = pa.table(
        {
            "cell": table["cell"],
            "load": tokens.astype(float),
            "probability": np.minimum(weights, 1),
        }
    )
    return cells.sparkSession.createDataFrame(
        raked, "cell array<string>, load double, probability double"
    )


def _rake_by_joins(cells: DataFrame, axes: int, options: RakingOptions) -> DataFrame:
    probability = least("weight", lit(1.0))
    cells = materialize(cells.withColumn("weight", lit(1.0)), "cells")
    for _ in range(options.sweeps):
        cells = cells.withColumn("before", probability)
        for axis in range(axes):
            marginals = cells.groupBy(col("cell")[axis].alias("value"))
            marginals = allow_skew_join(
                marginals.agg(F.sum(col("tokens") * probability).alias("reached"))
            )
            weight = expr(
                f"least(weight * nvl(try_divide(goal{axis}, reached), 0), {MAX_WEIGHT}D)"
            )
            scaled = cells.join(marginals, expr(f"cell[{axis}] <=> value")).withColumn(
                "weight", weight
            )
            cells = materialize(scaled.drop("value", "reached"), "cells")
        if cells.filter(
            F.abs(probability - col("before")) >= options.tolerance
        ).isEmpty():
            break
    return cells.select(
        "cell", col("tokens").alias("load"), probability.alias("probability")
    )


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    budget: float,
    options: RakingOptions = RakingOptions(),
) -> DataFrame:
    """Add ``probability`` and ``sampled`` to sample a ``budget`` fraction of ``n_tokens`` in the target mix.

    ``targets`` maps each dimension column to either relative weights by value or an exponent. With weights,
    unlisted values are not sampled and values missing from the corpus are ignored. An exponent of 1 keeps the
    corpus's shares and 0 makes them uniform. Sampling is without replacement, so a value with too few tokens
    is fully included and falls short of its target. If targets conflict, the last dimension takes precedence.

    With an exponent, null is treated as a regular value. Null token counts are treated as 0, and values with no
    tokens are never sampled. Sampling hashes the seed, id and text, so duplicate rows get the same result.
    """
    if not 0 < budget <= 1 or not targets:
        raise ValueError("Give at least one target, and a budget above 0 and at most 1")
    tokens = coalesce("n_tokens", lit(0))
    df = stash_columns(
        docs,
        cell=group_key(targets),
        tokens=tokens,
        draw=deterministic_uniform("mixing", options.seed),
    )

    def calibrate() -> DataFrame:
        cells = materialize(
            df.groupBy("cell").agg(F.sum("tokens").alias("tokens")), "cells"
        )
        rake = (
            _rake_in_memory if cells.count() <= options.local_cells else _rake_by_joins
        )
        return rake(
            _with_target_tokens(cells, list(targets.values()), budget),
            len(targets),
            options,
        )

    probabilities = materialize_result(docs.sparkSession, "probabilities", calibrate)
    df = join_lookup_table(df, probabilities, "cell").withColumn(
        "sampled", col("draw") < col("probability")
    )
    return restore_columns(df, docs, "probability", "sampled")
