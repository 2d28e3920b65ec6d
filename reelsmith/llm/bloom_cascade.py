"""A Bloom filter cascade for exact membership tests within a known universe (Larisch et al., S&P 2017).

The first level stores the member keys, the second stores the first level's false positives, the third
stores the members that pass the second, and so on until a level has no false positives. A key is a
member if it passes an odd number of levels. Keys are 16-byte fingerprints in a ``key`` column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, bit_or, transform

from reelsmith.llm.batches import flatten_text_bytes, mix64
from reelsmith.runtime import materialize, scratch_scope


def _compute_bit_positions(
    keys: np.ndarray, level: int, hashes: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask in a level's bitmap for each hash function and key."""
    salts = mix64(np.arange(level * hashes, (level + 1) * hashes))[:, None]
    hash_values = mix64(mix64(keys[:, 0] ^ salts) + keys[:, 1])
    return (hash_values >> 6).view(np.int64) % num_words, 1 << (hash_values & 63).view(
        np.int64
    )


def _to_uint64_pairs(keys: pa.Array) -> np.ndarray:
    return flatten_text_bytes(keys)[0].view(np.uint64).reshape(-1, 2)


class BloomCascade:
    """A Bloom filter cascade built with Spark jobs and then broadcast. Uses a few bytes per member key."""

    def __init__(
        self, members_df: DataFrame, universe_df: DataFrame, hashes: int | None = None
    ):
        """Build a cascade that separates ``members_df`` from the rest of ``universe_df``.

        Each level has a false positive rate of 1 in 2^``hashes``. The default rate is low enough that
        the second level is smaller than the first.
        """
        self.levels: list[Broadcast] = []
        with scratch_scope(members_df.sparkSession):
            level_keys_df = materialize(members_df.select("key").distinct(), "listed")
            num_keys = level_keys_df.count()
            self.hashes = hashes or max(
                (universe_df.count() // max(num_keys, 1)).bit_length() + 1, 8
            )
            if not num_keys:
                return
            self._add_level(level_keys_df, num_keys)
            false_positives_df = (
                self._passing(universe_df)
                .distinct()
                .join(level_keys_df, "key", "left_anti")
            )
            while num_keys := (
                false_positives_df := materialize(false_positives_df, "mistaken")
            ).count():
                self._add_level(false_positives_df, num_keys)
                level_keys_df, false_positives_df = false_positives_df, self._passing(
                    level_keys_df
                )

    def _add_level(self, keys_df: DataFrame, num_keys: int) -> None:
        level, hashes = len(self.levels), self.hashes
        num_words = math.ceil(num_keys * hashes / math.log(2) / 64)

        def emit_bit_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_idx, bit_masks = _compute_bit_positions(
                    _to_uint64_pairs(batch["key"]), level, hashes, num_words
                )
                yield pa.record_batch(
                    {"word": word_idx.ravel(), "bits": bit_masks.ravel()}
                )

        nonzero_words = (
            keys_df.mapInArrow(emit_bit_masks, "word long, bits long")
            .groupBy("word")
            .agg(bit_or("bits"))
            .toArrow()
        )
        bitmap = np.zeros(num_words, np.int64)
        bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        self.levels.append(keys_df.sparkSession.sparkContext.broadcast(bitmap))

    def _depths(self, keys_col: Column) -> Column:
        """Return the number of consecutive levels passed by each key in an array column."""
        levels, hashes = list(self.levels), self.hashes

        def compute_depths(key_lists: pa.Array) -> pa.Array:
            keys = _to_uint64_pairs(key_lists.flatten())
            depths = np.zeros(len(keys), np.int32)
            active_idx = np.arange(len(keys))
            for level, bitmap in enumerate(levels):
                word_idx, bit_masks = _compute_bit_positions(
                    keys[active_idx], level, hashes, len(bitmap.value)
                )
                active_idx = active_idx[
                    (bitmap.value[word_idx] & bit_masks).all(axis=0)
                ]
                depths[active_idx] += 1
            offsets = np.r_[0, np.cumsum(pc.list_value_length(key_lists).to_numpy())]
            return pa.ListArray.from_arrays(offsets.astype(np.int32), depths)

        return arrow_udf(compute_depths, "array<int>")(keys_col)

    def _passing(self, keys_df: DataFrame) -> DataFrame:
        return keys_df.select("key").filter(
            self._depths(array("key"))[0] == len(self.levels)
        )

    def contains(self, keys_col: Column) -> Column:
        """Test each key in an array column for membership. Results are exact only for keys in the universe."""
        return transform(self._depths(keys_col), lambda depth: depth % 2 == 1)
