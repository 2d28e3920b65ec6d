"""Vectorized tokenization, n-gram and hashing helpers that process batches of texts on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Process texts in chunks of about this many bytes so that the arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 mixing function."""
    bits = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= _FIRST_MULTIPLIER
    bits ^= bits >> 27
    bits *= _SECOND_MULTIPLIER
    bits ^= bits >> 31
    return bits


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``chunk_bytes``. A text over the limit gets its own slice."""
    offsets = np.r_[
        0, np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    ]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    text_col: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` in chunks as an Arrow UDF that returns one value per text. Texts must not be null."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text_col)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index by its count. Return the repeated indices and their zero-based occurrence numbers."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace. Return each word's text index and the words, in order."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return pc.list_parent_indices(word_lists).filter(
        is_non_empty
    ).to_numpy(), words.filter(is_non_empty)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a deterministic 64-bit hash of each word, independent of the rest of the batch."""
    encoded = words.dictionary_encode()
    data, offsets = flatten_text_bytes(encoded.dictionary)
    lengths = np.diff(offsets)
    terms = mix64(np.arange(lengths.max(initial=0)))[expand_counts(lengths)[1]]
    terms *= data.astype(np.uint16) + 1
    return mix64(np.add.reduceat(terms, offsets[:-1]))[encoded.indices.to_numpy()]


def hash_ngrams(
    text_idx: np.ndarray, word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each n-gram of ``width`` words. N-grams never cross text boundaries."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = word_hashes[:num_windows]
    for offset in range(1, width):
        ngram_hashes = (
            ngram_hashes * GOLDEN_GAMMA + word_hashes[offset : offset + num_windows]
        )
    is_same_text = text_idx[:num_windows] == text_idx[width - 1 :]
    return text_idx[:num_windows][is_same_text], mix64(ngram_hashes[is_same_text])


def count_per_owner(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, hash) pairs and their counts, in order of first appearance."""
    codes = factorize(hashes ^ mix64(text_idx))
    counts = np.bincount(codes)
    representative_idx = np.empty(len(counts), np.int64)
    representative_idx[codes] = np.arange(len(codes))
    return text_idx[representative_idx], hashes[representative_idx], counts
