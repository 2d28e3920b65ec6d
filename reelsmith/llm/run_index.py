"""A run-length Burrows-Wheeler index of one block of texts (Gagie, Navarro and Prezza, JACM 2020).

The Burrows-Wheeler transform (BWT) of repetitive text has few runs of equal symbols. The index samples the
suffix array only at run boundaries, which is enough to find the longest repeat at every position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Two ranks and a position are packed into one 64-bit sort key, which limits the number of symbols per block.
POSITION_BITS = 21
MAX_SYMBOLS = (1 << POSITION_BITS) - 256


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,)
    )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties at each step. The last symbol must be unique."""
    rank = np.r_[symbols, 0]
    positions = rows = suffixes = np.arange(len(symbols))
    span = 1
    while len(rows):
        keys = (
            rank[suffixes] << POSITION_BITS | rank[span:][suffixes]
        ) << POSITION_BITS | suffixes
        keys.sort()
        suffixes = keys & ((1 << POSITION_BITS) - 1)
        keys >>= POSITION_BITS
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        rank[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows = rows[tied]
        suffixes = suffixes[tied]
        span = 2 * span
    suffix_array = np.empty_like(positions)
    suffix_array[rank[:-1]] = positions
    return suffix_array


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes for each pair of positions, capped at ``limit``."""
    words = sliding_uint64(data)
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.arange(len(left)), 0
    while len(active):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        active = active[(diff_bits == 0) & (limit[active] > offset)]
    return np.minimum(lengths, limit)


@dataclass(frozen=True)
class RunLengthIndex:
    """Index over concatenated texts. Each has a unique terminator so that matches cannot cross text boundaries."""

    starts: (
        np.ndarray
    )  # start offset of each text, then the offset just past the last terminator
    copies: np.ndarray  # number of identical texts each one represents
    run_symbols: (
        np.ndarray
    )  # symbol of each BWT run: a byte, or a negative number for a terminator
    run_lengths: np.ndarray
    first_samples: np.ndarray  # suffix array samples at each run's first and last row
    last_samples: np.ndarray
    border_matches: (
        np.ndarray
    )  # LCP length of a run's last suffix and the next run's first

    @classmethod
    def build(
        cls, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray
    ) -> RunLengthIndex:
        """Index the texts ``data[offsets[i]:offsets[i + 1]]``."""
        num_texts = len(copies)
        starts = offsets + np.arange(num_texts + 1)
        if starts[-1] > MAX_SYMBOLS:
            raise ValueError(
                f"A block holds at most {MAX_SYMBOLS} symbols, not {starts[-1]}"
            )
        symbols = np.insert(
            data.astype(np.int64), offsets[1:], np.arange(-num_texts, 0)
        )
        suffix_array = _build_suffix_array(symbols + num_texts)
        bwt = symbols[suffix_array - 1]
        boundaries = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1], True])
        first = suffix_array[boundaries[:-1]]
        last = suffix_array[boundaries[1:] - 1]

        remaining = np.repeat(starts[1:] - 1, np.diff(starts)) - np.arange(starts[-1])
        left, right = last[:-1], first[1:]
        lcp = _common_prefix_lengths(
            symbols.astype(np.uint8),
            left,
            right,
            np.minimum(remaining[left], remaining[right]),
        )
        return cls(
            starts, copies, bwt[boundaries[:-1]], np.diff(boundaries), first, last, lcp
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        The longest match is always with an adjacent suffix in sorted order. Within a run, adjacent suffixes
        have the same preceding symbol, so the match length is the previous position's minus one. New matches
        start only at sampled run boundaries, so a running maximum of match ends in text order finds them all.
        """
        positions = np.arange(self.starts[-1])
        match_ends = positions.copy()
        for samples in (self.last_samples[:-1], self.first_samples[1:]):
            match_ends[samples] = np.maximum(
                match_ends[samples], samples + self.border_matches
            )
        duplicated = np.flatnonzero(self.copies > 1)
        match_ends[self.starts[duplicated]] = self.starts[duplicated + 1] - 1
        return np.maximum.accumulate(match_ends) - positions
