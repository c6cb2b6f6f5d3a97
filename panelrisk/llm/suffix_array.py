"""Build a shard's suffix array by induced sorting (SA-IS; Nong et al., 2009), and its permuted LCP array."""

from __future__ import annotations

import numpy as np

from panelrisk.llm.arrays import (
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_UNFILLED = -1
_MIN_LOOKAHEAD = 2048


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order of the suffixes."""
    symbols = np.zeros(len(text) + 1, np.uint16)
    symbols[:-1] = text
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:] if len(text) else np.zeros(0, np.int32)


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute the permuted longest common prefix (PLCP) array (Karkkainen et al., 2009).

    For each suffix in text order, this is the number of leading bytes it shares with its predecessor in the suffix
    array. Most values are one less than the previous value; only the irreducible ones require comparing bytes.
    """
    size = len(text)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == text.take(predecessors[:-1], mode="clip")
    )
    starts = np.flatnonzero(~is_reducible)
    predecessor_starts = predecessors[starts]

    words = uint64_windows(text)
    max_lcp = size - np.maximum(starts, predecessor_starts)
    lcp = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    while len(active):
        offset = lcp[active[0]]
        diff_bits = (
            words[starts[active] + offset] ^ words[predecessor_starts[active] + offset]
        )
        lcp[active] += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        active = active[(diff_bits == 0) & (max_lcp[active] > offset + 8)]
    return (starts + np.minimum(lcp, max_lcp)).repeat(
        np.diff(starts, append=size)
    ) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique zero sentinel."""
    run_boundaries = run_offsets(symbols)
    run_symbols = symbols[run_boundaries[:-1]]
    is_s_type = np.append(run_symbols[:-1] < run_symbols[1:], True).repeat(
        np.diff(run_boundaries)
    )
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    buckets = _Buckets(symbols, is_s_type)

    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices[
        buckets.induce(lms_positions[symbols[lms_positions].argsort(kind="stable")])
    ]
    lms_order = lms_order[lms_order >= 0]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if ranks.max() + 1 < len(ranks):
        lms_order = _sort_suffixes(ranks)
    return buckets.induce(lms_positions[lms_order])


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring between consecutive leftmost S-type (LMS) positions, in text order."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    differs = lengths[1:] != lengths[:-1]
    active, offset = np.flatnonzero(~differs), 0
    while len(active):
        mismatch = (
            symbols[starts[active] + offset] != symbols[starts[active + 1] + offset]
        )
        differs[active[mismatch]] = True
        offset += 1
        active = active[~mismatch & (lengths[active] > offset)]
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = lengths_to_offsets(differs)
    return ranks


class _Buckets:
    """Suffix array buckets by first symbol. In each, L-type (larger) suffixes precede S-type (smaller) ones."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        type_counts = np.bincount(
            2 * symbols + is_s_type, minlength=2 * int(symbols.max()) + 2
        )
        self.symbols = symbols
        self.offsets = lengths_to_offsets(type_counts)[::2]
        self.smaller_slots = (np.arange(len(type_counts)) % 2 == 1).repeat(type_counts)
        self.larger_before = np.roll(symbols * ~is_s_type, 1)
        self.smaller_before = np.roll(symbols * is_s_type, 1)

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted LMS suffixes, with one forward and one backward scan."""
        size = len(self.symbols)
        first_symbols = self.symbols[sorted_lms]
        # Fill slots that the forward scan must skip with suffix 0, which has no predecessor to induce.
        suffixes = np.where(self.smaller_slots, np.int32(0), np.int32(_UNFILLED))
        lms_offsets = (
            self.offsets[1:]
            - np.bincount(first_symbols, minlength=len(self.offsets) - 1).cumsum()
        )
        suffixes[lms_offsets[first_symbols] + np.arange(len(sorted_lms))] = sorted_lms
        _induce_sort(suffixes, self.larger_before, self.offsets[:-1].copy())

        suffixes[1:][self.smaller_slots[1:]] = _UNFILLED
        reversed_suffixes = suffixes[::-1].copy()
        _induce_sort(reversed_suffixes, self.smaller_before, size - self.offsets[1:])
        return reversed_suffixes[::-1]


def _induce_sort(
    suffixes: np.ndarray, preceding_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan the array and append each suffix's predecessor to its bucket, except where ``preceding_symbols`` is 0.

    All slots up to the next unfilled one are final, so they are processed in one vectorized step.
    """
    position, lookahead = 0, _MIN_LOOKAHEAD
    while position < len(suffixes):
        batch = suffixes[position : position + lookahead]
        gap = batch.argmin()
        if batch[gap] == _UNFILLED:
            batch = batch[:gap]
        position = position + len(batch)
        lookahead = 2 * len(batch) + _MIN_LOOKAHEAD

        symbols = preceding_symbols.take(batch)
        inducing_indices = (symbols > 0).nonzero()[0]
        sort_keys = symbols[inducing_indices].astype(np.int64) << 32 | inducing_indices
        sort_keys.sort()
        symbols = sort_keys >> 32
        run_boundaries = run_offsets(symbols)
        bucket_ids = symbols[run_boundaries[:-1]]
        counts = run_boundaries[1:] - run_boundaries[:-1]
        suffixes[concat_ranges(bucket_heads[bucket_ids], counts)] = (
            batch[sort_keys & 0xFFFFFFFF] - 1
        )
        bucket_heads[bucket_ids] += counts
