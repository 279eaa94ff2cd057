"""Suffix arrays and repeat detection for integer sequences."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of the sorted suffixes, using prefix doubling on those that are still tied."""
    n_symbols = len(symbols)
    suffixes = np.argsort(symbols)
    keys = symbols[suffixes]
    positions = np.arange(n_symbols)
    rank = np.full(n_symbols + 1, -1)
    prefix_length = 1
    while len(positions):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes[positions]] = np.maximum.accumulate(
            np.where(is_group_start, positions, 0)
        )
        positions = positions[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffixes[positions]
        keys = (
            rank[tied] * (n_symbols + 1)
            + rank[np.minimum(tied + prefix_length, n_symbols)]
            + 1
        )
        key_order = np.argsort(keys)
        keys, suffixes[positions] = keys[key_order], tied[key_order]
        prefix_length *= 2
    return suffixes


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If both suffixes are preceded by the same symbol, the LCP is one less than that of the suffix starting at
    that symbol. Only the remaining pairs are compared, which takes O(n log n) in total. See Kärkkäinen,
    Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
    """
    n_symbols = len(symbols)
    starts = np.arange(n_symbols)
    padded = np.append(symbols, -1)
    predecessors = np.full(n_symbols, n_symbols)
    predecessors[suffixes[1:]] = suffixes[:-1]
    match_ends = starts.copy()
    pending = np.flatnonzero(padded[starts - 1] != padded[predecessors - 1])
    n_matched = 0
    while len(pending):
        offsets = np.arange(n_matched, 2 * n_matched + 1)
        left, right = (
            padded.take(pos[:, None] + offsets, mode="clip")
            for pos in (pending, predecessors[pending])
        )
        prefix_matches = np.logical_and.accumulate(left == right, axis=1)
        match_ends[pending] += prefix_matches.sum(axis=1)
        pending = pending[prefix_matches[:, -1]]
        n_matched += len(offsets)
    return (np.maximum.accumulate(match_ends) - starts)[suffixes]


def maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends, both ascending, of repeats that are not contained in a longer repeat.

    Suffixes with a common prefix form an interval of the suffix array. The deepest interval containing a
    suffix has the larger of its two adjacent LCP values, which is the length of the longest repeat starting
    there. Occurrences may overlap. Symbols must be non-negative.
    """
    suffixes = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    repeat_lengths = np.zeros(len(symbols) + 1, np.int64)
    repeat_lengths[suffixes] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(repeat_lengths >= min_length)
    starts = starts[repeat_lengths[starts] >= repeat_lengths[starts - 1]]
    return starts, starts + repeat_lengths[starts]
