"""Longest common prefix (LCP) array of a single block, computed from its Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013), with early termination at a threshold.
"""

import numpy as np

from flightmart.llm.arrays import concat_ranges, run_bounds

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Symbols must be below 512 and end with a unique zero sentinel."""
    size = len(text)
    padded = np.concatenate((text, np.zeros(_SYMBOLS_PER_KEY, np.int64)))
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]
    suffix_order = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied_indices = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied_indices):
        key_order = np.argsort(keys)
        suffix_order[tied_indices] = suffixes = suffix_order[tied_indices][key_order]
        group_offsets = run_bounds(keys[key_order])
        group_sizes = np.diff(group_offsets)
        rank[suffixes] = np.repeat(tied_indices[group_offsets[:-1]], group_sizes)
        still_tied = np.repeat(group_sizes > 1, group_sizes)
        tied_indices = tied_indices[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_order


def bounded_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return each sorted suffix's LCP with its predecessor, capped at ``threshold``, plus a trailing zero.

    Suffixes that share a prefix form a suffix array interval. Breadth-first backward search visits the intervals
    in order of prefix length, and the first interval to end at a boundary sets that boundary's LCP value.
    Intervals whose end is already set are pruned. Entries still unset after ``threshold`` iterations have an LCP of
    at least ``threshold``, so long repeats need no extra work.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[symbol_order] = np.arange(size)
    same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]

    # Scan intervals by runs of equal symbols. For each run, precompute its symbol's previous and next occurrence.
    run_offsets = run_bounds(bwt)
    run_first = run_offsets[:-1]
    run_last = run_offsets[1:] - 1
    run_by_position = np.repeat(np.arange(len(run_first)), np.diff(run_offsets))
    prev_occurrence = np.concatenate(
        ([-1], np.where(same_symbol, symbol_order[:-1], -1))
    )[lf_mapping[run_first]]
    next_occurrence = np.concatenate(
        (np.where(same_symbol, symbol_order[1:], size), [size])
    )[lf_mapping[run_last]]

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    low, high = np.array([0]), np.array([size - 1])
    for prefix_length in range(threshold):
        run_counts = run_by_position[high] - run_by_position[low] + 1
        run_indices = concat_ranges(run_by_position[low], run_counts)
        low = np.repeat(low, run_counts)
        high = np.repeat(high, run_counts)
        first_occurrences = np.flatnonzero(prev_occurrence[run_indices] < low)
        last_occurrences = np.flatnonzero(next_occurrence[run_indices] > high)
        # The new intervals are disjoint, so sorting pairs each lower bound with its upper bound.
        low = np.sort(
            lf_mapping[
                np.maximum(
                    run_first[run_indices[first_occurrences]], low[first_occurrences]
                )
            ]
        )
        high = np.sort(
            lf_mapping[
                np.minimum(
                    run_last[run_indices[last_occurrences]], high[last_occurrences]
                )
            ]
        )
        unresolved = np.flatnonzero(lcp[high + 1] == threshold)
        if not len(unresolved):
            break
        low, high = low[unresolved], high[unresolved]
        lcp[high + 1] = prefix_length
    return lcp


def find_repeat_starts(text: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions that start a repeated substring of at least ``min_length`` symbols.

    ``text`` must meet the requirements of :func:`suffix_array`.
    """
    suffix_order = suffix_array(text)
    meets_min_length = (
        bounded_lcp_array(text[suffix_order - 1], min_length) == min_length
    )
    is_repeat_start = np.empty(len(text), bool)
    is_repeat_start[suffix_order] = meets_min_length[:-1] | meets_min_length[1:]
    return is_repeat_start
