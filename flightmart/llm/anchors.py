"""Minimizers: cheap blocking keys that identical windows of symbols are guaranteed to share.

A window's anchor (its minimizer) is the minimum hash of the n-grams it contains. It depends only on the window's
content, so a window can only be a duplicate if its anchor is. Adjacent windows usually share an anchor, so a
single row can represent the whole run.
"""

from typing import NamedTuple

import numpy as np

from flightmart.llm.arrays import (
    ngram_hashes,
    sequence_indices,
    concat_ranges,
    run_bounds,
    sliding_min,
)


class Segments(NamedTuple):
    """Runs of ``windows`` consecutive windows sharing an ``anchor``, at offset ``start`` in the text at index ``text``."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchored_segments(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Segments:
    """Partition each text's windows into same-anchor segments of at most ``window_size - ngram_size + 1`` windows."""
    max_windows = window_size - ngram_size + 1
    anchors = sliding_min(ngram_hashes(symbols, ngram_size), max_windows)
    window_start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    split_points = np.sort(
        np.concatenate((run_bounds(anchors), offsets, window_start_limits))
    )
    split_points = split_points[run_bounds(split_points)[:-1]]
    text_indices = np.searchsorted(offsets, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_start_limits[text_indices]
    text_indices = text_indices[in_bounds]
    starts = split_points[:-1][in_bounds]
    ends = split_points[1:][in_bounds]
    # Periodic text can keep the same anchor indefinitely, so split long runs into multiple segments.
    segments_per_run = -((starts - ends) // max_windows)
    run_indices = sequence_indices(segments_per_run)
    starts = starts[run_indices] + concat_ranges(0, segments_per_run) * max_windows
    return Segments(
        text_indices[run_indices],
        starts - offsets[text_indices[run_indices]],
        np.minimum(ends[run_indices] - starts, max_windows),
        anchors[starts],
    )
