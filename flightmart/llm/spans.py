"""Utilities for half-open text spans."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Span = tuple[int, int]


def merge_spans_per_row(spans: pa.ListArray) -> list[list[Span]]:
    """Merge each row's overlapping or adjacent [start, end] pairs into sorted spans. Null rows give an empty list."""
    row_indices = spans.value_parent_indices().to_numpy().astype(np.int64)
    # Pack the row index into the upper bits so that all rows merge in one pass without spans crossing rows.
    starts, ends = np.sort(
        spans.flatten().flatten().to_numpy().reshape(-1, 2).T | row_indices << 32
    )
    is_boundary = np.ones(len(row_indices) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[is_boundary[:-1]], ends[is_boundary[1:]]
    merged_spans = list(
        zip(starts.astype(np.int32).tolist(), ends.astype(np.int32).tolist())
    )
    return [
        merged_spans[lo:hi]
        for lo, hi in pairwise(
            np.searchsorted(starts >> 32, np.arange(len(spans) + 1)).tolist()
        )
    ]


def slices_outside_spans(
    sequence: Sequence, merged_spans: list[Span]
) -> list[Sequence]:
    """Return the slices of a sequence before, between and after the merged spans."""
    boundaries = [
        0,
        *(offset for span in merged_spans for offset in span),
        len(sequence),
    ]
    return [
        sequence[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
