"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so any subset of the output bits can be used as a hash."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, tail_counts)
    byte_offsets = concat_ranges(1, tail_counts) << 3
    tail_chunks = (
        uint64_view[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes


def ngram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` symbols, indexed by start position."""
    hashes = symbols.astype(np.uint64, copy=False)
    for level, shift in enumerate(_doubling_shifts(ngram_size)):
        hashes = (
            hashes[:-shift] * np.uint64(pow(int(GOLDEN_RATIO_64), 2**level, 2**64))
            + hashes[shift:]
        )
    return mix64(hashes)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values, indexed by start position."""
    for shift in _doubling_shifts(window_size):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def _doubling_shifts(window_size: int) -> list[int]:
    """Return the shifts that grow a window from one element to ``window_size``, at most doubling it per step."""
    return [
        min(1 << level, window_size - (1 << level))
        for level in range((window_size - 1).bit_length())
    ]


def unpack(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary column without nulls to a flat ``dtype`` array and its offsets."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from flat values and offsets. Inverse of :func:`unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
