"""Ragged arrays stored as flat values plus offsets: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield half-open segment ranges of at most ``max_size`` elements. An oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each segment's raw bytes as one value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per matrix row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of non-negative integers as one binary value of LEB128 varints.

    Each byte holds seven bits of the integer, so small integers take fewer bytes.
    """
    values = values.astype(np.uint64, copy=False)
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    byte_offsets = sizes_to_offsets(sizes)
    encoded = np.empty(byte_offsets[-1], np.uint8)
    write_positions = byte_offsets[:-1]
    while len(values):
        has_continuation = values > 0x7F
        encoded[write_positions] = (
            values.astype(np.uint8) & 0x7F | has_continuation.view(np.uint8) << 7
        )
        remaining = (
            slice(None) if has_continuation.all() else np.flatnonzero(has_continuation)
        )
        write_positions = write_positions[remaining] + 1
        values = values[remaining] >> 7
    return to_binary_array(encoded, byte_offsets[offsets]).cast(pa.binary())


def decode_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into uint64 values and their segment offsets."""
    data, byte_offsets = get_binary_buffers(encoded.combine_chunks())
    last_byte_indices = np.flatnonzero(data <= 0x7F)
    sizes = np.diff(last_byte_indices, prepend=-1)
    values = data[last_byte_indices].astype(np.uint64)
    for offset_from_end in range(1, sizes.max(initial=0)):
        remaining = (
            slice(None)
            if sizes.min() > offset_from_end
            else np.flatnonzero(sizes > offset_from_end)
        )
        values[remaining] = (
            values[remaining] << 7
            | data[last_byte_indices[remaining] - offset_from_end] & 0x7F
        )
    return values, np.searchsorted(last_byte_indices, byte_offsets)
