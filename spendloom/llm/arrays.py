"""Helpers for converting between Arrow batches and NumPy arrays within a task.

A string or list column is represented as a flat array of values plus ``offsets`` starting at 0:
row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This byte never occurs in valid UTF-8, so it is safe to use as a delimiter between texts.
TEXT_TERMINATOR = 0xFF


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split ``values`` into runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return np.asarray(pc.binary_length(texts), np.int64)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly so that ``column`` exceeds ``max_bytes`` by less than one value."""
    for batch in batches:
        offsets = lengths_to_offsets(byte_lengths(batch[column]))
        target_bytes = 1 + offsets[-1] // (1 + offsets[-1] // max_bytes)
        for start, end in pairwise(run_offsets(offsets[:-1] // target_bytes).tolist()):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the bytes and offsets."""
    texts = texts.cast(pa.large_binary())
    if terminator:
        suffix, separator = (
            pa.scalar(value, texts.type) for value in (terminator, b"")
        )
        texts = pc.binary_join_element_wise(texts, suffix, separator)
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(
        np.asarray(pc.list_value_length(lists))
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the selected rows."""
    lengths = offsets[row_indices + 1] - offsets[row_indices]
    return values[concat_ranges(offsets[row_indices], lengths)], lengths_to_offsets(
        lengths
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = max_ends[:-1] < starts[1:]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
