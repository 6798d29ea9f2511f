"""NumPy helpers for processing Arrow string batches in slices of bounded size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 * 1024**2


def iter_row_slices(*columns: pa.Array) -> Iterator[slice]:
    """Iterate over row slices that each hold up to 2 MiB of text, plus at most one row."""
    row_bytes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
    )
    _, starts = np.unique(
        sizes_to_offsets(row_bytes)[:-1] // _SLICE_BYTES, return_index=True
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(row_bytes)]))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each string's offset, plus a final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, plus a final end offset."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
