"""NumPy and Arrow helpers for code that runs on executors.

Ragged arrays of short sequences are stored as one flat array plus ``offsets`` (also called
``bounds``), where sequence ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text size per batch. Kept small because intermediate arrays use tens of bytes per byte of text.
BATCH_BYTES = 2 << 20


def sizes_to_bounds(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd 64-bit multipliers. Each permutes the hash space, as MinHash requires."""
    return splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def slice_by_size(sizes, target_size: int) -> Iterator[slice]:
    """Return consecutive slices, each totaling at most ``target_size`` plus its last element."""
    batch_ids = sizes_to_bounds(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(batch_ids)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches of about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0), target_bytes
        ):
            yield batch[row_slice]
            # Otherwise Arrow's allocator keeps a reused worker at peak memory usage indefinitely.
            pa.default_memory_pool().release_unused()


def iter_string_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the texts in lists of about ``BATCH_BYTES``, replacing nulls with empty strings."""
    for row_slice in slice_by_size(pc.binary_length(texts).fill_null(0), BATCH_BYTES):
        yield texts[row_slice].fill_null("").to_pylist()
