"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from oilwake.llm.arrays import (
    sizes_to_bounds,
    splitmix64,
    segment_ids,
    segment_positions,
)

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashSequences(NamedTuple):
    """One sequence of hashes per text."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, splitting on ASCII whitespace only."""
    codes = np.frombuffer(data, np.uint8)
    is_word_byte = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def hash_words(texts: pa.Array) -> HashSequences:
    """Hash the words of non-null texts after lowercasing A-Z."""
    bodies = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([*bodies, b" " * 8]).lower()
    starts, ends = word_spans(data)
    lengths = ends - starts
    # Overlapping strided view that reads the eight bytes at each offset as one uint64.
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    heads = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(heads + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
    if len(long_word_idx := np.flatnonzero(lengths > 8)):
        bounds = sizes_to_bounds((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[segment_ids(bounds)]
        offsets = 8 * (segment_positions(bounds) + 1)
        tails = (
            blocks[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tail_hashes = splitmix64(tails - offsets.astype(np.uint64) * _GOLDEN_RATIO_64)
        hashes[long_word_idx] += np.add.reduceat(tail_hashes, bounds[:-1])
    return HashSequences(
        hashes, np.searchsorted(starts, sizes_to_bounds([len(b) + 1 for b in bodies]))
    )


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive values."""
    count = max(len(hashes) - width + 1, 0)
    run_hashes = hashes[:count].copy()
    for offset in range(1, width):
        run_hashes *= _GOLDEN_RATIO_64
        run_hashes += hashes[offset : offset + count]
    return splitmix64(run_hashes)


def hash_shingles(texts: pa.Array, width: int) -> HashSequences:
    """Hash each shingle of ``width`` consecutive words, in order.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = hash_words(texts)
    padding = width - 1
    padded = np.zeros(len(words.hashes) + padding * len(texts), np.uint64)
    padded[np.arange(len(words.hashes)) + padding * segment_ids(words.bounds)] = (
        words.hashes
    )
    word_counts = np.diff(words.bounds)
    bounds = sizes_to_bounds(
        np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    )
    offsets = words.bounds[:-1] + padding * np.arange(len(texts))
    return HashSequences(
        hash_runs(padded, width)[
            offsets[segment_ids(bounds)] + segment_positions(bounds)
        ],
        bounds,
    )


def shingle_sets(texts: pa.Array, width: int) -> HashSequences:
    """Return the distinct shingles of each text, sorted by hash."""
    shingles = hash_shingles(texts, width)
    for text_idx in range(len(texts)):
        shingles.of(text_idx).sort()
    is_first_occurrence = segment_positions(shingles.bounds) == 0
    is_first_occurrence[1:] |= shingles.hashes[1:] != shingles.hashes[:-1]
    return HashSequences(
        shingles.hashes[is_first_occurrence],
        sizes_to_bounds(is_first_occurrence)[shingles.bounds],
    )
