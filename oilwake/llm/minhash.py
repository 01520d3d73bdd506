"""Executor-side computations for b-bit MinHash (Li and König, 2010)."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oilwake.llm.arrays import splitmix64, odd_multipliers, segment_ids
from oilwake.llm.words import HashSequences, shingle_sets

_CELLS_PER_PRODUCT = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """MinHash sketching and similarity checks for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent / 100``. The LSH bands and the estimated-similarity cutoff are derived from
    ``miss_rate``: each has at most that false negative rate for pairs exactly at the threshold, and
    a much lower rate for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    miss_rate: float = 5e-6
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and 1 <= self.bits <= 8 and self.hashes % 64 == 0
        ):
            raise ValueError(
                "Need a percent to 100, 1 to 8 bits, and a multiple of 64 hashes"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per band that meets ``miss_rate``, to minimize candidates."""
        similarity = self.percent / 100
        valid_row_counts = (
            rows
            for rows in range(1, self.hashes + 1)
            if (1 - similarity**rows) ** (self.hashes // rows) <= self.miss_rate
        )
        return max(valid_row_counts, default=1)

    @cached_property
    def lowest_estimate(self) -> float:
        """The ``miss_rate`` quantile of the estimated similarity for a pair at the threshold."""
        p_match = 1 - (1 - self.percent / 100) * (1 - 0.5**self.bits)
        cdf = accumulate(
            math.comb(self.hashes, n) * p_match**n * (1 - p_match) ** (self.hashes - n)
            for n in range(self.hashes + 1)
        )
        return self._corrected(
            sum(probability <= self.miss_rate for probability in cdf)
        )

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute ``n_shingles``, ``digest``, ``bands`` and ``signature`` for each text.

        ``digest`` is a hash of the shingle set, or null if the set is empty.
        """
        shingles = shingle_sets(texts, self.shingle_words)
        sizes = np.diff(shingles.bounds)
        minima = self._minima(shingles)
        n_bands = self.hashes // self.band_rows
        bands = (
            minima[:, : n_bands * self.band_rows]
            .reshape(len(texts), n_bands, -1)
            .sum(axis=2)
        )
        # Store one bit plane per retained bit, so a comparison needs only XOR, OR and popcount.
        planes = (
            minima.astype(np.uint8)[:, None]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
        )
        digests = [
            hashlib.sha256(shingles.of(i)).digest()[:16] for i in range(len(texts))
        ]
        return {
            "n_shingles": pa.array(sizes),
            "digest": pa.array(digests, pa.binary(), mask=sizes == 0),
            "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            "signature": pa.array(
                map(bytes, np.packbits(planes & 1, axis=2)), pa.binary()
            ),
        }

    def estimate(
        self, left: pa.Array, right: pa.Array, i: np.ndarray, j: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity from the signatures ``left[i]`` and ``right[j]``."""
        left_planes, right_planes = (
            np.frombuffer(b"".join(side.to_pylist()), np.uint64).reshape(
                len(side), self.bits, -1
            )
            for side in (left, right)
        )
        mismatches = np.bitwise_or.reduce(left_planes[i] ^ right_planes[j], axis=1)
        return self._corrected(self.hashes - np.bitwise_count(mismatches).sum(axis=1))

    def confirm(
        self, left: pa.Array, right: pa.Array, i: np.ndarray, j: np.ndarray
    ) -> np.ndarray:
        """Check texts ``left[i]`` and ``right[j]`` against the threshold using exact Jaccard."""
        (left_indices, i), (right_indices, j) = np.unique_inverse(i), np.unique_inverse(
            j
        )
        left_sets = shingle_sets(left.take(left_indices), self.shingle_words)
        right_sets = shingle_sets(right.take(right_indices), self.shingle_words)
        intersection = _intersection_sizes(left_sets, right_sets)[i, j]
        union = (
            np.diff(left_sets.bounds)[i] + np.diff(right_sets.bounds)[j] - intersection
        )
        return 100 * intersection >= self.percent * union

    def _corrected(self, n_matches):
        """Convert a match count to a similarity, correcting for random b-bit collisions."""
        p_collision = 0.5**self.bits
        return (n_matches / self.hashes - p_collision) / (1 - p_collision)

    def _minima(self, shingles: HashSequences) -> np.ndarray:
        non_empty = np.flatnonzero(np.diff(shingles.bounds))
        values = shingles.hashes.astype(np.uint32)
        offsets = shingles.bounds[non_empty]
        multipliers = odd_multipliers(self.hashes, self.seed)
        minima = np.zeros((len(shingles.bounds) - 1, self.hashes), np.uint64)
        for column, multiplier in enumerate(multipliers.astype(np.uint32)):
            minima[non_empty, column] = np.minimum.reduceat(
                values * multiplier, offsets
            )
        return splitmix64(minima + multipliers)


def _intersection_sizes(left: HashSequences, right: HashSequences) -> np.ndarray:
    """Count shared shingles for every pair of ``left`` and ``right`` sets via a matrix product."""
    ids = pc.dictionary_encode(
        np.concatenate([left.hashes, right.hashes])
    ).indices.to_numpy()
    sides = np.split(ids, [len(left.hashes)])
    in_both = np.logical_and(
        *(np.bincount(side, minlength=ids.max() + 1) for side in sides)
    )
    column_by_id = np.where(in_both, np.cumsum(in_both) - 1, -1)
    n_shared = np.count_nonzero(in_both)

    def build_incidence_matrix(
        shingles: HashSequences, columns: np.ndarray, width: int
    ) -> np.ndarray:
        matrix = np.zeros((len(shingles.bounds) - 1, width), np.float32)
        in_chunk = (columns >= 0) & (columns < width)
        matrix[segment_ids(shingles.bounds)[in_chunk], columns[in_chunk]] = 1
        return matrix

    counts = np.zeros((len(left.bounds) - 1, len(right.bounds) - 1), np.int64)
    chunk_size = _CELLS_PER_PRODUCT // sum(counts.shape)
    for start in range(0, n_shared, chunk_size):
        width = min(chunk_size, n_shared - start)
        left_matrix, right_matrix = (
            build_incidence_matrix(shingles, column_by_id[side] - start, width)
            for shingles, side in zip((left, right), sides)
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts
