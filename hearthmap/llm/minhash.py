"""Shingling and MinHash signatures using one-permutation hashing with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing" (2017).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from hearthmap.llm.arrays import mix64, find_run_starts
from hearthmap.llm.words import TokenizedTexts, ngram_hashes


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    A text with fewer than ``size`` words yields a single shingle, or none if it has no words.
    """
    words = TokenizedTexts(texts)
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, size)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < size:
            shingle_sets.append(ngram_hashes(word_hashes[start:end], size)[:1])
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - size + 1])
            shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


class OnePermutation:
    """MinHash with ``bands * rows`` bins. Two sets collide in a bin with probability equal to their Jaccard similarity."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        n_bins = bands * rows
        self._edges = np.arange(n_bins, dtype=np.uint64) * (((1 << 64) - 1) // n_bins)
        # Each bin has its own random probe order. _attempt[i, j] is the attempt on which bin i probes bin j.
        random_values = mix64(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)
        ).reshape(n_bins, n_bins)
        self._attempt = random_values.argsort(axis=1).astype(np.uint16)
        self._salts = random_values[0].copy()

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each bin of a sorted set. An empty bin copies the first filled bin it probes."""
        min_indices = shingles.searchsorted(self._edges)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        filled_bins = np.flatnonzero(is_filled)
        empty_bins = np.flatnonzero(~is_filled)
        min_indices[empty_bins] = min_indices[
            filled_bins[self._attempt[empty_bins][:, filled_bins].argmin(axis=1)]
        ]
        return shingles[min_indices]

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket per band for each set. Sets must be non-empty. Salting keeps the bands' buckets distinct."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        ).reshape(-1, len(self._edges))
        return (
            mix64(signatures ^ self._salts)
            .reshape(-1, self.bands, self.rows)
            .sum(axis=2)
        )
