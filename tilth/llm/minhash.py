"""Word shingling, one-permutation MinHash signatures and LSH banding.

Each shingle is hashed once. The hash range is split into bins, and the signature holds the minimum
hash of each bin (Li, Owen and Zhang, 2012). An empty bin copies the value of a non-empty bin, found
through its own probe sequence (Shrivastava's optimal densification, 2017).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from tilth.llm.batches import mix64


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH settings. Texts match if their shingle Jaccard similarity reaches ``percent``.

    Each band has ``band_bins`` bins. The number of bands is chosen so that a pair exactly at the
    threshold shares no bucket with a probability of at most ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_bins: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent < 100:
            raise ValueError("the similarity must be a percent from 1 to 99")

    @cached_property
    def n_bands(self) -> int:
        """The number of LSH bands, which is also the number of buckets per text."""
        band_match_probability = (self.percent / 100) ** self.band_bins
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_probability))

    @cached_property
    def _bin_starts(self) -> np.ndarray:
        n_bins = self.n_bands * self.band_bins
        return np.array(
            [2**64 * bin_index // n_bins for bin_index in range(n_bins)], np.uint64
        )

    def holds(self, intersection_size, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts numbers, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a UTF-8 text.

        Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
        ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        shingles = word_hashes[: len(words) - width + 1].copy()
        for offset in range(1, width):
            shingles = mix64(shingles) ^ word_hashes[offset : offset + len(shingles)]
        shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        return shingles[is_first]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute a densified MinHash signature for each shingle set. Sets must be non-empty."""
        n_bins = len(self._bin_starts)
        min_hashes = np.empty((len(shingle_sets), n_bins), np.uint64)
        bin_offsets = np.empty((len(shingle_sets), n_bins + 1), np.int64)
        for row, shingles in enumerate(shingle_sets):
            starts = shingles.searchsorted(self._bin_starts)
            bin_offsets[row, :-1], bin_offsets[row, -1] = starts, len(shingles)
            min_hashes[row] = shingles.take(starts, mode="clip")
        is_filled = np.diff(bin_offsets) > 0
        rows, empty_bins = np.nonzero(~is_filled)
        probes = np.arange(n_bins, dtype=np.uint64)
        while len(rows):
            probes += n_bins
            source_bins = (mix64(probes) % n_bins).astype(np.int64)[empty_bins]
            found = is_filled[rows, source_bins]
            min_hashes[rows[found], empty_bins[found]] = min_hashes[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket. Each band has its own buckets."""
        bands = signatures.reshape(len(signatures), self.n_bands, self.band_bins)
        buckets = np.arange(1, self.n_bands + 1, dtype=np.uint64)
        for bin_index in range(self.band_bins):
            buckets = mix64(buckets) ^ bands[:, :, bin_index]
        return mix64(buckets).view(np.int64)
