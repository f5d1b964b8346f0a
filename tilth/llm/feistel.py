"""A keyed pseudorandom permutation of ``range(size)``, computed independently for each index."""

import hashlib
from collections.abc import Callable

import numpy as np

from tilth.llm.batches import mix64

_ROUNDS = 8


class Permutation:
    """A Feistel network over the smallest even bit width that can represent ``size`` values.

    Out-of-range results are passed through the network again until they are in range. This
    cycle-walking keeps the mapping bijective and takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(1, -(-(size - 1).bit_length() // 2))
        self._half_mask = np.uint64(2**self._half_bits - 1)
        digest = hashlib.blake2b(key.encode(), digest_size=8 * _ROUNDS).digest()
        self._round_keys = np.frombuffer(digest, "<u8")

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in self._round_keys:
            left, right = right, left ^ (mix64(right ^ key) & self._half_mask)
        return left << self._half_bits | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in self._round_keys[::-1]:
            left, right = right ^ (mix64(left ^ key) & self._half_mask), left
        return left << self._half_bits | right

    def _walk(
        self, indices: np.ndarray, cipher_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(
                f"the permutation holds the numbers from 0 to {self._size - 1}"
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher_fn(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._decrypt)
