"""A keyed permutation of the integers in [0, size) that needs no lookup table or sort."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from rentlake.llm.arrays import splitmix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the smallest even bit width that can represent every integer below `size`.

    Out-of-range results are passed through the network again until they are in range (cycle-walking; Black and
    Rogaway, 2002). More than a quarter of all values are in range, so this takes fewer than four steps on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._encipher)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._decipher)

    def _walk(self, values: np.ndarray, cipher_fn: Callable) -> np.ndarray:
        if ((values < 0) | (values >= self.size)).any():
            raise ValueError(f"Expected numbers from 0 to {self.size - 1}.")
        half_bits = np.uint64(((self.size - 1).bit_length() + 1) // 2)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        permuted = values.astype(np.uint64)
        pending = np.arange(len(values))
        while len(pending):
            left, right = cipher_fn(
                permuted[pending] >> half_bits, permuted[pending] & mask, mask
            )
            permuted[pending] = left << half_bits | right
            pending = pending[permuted[pending] >= self.size]
        return permuted.astype(np.int64)

    def _encipher(
        self, left: np.ndarray, right: np.ndarray, mask: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        for round_key in self._round_keys():
            left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
        return left, right

    def _decipher(
        self, left: np.ndarray, right: np.ndarray, mask: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        for round_key in self._round_keys()[::-1]:
            left, right = right ^ (splitmix64(left ^ round_key) & mask), left
        return left, right

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )
