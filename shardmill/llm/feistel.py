"""A keyed permutation of an integer range of any size, computed independently for each index.

A Feistel network permutes all integers of a given even bit width. Cycle walking (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002) reapplies it until the result is in range, which takes fewer
than four steps on average. No lookup table is stored, so memory use does not depend on the size of the range.
"""

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``, determined by ``seed``."""

    def __init__(self, size: int, seed: int):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._mask = (1 << self._half_bits) - 1
        self._keys = np.frombuffer(
            hashlib.sha512(str(seed).encode()).digest(), dtype="<u8"
        )

    def forward(self, indices: ArrayLike) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._encipher)

    def backward(self, positions: ArrayLike) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._decipher)

    def of(self, indices: Column) -> Column:
        """Apply ``forward`` to a column, which must not contain nulls."""

        @arrow_udf("long")
        def permute(batch: pa.Array) -> pa.Array:
            return pa.array(self.forward(batch.to_numpy()))

        return permute(indices)

    def _walk(
        self, indices: ArrayLike, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(indices, dtype=np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys:
            left, right = right, left ^ self._scramble(right, key)
        return left << self._half_bits | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ self._scramble(left, key), left
        return left << self._half_bits | right

    def _scramble(self, half_block: np.ndarray, key: np.uint64) -> np.ndarray:
        """Apply the round function: a keyed SplitMix64 finalizer truncated to the half-block width."""
        mixed = half_block + key
        mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
        mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
        return (mixed ^ mixed >> 31) & self._mask
