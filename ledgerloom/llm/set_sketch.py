"""SetSketch (Ertl, 2021): a compact sketch for estimating set cardinality and similarity.

For each register, every element is hashed to an exponentially distributed value. The register
stores only the minimum, quantized on a log scale with base `BASE`. The element-wise maximum of two
sketches is the sketch of their union, and the fraction of matching registers approximates their
Jaccard similarity.
"""

import numpy as np

from ledgerloom.llm.arrays import mix64

NUM_REGISTERS = 160
BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = 65535

_MULTIPLIERS = mix64(np.arange(NUM_REGISTERS, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_ELEMENT_BATCH_SIZE = 512
_SIMILARITY_GRID = np.linspace(0, 1, 101)[:, None]


def build_sketch(elements: np.ndarray) -> np.ndarray:
    """Build the sketch registers for a set of 64-bit hashes. An empty set yields all zeros."""
    if len(elements) == 0:
        return np.zeros(NUM_REGISTERS, np.uint16)
    seeds = (elements >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    min_hashes = np.full(NUM_REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(seeds), _ELEMENT_BATCH_SIZE):
        hashes = seeds[start : start + _ELEMENT_BATCH_SIZE] * _MULTIPLIERS
        np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
    # The uniform-to-exponential transform is monotonic, so apply it only to the minimums.
    values = -np.log1p(min_hashes * -(2.0**-32)) / _RATE
    return (
        (1 - np.log(values) / np.log(BASE))
        .clip(0, _MAX_REGISTER_VALUE)
        .astype(np.uint16)
    )


def union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


def estimate_cardinality(registers: np.ndarray) -> float:
    """Estimate the cardinality of a set from its sketch."""
    return (
        NUM_REGISTERS
        * (1 - 1 / BASE)
        / (_RATE * np.log(BASE) * (1 / BASE**registers).sum())
    )


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of sketch pairs with known cardinalities.

    Accounts for which side has the higher register, which is more precise than using only the
    fraction of matching registers.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._above = (left > right).sum(axis=1)
        self._below = (left < right).sum(axis=1)
        self._left_share = left_size / (left_size + right_size)
        self._highest = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of each pair at the given similarity."""
        left = self._left_share
        right = 1 - self._left_share
        p_above = _higher_register_probability(left - right * similarity)
        p_below = _higher_register_probability(right - left * similarity)
        outcomes = zip(
            (self._above, self._below, NUM_REGISTERS - self._above - self._below),
            (p_above, p_below, 1 - p_above - p_below),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity of each pair, to within 0.01."""
        best_index = self.log_at(_SIMILARITY_GRID * self._highest).argmax(axis=0)
        return _SIMILARITY_GRID[best_index, 0] * self._highest


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set has the higher register), given the fraction of the union exclusive to it."""
    return -np.log1p(-exclusive_fraction * (1 - 1 / BASE)) / np.log(BASE)
