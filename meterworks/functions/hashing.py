"""Deterministic, hash-based pseudorandom numbers for NumPy arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lots(keys: np.ndarray, seed: int, draw_index: int | np.ndarray) -> np.ndarray:
    """Hash each key to a uniform value in [0, 1), salted with ``seed`` and ``draw_index``.

    If ``draw_index`` is a column vector, the result has one row per draw.
    """
    salt = mix64(mix64(np.array([seed]).astype(np.uint64)) + np.uint64(draw_index))
    return (mix64(keys * GOLDEN_GAMMA + salt) >> 11).view(np.int64) / 2.0**53
