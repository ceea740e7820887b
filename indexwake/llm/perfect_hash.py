"""Minimal perfect hashing of 128-bit keys, using about 3.3 bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed
into a smaller array at the next level. A key's slot is its rank: the number of set bits before it.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels packed into ``words``, with their sizes in ``level_bits``."""

    words: np.ndarray
    level_bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash for distinct ``keys``, given as rows of two unsigned 64-bit halves."""
        levels = []
        while len(keys):
            num_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _compute_bit_positions(keys, len(levels), num_bits)
            has_single_key = np.bincount(positions, minlength=num_bits) == 1
            if not has_single_key.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("The keys of a perfect hash must be distinct")
            levels.append(has_single_key)
            keys = keys[~has_single_key[positions]]
        packed = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            packed.view("<u8"), np.array([len(level) for level in levels], "<i8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to another key's slot or to -1."""
        slots = np.full(len(keys), -1)
        unresolved, level_start = np.arange(len(keys)), 0
        for level, num_bits in enumerate(self.level_bits.tolist()):
            positions = level_start + _compute_bit_positions(
                keys[unresolved], level, num_bits
            )
            prefix_bits = self.words[positions >> 6] << (63 - (positions & 63)).astype(
                np.uint64
            )
            is_set = (prefix_bits >> 63).astype(bool)
            ranks = self._set_before[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            slots[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
            level_start = level_start + num_bits
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        counts = np.bitwise_count(self.words).astype(np.int64)
        return np.cumsum(counts) - counts


def _compute_bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (_mix(_mix(keys[:, 0] + level) ^ keys[:, 1]) % num_bits).astype(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
