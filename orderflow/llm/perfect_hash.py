"""A minimal perfect hash: gives each of n known keys its own number from 0 to n - 1.

Keys that share a slot with no other key set that slot's bit and are done; the others go on to a
smaller level. A key's number is how many bits are set before its own. The hash takes about three
bits per key and does not hold the keys: a key it was not built from gets any number or -1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderflow.llm.text_kernels import mix

_ODD = 0x9E3779B97F4A7C15


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64(level * _ODD % 2**64)
    return (mix(keys[:, 0] ^ mix(keys[:, 1] + seed)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``sizes`` has the slots of each level, ``bits`` those of all levels in words of 64."""

    sizes: np.ndarray
    bits: np.ndarray

    def __post_init__(self):
        self.before = np.cumsum(np.append(0, np.bitwise_count(self.bits)), dtype=np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> tuple[PerfectHash, np.ndarray]:
        """The hash of ``keys``, distinct rows of two 64-bit numbers, and the keys' order by number."""
        sizes, bits, order = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        left = np.arange(len(keys))
        while len(left):
            size = 64 * (1 + len(left) // 40)
            slots = _slots(keys[left], len(sizes), size)
            alone = np.bincount(slots, minlength=size)[slots] == 1
            taken = np.zeros(size, bool)
            taken[slots[alone]] = True
            bits.append(np.packbits(taken, bitorder="little").view(np.uint64))
            order.append(left[alone][np.argsort(slots[alone])])
            sizes.append(size)
            left = left[~alone]
        return cls(np.array(sizes, np.int64), np.concatenate(bits)), np.concatenate(order)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for some of those that the hash was not built from."""
        numbers = np.full(len(keys), -1, np.int64)
        left, first = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slots = _slots(keys[left], level, size)
            word, bit = first + (slots >> 6), (slots & 63).astype(np.uint64)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            lower = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            numbers[left[hit]] = (self.before[word] + np.bitwise_count(lower))[hit]
            left, first = left[~hit], first + size // 64
        return numbers
