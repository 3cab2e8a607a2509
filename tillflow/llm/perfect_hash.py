"""Minimal perfect hashing: numbers n known keys from 0 to n - 1 in a few bits a key."""

from __future__ import annotations

import numpy as np


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit hashes, other ones at each level."""
    h = keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
    return h ^ h >> np.uint64(31)


class PerfectHash:
    """Keys go to places of a bit string; those alone in their place are settled, the others go on to the next level.

    A key's number is the count of settled places before its own.  Keys that it
    wasn't built for get any number or -1, so callers compare the key kept there.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.bitwise_count(words).astype(np.int64) for words in levels]
        before = np.concatenate([[0], np.cumsum(np.concatenate([*counts, []]))]).astype(np.int64)
        starts = np.cumsum([0, *map(len, levels)])
        self.before = [before[a:b] for a, b in zip(starts, starts[1:])]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct unsigned 64-bit keys."""
        levels: list[np.ndarray] = []
        left = np.asarray(keys, np.uint64)
        while len(left):
            words = -(-2 * len(left) // 64)
            place = (mixed(left, len(levels)) % np.uint64(64 * words)).astype(np.int64)
            alone = np.bincount(place, minlength=64 * words) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[place]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            place = mixed(keys[left], level) % np.uint64(64 * len(words))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            settled = words[word] >> bit & np.uint64(1) == 1
            lower = words[word] & (np.uint64(1) << bit) - np.uint64(1)
            numbers[left[settled]] = (before[word] + np.bitwise_count(lower))[settled]
            left = left[~settled]
        return numbers

    def to_bytes(self) -> bytes:
        return np.array([len(self.levels), *map(len, self.levels)], "<u8").tobytes() + b"".join(x.tobytes() for x in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        words = np.frombuffer(data, "<u8")
        sizes = words[1 : 1 + int(words[0])].astype(np.int64)
        return cls(np.split(words[1 + len(sizes) :], np.cumsum(sizes)[:-1]) if len(sizes) else [])
