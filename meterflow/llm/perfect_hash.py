"""A minimal perfect hash over 64-bit keys, built and queried in bulk with numpy.

Level by level, every remaining key is hashed into a bit array 1.5 times as
long as the number of keys. A key alone in its position is settled there; the
others go on to the next level. A key's slot is the number of settled
positions before its own, so n keys get the slots 0 to n - 1 at about three
bits a key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROOM = 1.5


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash that maps distinct keys to distinct values."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """``levels``: the settled positions of each level, sorted; ``sizes``: the levels' lengths."""

    sizes: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        sizes, levels, left = [], [], keys.astype(np.uint64)
        while len(left):
            size = max(2, int(_ROOM * len(left)))
            at = (mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size)[at] == 1
            sizes.append(size)
            levels.append(np.sort(at[alone]))
            left = left[~alone]
        return cls(np.array(sizes, np.int64), levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key. A key that was not in the set gets -1 or any slot."""
        keys = keys.astype(np.uint64)
        out = np.full(len(keys), -1, np.int64)
        open_, base = np.arange(len(keys)), 0
        for i, (size, settled) in enumerate(zip(self.sizes, self.levels, strict=True)):
            if not len(open_):
                break
            at = (mixed(keys[open_], i) % np.uint64(size)).astype(np.int64)
            rank = np.searchsorted(settled, at)
            hit = (rank < len(settled)) & (settled[np.minimum(rank, len(settled) - 1)] == at) if len(settled) else np.zeros(len(at), bool)
            out[open_[hit]] = base + rank[hit]
            open_, base = open_[~hit], base + len(settled)
        return out
