"""A priority queue over a fixed range of ranks, with a per-operation cost independent of queue size."""

import numpy as np

WORD_BITS = 64


class RankQueue:
    """A bucket queue with one bucket of positions per rank below `limit`, indexed by a hierarchical bitmap.

    The lowest level has one bit per non-empty bucket, and each level above has one bit per non-zero word below it.
    Finding the minimum rank therefore takes one find-first-set per level: three steps for up to 262,144 ranks.
    """

    def __init__(self, limit: int):
        self._limit = limit
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (limit // WORD_BITS + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) - 1) // WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks at or above the limit are ignored."""
        order = (ranks < self._limit).nonzero()[0]
        if not len(order):
            return
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], len(ranks)]):
            index = int(ranks[start])
            self._buckets.setdefault(index, []).append(positions[start:end])
            for level in self._levels:
                index, bit = divmod(index, WORD_BITS)
                level[index] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the non-empty bucket with the lowest rank, and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))
