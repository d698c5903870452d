"""A hash-prefix forest (Bawa et al., 2005, "LSH Forest") over one shard of vectors, for inner-product search."""

from collections.abc import Iterator

import numpy as np

HASH_BITS = 32
QUERY_BATCH_SIZE = 1024


class PrefixForest:
    """An LSH forest whose trees are sorted arrays of random-hyperplane hashes, so each prefix is a contiguous range.

    An extra dimension gives all vectors the same norm, which reduces maximum inner product search to angular search
    (Neyshabur and Srebro, 2015). The trees are concatenated into one array, with each hash prefixed by its tree index.
    """

    def __init__(self, vectors: np.ndarray, trees: int):
        self._size = len(vectors)
        self._planes = np.random.default_rng(0).standard_normal(
            (trees, vectors.shape[1] + 1, HASH_BITS), np.float32
        )
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        self._strings = self._hash(scaled, np.sqrt(squared_norms.max() - squared_norms))
        order = self._strings.argsort(axis=0)
        self._sorted = np.take_along_axis(self._strings, order, axis=0).T.ravel()
        self._rows = order.T.ravel().astype(np.int32)

    def candidates(self, queries: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield each query's candidate row indices, at the greatest prefix depth that covers `budget` entries."""
        for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
            starts, ends = self._ascend(
                self._hash_queries(
                    queries[batch_start : batch_start + QUERY_BATCH_SIZE]
                ),
                budget,
            )
            for ranges in map(zip, starts.tolist(), ends.tolist()):
                is_candidate = np.zeros(self._size, bool)
                is_candidate[
                    np.concatenate([self._rows[start:end] for start, end in ranges])
                ] = True
                yield np.flatnonzero(is_candidate)

    def budgets_to_reach(
        self, query: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the minimum budget at which each row becomes a candidate for the query."""
        hashes = self._hash_queries(query[None])
        match_depths = _common_prefix_length(hashes, self._strings[row_indices]).max(
            axis=1
        )
        starts, ends = self._ranges(hashes, np.minimum(match_depths + 1, HASH_BITS))
        return np.where(match_depths < HASH_BITS, (ends - starts).sum(axis=1), 0) + 1

    def _ascend(self, hashes: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
        """Locate each query in every tree, then shorten the prefix across all trees in lockstep.

        Each step moves to the longest prefix shared with an entry adjacent to the current ranges. The first step
        therefore finds the longest match in the forest, and depths that add no entries are skipped.
        """
        starts = self._sorted.searchsorted(hashes)
        ends = starts.copy()
        active = np.arange(len(hashes))
        while len(active):
            adjacent = np.stack([starts[active] - 1, ends[active]])
            prefix_lengths = _common_prefix_length(
                hashes[active], self._sorted.take(adjacent, mode="clip")
            )
            depths = np.where(
                (adjacent >= 0) & (adjacent < len(self._sorted)), prefix_lengths, 0
            ).max(axis=(0, 2))
            starts[active], ends[active] = self._ranges(hashes[active], depths)
            active = active[
                (depths > 0) & ((ends[active] - starts[active]).sum(axis=1) < budget)
            ]
        return starts, ends

    def _ranges(
        self, hashes: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        suffix_bits = HASH_BITS - depths[:, None]
        prefixes = hashes >> suffix_bits
        return self._sorted.searchsorted(
            prefixes << suffix_bits
        ), self._sorted.searchsorted((prefixes + 1) << suffix_bits)

    def _hash_queries(self, queries: np.ndarray) -> np.ndarray:
        return self._hash(
            queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros(len(queries))
        )

    def _hash(self, vectors: np.ndarray, extra_component: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([vectors, extra_component]).astype(np.float32)
        hashes = np.hstack(
            [
                np.packbits(augmented @ planes > 0, axis=1).view(">u4")
                for planes in self._planes
            ]
        )
        return np.arange(len(self._planes)) << HASH_BITS | hashes


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of two hashes in bits, or 0 if they belong to different trees."""
    return np.maximum(0, HASH_BITS - np.frexp(left ^ right)[1].astype(np.int64))
