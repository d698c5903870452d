"""Bottom-k MinHash sketches, with candidate filtering and exact Jaccard verification within a bounded tile."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from pitchlake.llm.shingles import (
    hash_shingles,
    build_shingle_set,
    tokenize_on_whitespace,
)

PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SimilarityRule:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts are near duplicates if their sets of `width`-word shingles have a Jaccard similarity of at least
    `similarity`. A sketch retains a set's `sketch_size` smallest values under one hash function. The sketch filters
    are tuned so that a pair exactly at the threshold has a false negative probability of at most `miss_probability`.
    """

    similarity: float = 0.75
    width: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or self.min_shared < 1:
            raise ValueError(
                "the similarity must lie in (0, 1] and be detectable with sketches of this size"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The similarity threshold as an exact fraction."""
        return Fraction(self.similarity).limit_denominator(10_000)

    @cached_property
    def min_shared(self) -> int:
        """The minimum overlap required in a full union sketch: the binomial quantile at `miss_probability`."""
        size, p = self.sketch_size, self.ratio
        cdf = accumulate(
            math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size + 1)
        )
        return next(
            overlap
            for overlap, probability in enumerate(cdf)
            if probability > self.miss_probability
        )

    def sketch(self, text: str) -> tuple[int, np.ndarray]:
        """Return the text's distinct shingle count and its bottom-k sketch."""
        hashes = hash_shingles(tokenize_on_whitespace(text), self.width)
        return len(hashes), hashes[: self.sketch_size].astype(np.int64)

    def plausible_partners(self, tile: pa.Table) -> pa.Table:
        """Return the tile's candidate texts, each with its row index (`slot`) and the slots of its later `partners`.

        A pair is skipped if it is already in one component, belongs to another tile, or shares an `earlier` hash.
        """
        block = tile["block"].to_numpy()
        component = tile["component"].to_numpy()
        is_candidate = np.triu(component[:, None] != component) & (
            _count_pairwise_overlaps(*_factorize_hashes(tile["earlier"]), len(tile))
            == 0
        )
        if tile["low"][0] != tile["high"][0]:
            is_candidate &= block[:, None] != block
        set_sizes = tile["n_shingles"].to_numpy()
        meets_size_ratio = (
            set_sizes[:, None] * self.ratio.denominator
            >= set_sizes * self.ratio.numerator
        )
        is_candidate &= meets_size_ratio & meets_size_ratio.T
        row_indices, codes = _factorize_hashes(tile["sketch"])
        sketch_sizes = np.bincount(row_indices)
        is_candidate &= (
            _count_pairwise_overlaps(row_indices, codes, len(tile)) * self.sketch_size
            >= self.min_shared * sketch_sizes
        )

        padded = np.full((len(tile), self.sketch_size), len(codes), np.int32)
        padded[np.arange(self.sketch_size) < sketch_sizes[:, None]] = codes
        pairs = np.argwhere(is_candidate)
        for start in range(0, len(pairs), PAIR_BATCH_SIZE):
            left, right = pairs[start : start + PAIR_BATCH_SIZE].T
            is_candidate[left, right] = self._estimate_suffices(
                padded[left], padded[right], len(codes)
            )

        slots = np.flatnonzero(
            is_candidate.any(axis=0) | is_candidate.any(axis=1)
        ).astype(np.int32)
        partners = pa.array(
            [np.flatnonzero(is_candidate[slot]).astype(np.int32) for slot in slots],
            pa.list_(pa.int32()),
        )
        columns = {
            name: tile[name].to_numpy()[slots]
            for name in ("anchor", "low", "high", "node", "component")
        }
        return pa.table({**columns, "slot": slots, "partners": partners})

    def _estimate_suffices(
        self, left: np.ndarray, right: np.ndarray, pad_value: int
    ) -> np.ndarray:
        """Return a mask of the sketch pairs whose estimated Jaccard similarity meets the candidate cutoff.

        The smallest values of two sketches form a sketch of the union; the fraction found in both estimates Jaccard.
        """
        merged = np.sort(np.hstack([left, right]))
        is_valid = merged[:, 1:] != pad_value
        is_duplicate = is_valid & (merged[:, 1:] == merged[:, :-1])
        dense_rank = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int32)
        overlap = np.count_nonzero(
            is_duplicate & (dense_rank <= self.sketch_size), axis=1
        )
        return overlap * self.sketch_size >= self.min_shared * np.minimum(
            dense_rank[:, -1], self.sketch_size
        )

    def confirmed_links(self, tile: pa.Table) -> pa.Table:
        """Verify candidates by exact Jaccard and return an edge from each merged component to its smallest reachable id."""
        slots = tile["slot"].to_numpy()
        slot_to_row = np.zeros(slots.max() + 1, int)
        slot_to_row[slots] = np.arange(len(tile))
        component = tile["component"].to_numpy()
        root = component.copy()

        @cache
        def get_shingles(row: int) -> set[bytes]:
            return build_shingle_set(
                tokenize_on_whitespace(tile["text"][row].as_py()), self.width
            )

        for row, partners in enumerate(tile["partners"].to_numpy()):
            candidates = slot_to_row[partners]
            for candidate in candidates[root[candidates] != root[row]].tolist():
                if root[candidate] != root[row] and self._is_link(
                    get_shingles(row), get_shingles(candidate)
                ):
                    root[root == max(root[row], root[candidate])] = min(
                        root[row], root[candidate]
                    )
        is_relabelled = root != component
        return pa.table(
            {"source": component[is_relabelled], "target": root[is_relabelled]}
        )

    def _is_link(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left & right)
        return (
            overlap * self.ratio.denominator
            >= (len(left) + len(right) - overlap) * self.ratio.numerator
        )


def _factorize_hashes(hash_lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the lists and return each hash's row index and its rank among the distinct hashes."""
    hash_lists = hash_lists.combine_chunks()
    hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    return (
        np.repeat(np.arange(len(hash_lists)), np.diff(hash_lists.offsets)),
        np.unique(hashes, return_inverse=True)[1],
    )


def _count_pairwise_overlaps(
    row_indices: np.ndarray, codes: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return a matrix of the number of values shared by each pair of different rows."""
    is_shared = np.bincount(codes) > 1
    incidence = np.zeros((n_rows, is_shared.sum()), np.float32)
    shared_mask = is_shared[codes]
    incidence[
        row_indices[shared_mask], np.cumsum(is_shared)[codes[shared_mask]] - 1
    ] = 1
    return incidence @ incidence.T
