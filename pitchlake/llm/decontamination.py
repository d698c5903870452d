"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item has a very low Jaccard similarity with a long document that contains it, so no single signature length
suits all pairs. As in LSH Ensemble (Zhu et al., 2016), items and documents are partitioned by set size, and each pair
of partitions uses the shortest signature that still detects a contained item. Signatures use one-permutation hashing
(Li et al., 2012): the hash range is split into equal bins and each keeps its minimum, so one pass over a text yields
every signature length. Item-document pairs whose signatures match in any bin are verified on the exact shingles.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from pitchlake.functions.columns import alias_columns
from pitchlake.llm.shingles import (
    tokenize_without_punctuation,
    hash_shingles,
    build_shingle_set,
)
from pitchlake.llm.texts import (
    map_slices,
    map_texts,
    unused_column_name,
    text_key,
    with_struct_fields,
    join_text_results,
)
from pitchlake.operators.joins import anti_join, lookup_join
from pitchlake.sources.scratch import ScratchTables

PARTITION_KEY = ["width", "size_class"]
ITEM_SIGNATURE = "width int, size_class int, hashes array<long>, lead_bits array<int>"
DOCUMENT_SIGNATURE = (
    "array<struct<width: int, size_class: int, hash: long, span_bits: int>>"
)

FILTER_CELLS_PER_HASH = 4
FILTER_SHIFTS = np.array([46, 52, 58], np.uint64).reshape(-1, 1)


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least a fraction `share` of the item's distinct `width`-word shingles.

    `miss_probability` is the approximate false negative rate for an item exactly at that threshold.
    """

    share: float = 0.75
    width: int = 5
    miss_probability: float = 1e-9

    def __post_init__(self):
        if not 0 < self.share <= 1:
            raise ValueError("the share must lie in (0, 1]")

    def needed(self, item_size: int) -> int:
        """Return the minimum number of shingles a document must share with an item of this size."""
        return math.ceil(Fraction(self.share).limit_denominator(10_000) * item_size)

    def max_load(self, item_size: int) -> float:
        """Return the maximum shingles per bin at which some required shingle is still likely to be its bin's minimum."""
        loads = 2.0 ** np.arange(-40, 20, 0.25)
        miss_rates = 1 + np.expm1(-loads) / loads
        return float(
            loads[
                miss_rates <= self.miss_probability ** (1 / self.needed(item_size))
            ].max(initial=loads[0])
        )


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    index_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return `text_key`, `item_id` and `containment` for each distinct document text and each item it contains.

    Case and ASCII punctuation are ignored. An item shorter than a shingle matches wherever its words appear
    consecutively; one that is null or has no words never matches. Items are deduplicated by text, keeping the smallest id.

    Items and documents both stay distributed, and the documents are scanned once. A Bloom filter of the item hashes,
    capped at `index_bytes`, prunes most clean documents before the joins. Its size does not affect the result.
    """
    item_texts = (
        items.filter("text IS NOT NULL")
        .groupBy("text")
        .agg(*alias_columns(item_id="min(item_id)"))
    )
    signatures = with_struct_fields(
        item_texts, map_texts(partial(_compute_item_signature, rule), ITEM_SIGNATURE)
    ).filter("width > 0")
    with ScratchTables(docs.sparkSession) as scratch:
        unique_items = scratch.store(
            signatures.withColumn("item", monotonically_increasing_id())
        )
        explode_expr = "inline(arrays_zip(hashes, lead_bits)) AS (hash, lead_bits)"
        postings = unique_items.selectExpr("item", *PARTITION_KEY, explode_expr)
        size_aggs = alias_columns(
            smallest="min(size(hashes))",
            largest="max(size(hashes))",
            total="sum(size(hashes))",
        )
        partitions = unique_items.groupBy(*PARTITION_KEY).agg(*size_aggs).collect()
        num_cells = min(
            FILTER_CELLS_PER_HASH * sum(row.total for row in partitions),
            index_bytes // 8,
        )
        signer = _DocumentSigner(
            [row[:4] for row in partitions],
            _build_bloom_filter(postings, max(num_cells, 1)),
            rule,
        )

        doc_signatures = docs.select(
            "text", map_texts(signer.sign, DOCUMENT_SIGNATURE).alias("signature")
        )
        candidate_docs = doc_signatures.filter("size(signature) > 0").select(
            "*", text_key()
        )
        candidate_docs = scratch.store(candidate_docs.dropDuplicates(["text_key"]))
        hash_matches = candidate_docs.select("text_key", inline("signature")).join(
            postings, [*PARTITION_KEY, "hash"]
        )
        candidates = (
            hash_matches.filter("lead_bits > span_bits")
            .select("text_key", "item")
            .distinct()
        )

        with_items = lookup_join(
            candidates,
            unique_items.select("item", "item_id", *alias_columns(item_text="text")),
            ["item"],
        )
        pairs = lookup_join(
            with_items, candidate_docs.select("text_key", "text"), ["text_key"]
        )
        containment = map_slices(
            partial(_compute_containment, rule), struct("text", "item_text"), "double"
        )
        scored_pairs = pairs.select(
            "text_key", "item_id", containment.alias("containment")
        )
        return scratch.result(scored_pairs.filter("containment IS NOT NULL"))


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Add a `contaminated` flag, the number of `find_contained_items` matches (`n_items`) and the best match.

    `item_id` and `containment` describe the item with the highest containment, with ties broken by smallest id. They
    are null and 0 for a clean document. Null and empty texts are always clean.
    """
    matches_by_text = find_contained_items(docs, items, rule).groupBy("text_key")
    best_item = "min(struct(-containment, item_id IS NULL, item_id)).item_id"
    aggs = alias_columns(
        contaminated="true",
        n_items="count(*)",
        item_id=best_item,
        containment="max(containment)",
    )
    defaults = {"contaminated": False, "n_items": 0, "containment": 0.0}
    flagged = join_text_results(docs, matches_by_text.agg(*aggs))
    return flagged.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop documents that contain any benchmark item, leaving the rest unchanged."""
    temp_col = unused_column_name(docs)
    contaminated_keys = (
        find_contained_items(docs, items, rule).select("text_key").distinct()
    )
    return anti_join(
        docs.withColumn(temp_col, text_key()), contaminated_keys, {temp_col: "text_key"}
    ).drop(temp_col)


def _xor_adjacent_hashes(hashes: np.ndarray) -> np.ndarray:
    """XOR each hash with its predecessor. The hashes must be sorted in ascending order.

    With bins that span 2**n values, a hash is the minimum of its bin if its result is at least 2**n.
    """
    return np.concatenate(([~np.uint64(0)], hashes[1:] ^ hashes[:-1]))


def _compute_item_signature(
    rule: ContainmentRule, text: str
) -> tuple[int, int, np.ndarray, list[int]]:
    """Return the item's partition key, plus the hashes and adjacent-XOR bit lengths that give every signature length."""
    words = tokenize_without_punctuation(text)
    hashes = hash_shingles(words, rule.width)
    lead_bits = [xor.bit_length() for xor in _xor_adjacent_hashes(hashes).tolist()]
    return (
        min(len(words), rule.width),
        len(hashes).bit_length(),
        hashes.view(np.int64),
        lead_bits,
    )


def _build_bloom_filter(postings: DataFrame, num_cells: int) -> np.ndarray:
    """Build a blocked Bloom filter of 64-bit cells. Each hash sets a few bits in one cell; see `_might_contain`."""
    mask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in FILTER_SHIFTS.flat
    )
    cells = (
        postings.groupBy(*alias_columns(cell=f"pmod(hash, {num_cells})"))
        .agg(*alias_columns(bits=f"bit_or({mask})"))
        .toArrow()
    )
    bloom = np.zeros(num_cells, np.uint64)
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return bloom


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(np.uint64(1) << (hashes >> FILTER_SHIFTS & 63))
    return bloom[hashes.view(np.int64) % len(bloom)] & masks == masks


class _SizePartition:
    """Determines signature lengths for items whose sizes are within a factor of two of each other."""

    def __init__(
        self, size_class: int, smallest: int, largest: int, rule: ContainmentRule
    ):
        self.size_class = size_class
        self.needed = rule.needed(smallest)
        self._largest = largest
        self._max_load = rule.max_load(smallest)

    def span_bits(self, document_size: int) -> int:
        """Return n such that each bin spans 2**n hash values for a document of this size."""
        document_bound = 1 << (document_size - 1).bit_length()
        num_bins = math.ceil((document_bound + self._largest) / self._max_load)
        return max(0, 64 - num_bins.bit_length())


class _DocumentSigner:
    """Computes document signatures for each item partition, given as (width, size class, min size, max size)."""

    def __init__(
        self,
        partitions: Sequence[tuple[int, int, int, int]],
        bloom: np.ndarray,
        rule: ContainmentRule,
    ):
        self._bloom = bloom
        self._by_width = defaultdict(list)
        for width, *sizes in partitions:
            self._by_width[width].append(_SizePartition(*sizes, rule))

    def sign(self, text: str) -> list[tuple[int, int, int, int]]:
        """Return the bin minima that pass the Bloom filter, for each partition with enough hits for a possible match."""
        words = tokenize_without_punctuation(text)
        signature = []
        for width, partitions in self._by_width.items():
            hashes = hash_shingles(words, width)
            hits = np.flatnonzero(_might_contain(self._bloom, hashes))
            for partition in partitions:
                if len(hits) >= partition.needed:
                    span_bits = partition.span_bits(len(hashes))
                    minima = hashes[hits][
                        _xor_adjacent_hashes(hashes)[hits] >= 1 << span_bits
                    ].view(np.int64)
                    signature += [
                        (width, partition.size_class, value, span_bits)
                        for value in minima.tolist()
                    ]
        return signature


def _compute_containment(rule: ContainmentRule, pairs: pa.Array) -> pa.Array:
    """Return the exact fraction of `item_text` shingles found in `text` for each pair, or null if below the threshold."""

    @lru_cache(rule.width)
    def get_doc_shingles(text: str, width: int) -> set[bytes]:
        return build_shingle_set(tokenize_without_punctuation(text), width)

    def score_pair(text: str, item_text: str) -> float | None:
        words = tokenize_without_punctuation(item_text)
        item_shingles = build_shingle_set(words, rule.width)
        overlap = len(
            item_shingles & get_doc_shingles(text, min(len(words), rule.width))
        )
        return (
            overlap / len(item_shingles)
            if overlap >= rule.needed(len(item_shingles))
            else None
        )

    return pa.array([score_pair(**pair) for pair in pairs.to_pylist()], pa.float64())
