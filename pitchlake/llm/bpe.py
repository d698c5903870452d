"""Byte-level BPE encoding and decoding.

Each task splits a batch of texts into pre-tokens and concatenates the distinct ones into one linked list. Every
mergeable adjacent pair is bucketed by rank in a `RankQueue`. Popping the lowest-rank bucket merges all of its pairs
at once and enqueues the new adjacent pairs; stale entries invalidated by another merge are skipped.
Merges never rescan a pre-token, so a million-byte pre-token costs about as much as a million bytes of short ones.
"""

import base64
import os
from collections.abc import Mapping
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, sha2, size

from pitchlake.llm.pre_tokens import pre_tokenize
from pitchlake.llm.rank_queue import RankQueue
from pitchlake.llm.texts import map_slices, with_struct_fields

# Lookup table of the bytes that can start a whitespace character in UTF-8.
IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))

# Pair lookups allocate temporary arrays many times the input size, so they run in batches to limit memory use.
CELLS_PER_BATCH = 2**18


class BytePairCodec:
    """Encodes text to token ids and decodes it back, as column expressions. A token's id is its merge rank.

    There are no special tokens. Null text is encoded as an empty string. Pairs of equal rank merge left to right.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._none = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(self._none)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, merged_ids = zip(*sorted(merges), (np.iinfo(np.int64).max, self._none))
        self._pairs = np.array(pairs, np.int64)
        self._merged = np.array(merged_ids, np.int32)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> Self:
        """Load a file of base64 tokens and their ranks. `folder` defaults to `$TOKENIZER_DIR`."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb"
        ) as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )

    def encode(self, text: Column | str) -> Column:
        """Encode each text in full as an array of token ids."""
        return map_slices(self._encode, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to bytes, or to null if the array is null or has a null or unknown id."""
        return map_slices(self._decode, ids, "binary")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode `text` in one pass, adding the token `ids` and `decoded` bytes as columns."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["ids", "decoded"]
            )

        return with_struct_fields(
            docs,
            map_slices(encode_and_decode, "text", "ids array<int>, decoded binary"),
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        words = _split_at_spaces(texts.cast(pa.string()).fill_null(""))
        distinct_words = words.values.dictionary_encode()
        pre_tokens = pre_tokenize(distinct_words.dictionary)
        distinct_pre_tokens = pre_tokens.values.dictionary_encode()
        pre_token_ids = self._merge(distinct_pre_tokens.dictionary.cast(pa.binary()))
        word_ids = _concat_lists(
            pre_token_ids.take(distinct_pre_tokens.indices), pre_tokens.offsets
        )
        return _concat_lists(word_ids.take(distinct_words.indices), words.offsets)

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self._none))
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], self._none
        )

    def _merge(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each pre-token. A pre-token already in the vocabulary is not split."""
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        offsets, data = _offsets_and_bytes(
            pc.if_else(vocab_ids.is_valid(), b"", pre_tokens)
        )
        # A sentinel cell before each pre-token and after the last prevents merges across pre-token boundaries.
        cells = np.insert(self._byte_ids[data], offsets, self._none)
        boundaries = offsets + np.arange(len(offsets))
        self._merge_in_place(cells)
        cells[boundaries[:-1]] = vocab_ids.fill_null(self._none).to_numpy()
        occupied = np.flatnonzero(cells != self._none)
        return pa.ListArray.from_arrays(
            occupied.searchsorted(boundaries).astype(np.int32), cells[occupied]
        )

    def _merge_in_place(self, cells: np.ndarray) -> None:
        positions = np.arange(len(cells), dtype=np.int32)
        prev_links = positions - 1
        next_links = positions + 1
        pair_ranks = np.full_like(cells, self._none)
        queue = RankQueue(self._none)
        for batch in np.array_split(positions[:-1], len(cells) // CELLS_PER_BATCH + 1):
            pair_ranks[batch] = self._pair_ranks(cells[batch], cells[batch + 1])
            queue.push(pair_ranks[batch], batch)
        while queue:
            rank, queued = queue.pop()
            candidates = np.sort(queued[pair_ranks[queued] == rank])
            left = candidates[
                _select_non_overlapping_pairs(candidates, next_links[candidates])
            ]
            right = next_links[left]
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            merged_ids = np.full(len(left), rank)
            prev_ids = cells[prev_pos]
            adjacent = (prev_pos[1:] == right[:-1]).nonzero()[0]
            prev_pos[adjacent + 1], prev_ids[adjacent + 1] = left[adjacent], rank
            prev_ranks = self._pair_ranks(prev_ids, merged_ids)
            next_ranks = self._pair_ranks(merged_ids, cells[next_pos])

            # If a merge creates a lower-rank pair, that pair must merge first, so requeue the rest of the bucket.
            preempting = (np.minimum(prev_ranks, next_ranks) < rank).nonzero()[0]
            if len(preempting):
                arrays = (left, right, prev_pos, next_pos, prev_ranks, next_ranks)
                left, right, prev_pos, next_pos, prev_ranks, next_ranks = (
                    arr[: preempting[0] + 1] for arr in arrays
                )
                deferred = candidates[candidates > left[-1]]
                queue.push(pair_ranks[deferred], deferred)

            cells[left], cells[right] = rank, self._none
            next_links[left], prev_links[next_pos] = next_pos, left
            pair_ranks[right], pair_ranks[left] = self._none, next_ranks
            pair_ranks[prev_pos] = prev_ranks
            queue.push(
                np.concatenate([prev_ranks, next_ranks]),
                np.concatenate([prev_pos, left]),
            )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add `n_tokens` and hex SHA-256 digests of the comma-joined ids and decoded bytes to `round_trip` output."""
    return encoded.withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def _select_non_overlapping_pairs(
    left: np.ndarray, right: np.ndarray
) -> np.ndarray | slice:
    """Select every other pair, starting with the first, in each run of overlapping pairs such as 'aaaa'."""
    overlaps = left[1:] == right[:-1]
    if not overlaps.any():
        return slice(None)
    index = np.arange(len(left))
    run_start = np.maximum.accumulate(
        np.where(np.concatenate(([False], overlaps)), 0, index)
    )
    return (index - run_start) % 2 == 0


def _split_at_spaces(texts: pa.StringArray) -> pa.ListArray:
    """Split each text before every space that is not followed by whitespace.

    Such a space always starts a pre-token, so the split pattern only needs to run once per distinct part.
    """
    offsets, data = _offsets_and_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        boundaries.searchsorted(offsets).astype(np.int32), parts
    )


def _offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
