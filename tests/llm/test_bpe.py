"""Tests for byte-level BPE against tiktoken and a reference implementation that merges one pair at a time."""

import base64
import hashlib
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.bpe import BytePairCodec
from pitchlake.llm.pre_tokens import PRE_TOKEN_PATTERN
from pitchlake.llm.queries import VOCABULARY_FILE, byte_pair_round_trip
from pitchlake.llm.rank_queue import RankQueue
from pitchlake.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    create_df,
)

EDGE_CASE_CHARS = "ab's 'll  \t\n\r\x1c\x85\xa0 　 19٣.,!é€“中😀\x00"


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_bpe_encode(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [pre_token] if pre_token in ranks else [bytes([byte]) for byte in pre_token]
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_queue_pops_buckets_in_rank_order_across_all_levels():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 64, 300_000, 63]), np.arange(6))
    assert queue.pop()[0] == 63
    queue.push(np.array([0]), np.array([9]))
    popped = [queue.pop() for _ in range(4)]
    assert [(rank, sorted(bucket)) for rank, bucket in popped] == [
        (0, [9]),
        (64, [1, 3]),
        (4096, [2]),
        (299_999, [0]),
    ]
    assert not queue


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=40), min_size=1, max_size=6))
def test_encode_matches_tiktoken_for_whitespace_and_contractions(codec, library, texts):
    assert codec._encode(pa.array(texts)).to_pylist() == [
        library(text) for text in texts
    ]


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_encode_matches_tiktoken_for_every_code_point(codec, library, plane):
    # A contraction stays intact only after a letter, number or whitespace, so token ids reveal each character's class.
    code_points = (
        cp for cp in range(plane << 16, (plane + 1) << 16) if not 0xD800 <= cp < 0xE000
    )
    texts = [f"{chr(cp)}'s" for cp in code_points]
    encoded = codec._encode(pa.array(texts)).to_pylist()
    assert [text for text, ids in zip(texts, encoded) if ids != library(text)] == []


@pytest.mark.parametrize("seed", range(8))
def test_encode_matches_reference_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    merges = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merges, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 60))) for _ in range(60)]
    expected = [reference_bpe_encode(text.encode(), ranks) for text in texts]
    assert BytePairCodec(ranks)._encode(pa.array(texts)).to_pylist() == expected


def test_encode_matches_tiktoken_for_very_long_pre_tokens(codec, library):
    texts = [
        "a" * 100_001,
        "".join(random.Random(1).choices("etaoinshr", k=100_000)),
        " " * 20_000 + "x",
    ]
    assert codec._encode(pa.array(texts)).to_pylist() == [
        library(text) for text in texts
    ]


def test_corpus_round_trip_returns_expected_digests(spark, corpus_dir, library):
    def build_expected_row(doc):
        ids = library(doc.text)
        ids_csv = ",".join(map(str, ids)).encode()
        return (
            doc.doc_id,
            len(ids),
            hashlib.sha256(ids_csv).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )

    docs = read_corpus(spark, corpus_dir, "documents").collect()
    assert sorted(byte_pair_round_trip(spark, corpus_dir).collect()) == sorted(
        map(build_expected_row, docs)
    )


def test_round_trip_preserves_edge_case_rows(codec, odd_docs, no_docs):
    rows = codec.round_trip(odd_docs.withColumnRenamed("lang", "ids")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.decoded == (row.text or "").encode() and bool(row.ids) == bool(row.text)
        for row in rows
    )
    assert_colliding_columns_preserved(rows)
    assert codec.round_trip(no_docs).collect() == []


def test_out_of_vocabulary_ids_decode_to_null(spark, codec, library):
    id_lists = [library("fine <|endoftext|>"), [], None, [1, None], [-1], [10**6]]
    df = create_df(spark, list(enumerate(id_lists)), "id int, ids array<int>")
    decoded = dict(df.select("id", codec.decode("ids")).collect())
    assert [decoded[row_id] for row_id in range(6)] == [
        b"fine <|endoftext|>",
        b"",
        None,
        None,
        None,
        None,
    ]
