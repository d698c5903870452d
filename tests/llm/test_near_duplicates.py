"""Test near-duplicate grouping against a brute-force pairwise comparison in SQL."""

import random
from collections import Counter

import duckdb
import pytest

from pitchlake.llm import near_duplicates
from pitchlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pitchlake.llm.queries import near_duplicate_documents
from pitchlake.llm.sketches import SimilarityRule
from pitchlake.llm.sql import NEAR_DUPLICATE_DOCUMENTS
from pitchlake.llm.tables import read_corpus
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    generate_text,
)
from tests.support.compare import assert_same_rows


def brute_force_near_duplicates(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(NEAR_DUPLICATE_DOCUMENTS).to_arrow_table().to_pylist()


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_corpus_matches_brute_force(spark, corpus_dir):
    expected = brute_force_near_duplicates(read_corpus(spark, corpus_dir, "documents"))
    assert_same_rows(near_duplicate_documents(spark, corpus_dir), expected)


def test_threshold_transitivity_case_and_short_texts(spark):
    texts_and_groups = [
        (numbered_words("a", 0, 404), 0),
        (numbered_words("a", 0, 304), 0),
        (numbered_words("b", 0, 404), 2),
        (numbered_words("b", 0, 303), 3),
        *((numbered_words("c", start, start + 104), 4) for start in range(0, 100, 10)),
        ("Short\tTEXT ", 14),
        ("short text", 14),
        ("short\xa0text", 16),
        ("É", 17),
        ("é", 18),
        (numbered_words("d", 0, 8), 19),
        (numbered_words("d", 0, 7), 19),
    ]
    texts, groups = zip(*texts_and_groups)
    rows = (
        find_near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [(row.component_id, row.kept) for row in rows] == [
        (group, group == doc_id) for doc_id, group in enumerate(groups)
    ]
    assert [rows[doc_id].n_shingles for doc_id in (0, 1, 14, 20)] == [400, 300, 1, 3]


@pytest.mark.parametrize("block_size", [8, 256])
def test_clusters_near_threshold_match_brute_force_across_block_sizes(
    spark, block_size
):
    rng = random.Random(1)
    texts = [
        replace_words(generate_text(base_seed, 120), rng.randint(1, 6), seed)
        for base_seed in (1, 2)
        for seed in range(70)
    ]
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + seed, rng.randint(8, 40))}"
        for seed in range(70)
    ]
    texts += [
        replace_words(text, 2, 500 + seed)
        for seed, text in enumerate(rng.sample(texts, 40))
    ] + [texts[0]] * 30
    docs = documents(spark, rng.sample(texts, len(texts)))
    expected = brute_force_near_duplicates(docs)
    assert 20 < sum(row["kept"] for row in expected) < 200
    assert_same_rows(
        find_near_duplicate_groups(docs, block_size=block_size).drop("text_key"),
        expected,
    )


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    tile_row_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    docs = documents(
        spark, [replace_words(generate_text(1, 200), 1, seed) for seed in range(2000)]
    )
    assert find_near_duplicate_groups(docs, block_size=32).filter("kept").count() == 1
    assert sum(tile_row_counts) <= 2 * 2000


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    groups = find_near_duplicate_groups(odd_docs).drop("text_key").collect()
    assert Counter(
        (row.doc_id, row.component_id, row.kept) for row in groups
    ) == Counter((doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 4, 4, None, None, 7))
    assert sorted(row.n_shingles for row in groups)[:-1] == [0, 0, 0, 0, 56, 56, 56, 56]
    deduplicated_rows = drop_near_duplicates(odd_docs).collect()
    assert Counter(deduplicated_rows) == Counter(set(odd_docs.collect()))
    assert_colliding_columns_preserved(deduplicated_rows)
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_rejects_similarity_threshold_too_low_for_sketch():
    with pytest.raises(ValueError):
        SimilarityRule(similarity=0.1)
