"""Test the containment search against a brute-force comparison of all document-item pairs."""

import random
import re

import pytest

from pitchlake.llm.decontamination import (
    ContainmentRule,
    find_contained_items,
    drop_contaminated,
    flag_contaminated,
)
from pitchlake.llm.queries import benchmark_contamination
from pitchlake.llm.tables import read_corpus
from pitchlake.llm.texts import map_texts, text_key
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    generate_text,
    create_df,
    with_colliding_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlaps(docs, items):
    def extract_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(5))))

    item_shingles = {
        item.item_id: extract_shingles(item.text) for item in items.collect()
    }
    doc_shingles = {doc.doc_id: extract_shingles(doc.text) for doc in docs.collect()}
    containments = {
        (doc, item): len(item_shingles[item] & doc_shingles[doc])
        / len(item_shingles[item])
        for doc in doc_shingles
        for item in item_shingles
    }
    return {
        pair: containment
        for pair, containment in containments.items()
        if containment >= 0.75
    }


def test_corpus_matches_brute_force(spark, corpus_dir):
    docs = read_corpus(spark, corpus_dir, "documents")
    expected = brute_force_overlaps(docs, read_corpus(spark, corpus_dir, "benchmark"))
    rows = benchmark_contamination(spark, corpus_dir).collect()
    assert (
        expected
        and len(rows) == docs.count()
        and sum(row.n_items for row in rows) == len(expected)
    )
    assert {row.doc_id for row in rows if row.contaminated} == {
        doc_id for doc_id, _ in expected
    }
    assert all(
        expected[row.doc_id, row.item_id] == row.containment
        for row in rows
        if row.contaminated
    )


@pytest.mark.parametrize("index_bytes", [2**24, 2**14])
def test_matches_brute_force_across_item_and_document_sizes(spark, index_bytes):
    rng = random.Random(2)
    item_texts = [
        generate_text(size, size) for size in (5, 6, 8, 14, 24, 44, 100, 400, 3000)
    ]
    variants = [
        replace_words(text, rng.randint(0, len(text) // 100), 1)
        for text in item_texts
        for _ in range(8)
    ]
    doc_texts = [
        f"{generate_text(seed, rng.choice([0, 30, 900, 20_000]))} {variant} end"
        for seed, variant in enumerate(variants, 5000)
    ]
    docs = documents(spark, doc_texts)
    items = create_df(spark, list(enumerate(item_texts)), ITEM_SCHEMA)
    matches_df = find_contained_items(docs, items, index_bytes=index_bytes).join(
        docs.select("doc_id", text_key()), "text_key"
    )
    expected = brute_force_overlaps(docs, items)
    assert 40 < len(expected) < len(doc_texts)
    assert {
        (row.doc_id, row.item_id): row.containment for row in matches_df.collect()
    } == expected


def test_benchmark_larger_than_index_is_not_collected_and_corpus_is_scanned_once(
    spark, monkeypatch
):
    item_texts = [generate_text(seed, 40) for seed in range(60)]
    items = create_df(spark, list(enumerate(item_texts)), ITEM_SCHEMA)
    docs = documents(
        spark,
        [f"{generate_text(100 + i)} {text}" for i, text in enumerate(item_texts[:20])]
        + [generate_text(99)],
    )
    read_count = spark.sparkContext.accumulator(0)
    collected = []
    original_collect = type(docs).collect

    def count_read(text):
        read_count.add(1)
        return text

    def collect_spy(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(type(docs), "collect", collect_spy)
    matches_df = find_contained_items(
        docs.withColumn("text", map_texts(count_read, "string")),
        items,
        index_bytes=2**12,
    )
    assert read_count.value == 21 and not any(
        text in str(collected) for text in item_texts
    )
    assert sorted(matches_df.select("item_id", "containment").collect()) == [
        (item_id, 1.0) for item_id in range(20)
    ]


def test_max_signature_load_increases_with_item_size():
    loads = [ContainmentRule().max_load(size) for size in (1, 10, 100, 1000)]
    assert loads == sorted(loads) and loads[1] < 1 < loads[2]


def test_threshold_ties_case_and_punctuation(spark):
    items = [
        (7, "a b c d e f g h"),
        (3, "A, b c d e f g h!"),
        (9, "a b c d e f g h"),
        (4, "yes"),
        (5, ""),
        (6, None),
    ]
    texts = ["x A (b) c\nd e f G x", "x a b c d e f x", "Yes.", "yes it is"]
    flagged_df = flag_contaminated(
        documents(spark, texts), create_df(spark, items, ITEM_SCHEMA)
    ).orderBy("doc_id")
    assert flagged_df.select(
        "contaminated", "n_items", "item_id", "containment"
    ).collect() == [
        (True, 2, 3, 0.75),
        (False, 0, None, 0.0),
        (True, 1, 4, 1.0),
        (True, 1, 4, 1.0),
    ]


def test_finds_items_shorter_than_a_shingle_in_longer_documents(spark):
    phrases = ["alpha", "beta gamma", "delta epsilon zeta", "eta theta iota kappa"]
    contaminated_texts = [
        f"{generate_text(seed, 3000)} {phrase.title()}, {generate_text(seed + 10)}"
        for seed, phrase in enumerate(phrases)
    ]
    docs = documents(
        spark,
        [
            *contaminated_texts,
            "alphabet gamma beta delta epsilon and zeta",
            "eta theta iota",
        ],
    )
    flagged_df = flag_contaminated(
        docs, create_df(spark, list(enumerate(phrases)), ITEM_SCHEMA)
    ).orderBy("doc_id")
    assert (
        flagged_df.select("item_id", "containment").collect()
        == [(item_id, 1.0) for item_id in range(4)] + [(None, 0.0)] * 2
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    items = with_colliding_columns(
        create_df(
            spark, [(None, generate_text(4, 20)), (1, LONG_TEXT[-200:])], ITEM_SCHEMA
        )
    )
    rows = flag_contaminated(odd_docs, items).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert sorted(
        (row.doc_id, row.item_id or 0) for row in rows if row.contaminated
    ) == [(4, 0), (4, 0), (7, 1)]
    clean_rows = drop_contaminated(odd_docs, items).collect()
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 3
    assert_colliding_columns_preserved(rows + clean_rows)
    assert drop_contaminated(odd_docs, items.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert flag_contaminated(no_docs, items).collect() == []
