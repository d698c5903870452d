"""Test language identification on held-out texts."""

import zlib

import pytest
from pyspark.sql.functions import lit

from pitchlake.llm.language import (
    drop_unidentified,
    fit_language_dictionaries,
    identify_languages,
)
from pitchlake.llm.queries import document_languages
from pitchlake.llm.tables import read_corpus
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    create_df,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(seed, 100, language), language, "web")
        for language in SYLLABLES
        for seed in range(100, 140)
    ]
    return create_df(
        spark,
        [*rows, (0, "12 34", "digits", "web"), (0, None, "none", "web")],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_language_dictionaries(labelled)


def verdicts(spark, texts, dictionaries):
    rows = (
        identify_languages(documents(spark, texts), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.rejected) for row in rows]


def test_held_out_accuracy_on_corpus(spark, corpus_dir):
    true_labels = dict(
        read_corpus(spark, corpus_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)


def test_dictionaries_are_size_bounded_and_invariant_to_partitioning_and_duplicates(
    labelled, dictionaries
):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert (
        fit_language_dictionaries(labelled.union(labelled).repartition(5))
        == dictionaries
    )
    assert all(
        0 < len(content) <= 5100
        for content in fit_language_dictionaries(
            labelled, dictionary_bytes=5000
        ).values()
    )


def test_predicts_from_full_text_and_rejects_unknown_scripts(spark, dictionaries):
    texts = [
        generate_text(1, 300, "aa") + " " + generate_text(2, 3000, "bb"),
        generate_text(3, 30, "cc").upper(),
        "言語を知らない文章です",
    ]
    assert verdicts(spark, texts, dictionaries) == [
        ("bb", False),
        ("cc", False),
        ("aa", True),
    ]


def test_tied_prediction_is_resolved_alphabetically_and_rejected(spark, dictionaries):
    assert verdicts(
        spark, [generate_text(1)], {"yy": dictionaries["aa"], "xx": dictionaries["aa"]}
    ) == [("xx", True)]


def test_handles_edge_case_rows(odd_docs, dictionaries):
    rows = identify_languages(
        odd_docs.withColumn("score", lit("replaced")), dictionaries
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(rows)
    for row in rows:
        has_words = bool(row.text and row.text.strip())
        assert (row.lang_pred, row.score > 0, row.rejected) == (
            "aa" if has_words else "und",
            has_words,
            not has_words,
        )
    identified_df = drop_unidentified(odd_docs, fit_language_dictionaries(odd_docs))
    assert (identified_df.columns, identified_df.count()) == (odd_docs.columns, 5)


def test_empty_training_set_predicts_undetermined(spark, no_docs, dictionaries):
    assert verdicts(spark, [generate_text(1)], fit_language_dictionaries(no_docs)) == [
        ("und", True)
    ]
    assert identify_languages(no_docs, dictionaries).collect() == []
