"""Test the toxicity classifier on held-out texts. The toxic phrases are synthetic."""

import zlib

import pytest

from pitchlake.llm import convnet
from pitchlake.llm.convnet import ConvNet, hash_word_features
from pitchlake.llm.queries import document_toxicity
from pitchlake.llm.tables import read_corpus
from pitchlake.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    create_df,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_text_with_phrase(phrase, seed):
    return f"{generate_text(seed, 6)} {phrase} {generate_text(10_000 + seed, 6)}"


def train_model(clean_phrase, toxic_phrase):
    model = ConvNet()
    clean_features = [
        hash_word_features(generate_text_with_phrase(clean_phrase, seed))
        for seed in range(1, 300)
    ]
    model.fit(
        clean_features,
        [
            hash_word_features(generate_text_with_phrase(toxic_phrase, seed))
            for seed in range(300, 600)
        ],
        steps=300,
    )
    return model


def test_held_out_f1_on_corpus(spark, samples_dir):
    corpus_path = f"{samples_dir}/sf0.1"
    true_labels = dict(
        read_corpus(spark, corpus_path, "labels").select("doc_id", "toxic").collect()
    )
    rows = document_toxicity(spark, corpus_path).collect()
    assert len(rows) == read_corpus(spark, corpus_path, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for prediction_col in ("predicted", "flagged"):
        pairs = [
            (row[prediction_col], true_labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in true_labels
        ]
        assert (
            2
            * sum(predicted and actual for predicted, actual in pairs)
            / sum(map(sum, pairs))
            >= 0.9
        )


@pytest.mark.parametrize("bound", [{}, {"sample_rows": 10}, {"sample_bytes": 4000}])
def test_class_prior_uses_all_labels_regardless_of_sample_limits(spark, bound):
    docs = documents(spark, [generate_text(seed) for seed in range(200)])
    labels = create_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(200)], LABEL_SCHEMA
    )
    untrained_score = ConvNet().score("")
    score = fit_toxicity_model(docs, labels, steps=0, **bound).score("")
    assert score / (1 - score) == pytest.approx(
        untrained_score / (1 - untrained_score) * 21 / 181, rel=1e-4
    )


def test_wide_filters_learn_word_order():
    model = train_model("grok you", "you grok")
    assert all(
        model.score(generate_text_with_phrase("you grok", seed)) > 0.5
        for seed in range(600, 630)
    )
    assert all(
        model.score(generate_text_with_phrase("grok you", seed)) < 0.5
        for seed in range(600, 630)
    )


def test_multiple_distant_toxic_words_score_higher_than_one():
    def generate_example(n_occurrences, seed):
        return " ".join(
            generate_text_with_phrase(
                "zorblax" * (segment < n_occurrences), 3 * seed + segment
            )
            for segment in range(3)
        )

    model = ConvNet()
    clean_features = [
        hash_word_features(generate_example(1, seed)) for seed in range(300)
    ]
    model.fit(
        clean_features,
        [hash_word_features(generate_example(3, seed)) for seed in range(300, 600)],
        steps=300,
    )
    assert all(
        model.score(generate_example(1, seed))
        < 0.5
        < model.score(generate_example(3, seed))
        for seed in range(600, 630)
    )


def test_detects_toxic_word_at_end_of_long_text_regardless_of_chunk_size(monkeypatch):
    model = train_model("", "zorblax")
    score = model.score(f"{LONG_TEXT} Zorblax!")
    assert model.score(LONG_TEXT) < 0.5 < score
    monkeypatch.setattr(convnet, "WORDS_AT_ONCE", 1000)
    assert model.score(f"{LONG_TEXT} Zorblax!") == pytest.approx(score)


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "shy": (0.105, 0.305),
        "bold": (0.705, 0.905),
        None: (0.015, 0.025),
        "rare": (0.1, 0.2),
    }
    cases = [
        (lang, label)
        for lang in scores_by_lang
        for label in (0, 1)
        for _ in range(2 if lang == "rare" else 10)
    ]
    rows = [
        (doc_id, lang, scores_by_lang[lang][label])
        for doc_id, (lang, label) in enumerate(cases)
    ]
    scored_df = create_df(spark, rows, "doc_id long, lang string, score double")
    labels = create_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(cases)],
        LABEL_SCHEMA,
    )
    flagged_rows = (
        flag_toxic(scored_df, calibrate_thresholds(scored_df, labels))
        .orderBy("doc_id")
        .collect()
    )
    assert {row.lang: row.threshold for row in flagged_rows} == {
        "shy": 0.3,
        "bold": 0.71,
        None: 0.02,
        "rare": 0.5,
    }
    assert [row.flagged for row in flagged_rows] == [
        label and lang != "rare" for lang, label in cases
    ]


@pytest.mark.parametrize(
    "marks",
    [[], [(4, 1)], [(4, 0), (4, 1), (7, 0), (1, 1), (None, 1), (2, None), (99, 0)]],
)
def test_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs, marks):
    labels = create_df(spark, marks, LABEL_SCHEMA)
    model = fit_toxicity_model(odd_docs, labels, steps=2)
    scored_df = score_toxicity(odd_docs, model)
    rows = flag_toxic(scored_df, calibrate_thresholds(scored_df, labels)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert marks or not any(row.flagged for row in rows)
    assert_colliding_columns_preserved(rows)
    assert score_toxicity(no_docs, fit_toxicity_model(no_docs, labels)).collect() == []
