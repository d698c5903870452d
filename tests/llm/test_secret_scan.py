"""Test the secret scanner. All credentials here are fake test data from a seeded random generator."""

import random
import re
import string

import pytest
from pyspark.sql.functions import expr, lit

from pitchlake.llm.forest_sql import fit_forest
from pitchlake.llm.secret_scan import (
    build_corpus_dictionary,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from pitchlake.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    create_df,
    with_colliding_columns,
)
from tests.support.plans import stored_plans


def snippet(number):
    """Build a (doc_id, text, path, is_secret) row with one candidate. Some cases differ in only one feature."""
    rng = random.Random(number)
    digest = "".join(rng.choices("0123456789abcdef", k=rng.randint(20, 40)))
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    cases = [
        ("app/config", f'token = "{digest}"', True),
        ("app/config", f'checksum = "{digest}"', False),
        ("tests/fixtures", f'token = "{digest}"', False),
        ("app/config", key, True),
        ("app/config", f"token: {generate_text(number, 4).replace(' ', '_')}", False),
        ("app/config", "".join(rng.choices(string.digits, k=20)), False),
    ]
    path, line, is_secret = cases[number % len(cases)]
    return (
        number,
        f"{generate_text(number, 8)} {line} {generate_text(10_000 + number, 8)}",
        path,
        is_secret,
    )


@pytest.fixture(scope="module")
def snippets(spark):
    return create_df(
        spark,
        list(map(snippet, range(900))),
        "doc_id long, text string, source string, is_secret boolean",
    )


@pytest.fixture(scope="module")
def dictionary(snippets):
    return materialize(build_corpus_dictionary(snippets))


def test_candidates_include_offsets_and_surrounding_context(spark):
    text = "😀 a_rather_long_setting_name='hunter22' short=abc http://x.org/a?k=Zm9vYmFy==, énormémentlongmotfrançais"
    rows = find_candidates(documents(spark, [text])).orderBy("start").collect()
    assert [row.candidate for row in rows] == [
        "a_rather_long_setting_name",
        "hunter22",
        "Zm9vYmFy",
    ]
    for row in rows:
        assert text[: row.start].endswith(row.before) and text[row.start :].startswith(
            row.candidate + row.after
        )
    assert rows[1].before == "😀 a_rather_long_setting_name='"


def test_dictionary_word_counts_are_case_insensitive(spark):
    docs = documents(spark, ["Apple apple applePie", "pie of of of", None])
    assert sorted(build_corpus_dictionary(docs, min_count=3).collect()) == [("apple",)]


def test_sql_forest_learns_feature_interaction(spark):
    rows = [
        (float(a), float(b), int((a < 5) != (b < 3)))
        for a in range(10)
        for b in range(10)
    ] * 5
    train_df = create_df(spark, rows, "a double, b double, label int")
    scored_df = train_df.withColumn(
        "score", expr(fit_forest(train_df, ["a", "b"], trees=10, depth=6))
    )
    assert scored_df.where(
        "NOT score BETWEEN 0 AND 1 OR int(score >= 0.5) != label"
    ).isEmpty()


def test_filters_false_positives_in_held_out_documents_without_python_udfs(
    snippets, dictionary
):
    train_df = find_candidates(snippets.where("doc_id < 600")).join(
        snippets.select("doc_id", "is_secret"), "doc_id"
    )
    with stored_plans() as plans:
        model = fit_secret_model(train_df, dictionary)
        rows = scan_secrets(
            snippets.where("doc_id >= 600"), model, dictionary
        ).collect()
    assert plans and not any(
        re.search("Python|Arrow|Pandas|UDF", plan) for plan in plans
    )
    assert sorted(row.doc_id for row in rows) == list(range(600, 900))
    assert sum(row.is_secret == snippet(row.doc_id)[3] for row in rows) >= 0.98 * len(
        rows
    )


def test_handles_edge_case_rows_and_empty_training_set(spark, dictionary, no_docs):
    secret_text = "password=s3cr3tv4lu3"
    secret_rows = [
        (None, secret_text, None, None),
        (8, secret_text, "aa", "web"),
        (8, secret_text, "aa", "web"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *secret_rows,
        (9, f"{LONG_TEXT} {secret_text}", "aa", "web"),
    ]
    docs = with_colliding_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    model = fit_secret_model(
        find_candidates(no_docs).withColumn("is_secret", lit(True)), dictionary
    )
    findings = scan_secrets(docs, model, dictionary).orderBy("doc_id").collect()
    assert [(row.doc_id, row.start, row.length, row.is_secret) for row in findings] == [
        (None, 9, 11, True),
        (8, 9, 11, True),
        (9, len(LONG_TEXT) + 10, 11, True),
    ]
    assert len({row.fingerprint for row in findings}) == 1
    assert (
        scan_secrets(no_docs, model, build_corpus_dictionary(no_docs)).collect() == []
    )
