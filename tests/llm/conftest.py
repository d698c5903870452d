"""Shared corpus fixtures."""

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_df,
    with_colliding_columns,
)


@pytest.fixture(scope="session")
def corpus_dir(samples_dir):
    """Path to a realistic corpus of 1,000 documents."""
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty, blank and long texts, duplicate rows and ids, and colliding columns."""
    return with_colliding_columns(create_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, [], DOCUMENT_SCHEMA)
