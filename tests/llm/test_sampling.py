"""Test that bounded samples contain exactly the texts with the smallest digests."""

import hashlib

import pytest

from pitchlake.llm.sampling import MAX_LABELS, select_text_metadata, sample_texts


def sort_by_digest(numbers):
    return sorted(
        (f"{number:05d}" for number in numbers),
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )


def test_samples_smallest_digests_per_label_within_row_and_byte_limits(spark):
    texts = spark.range(5000).selectExpr("id < 3 AS label", "lpad(id, 5, '0') AS text")
    for max_rows, max_bytes, expected_count in [(40, 10**6, 40), (40, 52, 10)]:
        sample = sample_texts(
            texts, select_text_metadata(texts, "label"), max_rows, max_bytes
        )
        assert sample == {
            True: sort_by_digest(range(3)),
            False: sort_by_digest(range(3, 5000))[:expected_count],
        }


def test_rejects_too_many_labels(spark):
    texts = spark.range(MAX_LABELS + 1).selectExpr("id AS label", "'same' AS text")
    with pytest.raises(ValueError, match="labels"):
        sample_texts(texts, select_text_metadata(texts, "label"), 10, 100)
