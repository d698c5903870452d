"""Test that totals maintained from signed deltas match a full recount, even when batches are redelivered."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from pitchlake.llm.bpe import BytePairCodec
from pitchlake.llm.token_counts import (
    TokenLedger,
    byte_pair_counter,
    count_tokens,
    count_words,
    build_deletion_delta,
    inserted,
    build_revision_delta,
)
from pitchlake.sources.filesystem import Journal
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, documents, create_df
from tests.support.faults import stopping_at

# With no BPE merges, the token count equals the byte count.
TOKENIZERS = {
    "words": count_words,
    "bytes": byte_pair_counter(BytePairCodec({bytes([n]): n for n in range(256)})),
}


def expected_token_counts(rows):
    totals = {}
    for _, text, lang, source in rows:
        data = (text or "").encode()
        for tokenizer, n_tokens in {
            "words": len(data.split()),
            "bytes": len(data),
        }.items():
            totals.setdefault((source, lang, tokenizer), Counter()).update(
                documents=1, size=len(data), tokens=n_tokens
            )
    return {(*group_key, *sums.values()) for group_key, sums in totals.items()}


def test_totals_track_inserts_updates_and_deletes_of_edge_case_rows(
    spark, odd_docs, no_docs, tmp_path
):
    def compute_counts(rows):
        return count_tokens(create_df(spark, rows, DOCUMENT_SCHEMA), TOKENIZERS)

    ledger = TokenLedger(spark, str(tmp_path))
    assert (
        ledger.commit("nothing", inserted(count_tokens(no_docs, TOKENIZERS)))
        and ledger.totals().isEmpty()
    )
    ledger.commit("load", inserted(count_tokens(odd_docs, TOKENIZERS)))
    assert set(ledger.totals().collect()) == expected_token_counts(EDGE_CASE_ROWS)

    *unchanged_rows, deleted_row_1, deleted_row_2, original_row = EDGE_CASE_ROWS
    updated_row = (7, "much shorter now", "bb", "books")
    changes_df = build_revision_delta(
        compute_counts([original_row]), compute_counts([updated_row])
    ).unionByName(build_deletion_delta(compute_counts([deleted_row_1, deleted_row_2])))
    ledger.commit("edits", changes_df)
    assert set(ledger.totals().collect()) == expected_token_counts(
        [*unchanged_rows, updated_row]
    )


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_after_interrupted_commit(
    spark, tmp_path, published
):
    batch = inserted(
        count_tokens(documents(spark, ["one two"]), {"words": count_words})
    )
    with stopping_at(Journal, "append", after=published):
        TokenLedger(spark, str(tmp_path)).commit("first", batch)
    ledger = TokenLedger(spark, str(tmp_path))
    assert [
        ledger.commit(batch_id, batch) for batch_id in ("first", "second", "first")
    ] == [not published, True, False]
    assert ledger.totals().collect() == [("web", "aa", "words", 2, 14, 4)]


def test_invalid_delete_and_stale_writer_leave_totals_unchanged(spark, tmp_path):
    counts = count_tokens(documents(spark, ["one two"]), {"words": count_words})
    ledger, stale_ledger = (TokenLedger(spark, str(tmp_path)) for _ in range(2))
    ledger.commit("load", inserted(counts))
    with pytest.raises(ValueError, match="never inserted"):
        ledger.commit(
            "wrong", build_deletion_delta(counts.withColumn("source", lit("elsewhere")))
        )
    with pytest.raises(FileExistsError):
        stale_ledger.commit("load", inserted(counts))
    assert TokenLedger(spark, str(tmp_path)).totals().collect() == [
        ("web", "aa", "words", 1, 7, 2)
    ]
