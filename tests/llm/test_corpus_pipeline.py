"""End-to-end tests of the five pipeline stages, on a synthetic corpus with one case per stage."""

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from pitchlake.llm.bpe import BytePairCodec
from pitchlake.llm.queries import VOCABULARY_FILE
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    generate_text,
    create_df,
)

FOOTER = generate_text(900, 7)
BENCHMARK_ITEM = "\n".join(generate_text(seed, 15) for seed in (901, 902, 903))
CLEAN_TEXTS = [generate_text(seed, 150) for seed in range(20)]
CASES = {
    "clean": CLEAN_TEXTS,
    "unidentified": [None, "", "12345 !!!", "言語を知らない文章です"],
    "with a footer": [
        f"{generate_text(seed, 150)}\n{FOOTER}" for seed in range(20, 26)
    ],
    "copies": [
        CLEAN_TEXTS[0],
        replace_words(CLEAN_TEXTS[1], 2, 1),
        *(CLEAN_TEXTS[2].replace(" ", f" {word}", 9) for word in "abcdefg"),
    ],
    "leaks": [
        f"{generate_text(seed, 80)} {BENCHMARK_ITEM} {generate_text(10_000 + seed, 80)}"
        for seed in range(30, 36)
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, [text for texts in CASES.values() for text in texts])
    docs = docs.withColumn(
        "lang", when(~col("text").isin(CASES["unidentified"][1:]), col("lang"))
    )
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{path}/documents.parquet"
    )
    create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    rows = (
        result.withColumn("decoded", BytePairCodec.load(VOCABULARY_FILE).decode("ids"))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        *CLEAN_TEXTS,
        CASES["with a footer"][0],
        *(generate_text(seed, 150) for seed in range(21, 26)),
    ]
    assert [row.decoded.decode() for row in rows] == expected
    assert all(row.round_trip_ok and row.n_tokens == len(row.ids) for row in rows)


def test_detects_contamination_from_short_outer_lines_after_inner_lines_are_removed(
    spark, tmp_path
):
    leaked_items = [
        f"{generate_text(910 + size, size)}\n{generate_text(930 + size, 30)}\n{generate_text(950 + size, size)}"
        for size in (11, 4)
    ]
    templated_items = [
        f"Question:\n{generate_text(970)}\nAnswer:",
        f"{generate_text(971, 8)}\n{generate_text(972)}\nAnswer:",
    ]
    items = create_df(
        spark,
        list(enumerate(leaked_items + templated_items)),
        "item_id long, text string",
    )
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean_texts = [
        f"{generate_text(1)} question, answer",
        f"{generate_text(971, 8)} {generate_text(2)}",
    ]
    contaminated_texts = [
        f"{generate_text(seed, 80)} {item} {generate_text(10_000 + seed)}"
        for seed, item in enumerate(leaked_items * 6, 10)
    ]
    stripped_df = corpus_pipeline.remove_boilerplate_lines(
        spark, documents(spark, clean_texts + contaminated_texts), str(tmp_path)
    )
    decontaminated_df = corpus_pipeline.remove_contaminated(
        spark, stripped_df, str(tmp_path)
    )
    assert [
        row.text for row in decontaminated_df.orderBy("doc_id").collect()
    ] == clean_texts


@pytest.mark.parametrize(
    "stage, kept", list(zip(corpus_pipeline.STAGES, [5, 5, 8, 9, 9]))
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, stage, kept
):
    stage_name, stage_fn = stage
    docs = odd_docs.withColumn("n_chars", length("text").cast("long"))
    result = stage_fn(spark, docs, folder)
    rows = result.collect()
    assert len(rows) == kept
    if stage_name != "bpe_encoding":
        assert result.dtypes == docs.dtypes
        assert_colliding_columns_preserved(rows)
    assert stage_fn(spark, no_docs, folder).collect() == []
