"""Test template-based boilerplate removal on hand-written cases and against a reference implementation."""

import math
import re
from collections import Counter

from pitchlake.llm.line_templates import (
    BoilerplateRule,
    drop_template_lines,
    remove_boilerplate,
)
from pitchlake.llm.queries import texts_without_boilerplate
from pitchlake.llm.tables import read_corpus
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    generate_text,
)
from tests.support.plans import stored_plans

NAMES = ["ada", "bo", "cy", "dee", "eli", "fay"]


def get_cleaned_texts(docs, **options):
    return [
        row.text
        for row in drop_template_lines(docs, **options).orderBy("doc_id").collect()
    ]


def expected_dropped_lines(texts: set[str]) -> dict[str, list[int]]:
    def tokenize(line):
        tokens = line.split()
        masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
        return tuple(tokens if 2 * masked.count("<*>") > len(tokens) else masked)

    def extract_template(line):
        counts = [support[len(line), line[:2], field] for field in enumerate(line)]
        min_support = sorted(counts)[
            -min(len(line), max(math.ceil(len(line) * 3 / 5), 4))
        ]
        return tuple(
            token if count >= min_support else "<*>"
            for token, count in zip(line, counts)
        )

    lines_by_text = {
        text: [tokenize(line) for line in text.split("\n")] for text in texts
    }
    distinct_lines = {
        line for lines in lines_by_text.values() for line in lines if line
    }
    support = Counter(
        (len(line), line[:2], field)
        for line in distinct_lines
        for field in enumerate(line)
    )
    doc_frequency = Counter(
        template
        for lines in lines_by_text.values()
        for template in {extract_template(line) for line in lines if line}
    )
    return {
        text: [
            i
            for i, line in enumerate(lines)
            if line and doc_frequency[extract_template(line)] >= 5
        ]
        for text, lines in lines_by_text.items()
    }


def test_corpus_matches_reference_without_python_udfs(spark, corpus_dir):
    texts = dict(
        read_corpus(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    expected = expected_dropped_lines(set(texts.values()))
    with stored_plans() as plans:
        rows = texts_without_boilerplate(spark, corpus_dir).collect()
    assert plans and not any(re.search("Python|Arrow|Pandas", plan) for plan in plans)
    assert len(rows) == len(texts) and any(row.dropped_lines for row in rows)
    for row in rows:
        lines, dropped = texts[row.doc_id].split("\n"), expected[texts[row.doc_id]]
        assert (row.dropped_lines, row.n_lines_dropped) == (dropped, len(dropped))
        assert row.text == "\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        )


def test_masks_variable_fields_and_keeps_other_lines_with_same_length_and_prefix(spark):
    bodies = [f"{generate_text(i)}\n\n{i} {i + 1}.5 total" for i in range(6)]
    bodies[0] += "\nComment by nobody worth quoting in this place"
    headers = [
        f"Comment by {name}  on 2024-01-0{day}, all rights reserved\r\n"
        for day, name in enumerate(NAMES)
    ]
    assert (
        get_cleaned_texts(
            documents(spark, [header + body for header, body in zip(headers, bodies)])
        )
        == bodies
    )


def test_document_frequency_ignores_duplicate_documents_and_repeats_within_a_document(
    spark,
):
    texts = (
        ["the very same page"] * 9
        + ["again and again\n" * 9]
        + [f"in four only\n{generate_text(seed)}" for seed in range(4)]
    )
    docs = documents(spark, texts)
    assert get_cleaned_texts(docs) == texts
    assert get_cleaned_texts(docs, rule=BoilerplateRule(min_documents=4)) == texts[
        :10
    ] + [generate_text(seed) for seed in range(4)]


def test_keep_first_preserves_lines_in_first_document_and_its_duplicates(spark):
    texts = [
        f"Accept cookies\n{body}"
        for body in [
            generate_text(0),
            generate_text(1),
            generate_text(2),
            LONG_TEXT,
            generate_text(0),
        ]
    ]
    docs = documents(spark, [*texts, "Accept cookies"])
    assert get_cleaned_texts(docs, keep_first=True) == [
        texts[0],
        generate_text(1),
        generate_text(2),
        LONG_TEXT,
        texts[0],
        "",
    ]


def test_spare_copies_preserves_near_duplicate_content_but_removes_boilerplate(spark):
    near_duplicates = [
        f"{generate_text(1, 20)}\n{replace_words(generate_text(2, 90), 1, seed)}\n{generate_text(3, 30)}"
        for seed in range(6)
    ]
    bodies = near_duplicates + [generate_text(seed) for seed in range(10, 18)]
    docs = documents(spark, [f"{body}\nAll rights reserved" for body in bodies])
    assert get_cleaned_texts(docs, rule=BoilerplateRule(spare_copies=True)) == bodies
    assert not any(generate_text(1, 20) in text for text in get_cleaned_texts(docs))


def test_removes_footer_from_unique_documents_when_most_are_near_duplicates(spark):
    near_duplicates = [
        f"{generate_text(1, 40)}\n{replace_words(generate_text(2, 90), 1, seed)}"
        for seed in range(30)
    ]
    unique_bodies = [generate_text(seed) for seed in range(10, 30)]
    texts = [f"{body}\nAll rights reserved" for body in near_duplicates + unique_bodies]
    cleaned_texts = get_cleaned_texts(
        documents(spark, texts),
        rule=BoilerplateRule(spare_copies=True),
        keep_first=True,
    )
    assert cleaned_texts == texts[:30] + unique_bodies


def test_detects_near_duplicates_from_full_text(spark):
    near_duplicates = [
        f"{name} {generate_text(1, 90)}\n{generate_text(2, 30)}" for name in NAMES
    ]
    unique_bodies = [generate_text(seed, 30) for seed in range(10, 16)]
    texts_with_shared_lines = [
        f"{body}\n{generate_text(3, 40)}\n{generate_text(4, 40)}"
        for body in unique_bodies
    ]
    single_line_texts = [f"Comment by {name} awaits a moderator" for name in NAMES]
    docs = documents(
        spark, near_duplicates + texts_with_shared_lines + single_line_texts
    )
    assert (
        get_cleaned_texts(docs, rule=BoilerplateRule(spare_copies=True))
        == near_duplicates + unique_bodies + [""] * 6
    )


def test_edge_case_rows_pass_through_unchanged(odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("source", "dropped_lines")
    rows = remove_boilerplate(docs, keep_first=True).collect()
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(rows)
    assert drop_template_lines(no_docs).collect() == []
