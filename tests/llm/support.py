"""Synthetic documents and edge-case inputs that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchlake.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ren sa vi po".split(),
    "bb": "sch ung ach ber pf eit zu ör".split(),
    "cc": "ны жа ло ск ри ве до чи".split(),
}

# Names that collide with the operators' temporary columns, plus two that need quoting.
COLLIDING_COLUMNS = (
    "_spare",
    "_key__spare",
    "text_key",
    "node",
    "value",
    "line",
    "hits",
    "label",
    "a.b",
    "tick`ed",
)


def generate_text(seed: int, num_words: int = 60, language: str = "aa") -> str:
    """Generate synthetic text. Texts with different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return create_df(
        spark,
        [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


LONG_TEXT = "\n".join(generate_text(1000 + line, 12) for line in range(12_000))

EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", "aa", "web"),
    (3, " \t\n ", None, None),
    (4, generate_text(4), "aa", "web"),
    (4, generate_text(4), "aa", "web"),
    (4, generate_text(5), None, "web"),
    (None, generate_text(6), "aa", None),
    (None, None, None, None),
    (7, LONG_TEXT, "aa", "web"),
]
