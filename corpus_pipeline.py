"""Five-stage pipeline that converts raw documents to token ids for language-model training.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last preserve the input
columns. The first stage drops null and empty texts, and the third drops duplicate rows. Each stage also handles such
rows, and an empty DataFrame, when run on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    get,
    length,
    lit,
    regexp_count,
    size,
)

from pitchlake.llm.bpe import BytePairCodec
from pitchlake.llm.decontamination import ContainmentRule, drop_contaminated
from pitchlake.llm.language import drop_unidentified, fit_language_dictionaries
from pitchlake.llm.line_templates import BoilerplateRule, remove_boilerplate
from pitchlake.llm.near_duplicates import drop_near_duplicates
from pitchlake.llm.queries import VOCABULARY_FILE
from pitchlake.llm.tables import read_corpus
from pitchlake.sources.scratch import ScratchTables

# Benchmark lines with at least this many words are also matched individually.
MIN_INFORMATIVE_LINE_WORDS = 12


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on the documents' labels and drop documents with no clear language match."""
    return drop_unidentified(docs, fit_language_dictionaries(docs))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, update `n_chars`, and drop documents that have no text left.

    Lines repeated only across duplicate documents are kept so the next stage can still detect the duplicates. The
    first document with a template and its near-duplicates also keep their lines, so no passage is lost entirely.
    """
    cleaned = remove_boilerplate(
        docs, BoilerplateRule(spare_copies=True), keep_first=True
    )
    return cleaned.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, one of its long lines, or its first and last lines joined.

    Boilerplate removal strips the inner lines of frequently quoted items, but the remainder still leaks the item.
    A remainder under `MIN_INFORMATIVE_LINE_WORDS` words must match in full and span at least one shingle, because
    template text such as "Question:" and "Answer:" also appears in clean documents.
    """
    items = read_corpus(spark, sf_dir, "benchmark").select("item_id", "text")
    split = items.select(
        "item_id",
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    lines = split.select("item_id", explode("lines").alias("text"))
    long_lines = lines.filter(
        regexp_count("text", lit(r"\S+")) >= MIN_INFORMATIVE_LINE_WORDS
    )
    outer_lines = concat_ws("\n", get("lines", 0), get("lines", size("lines") - 1))
    remainders = split.filter(size("lines") > 2).select(
        "item_id", outer_lines.alias("text")
    )
    word_count = regexp_count("text", lit(r"[^\s\p{Punct}]+"))
    long_remainders = remainders.filter(word_count >= MIN_INFORMATIVE_LINE_WORDS)
    short_remainders = remainders.filter(
        word_count.between(ContainmentRule().width, MIN_INFORMATIVE_LINE_WORDS - 1)
    )
    clean = drop_contaminated(
        docs, items.unionByName(long_lines).unionByName(long_remainders)
    )
    return (
        clean
        if short_remainders.isEmpty()
        else drop_contaminated(clean, short_remainders, ContainmentRule(share=1))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and whether decoding reproduces the original text."""
    encoded = BytePairCodec.load(VOCABULARY_FILE).round_trip(docs)
    round_trip_expr = "decoded = binary(coalesce(text, '')) AS round_trip_ok"
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        round_trip_expr,
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with ScratchTables(spark) as scratch:
        for _, stage in filters:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.result(last_stage(spark, docs, sf_dir))
