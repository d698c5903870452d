"""Predefined corpus jobs, each taking a SparkSession and the corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from pitchlake.functions.columns import alias_columns
from pitchlake.llm.bpe import BytePairCodec, with_token_digests
from pitchlake.llm.decontamination import flag_contaminated
from pitchlake.llm.language import fit_language_dictionaries, identify_languages
from pitchlake.llm.line_templates import drop_template_lines
from pitchlake.llm.near_duplicates import find_near_duplicate_groups
from pitchlake.llm.nearest_vectors import find_nearest_vectors
from pitchlake.llm.tables import read_corpus
from pitchlake.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from pitchlake.llm.warc import read_archives, write_archives
from pitchlake.sources.scratch import materialize, scratch_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = BytePairCodec.load(VOCABULARY_FILE, tokenizer_dir).round_trip(
        read_corpus(spark, data_dir, "documents")
    )
    return with_token_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report which lines were dropped from each."""
    cleaned = drop_template_lines(read_corpus(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        *alias_columns(n_lines_dropped="size(dropped_lines)"),
        "dropped_lines"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training for evaluation."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, folds=3)
    )
    predictions = identify_languages(
        docs, fit_language_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir, "documents")).drop(
        "text_key"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return the record metadata."""
    files = write_archives(
        read_corpus(spark, data_dir, "pages"), out_dir or scratch_folder(spark)
    )
    return read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest containment."""
    flagged = flag_contaminated(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the documents from training and calibration.

    `predicted` uses a single global threshold; `flagged` uses the threshold calibrated for the document's language.
    """
    held_out = _in_fold(0, folds=5)
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    scored = materialize(
        score_toxicity(docs, fit_toxicity_model(docs, labels)).select(
            "doc_id", "lang", "score"
        )
    )
    return flag_toxic(scored, calibrate_thresholds(scored, labels)).select(
        "doc_id",
        *alias_columns(held_out=held_out),
        "score",
        *alias_columns(predicted="int(score >= 0.5)"),
        "threshold",
        "flagged"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_vectors(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to this fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
