"""Deduplication and duplicate counting that avoid shuffling unique rows.

Grouping a wide table by all its columns shuffles the whole table, and spills once a task's rows exceed its memory.
Large tables are therefore prefiltered by shuffling only a hash of each row. A row whose hash occurs once is unique.
All others are compared in full, so hash collisions and Bloom filter false positives add shuffle but never change
the result.

These functions run Spark jobs eagerly and read their input several times, so it must not change between reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    shiftrightunsigned,
    xxhash64,
)

from pitchlake.functions.columns import alias_columns
from pitchlake.sources.scratch import ScratchTables, materialize
from pitchlake.sources.tables import store

# Up to this many rows, a full shuffle is cheaper than the extra prefiltering passes.
SMALL_TABLE_ROWS = 1_000_000
# The Bloom filter of duplicate hashes is capped at 16 MiB. Beyond that its false positive rate rises.
MAX_FILTER_WORDS = 2**21
HASHES_PER_WORD = 4


def deduplicate_with_counts(
    rows: DataFrame, sift: bool = True, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`, treating nulls as equal.

    `sift=False` skips the prefilter and uses a single lazy aggregation, which suits callers with a selective filter.
    Rows that bypass the aggregation stay in their input partitions unless `spread_by` names columns to rebalance by.
    """
    unique_df, candidates_df = (
        _split_unique_and_candidates(rows) if sift else (None, rows)
    )
    counts_df = candidates_df.groupBy(*rows.columns).agg(
        *alias_columns(copies="count(*)")
    )
    if unique_df is None:
        return counts_df
    if spread_by:
        # No later step relies on this derived key, so adaptive query execution can split skewed partitions.
        unique_df = unique_df.withColumn("_spread", F.hash(*spread_by)).hint(
            "rebalance", "_spread"
        )
    # Adding zero normalises -0.0 to 0.0, as groupBy does.
    columns = [
        (col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in rows.dtypes
    ]
    return counts_df.unionByName(
        unique_df.select(*columns, *alias_columns(copies="1L"))
    )


def find_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Return all occurrences of every duplicated row; the result may also include unique rows."""
    return _split_unique_and_candidates(rows)[1]


def _split_unique_and_candidates(rows: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Split into rows known to be unique and possible duplicates; return `(None, rows)` for a small table."""
    if rows.count() <= SMALL_TABLE_ROWS:
        return None, rows
    fingerprint = _fingerprint(rows)
    bloom_filter, size = _build_duplicate_bloom_filter(
        rows.select(fingerprint.alias("_hash"))
    )
    # Using explode computes the hash once per row. A plain expression would be inlined at each use.
    hashed_df = rows.withColumn("_hash", explode(array(fingerprint)))
    is_candidate = (
        get(bloom_filter, _bloom_word_index(size)).bitwiseAND(_bloom_bit_mask())
        == _bloom_bit_mask()
    )
    return hashed_df.filter(~is_candidate).drop("_hash"), hashed_df.filter(
        is_candidate
    ).drop("_hash")


def _fingerprint(rows: DataFrame) -> Column:
    """Return a 48-bit row hash; even among a trillion rows, fewer than 1% collide by chance."""
    return shiftrightunsigned(xxhash64(*rows.columns), 16)


def _build_duplicate_bloom_filter(hashes: DataFrame) -> tuple[Column, int]:
    """Return a Bloom filter of the duplicate hashes as an array of 64-bit words, and the array's length."""
    spark = hashes.sparkSession
    with ScratchTables(spark) as scratch:
        duplicates = store(
            hashes.groupBy("_hash").count().filter("count > 1").select("_hash"),
            scratch.new_path(),
        )
        size = min(duplicates.count() // HASHES_PER_WORD + 1, MAX_FILTER_WORDS)
        zero_words = spark.range(size).select(*alias_columns(word="int(id)", bits="0L"))
        masks = duplicates.select(
            *alias_columns(word=_bloom_word_index(size), bits=_bloom_bit_mask())
        ).unionByName(zero_words)
        words = masks.groupBy("word").agg(*alias_columns(bits="bit_or(bits)"))
        return (
            materialize(
                words.agg(
                    *alias_columns(
                        words="sort_array(collect_list(struct(word, bits))).bits"
                    )
                )
            ).scalar(),
            size,
        )


def _bloom_word_index(size: int) -> Column:
    return expr(f"int(shiftrightunsigned(_hash, 18) % {size})")


def _bloom_bit_mask() -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
