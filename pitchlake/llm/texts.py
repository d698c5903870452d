"""Helpers for hashing text into join keys, running Arrow UDFs on size-limited slices, and attaching the results."""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, substring, unhex
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pitchlake.operators.joins import lookup_join

SLICE_BYTES = 4 * 2**20


def text_key(column: str = "text") -> Column:
    """Return a 128-bit digest named `text_key` to shuffle in place of the text. Null text is treated as empty."""
    return unhex(substring(sha2(coalesce(column, lit("")), 256), 1, 32)).alias(
        "text_key"
    )


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to slices of the column, each at most `SLICE_BYTES` or a single value."""

    def split_batch(batch: pa.Array) -> Iterator[pa.Array]:
        if batch.nbytes <= SLICE_BYTES or len(batch) == 1:
            yield batch
            return
        # Target slightly below the limit to allow for uneven row sizes.
        rows_per_slice = max(1, int(0.85 * len(batch) * SLICE_BYTES / batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            yield from split_batch(batch[start : start + rows_per_slice])

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in chain.from_iterable(map(split_batch, batches)):
            yield func(batch_slice)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(column)


def map_texts(func: Callable[[str], Any], return_type: str) -> Column:
    """Apply `func` to each value of the `text` column. Nulls are passed as empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.array([func(text or "") for text in texts.to_pylist()], arrow_type)

    return map_slices(apply_to_texts, "text", return_type)


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that is not a substring of any column name in the DataFrames."""
    candidate = "_spare"
    while any(candidate in name.lower() for df in dfs for name in df.columns):
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a top-level column."""
    temp_col = unused_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_text_results(
    df: DataFrame, results: DataFrame, column: str = "text"
) -> DataFrame:
    """Join the non-key columns of `results` onto `df` by text hash. `results` must be unique on `text_key`."""
    join_key = unused_column_name(df, results)
    keyed_df = df.withColumn(join_key, text_key(column)).drop(
        *results.drop("text_key").columns
    )
    return lookup_join(
        keyed_df, results.withColumnRenamed("text_key", join_key), [join_key]
    ).drop(join_key)
