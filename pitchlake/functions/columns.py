"""Helpers for aliasing, sorting and validating columns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias each SQL expression or Column with its keyword name."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def asc_nulls_last(*names: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(name) for name in names]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def upper_case_columns(df: DataFrame) -> DataFrame:
    """Convert column names to upper case, as warehouse users expect."""
    return df.toDF(*(name.upper() for name in df.columns))


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Check for required columns (case-insensitive) and return the DataFrame with lower-case column names."""
    present = [name.lower() for name in df.columns]
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"missing columns: {', '.join(missing)} (found: {', '.join(present)})"
        )
    return df.toDF(*present)
