"""Declarative data quality checks for any table, and a runner that reports their results."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    zeroifnull,
)

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.repeats import find_duplicate_candidates


@dataclass(frozen=True)
class RowCheck:
    """A check evaluated independently on each row."""

    name: str
    column_name: str
    fails: Column


@dataclass(frozen=True)
class KeyCheck:
    """A check on rows grouped by `columns`. `judge` takes each key with its `row_count` and adds `failures`."""

    name: str
    columns: Sequence[str]
    judge: Callable[[DataFrame], DataFrame]
    only_repeats_fail: bool = False

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    def judged_keys(self, df: DataFrame, **aggregations: Column) -> DataFrame:
        """Return each key with its `row_count`, its `failures` and any additional aggregations."""
        return self.judge(
            df.groupBy(*self.columns).agg(
                *alias_columns(row_count="count(*)", **aggregations)
            )
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows to check: the duplicate candidates if only duplicates can fail, otherwise all rows."""
        return (
            find_duplicate_candidates(df.select(*self.columns))
            if self.only_repeats_fail
            else df
        )

    def failing_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys that fail the check, each with its `row_count`."""
        return (
            self.judged_keys(df)
            .filter("failures > 0")
            .select(*self.columns, "row_count")
        )


Check = RowCheck | KeyCheck


def not_null(column: str) -> RowCheck:
    """Check that the column contains no nulls."""
    return RowCheck("not_null", column, col(column).isNull())


def accepted_range(
    column: str, least: float | None = None, greatest: float | None = None
) -> RowCheck:
    """Check that values are within inclusive bounds, either of which may be omitted. Nulls pass."""
    out_of_range = (col(column) < lit(least)) | (col(column) > lit(greatest))
    return RowCheck("accepted_range", column, out_of_range.eqNullSafe(True))


def accepted_values(column: str, values: Sequence[str | int]) -> RowCheck:
    """Check that the column contains only the given values. Nulls pass."""
    return RowCheck(
        "accepted_values", column, col(column).isin(list(values)).eqNullSafe(False)
    )


def unique(column: str) -> KeyCheck:
    """Check that values are unique. Nulls pass, and each duplicated value counts as one failure."""
    failures = expr(f"bigint(row_count > 1 AND `{column}` IS NOT NULL)")
    return KeyCheck(
        "unique",
        [column],
        lambda df: df.withColumn("failures", failures),
        only_repeats_fail=True,
    )


def unique_combination(*columns: str) -> KeyCheck:
    """Check that a composite key is unique, treating nulls as equal. Each duplicated key counts as one failure."""
    failures = expr("bigint(row_count > 1)")
    return KeyCheck(
        "unique_combination",
        columns,
        lambda df: df.withColumn("failures", failures),
        only_repeats_fail=True,
    )


def relationships(column: str, parent: DataFrame, parent_column: str) -> KeyCheck:
    """Check that every non-null value exists in the parent table. Each orphan row counts as one failure."""

    def count_orphans(key_counts: DataFrame) -> DataFrame:
        parent_keys = (
            parent.select(parent_column).distinct().withColumn("has_parent", lit(True))
        )
        failures = expr(f"if(has_parent OR `{column}` IS NULL, 0, row_count)")
        return lookup_join(key_counts, parent_keys, {column: parent_column}).withColumn(
            "failures", failures
        )

    return KeyCheck("relationships", [column], count_orphans)


def run_checks(suite: Mapping[str, tuple[DataFrame, Sequence[Check]]]) -> DataFrame:
    """Return one row per model and check with its failure count. A failing check does not stop the others.

    Each model is scanned once per key check, and its row checks are evaluated in the first scan.
    """
    results = []
    for model, (df, checks) in suite.items():
        row_checks = {
            f"failures_{index}": check
            for index, check in enumerate(checks)
            if isinstance(check, RowCheck)
        }
        counts = {name: count_if(check.fails) for name, check in row_checks.items()}
        key_checks = [check for check in checks if isinstance(check, KeyCheck)]
        if key_checks:
            scans = [
                (
                    key_checks[0].judged_keys(df, **counts),
                    row_checks | {"failures": key_checks[0]},
                )
            ]
            scans += [
                (check.judged_keys(check.suspects(df)), {"failures": check})
                for check in key_checks[1:]
            ]
        else:
            scans = (
                [(df.select(*alias_columns(**counts)), row_checks)] if counts else []
            )
        for counts_df, checks_by_column in scans:
            outcomes = (
                _check_result_struct(model, check, zeroifnull(F.sum(name)))
                for name, check in checks_by_column.items()
            )
            results.append(counts_df.agg(array(*outcomes).alias("outcomes")))
    return (
        union_all(results)
        .select(inline("outcomes"))
        .select("*", *alias_columns(passed="failures = 0"))
    )


def _check_result_struct(model: str, check: Check, failures: Column) -> Column:
    labels = alias_columns(
        model=lit(model), column_name=lit(check.column_name), check_name=lit(check.name)
    )
    return struct(*labels, failures.alias("failures"))
