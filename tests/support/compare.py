"""Helpers for comparing query results regardless of row order."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | Iterable[dict]) -> list[dict]:
    return table.toArrow().to_pylist() if isinstance(table, DataFrame) else list(table)


def select_columns(rows: DataFrame | Iterable[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in collect_rows(rows)]


def drop_columns(rows: DataFrame | Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in collect_rows(rows)
    ]


def group_rows(
    rows: DataFrame | Iterable[dict], *columns: str
) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in collect_rows(rows):
        groups[tuple(row[column] for column in columns)].append(row)
    return dict(groups)


def index_by_key(rows: DataFrame | Iterable[dict], *columns: str) -> dict[tuple, dict]:
    """Index rows by the given key columns, asserting that each key is unique."""
    groups = group_rows(rows, *columns)
    assert all(len(group) == 1 for group in groups.values()), f"{columns} is not a key"
    return {key: group[0] for key, group in groups.items()}


def nulls_last(*values) -> tuple:
    return tuple((value is None, value) for value in values)


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    slack: Mapping[str, float] | None = None,
) -> None:
    """Assert that rows match in any order, within floating-point error plus any per-column tolerance in `slack`."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ: {row.keys() ^ expected_row.keys()}"
        mismatched = [
            name
            for name in row
            if not _values_match(
                row[name], expected_row[name], (slack or {}).get(name, 0)
            )
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n  actual   {row}\n  expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(left, right, slack: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9 + slack)
    return left == right


def _sort_key(row: dict) -> tuple[str, list[float]]:
    values = [
        row[name].timestamp() if isinstance(row[name], datetime) else row[name]
        for name in sorted(row)
    ]
    exact_values = [float if isinstance(value, float) else value for value in values]
    return repr(exact_values), [
        round(value, 7) for value in values if isinstance(value, float)
    ]
