"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def latest_per_key(
    rows: DataFrame, key: str, recency: Sequence[str] = ("landed_at",)
) -> DataFrame:
    """Return the latest row for each key with all its columns; null keys form one group.

    Ties are broken by the greatest values in column order, nulls lowest, so the result never depends on row order
    or partitioning. Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    sort_columns = [
        *recency,
        *(name for name in rows.columns if name != key and name not in recency),
    ]
    latest_df = rows.groupBy(key).agg(
        expr(f"max(struct(`{'`, `'.join(sort_columns)}`)) AS survivor")
    )
    return latest_df.selectExpr(
        *(name if name == key else f"survivor.`{name}`" for name in rows.columns)
    )
