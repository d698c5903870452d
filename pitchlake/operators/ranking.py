"""Per-group ranks and aggregates that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, zeroifnull

from pitchlake.functions.columns import alias_columns
from pitchlake.operators.joins import lookup_join


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in the column `rank` if given.

    Spark plans this as a window group limit: each task keeps only its top rows per group before the shuffle.
    """
    rank_column = rank or "_position"
    ranked = rows.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"`{rank_column}` <= {limit}").drop("_position")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to every row; null keys form their own groups."""
    return lookup_join(
        rows,
        rows.groupBy(*keys).agg(*alias_columns(**aggregates)),
        keys,
        nulls_match=True,
    )


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    score_columns: Sequence[str],
    rank: str,
    **group_sums: str,
) -> DataFrame:
    """Add each row's rank within its group by descending `score_columns`; ties share a rank and leave a gap.

    The window runs over a histogram of the scores instead of the rows. For scores that are counts adding up
    to n, a group has only about sqrt(2n) distinct values. `group_sums` names columns to sum over the group,
    which are computed from the same histogram at no extra cost.
    """
    partial_sums = {name: f"sum({column})" for name, column in group_sums.items()}
    histogram = rows.groupBy(*keys, *score_columns).agg(
        *alias_columns(_rows="count(*)", **partial_sums)
    )
    group_window = Window.partitionBy(*keys)
    higher_scores_window = group_window.orderBy(*map(desc, score_columns)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = histogram.select(
        *keys,
        *score_columns,
        (zeroifnull(F.sum("_rows").over(higher_scores_window)) + 1)
        .cast("int")
        .alias(rank),
        *(F.sum(name).over(group_window).alias(name) for name in group_sums),
    )
    return lookup_join(rows, ranks, [*keys, *score_columns], nulls_match=True)
