"""Skew-tolerant joins between a large table and a keyed lookup table.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a shuffle.
A dimension that was just reduced to one row per key is already partitioned by the join key, so a plain
equi-join skips its shuffle and a single task processes the entire hot key. Null-safe equality joins on
derived keys, which forces the dimension to be shuffled and lets AQE split the partition.

No broadcast hints are used, because matches, teams and players all grow with the archive. Spark broadcasts a
side only when its size is below `spark.sql.autoBroadcastJoinThreshold`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Column names shared by both sides, or a mapping from left column names to right column names.
JoinKeys = Sequence[str] | Mapping[str, str]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Left join the non-key columns of `lookup_df` to `df`. They are null for unmatched rows."""
    return _join(df, lookup_df, on, "left", nulls_match)


def semi_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `df` whose join key has a match in `lookup_df`."""
    return _join(
        df, lookup_df.select(*_pairs(on).values()), on, "left_semi", nulls_match
    )


def anti_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `df` whose join key has no match in `lookup_df`."""
    return _join(
        df, lookup_df.select(*_pairs(on).values()), on, "left_anti", nulls_match
    )


def _pairs(on: JoinKeys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {name: name for name in on}


def _join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str, nulls_match: bool
) -> DataFrame:
    key_mapping = _pairs(on)
    aliases = {right: f"_key_{right}" for right in key_mapping.values()}
    conditions = [
        f"`{left}` <=> `{aliases[right]}`" for left, right in key_mapping.items()
    ]
    if not nulls_match:
        # An extra join key stops null keys from matching. A filter would be pushed down into scans other branches share.
        left_has_null, right_has_null = (
            " OR ".join(f"`{name}` IS NULL" for name in columns)
            for columns in (key_mapping, aliases.values())
        )
        conditions.append(f"int({left_has_null}) = -int({right_has_null})")
    joined = df.join(
        lookup_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())
