"""Release check that diffs the marts of two builds by key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.marts.players import PLAYER_MATCH_KEY, PLAYER_SEASON_KEY
from pitchlake.sources.tables import store
from pitchlake.star.catalog import TableSource

MART_KEYS = {
    "player_match_stats": PLAYER_MATCH_KEY,
    "team_match_stats": ("match_id", "team_id"),
    "passing_network": (*PLAYER_MATCH_KEY, "recipient_player_id"),
    "player_season_aggregates": PLAYER_SEASON_KEY,
}
KEY_COLUMNS = (*PLAYER_MATCH_KEY, "recipient_player_id", "season", "competition_id")

# Summation order changes a double by far less than this tolerance, and a rounded value by at most one in its last digit.
FLOAT_TOLERANCE = 1e-6
ROUNDING_TOLERANCE_BY_SUFFIX = {
    "_pct": 0.01,
    "_per_match": 0.01,
    "goals_minus_xg": 0.01,
    "xg_per_shot": 0.001,
}


def compare_builds(old: TableSource, new: TableSource, out_dir: str) -> DataFrame:
    """Store in `<out_dir>/differences`, and return, every key of a mart that is added, removed or changed."""

    def diff_mart(mart: str, keys: tuple[str, ...]) -> DataFrame:
        builds = {"old": old(mart), "new": new(mart)}
        renamed = {
            name: df.withColumnRenamed("passer_player_id", "player_id")
            for name, df in builds.items()
        }
        return _changed_keys(renamed, keys).withColumn("model", lit(mart))

    diffs = union_all(diff_mart(mart, keys) for mart, keys in MART_KEYS.items())
    report = diffs.select(
        "model", *KEY_COLUMNS, "change_type", "old_rows", "new_rows", "changed_columns"
    )
    return store(report, f"{out_dir}/differences")


def _changed_keys(builds: Mapping[str, DataFrame], keys: tuple[str, ...]) -> DataFrame:
    """Diff two builds in one shuffle. `keys` is the mart's grain: one row per key, or a few if teams are inconsistent."""
    measures = {name: dtype for name, dtype in builds["old"].dtypes if name not in keys}
    combined = union_all(
        df.select(*keys, struct(*measures).alias(name)) for name, df in builds.items()
    )
    # Repartition first: partial aggregation does not shrink collected lists, and they cost more to shuffle than rows.
    combined = combined.repartition(*keys)
    paired = (
        combined.groupBy(*keys)
        .agg(*alias_columns(old="collect_list(old)", new="collect_list(new)"))
        .filter("old != new")
    )
    diff_sql = ", ".join(
        f"if({_values_differ_sql(name, dtype)}, '{name}', NULL)"
        for name, dtype in measures.items()
    )
    return paired.select(
        *keys,
        *alias_columns(
            change_type="CASE WHEN size(old) = 0 THEN 'added' WHEN size(new) = 0 THEN 'removed' ELSE 'changed' END",
            old_rows="bigint(size(old))",
            new_rows="bigint(size(new))",
            changed_columns=f"if(size(old) = 0 OR size(new) = 0, array(), array_compact(array({diff_sql})))",
        ),
    ).filter("change_type != 'changed' OR size(changed_columns) > 0")


def _values_differ_sql(name: str, dtype: str) -> str:
    """Build a SQL predicate that is true when a column's sorted old and new values differ in count or value."""
    mismatch_sql = "NOT a <=> b"
    if dtype == "double":
        tolerance = max(
            (
                tol
                for suffix, tol in ROUNDING_TOLERANCE_BY_SUFFIX.items()
                if name.endswith(suffix)
            ),
            default=0,
        )
        mismatch_sql = (
            f"coalesce(abs(a - b) > {tolerance + FLOAT_TOLERANCE}D, {mismatch_sql})"
        )
    pairwise_sql = f"zip_with(sort_array(old.{name}), sort_array(new.{name}), (a, b) -> {mismatch_sql})"
    return f"size(old) != size(new) OR array_contains({pairwise_sql}, true)"
