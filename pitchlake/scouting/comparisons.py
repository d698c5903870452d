"""Feature-level comparisons between a target profile and its twins (nearest neighbours)."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, posexplode

from pitchlake.functions.columns import alias_columns
from pitchlake.marts.teams import TEAM_SEASON_KEY
from pitchlake.operators.joins import lookup_join
from pitchlake.scouting.twins import TARGET_KEY, MAX_TWINS
from pitchlake.styles.features import STYLE_FEATURES

# Chart labels of the style features, in vector order.
SHORT_LABELS = [
    "Possession",
    "Passes",
    "Shots",
    "xG",
    "Pressing",
    "Shot Quality",
    "Width",
]
LONG_LABELS = [
    name.removeprefix("avg_").replace("_", " ").title() for name in STYLE_FEATURES
]


def feature_comparison(twins: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per target, twin and feature, with the unscaled and standardised values of both profiles."""
    values = profiles.select(*TEAM_SEASON_KEY, array(*STYLE_FEATURES), "vector")
    pairs = lookup_join(
        twins,
        values.toDF(*TARGET_KEY, "target_value", "target_scaled"),
        TARGET_KEY,
        nulls_match=True,
    )
    pairs = lookup_join(
        pairs,
        values.toDF(*TEAM_SEASON_KEY, "twin_value", "twin_scaled"),
        TEAM_SEASON_KEY,
        nulls_match=True,
    )
    value_columns = ["target_value", "twin_value", "target_scaled", "twin_scaled"]
    return explode_features(pairs, [*TARGET_KEY, "rank"], SHORT_LABELS, value_columns)


def comparison_matrix(
    twins: DataFrame, profiles: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Return one row per target and feature, with the standardised values of the target and its twins as columns."""
    columns = {
        f"twin_{rank}": f"any_value(vector) FILTER (WHERE rank = {rank})"
        for rank in range(1, MAX_TWINS + 1)
    }
    vectors = profiles.select(*TEAM_SEASON_KEY, "vector")
    pivoted = (
        lookup_join(twins, vectors, TEAM_SEASON_KEY, nulls_match=True)
        .groupBy(*TARGET_KEY)
        .agg(*alias_columns(**columns))
    )
    targets = (profiles if targets is None else targets).filter(
        "manager_name IS NOT NULL"
    )
    target_vectors = targets.select(vectors.columns).toDF(*TARGET_KEY, "target")
    with_twins = lookup_join(target_vectors, pivoted, TARGET_KEY, nulls_match=True)
    return explode_features(with_twins, TARGET_KEY, LONG_LABELS, ["target", *columns])


def explode_features(
    df: DataFrame, keys: Sequence[str], labels: list[str], array_columns: Iterable[str]
) -> DataFrame:
    """Explode each row into one row per `feature` label, with the corresponding element of each array column."""
    exploded = df.select("*", posexplode(lit(labels)).alias("position", "feature"))
    return exploded.select(
        *keys,
        "feature",
        *alias_columns(**{name: f"{name}[position]" for name in array_columns}),
    )
