"""Playing-style reports: cluster summaries, season-over-season transitions and cluster count evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, sqrt, struct
from pyspark.sql.types import StructType

from pitchlake.functions.columns import alias_columns
from pitchlake.functions.dates import previous_season
from pitchlake.functions.vectors import (
    array_argmin,
    squared_distance,
    squared_distances,
    vector_literals,
)
from pitchlake.marts.teams import TEAM_SEASON_KEY
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.kmeans import ZERO_DISTANCE_TOLERANCE, Clustering, fit_kmeans
from pitchlake.operators.scaling import Scaler, standardise
from pitchlake.sources.tables import empty_table
from pitchlake.styles.features import NETWORK_FEATURES, STYLE_FEATURES

STYLE_COUNTS = range(2, 9)
SELECTION_SCHEMA = (
    "k int, profiles bigint, smallest_cluster bigint, cost double, silhouette double"
)


def cluster_summary(styles: DataFrame) -> DataFrame:
    """Return the team-season count and unscaled feature means for each style."""
    avg_exprs = {name: f"avg({name})" for name in STYLE_FEATURES}
    return styles.groupBy("cluster", "style_name").agg(
        *alias_columns(profiles="count(*)", **avg_exprs)
    )


def network_summary(styles: DataFrame) -> DataFrame:
    """Return each style's share of teams and mean passing network features per season."""
    key = ["season", "cluster", "style_name"]
    avg_exprs = {name: f"avg({name})" for name in NETWORK_FEATURES}
    per_style = styles.groupBy(*key).agg(*alias_columns(teams="count(*)", **avg_exprs))
    # Each season has one row per style here, so the window partitions are small.
    share = col("teams") / F.sum("teams").over(Window.partitionBy("season"))
    return per_style.select(
        *key, "teams", share.alias("season_share"), *NETWORK_FEATURES
    )


def transitions(
    styles: DataFrame, scaler: Scaler, team_season_managers: DataFrame
) -> DataFrame:
    """Compute each team's style shift between consecutive seasons and flag manager changes."""
    team_seasons = lookup_join(
        styles.select(*TEAM_SEASON_KEY, "style_name", scaler.vector().alias("vector")),
        team_season_managers.select(*TEAM_SEASON_KEY, "manager_id"),
        TEAM_SEASON_KEY,
    )
    previous = team_seasons.toDF(
        "team_id",
        "previous_season",
        "previous_style",
        "previous_vector",
        "previous_manager",
    )
    current = team_seasons.withColumn("previous_season", previous_season("season"))
    season_pairs = lookup_join(
        current, previous, ["team_id", "previous_season"]
    ).filter("previous_style IS NOT NULL")
    return season_pairs.select(
        *TEAM_SEASON_KEY,
        "previous_season",
        "style_name",
        "previous_style",
        *alias_columns(
            style_changed="style_name != previous_style",
            shift=sqrt(squared_distance("vector", "previous_vector")),
            manager_changed="manager_id != previous_manager",
        ),
    )


def evaluate_cluster_counts(
    features: DataFrame, k_values: Sequence[int] = STYLE_COUNTS
) -> DataFrame:
    """Compute the k-means cost and silhouette score for each k below the number of distinct profiles."""
    profiles, _ = standardise(
        features.select(*TEAM_SEASON_KEY, *STYLE_FEATURES), STYLE_FEATURES
    )
    models = fit_kmeans(profiles, TEAM_SEASON_KEY, k_values)
    # Skip degenerate fits: once k reaches the number of distinct vectors, every vector coincides with a centroid.
    trials = [
        _as_struct(k, model)
        for k, model in models.items()
        if model.farthest_distance > ZERO_DISTANCE_TOLERANCE
    ]
    if not trials:
        return empty_table(features.sparkSession, StructType.fromDDL(SELECTION_SCHEMA))
    scored = _with_silhouette(profiles.select("vector", inline(array(*trials))))
    return scored.groupBy("k").agg(
        *alias_columns(
            profiles="count(*)",
            smallest_cluster="bigint(min(sizes[own]))",
            cost="sum(to_means[own])",
            silhouette="avg(silhouette)",
        )
    )


def _as_struct(k: int, model: Clustering) -> Column:
    sizes_and_variances = vector_literals([model.sizes, model.costs / model.sizes])
    return struct(
        *alias_columns(
            k=lit(k),
            centres=vector_literals(model.centres),
            means=vector_literals(model.means),
        ),
        *alias_columns(sizes=sizes_and_variances[0], spreads=sizes_and_variances[1]),
    )


def _with_silhouette(df: DataFrame) -> DataFrame:
    """Add the silhouette score using squared Euclidean distance, which avoids pairwise row comparisons.

    A vector's mean squared distance to a cluster's members is its squared distance to the cluster's mean plus
    the within-cluster variance.
    """
    return (
        df.withColumns(
            {
                "to_centres": squared_distances("vector", "centres"),
                "to_means": squared_distances("vector", "means"),
            }
        )
        .select("*", *alias_columns(own=array_argmin("to_centres")))
        .select(
            "*",
            *alias_columns(
                within="try_divide((to_means[own] + spreads[own]) * sizes[own], sizes[own] - 1)",
                beyond="array_min(transform(to_means, (d, i) -> if(i = own, NULL, d + spreads[i])))",
            ),
        )
        .select(
            "*",
            *alias_columns(
                silhouette="coalesce(try_divide(beyond - within, greatest(within, beyond)), 0)"
            ),
        )
    )
