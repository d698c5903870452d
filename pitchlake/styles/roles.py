"""K-means clustering of player-seasons into roles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, sqrt

from pitchlake.functions.columns import alias_columns
from pitchlake.functions.vectors import (
    array_argmin,
    squared_distance,
    squared_distances,
    vector_literals,
)
from pitchlake.marts.players import PLAYER_SEASON_KEY
from pitchlake.operators.kmeans import fit_kmeans
from pitchlake.operators.scaling import standardise

NUM_ROLES = 4
ROLE_FEATURES = (
    "pass_completion_pct",
    "progressive_passes_per_match",
    "shots_per_match",
    "xg_per_match",
    "dribbles_completed_per_match",
    "counterpressures_per_match",
)


def player_roles(player_seasons: DataFrame, num_roles: int = NUM_ROLES) -> DataFrame:
    """Return each player-season's role `cluster` (0 is the largest) and its `distance` to the cluster mean."""
    players, _ = standardise(
        player_seasons.select(*PLAYER_SEASON_KEY, *ROLE_FEATURES), ROLE_FEATURES
    )
    model = fit_kmeans(players, PLAYER_SEASON_KEY, [num_roles]).get(num_roles)
    if model is None:
        return players.select(
            *PLAYER_SEASON_KEY,
            *alias_columns(cluster="int(NULL)", distance="double(NULL)")
        )

    size_order = (-model.sizes).argsort(kind="stable")
    cluster_mean = get(vector_literals(model.means[size_order]), "cluster")
    return (
        players.withColumn(
            "to_centres",
            squared_distances("vector", vector_literals(model.centres[size_order])),
        )
        .withColumn("cluster", array_argmin("to_centres"))
        .select(
            *PLAYER_SEASON_KEY,
            "cluster",
            sqrt(squared_distance("vector", cluster_mean)).alias("distance")
        )
    )
