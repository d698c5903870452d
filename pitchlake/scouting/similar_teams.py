"""Nearest-neighbour search by possession among teams in the same style cluster."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from pitchlake.functions.columns import (
    alias_columns,
    asc_nulls_last,
    require_columns,
    union_all,
)
from pitchlake.marts.teams import TEAM_SEASON_KEY
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.neighbours import (
    find_nearest_neighbours,
    prune_tied_candidates,
)
from pitchlake.operators.ranking import top_n_per_group
from pitchlake.scouting.profiles import TEAM_LABEL
from pitchlake.scouting.twins import KEY_METRICS, UnknownProfileError

MAX_SIMILAR_TEAMS = 10
MIN_MATCHES = 11


def similar_teams(
    published_styles: DataFrame, target_label: str | None = None
) -> DataFrame:
    """Return up to ten similar team-seasons for `target_label`, e.g. 'Team (2021/2022)', or for every team-season.

    Each row also includes the number of teams found for its target and their mean possession and pressing.
    """
    required_columns = [
        *TEAM_SEASON_KEY,
        "team_name",
        "matches_played",
        "cluster",
        *KEY_METRICS,
    ]
    styles = require_columns(published_styles, required_columns).filter(
        f"matches_played >= {MIN_MATCHES}"
    )
    teams = styles.select(
        *alias_columns(
            id="struct(team_id, season)",
            scope="cluster",
            vector="array(avg_possession)",
        ),
        # Rows sharing the target's label are excluded. A null label falls back to the key, excluding only the target.
        *alias_columns(
            team_label=TEAM_LABEL,
            label=f"coalesce({TEAM_LABEL}, to_json(struct(team_id, season)))",
        ),
        *KEY_METRICS,
    )
    targets = (
        teams
        if target_label is None
        else teams.filter(col("team_label") == target_label)
    )
    if target_label is not None and targets.isEmpty():
        raise UnknownProfileError(
            f"no team-season with at least {MIN_MATCHES} matches is labelled {target_label!r}"
        )

    possession_not_null = "avg_possession IS NOT NULL"
    nearest = find_nearest_neighbours(
        targets.filter(possession_not_null),
        teams.filter(possession_not_null),
        MAX_SIMILAR_TEAMS,
    )
    pairs = union_all(
        [
            nearest.select("target", "candidate", "distance"),
            _pairs_with_null_possession(targets, teams),
        ]
    )
    order = asc_nulls_last("distance", "candidate.team_id", "candidate.season")
    ranked = top_n_per_group(pairs, ["target"], order, MAX_SIMILAR_TEAMS, "rank")
    ranked = lookup_join(
        ranked,
        teams.select("id", *alias_columns(target_label="team_label", cluster="scope")),
        {"target": "id"},
    )
    ranked = lookup_join(
        ranked, teams.select("id", "team_label", *KEY_METRICS), {"candidate": "id"}
    )

    target_window = Window.partitionBy("target")
    return ranked.select(
        *alias_columns(target_team_id="target.team_id", target_season="target.season"),
        "target_label",
        "cluster",
        "rank",
        "candidate.*",
        "team_label",
        *KEY_METRICS,
        *alias_columns(
            possession_diff="distance",
            teams_found=F.max("rank").over(target_window),
            group_possession=avg("avg_possession").over(target_window),
            group_pressing=avg("pressing_intensity").over(target_window),
        ),
    )


def _pairs_with_null_possession(targets: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the target-candidate pairs with null possession on either side that could still rank in the top N.

    These pairs have no distance and all tie for last place, so a shortlist per style is enough. It is drawn from all
    of the style's teams for a target with null possession, and from its teams with null possession otherwise.
    """
    candidates = teams.select(
        "*", *alias_columns(to_unknown="explode(array(true, false))")
    )
    candidates = candidates.filter("to_unknown OR avg_possession IS NULL")
    join_keys = ["scope", "to_unknown"]
    shortlist = prune_tied_candidates(candidates, join_keys, MAX_SIMILAR_TEAMS).select(
        *join_keys, *alias_columns(candidate="id", candidate_label="label")
    )
    keyed_targets = targets.select(
        "scope",
        "label",
        *alias_columns(target="id", to_unknown="avg_possession IS NULL"),
    )
    return (
        lookup_join(keyed_targets, shortlist, join_keys)
        .filter("label != candidate_label")
        .select("target", "candidate")
    )
