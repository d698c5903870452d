"""Expected threat (xT): each pitch zone's probability of leading to a goal, and the xT players add by moving the ball."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pitchlake.functions.columns import alias_columns
from pitchlake.marts.players import PLAYER_MATCH_KEY
from pitchlake.marts.staging import with_season

# Zones are square grid cells, numbered along y and then along x.
ZONE_SIZE = 10
COLUMNS, ROWS = 12, 8
NUM_ZONES = COLUMNS * ROWS
# Absorbing states for actions that do not end in a zone.
GOAL, NOTHING = NUM_ZONES, NUM_ZONES + 1


def _zone_id_sql(prefix: str) -> str:
    def bin_index_sql(axis: str, num_bins: int) -> str:
        return f"int(floor(least(greatest({prefix}_{axis}, 0), {(num_bins - 1) * ZONE_SIZE})) DIV {ZONE_SIZE})"

    return f"{bin_index_sql('x', COLUMNS)} * {ROWS} + {bin_index_sql('y', ROWS)}"


def extract_actions_with_zones(distinct_events: DataFrame) -> DataFrame:
    """Return the start `zone` and next state (`lead_to`) of passes, carries and shots.

    Penalty shoot-outs and events without a start location are excluded.
    """
    to_state = f"""CASE WHEN event_type_name = 'Shot' THEN if(is_goal, {GOAL}, {NOTHING})
                        WHEN is_pass_successful AND end_location_x IS NOT NULL AND end_location_y IS NOT NULL
                        THEN {_zone_id_sql("end_location")} ELSE {NOTHING} END"""
    actions = distinct_events.filter(
        "event_type_name IN ('Pass', 'Carry', 'Shot') AND NOT period <=> 5"
    )
    with_location = actions.dropna(subset=["location_x", "location_y"])
    return with_location.select(
        *PLAYER_MATCH_KEY,
        *alias_columns(zone=_zone_id_sql("location"), lead_to=to_state),
    )


def zone_threats(actions: DataFrame) -> DataFrame:
    """Return every zone with its minimum `x` and `y`, its action count (`actions`) and its xT (`threat`).

    A zone's xT is the mean value of its actions' next states. Spark counts the transitions (fewer than 10,000
    distinct pairs), and the driver solves the linear system exactly for the zones from which a goal is reachable.
    All other zones have zero xT, including closed cycles that the ball never leaves.
    """
    transitions = np.zeros((NUM_ZONES, NOTHING + 1))
    for zone, to_state, count in actions.groupBy("zone", "lead_to").count().collect():
        transitions[zone, to_state] = count
    moves = transitions[:, :NUM_ZONES]
    goals = transitions[:, GOAL]
    totals = transitions.sum(axis=1)
    reaches_goal = goals > 0
    for _ in range(NUM_ZONES):
        reaches_goal |= moves @ reaches_goal > 0
    threats = np.zeros(NUM_ZONES)
    threats[reaches_goal] = np.linalg.solve(
        (np.diag(totals) - moves)[np.ix_(reaches_goal, reaches_goal)],
        goals[reaches_goal],
    )
    return actions.sparkSession.range(NUM_ZONES, numPartitions=1).select(
        *alias_columns(
            zone="int(id)",
            x=f"int(id DIV {ROWS}) * {ZONE_SIZE}",
            y=f"int(id % {ROWS}) * {ZONE_SIZE}",
        ),
        *alias_columns(
            actions=lit(totals.astype(np.int64))[col("id")],
            threat=lit(threats)[col("id")],
        ),
    )


def threat_added(
    actions: DataFrame, threats: DataFrame, matches: DataFrame
) -> DataFrame:
    """Aggregate the move count, total starting xT and total xT added by player, team and season."""
    threat_by_zone = lit(
        [row.threat for row in sorted(threats.select("zone", "threat").collect())]
    )
    start_xt = threat_by_zone[col("zone")]
    end_xt = threat_by_zone[col("lead_to")]
    moves = actions.filter(f"lead_to < {NUM_ZONES} AND player_id IS NOT NULL")
    measures = {
        "moves": F.count("*"),
        "start_threat": F.sum(start_xt),
        "threat_added": F.sum(end_xt - start_xt),
    }
    per_match = with_season(
        moves.groupBy(*PLAYER_MATCH_KEY).agg(*alias_columns(**measures)), matches
    )
    return per_match.groupBy("player_id", "team_id", "season").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
