"""Season dashboards: results, trends, top scorers, standings and shot efficiency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pitchlake.functions.columns import alias_columns, asc_nulls_last
from pitchlake.functions.dates import date_to_season
from pitchlake.marts.players import PLAYER_MATCH_KEY
from pitchlake.marts.staging import unpivot_match_sides, with_season
from pitchlake.marts.teams import TEAM_SEASON_KEY, dated_team_matches
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.ordered import RangePartitionedRows
from pitchlake.operators.ranking import top_n_per_group, with_rank
from pitchlake.star.dimensions import position_group

MOVING_AVERAGE_MATCHES = 5
TOP_SCORERS = 10
POINTS_PER_WIN = 3


def season_overview(team_match_stats: DataFrame) -> DataFrame:
    """Aggregate results, goals, expected-goal difference, possession and shots per goal by team-season."""
    valid_stats = team_match_stats.dropna(subset=["match_id", "team_id"])
    return valid_stats.groupBy(
        "team_id", *alias_columns(season=date_to_season("match_date")), "team_name"
    ).agg(
        *alias_columns(
            matches="count(*)",
            wins="count_if(match_result = 'Win')",
            draws="count_if(match_result = 'Draw')",
            losses="count_if(match_result = 'Loss')",
            goals="sum(total_team_goals)",
            shots="sum(total_shots)",
            xg="sum(total_team_xg)",
            xg_difference="sum(xg_difference)",
            avg_possession="avg(possession_pct)",
            shots_per_goal="try_divide(sum(total_shots), sum(total_team_goals))",
        )
    )


def possession_trend(
    team_match_stats: DataFrame, window_size: int = MOVING_AVERAGE_MATCHES
) -> DataFrame:
    """Return possession per team-match, with its average over the last `window_size` matches and season to date."""
    base_cols = ["team_id", "match_id", "season", "match_date"]
    team_matches = dated_team_matches(team_match_stats).select(
        *base_cols, "possession_pct"
    )
    trend = (
        RangePartitionedRows.of(
            team_matches, TEAM_SEASON_KEY, ["match_date", "match_id"]
        )
        .running_sums(
            match_number="1",
            total="possession_pct",
            measured="int(possession_pct IS NOT NULL)",
        )
        .preceding("earlier", "possession_pct", window_size - 1)
        .to_frame()
        .select(
            "*",
            *alias_columns(
                recent="array_compact(array_append(reverse(earlier), possession_pct))"
            ),
        )
    )
    return trend.select(
        *base_cols,
        "match_number",
        "possession_pct",
        *alias_columns(
            moving_avg="try_divide(aggregate(recent, 0D, (total, value) -> total + value), size(recent))",
            season_avg_to_date="try_divide(total, measured)",
        ),
    )


def top_scorers(player_seasons: DataFrame, top_n: int = TOP_SCORERS) -> DataFrame:
    """Return each season's top scorers across all competitions, comparing their goals with expected goals."""
    order_by = [
        desc("total_goals"),
        *asc_nulls_last("player_id", "team_id", "competition_id"),
    ]
    return top_n_per_group(player_seasons, ["season"], order_by, top_n, "rank").select(
        "season",
        "rank",
        "player_id",
        "player_name",
        "team_id",
        "competition_id",
        "matches_played",
        "total_goals",
        "total_xg",
        "goals_minus_xg",
    )


def league_standings(matches: DataFrame) -> DataFrame:
    """Compute standings per competition and season, ranked by points, goal difference and goals scored."""
    league_key = ["competition_id", "season_id"]
    completed_matches = matches.dropna(
        subset=["match_id", "home_team_id", "away_team_id", "home_score", "away_score"]
    )
    team_records = (
        unpivot_match_sides(completed_matches)
        .groupBy(*league_key, "team_id")
        .agg(
            *alias_columns(
                played="count(*)",
                wins="count_if(score > opponent_score)",
                draws="count_if(score = opponent_score)",
                losses="count_if(score < opponent_score)",
                goals_for="sum(score)",
                goals_against="sum(opponent_score)",
            )
        )
        .select(
            "*",
            *alias_columns(
                points=f"{POINTS_PER_WIN} * wins + draws",
                margin="goals_for - goals_against",
            ),
        )
    )
    return with_rank(
        team_records, league_key, ["points", "margin", "goals_for"], "rank"
    ).drop("margin")


def shot_efficiency(distinct_events: DataFrame, matches: DataFrame) -> DataFrame:
    """Roll up shots, goals and conversion rate. `depth` is 0 (grand total), 1 (competition), 2 (season) or 3 (team)."""
    rollup_cols = ["competition_id", "season_id", "team_id"]
    per_shooter = (
        distinct_events.filter("event_type_name = 'Shot'")
        .groupBy(*PLAYER_MATCH_KEY)
        .agg(
            *alias_columns(
                shots="count(*)",
                goals="count_if(is_goal)",
                xg="coalesce(sum(shot_xg), 0)",
            )
        )
    )
    measures = {
        "shots": "sum(shots)",
        "goals": "sum(goals)",
        "shooters": "count(DISTINCT player_id)",
        "xg": "sum(xg)",
        "conversion": "sum(goals) / sum(shots)",
    }
    return (
        lookup_join(
            per_shooter,
            matches.select("match_id", "competition_id", "season_id"),
            ["match_id"],
        )
        .rollup(*rollup_cols)
        .agg(
            *alias_columns(
                depth=f"{len(rollup_cols)} - bit_count(grouping_id())", **measures
            )
        )
        .select("depth", *rollup_cols, *measures)
    )


def position_group_output(
    player_matches: DataFrame, fact_lineups: DataFrame, matches: DataFrame
) -> DataFrame:
    """Aggregate stats by team-season and position group. Players listed twice use their lowest `position_id`."""
    positions = fact_lineups.groupBy(*PLAYER_MATCH_KEY).agg(
        *alias_columns(position_id="min(position_id)")
    )
    enriched = with_season(
        lookup_join(player_matches, positions, PLAYER_MATCH_KEY), matches
    )
    sums = {
        name: f"sum({name})"
        for name in ("passes_completed", "total_goals", "total_xg", "counterpressures")
    }
    return enriched.groupBy(
        *TEAM_SEASON_KEY, *alias_columns(position_group=position_group("position_id"))
    ).agg(
        *alias_columns(
            appearances="count(*)", players="count(DISTINCT player_id)", **sums
        )
    )
