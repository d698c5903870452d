"""Dimension tables of the star schema.

Raw records repeat an entity's attributes wherever they reference it. Each `extract_*` function returns those
occurrences with `landed_at`, and each dimension deduplicates to the latest record per id, leaving strings unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from pitchlake.functions.columns import alias_columns
from pitchlake.operators.survivors import latest_per_key
from pitchlake.sources.schemas import MATCH
from pitchlake.star.facts import fact_lineups

SIDES = ("home", "away")

# The provider's position ids in each group.
POSITION_GROUPS = {
    "Goalkeeper": [1],
    "Defender": [2, 3, 4, 5, 6, 7, 8],
    "Midfielder": [9, 10, 11, 12, 13, 14, 15, 16, 18, 19, 20],
    "Forward": [17, 21, 22, 23, 24, 25],
}


def _get_latest_records(records: DataFrame, key: str) -> DataFrame:
    return latest_per_key(records, key).drop("landed_at")


def extract_competition_records(raw_competitions: DataFrame) -> DataFrame:
    """Extract the competition attributes from each competition-season record."""
    return raw_competitions.selectExpr(
        "competition_id",
        "competition_name",
        "country_name AS country",
        "competition_gender",
        "competition_youth",
        "competition_international",
        "landed_at",
    )


def extract_team_records(raw_matches: DataFrame) -> DataFrame:
    """Extract the home and away teams from each match record."""
    team_structs = ", ".join(
        f"""struct({side}_team.{side}_team_id AS team_id, {side}_team.{side}_team_name AS team_name,
                   {side}_team.country.name AS country, {side}_team.{side}_team_gender AS team_gender)"""
        for side in SIDES
    )
    return raw_matches.selectExpr(f"inline(array({team_structs}))", "landed_at")


def extract_manager_records(raw_matches: DataFrame) -> DataFrame:
    """Extract all home and away managers from each match record."""
    manager_arrays = ", ".join(
        f"coalesce({side}_team.managers, array())" for side in SIDES
    )
    return raw_matches.selectExpr(
        f"explode(concat({manager_arrays})) AS manager", "landed_at"
    ).select(
        *alias_columns(
            manager_id="manager.id",
            manager_name="manager.name",
            manager_nickname="manager.nickname",
            manager_dob="manager.dob",
            manager_country="manager.country.name",
        ),
        "landed_at",
    )


def extract_optional_entity_records(raw_matches: DataFrame, entity: str) -> DataFrame:
    """Extract the referee or stadium from each match record, skipping null ids. The column may be missing."""
    if entity not in raw_matches.columns:
        raw_matches = raw_matches.withColumn(
            entity, lit(None).cast(MATCH[entity].dataType)
        )
    return raw_matches.filter(f"{entity}.id IS NOT NULL").selectExpr(
        f"{entity}.id AS {entity}_id",
        f"{entity}.name AS {entity}_name",
        f"{entity}.country.name AS country",
        "landed_at",
    )


def extract_player_records(raw_lineups: DataFrame) -> DataFrame:
    """Extract all players from each lineup record."""
    return raw_lineups.selectExpr("inline(lineup)", "landed_at").selectExpr(
        "player_id",
        "player_name",
        "player_nickname AS nickname",
        "country.name AS country",
        "landed_at",
    )


def extract_match_versions(raw_matches: DataFrame) -> DataFrame:
    """Flatten every ingested version of each match to its ids, date and score."""
    return raw_matches.selectExpr(
        "match_id",
        "competition.competition_id",
        "season.season_id",
        "match_date",
        "kick_off",
        "home_team.home_team_id",
        "away_team.away_team_id",
        *(f"get({side}_team.managers, 0).id AS {side}_manager_id" for side in SIDES),
        "stadium.id AS stadium_id",
        "referee.id AS referee_id",
        "home_score",
        "away_score",
        "competition_stage.name AS competition_stage",
        "landed_at",
    )


def dim_competition(raw_competitions: DataFrame) -> DataFrame:
    """Return one row per competition."""
    return _get_latest_records(
        extract_competition_records(raw_competitions), "competition_id"
    )


def dim_season(raw_competitions: DataFrame) -> DataFrame:
    """Return one row per season id. A season shared by several competitions references only one of them."""
    records = raw_competitions.select(
        "season_id", "season_name", "competition_id", "landed_at"
    )
    return _get_latest_records(records, "season_id")


def dim_manager(raw_matches: DataFrame) -> DataFrame:
    """Return one row per manager."""
    return _get_latest_records(extract_manager_records(raw_matches), "manager_id")


def dim_referee(raw_matches: DataFrame) -> DataFrame:
    """Return one row per referee."""
    return _get_latest_records(
        extract_optional_entity_records(raw_matches, "referee"), "referee_id"
    )


def dim_stadium(raw_matches: DataFrame) -> DataFrame:
    """Return one row per stadium. `city` is null because the provider does not supply it."""
    stadiums = _get_latest_records(
        extract_optional_entity_records(raw_matches, "stadium"), "stadium_id"
    )
    return stadiums.select("*", *alias_columns(city="string(NULL)"))


def dim_team(raw_matches: DataFrame) -> DataFrame:
    """Return one row per team."""
    return _get_latest_records(extract_team_records(raw_matches), "team_id").select(
        "*", *alias_columns(type="'Club'")
    )


def dim_match(raw_matches: DataFrame) -> DataFrame:
    """Return the latest version of each match."""
    return _get_latest_records(extract_match_versions(raw_matches), "match_id")


def dim_player(raw_lineups: DataFrame) -> DataFrame:
    """Return one row per player, with nulls for the biographical columns the provider does not supply."""
    return _get_latest_records(extract_player_records(raw_lineups), "player_id").select(
        "*",
        *alias_columns(
            birth_date="string(NULL)", role="string(NULL)", footedness="string(NULL)"
        ),
        *alias_columns(height="int(NULL)", weight="int(NULL)"),
    )


def dim_position(raw_lineups: DataFrame) -> DataFrame:
    """Return one row per position that appears as a player's first position in a lineup, with its group."""
    records = fact_lineups(raw_lineups, keep=["landed_at"]).filter(
        "position_id IS NOT NULL"
    )
    positions = _get_latest_records(
        records.select("position_id", "position_name", "landed_at"), "position_id"
    )
    return positions.withColumn("position_group", position_group("position_id"))


def position_group(id_column: str) -> Column:
    """Map a position id column to its position group, or 'Unknown' for a null or unmapped id."""
    groups = [
        when(col(id_column).isin(ids), group) for group, ids in POSITION_GROUPS.items()
    ]
    return coalesce(*groups, lit("Unknown"))
