"""Manager assignments for each team by match, season and spell."""

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns
from pitchlake.functions.dates import date_to_season
from pitchlake.marts.staging import unpivot_match_sides, stg_matches
from pitchlake.marts.teams import TEAM_SEASON_KEY
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.ordered import RangePartitionedRows


def managed_sides(dim_match: DataFrame) -> DataFrame:
    """Return the distinct (match, date, team, first listed manager) rows for matches with a non-null id."""
    sides = unpivot_match_sides(
        stg_matches(dim_match, "home_manager_id", "away_manager_id")
    )
    duplicates_home_side = "side = 'away' AND team_id <=> opponent_team_id AND manager_id <=> opponent_manager_id"
    distinct_sides = sides.filter(
        f"match_id IS NOT NULL AND NOT ({duplicates_home_side})"
    )
    return distinct_sides.select("match_id", "match_date", "team_id", "manager_id")


def team_season_managers(sides: DataFrame, dim_manager: DataFrame) -> DataFrame:
    """Return the manager with the most matches in each team-season, breaking ties by smallest id."""
    main_managers = (
        sides.filter("team_id IS NOT NULL")
        .groupBy(
            "team_id", *alias_columns(season=date_to_season("match_date")), "manager_id"
        )
        .agg(*alias_columns(matches="count(manager_id)"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *alias_columns(
                manager_id="min_by(manager_id, struct(-matches, manager_id))",
                matches_managed="max(matches)",
                managers_used="count(manager_id)",
            )
        )
    )
    return _with_manager_name(main_managers, dim_manager).select(
        *TEAM_SEASON_KEY,
        "manager_id",
        "manager_name",
        "matches_managed",
        "managers_used",
    )


def manager_spells(sides: DataFrame, dim_manager: DataFrame) -> DataFrame:
    """Group each team's consecutive matches under one manager into spells, each valid until the next begins.

    Matches with a null date or manager are ignored and do not end a spell.
    """
    spells = (
        RangePartitionedRows.of(
            sides.dropna(), ["team_id"], ["match_date", "match_id", "manager_id"]
        )
        .preceding("earlier_manager", "manager_id", 1)
        .running_sums(spell_number="if(manager_id <=> get(earlier_manager, 0), 0, 1)")
        .to_frame()
        .groupBy("team_id", "spell_number", "manager_id")
        .agg(*alias_columns(valid_from="min(match_date)", matches="count(*)"))
    )
    next_spells = spells.select(
        "team_id",
        *alias_columns(spell_number="spell_number - 1", valid_to="valid_from"),
    )
    return _with_manager_name(
        lookup_join(spells, next_spells, ["team_id", "spell_number"]), dim_manager
    ).select(
        "team_id",
        "spell_number",
        "manager_id",
        "manager_name",
        "valid_from",
        "valid_to",
        "matches",
        *alias_columns(is_current="valid_to IS NULL"),
    )


def _with_manager_name(df: DataFrame, dim_manager: DataFrame) -> DataFrame:
    return lookup_join(
        df, dim_manager.select("manager_id", "manager_name"), ["manager_id"]
    )
