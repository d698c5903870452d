"""Dashboard queries over the archive in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.dashboards import estimates, matches, seasons
from pitchlake.models import Archive


def season_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results, goals, expected-goal difference, possession and shot efficiency per team-season."""
    return seasons.season_overview(Archive(spark, data_dir).team_match_stats)


def possession_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's possession over a season, with a moving average."""
    return seasons.possession_trend(Archive(spark, data_dir).team_match_stats)


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scorers of each season."""
    return seasons.top_scorers(Archive(spark, data_dir).player_season_aggregates)


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each competition and season."""
    return seasons.league_standings(Archive(spark, data_dir).stg_matches)


def shot_efficiency_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up shot efficiency by competition, season and team, with subtotals and a grand total."""
    archive = Archive(spark, data_dir)
    return seasons.shot_efficiency(archive.unsifted_events, archive.stg_matches)


def position_group_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for goalkeepers, defenders, midfielders and forwards per team-season."""
    archive = Archive(spark, data_dir)
    lineups = archive.star("fact_lineups")
    return seasons.position_group_output(
        archive.player_match_totals, lineups, archive.stg_matches
    )


def match_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both teams' passes, pressures, expected goals and possession in each match."""
    return matches.match_comparison(Archive(spark, data_dir).match_totals)


def player_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's share of the team's passes, expected goals, goals and counterpressures per match."""
    return matches.player_contributions(Archive(spark, data_dir).player_match_totals)


def possession_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each possession's length, passes, shots, and start and end locations."""
    return matches.possession_sequences(Archive(spark, data_dir).named_events)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events, matches, players and passing pairs, per season and overall."""
    archive = Archive(spark, data_dir)
    return estimates.estimate_distinct_counts(
        archive.star("fact_events"), archive.stg_matches
    )


def approx_pass_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pass-length percentiles per team-season."""
    archive = Archive(spark, data_dir)
    return estimates.estimate_pass_quantiles(
        archive.distinct_events, archive.stg_matches
    )
