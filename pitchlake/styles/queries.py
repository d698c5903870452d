"""Feature, playing-style and player-role queries over the archive in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.models import Archive
from pitchlake.operators.scaling import standardise
from pitchlake.sources.scratch import scratch_folder
from pitchlake.sources.tables import store
from pitchlake.styles import features, model, reports, roles


def team_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team-season features derived from match statistics and passing networks."""
    return Archive(spark, data_dir).team_season_features


def scaled_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the seven style features and save the fitted scaler for reuse on other data."""
    profiles, scaler = standardise(
        Archive(spark, data_dir).team_season_features, features.STYLE_FEATURES
    )
    scaler.save(spark, out_dir or scratch_folder(spark))
    return features.scaled_columns(profiles)


def prematch_feature_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each team's season-to-date features before each match, and return the table."""
    prematch_df = features.prematch_features(Archive(spark, data_dir).team_match_stats)
    sorted_df = prematch_df.hint("rebalance", "team_id").sortWithinPartitions(
        "team_id", "match_id"
    )
    return store(sorted_df, f"{out_dir or scratch_folder(spark)}/prematch_features")


def style_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature means of each playing-style cluster."""
    styles, _ = model.fit_styles(Archive(spark, data_dir).team_season_features)
    return reports.cluster_summary(styles)


def style_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise passing network features by season and playing style."""
    styles, _ = model.fit_styles(Archive(spark, data_dir).team_season_features)
    return reports.network_summary(styles)


def style_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season-over-season style shift and whether its manager changed."""
    archive = Archive(spark, data_dir)
    styles, style_model = model.fit_styles(archive.team_season_features)
    return reports.transitions(styles, style_model.scaler, archive.team_season_managers)


def style_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cost and silhouette score for two to eight style clusters."""
    return reports.evaluate_cluster_counts(
        Archive(spark, data_dir).team_season_features
    )


def style_new_season_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the style model on past seasons, save it, and label the latest season without refitting."""
    team_seasons = Archive(spark, data_dir).team_season_features
    return model.score_latest_season(team_seasons, out_dir or scratch_folder(spark))


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player-seasons into four roles by their per-match statistics."""
    return roles.player_roles(Archive(spark, data_dir).player_season_totals)
