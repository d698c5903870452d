"""Prediction jobs that read the archive in `data_dir` and write to `out_dir` or a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.models import Archive
from pitchlake.prediction import outcomes, threat
from pitchlake.sources.scratch import materialize, scratch_folder
from pitchlake.sources.tables import store
from pitchlake.styles.queries import prematch_feature_store


def match_outcome_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on past seasons' pre-match features and predict home, draw and away probabilities for every match."""
    base_dir = out_dir or scratch_folder(spark)
    prematch_features = prematch_feature_store(spark, data_dir, base_dir)
    return outcomes.forecast_latest_season(
        Archive(spark, data_dir).stg_matches, prematch_features, base_dir
    )


def player_threat_added(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the expected threat (xT) of each pitch zone and return the xT added by players' passes and carries."""
    archive = Archive(spark, data_dir)
    actions = materialize(threat.extract_actions_with_zones(archive.distinct_events))
    threats = store(
        threat.zone_threats(actions), f"{out_dir or scratch_folder(spark)}/zone_threats"
    )
    return threat.threat_added(actions, threats, archive.stg_matches)
