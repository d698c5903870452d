"""Match outcome forecasting from both teams' pre-match features."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from pitchlake.functions.columns import alias_columns
from pitchlake.functions.dates import date_to_season
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.scaling import Scaler
from pitchlake.operators.softmax import fit_softmax, predict_probabilities
from pitchlake.sources.filesystem import Journal
from pitchlake.sources.scratch import ScratchTables
from pitchlake.sources.tables import store
from pitchlake.star.dimensions import SIDES
from pitchlake.styles.features import PREMATCH_FEATURES

OUTCOMES = ("home", "draw", "away")
OUTCOME = """CASE WHEN home_score > away_score THEN 'home' WHEN home_score = away_score THEN 'draw'
                  WHEN home_score < away_score THEN 'away' END"""
FEATURES = tuple(f"{side}_{name}" for side in SIDES for name in PREMATCH_FEATURES)


@dataclass(frozen=True)
class OutcomeModel:
    """A fitted softmax regression model: imputation values for null features, the scaler and the weights."""

    stand_ins: dict[str, float]
    scaler: Scaler
    weights: list[list[float]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit on materialized fixtures that all have an `outcome`. Empty input yields uniform probabilities."""
        means = (
            train_df.select(
                *alias_columns(
                    **{name: f"coalesce(avg({name}), 0)" for name in FEATURES}
                )
            )
            .first()
            .asDict()
        )
        imputed = train_df.fillna(means)
        scaler = Scaler.fit(imputed, FEATURES)
        label = array_position(lit(list(OUTCOMES)), col("outcome")) - 1
        examples = imputed.select(*alias_columns(vector=scaler.vector(), label=label))
        return cls(means, scaler, fit_softmax(examples, len(FEATURES), len(OUTCOMES)))

    def score(self, fixtures: DataFrame) -> DataFrame:
        """Add the predicted probabilities `p_home`, `p_draw` and `p_away` to the fixtures."""
        probabilities = dict(
            zip(
                (f"p_{outcome}" for outcome in OUTCOMES),
                predict_probabilities("vector", self.weights),
            )
        )
        scaled = fixtures.fillna(self.stand_ins).withColumn(
            "vector", self.scaler.vector()
        )
        return scaled.withColumns(probabilities).drop("vector")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the latest version in `model_dir`."""
        Journal(spark, model_dir).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest model version from `model_dir`."""
        params = Journal(spark, model_dir).latest()
        if params is None:
            raise FileNotFoundError(f"no outcome model has been saved in {model_dir}")
        return cls(params["stand_ins"], Scaler(**params["scaler"]), params["weights"])


def build_fixture_features(
    matches: DataFrame, prematch_features: DataFrame
) -> DataFrame:
    """Return the season, outcome and both teams' features for each dated match with distinct, non-null team IDs."""
    fixtures = matches.dropna(subset=["match_id", "match_date"]).filter(
        "home_team_id != away_team_id"
    )
    for side in SIDES:
        join_keys = ["match_id", f"{side}_team_id"]
        features = prematch_features.select("match_id", "team_id", *PREMATCH_FEATURES)
        fixtures = lookup_join(
            fixtures,
            features.toDF(
                *join_keys, *(f"{side}_{name}" for name in PREMATCH_FEATURES)
            ),
            join_keys,
        )
    return fixtures.select(
        "match_id",
        *alias_columns(season=date_to_season("match_date"), outcome=OUTCOME),
        *FEATURES,
    )


def forecast_latest_season(
    matches: DataFrame, prematch_features: DataFrame, out_dir: str
) -> DataFrame:
    """Train with the latest season held out, save the model, and score every match with the saved model.

    Writes the `model`, the `forecasts`, and the mean `log_loss` of the training and holdout sets to `out_dir`.
    """
    spark = matches.sparkSession
    with ScratchTables(spark) as scratch:
        fixtures = scratch.store(build_fixture_features(matches, prematch_features))
        (latest_season,) = fixtures.select(F.max("season")).first()
        fixtures = fixtures.withColumn("is_new", col("season") == lit(latest_season))
        OutcomeModel.fit(fixtures.filter("NOT is_new AND outcome IS NOT NULL")).save(
            spark, f"{out_dir}/model"
        )
        scored = OutcomeModel.load(spark, f"{out_dir}/model").score(fixtures)
        predictions = scored.select(
            "match_id", "season", "is_new", "outcome", "p_home", "p_draw", "p_away"
        )
        forecasts = store(predictions, f"{out_dir}/forecasts")

    log_loss = "avg(-ln(CASE outcome WHEN 'home' THEN p_home WHEN 'draw' THEN p_draw ELSE p_away END))"
    by_split = forecasts.filter("outcome IS NOT NULL").groupBy("is_new")
    store(
        by_split.agg(*alias_columns(matches="count(*)", log_loss=log_loss)),
        f"{out_dir}/log_loss",
    )
    return forecasts
