"""The playing-style model: four named clusters of standardised team-season features."""

from dataclasses import asdict, dataclass
from operator import itemgetter
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, get, lit, sqrt

from pitchlake.functions.vectors import array_argmin, squared_distances, vector_literals
from pitchlake.marts.teams import TEAM_SEASON_KEY
from pitchlake.operators.kmeans import fit_kmeans
from pitchlake.operators.scaling import Scaler
from pitchlake.sources.filesystem import Journal
from pitchlake.sources.scratch import materialize
from pitchlake.styles.features import STYLE_FEATURES

# Rules apply in order: each style gets the unassigned cluster with the max or min value of its defining feature.
# This keeps cluster ids and names consistent across fits.
NAMING_RULES = (
    (3, "High-Possession Dominators", max, "avg_possession"),
    (1, "Counter-Attacking/ Direct Playing", max, "avg_shot_quality"),
    (2, "Slow-Tempo Positional Teams", min, "avg_passes"),
    (0, "Balanced", max, "avg_passes"),
)


@dataclass(frozen=True, order=True)
class Style:
    """A named cluster and its centroid in standardised feature space."""

    cluster: int
    name: str
    centre: list[float]


@dataclass(frozen=True)
class StyleModel:
    """A fitted scaler and the styles, ordered by cluster id, used to label team-seasons."""

    scaler: Scaler
    styles: list[Style]

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit on materialized features. Produces fewer than four styles only if the data cannot support four."""
        scaler = Scaler.fit(features, STYLE_FEATURES)
        k = len(NAMING_RULES)
        models = fit_kmeans(
            features.withColumn("vector", scaler.vector()), TEAM_SEASON_KEY, [k]
        )
        return cls(
            scaler, assign_style_names(models[k].means.tolist() if models else [])
        )

    def label(self, features: DataFrame) -> DataFrame:
        """Add the `cluster`, `style_name` and `distance` of each row's nearest centroid; null if no styles exist."""
        centroids = vector_literals(style.centre for style in self.styles)
        nearest_index = array_argmin("_distances")
        label_columns = {
            "cluster": get(
                lit([style.cluster for style in self.styles]), nearest_index
            ).cast("int"),
            "style_name": get(
                lit([style.name for style in self.styles]), nearest_index
            ).cast("string"),
            "distance": sqrt(array_min("_distances")),
        }
        with_distances = features.withColumn(
            "_distances", squared_distances(self.scaler.vector(), centroids)
        )
        return with_distances.withColumns(label_columns).drop("_distances")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version in `model_dir`."""
        Journal(spark, model_dir).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest model version from `model_dir`."""
        model_data = Journal(spark, model_dir).latest()
        if model_data is None:
            raise FileNotFoundError(f"no style model has been saved in {model_dir}")
        return cls(
            Scaler(**model_data["scaler"]),
            [Style(**style) for style in model_data["styles"]],
        )


def assign_style_names(centroids: list[list[float]]) -> list[Style]:
    """Apply `NAMING_RULES` to up to four centroids and return the styles ordered by cluster id."""
    unassigned, styles = list(centroids), []
    for cluster, name, select_fn, feature in NAMING_RULES[: len(centroids)]:
        centroid = select_fn(
            unassigned, key=itemgetter(list(STYLE_FEATURES).index(feature))
        )
        unassigned.remove(centroid)
        styles.append(Style(cluster, name, centroid))
    return sorted(styles)


def fit_styles(features: DataFrame) -> tuple[DataFrame, StyleModel]:
    """Return the team-seasons labelled with `cluster` and `style_name`, and the model fitted to them."""
    features = materialize(features)
    model = StyleModel.fit(features)
    return model.label(features).drop("distance"), model


def score_latest_season(features: DataFrame, model_dir: str) -> DataFrame:
    """Fit on all seasons except the latest, save the model, and label every season with the saved model."""
    spark = features.sparkSession
    season_features = materialize(
        features.filter("season IS NOT NULL").select(*TEAM_SEASON_KEY, *STYLE_FEATURES)
    )
    (latest_season,) = season_features.select(F.max("season")).first()
    flagged = season_features.withColumn("is_new", col("season") == lit(latest_season))
    StyleModel.fit(flagged.filter("NOT is_new")).save(spark, model_dir)
    return StyleModel.load(spark, model_dir).label(flagged).drop(*STYLE_FEATURES)
