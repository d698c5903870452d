"""Feature standardisation, so that all features contribute equally to distances."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.sources.filesystem import Journal
from pitchlake.sources.scratch import materialize

# A standard deviation this small relative to the mean is floating-point noise from averaging, not real variation.
RELATIVE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Scaler:
    """The fitted mean and population standard deviation of each feature; nulls count as 0.

    Spark ML's StandardScaler divides by the sample standard deviation, which would change every distance and score.
    """

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Fit all features in one pass. A constant feature gets a standard deviation of 1, so that it scales to 0."""
        expressions = (f"coalesce(double({name}), 0)" for name in features)
        feature_stats = df.selectExpr(
            *(
                f"array(avg({expr}), stddev_pop({expr}), min({expr}))"
                for expr in expressions
            )
        ).first()
        means, deviations = zip(*(_center_and_scale(*stats) for stats in feature_stats))
        return cls(list(features), list(means), list(deviations))

    def vector(self) -> Column:
        """Return the standardised features as an array column, usable on the fitted DataFrame or any other."""
        scaled = (
            f"(coalesce(double({name}), 0) - ({mean!r}D)) / {stddev!r}D"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        )
        return F.expr(f"array({', '.join(scaled)})")

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the fitted statistics as the latest version in the directory."""
        Journal(spark, directory).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load the latest scaler saved in the directory."""
        params = Journal(spark, directory).latest()
        if params is None:
            raise FileNotFoundError(f"no scaler has been saved in {directory}")
        return cls(**params)


def standardise(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, Scaler]:
    """Materialise `df` and return it with a standardised `vector` column, along with the fitted scaler."""
    df = materialize(df)
    scaler = Scaler.fit(df, features)
    return df.withColumn("vector", scaler.vector()), scaler


def _center_and_scale(
    mean: float | None, stddev: float | None, minimum: float | None
) -> tuple[float, float]:
    if mean is None:
        return 0.0, 1.0
    return (
        (minimum, 1.0) if stddev <= RELATIVE_TOLERANCE * abs(mean) else (mean, stddev)
    )
