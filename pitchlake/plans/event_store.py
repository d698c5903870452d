"""The event fact table partitioned by season, so that each season can be read or rebuilt independently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from pitchlake.functions.columns import alias_columns
from pitchlake.operators.joins import lookup_join
from pitchlake.sources.schemas import BIGINT, extend_schema
from pitchlake.sources.tables import empty_table, store
from pitchlake.star.catalog import declared_schema

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

SUMMARY_MEASURES = {
    "event_rows": "count(*)",
    "matches": "count(DISTINCT match_id)",
    "total_xg": "coalesce(sum(shot_xg), 0)",
}


@dataclass(frozen=True)
class SeasonEventStore:
    """Events enriched with the season and competition of their match; both are null for an unknown match."""

    spark: SparkSession
    out_dir: str

    @property
    def location(self) -> str:
        return f"{self.out_dir}/events_by_season"

    def write(self, fact_events: DataFrame, dim_match: DataFrame) -> None:
        """Overwrite all partitions. Rebalancing avoids small files and splits large seasons across write tasks."""
        writer = (
            _with_competition_and_season(fact_events, dim_match)
            .hint("rebalance", "season_id")
            .write.partitionBy("season_id")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.location
        )

    def rewrite_season(
        self, fact_events: DataFrame, dim_match: DataFrame, season_id: int | None
    ) -> None:
        """Overwrite one season's partition, even if the new data is empty, and leave the others unchanged.

        A dynamic overwrite stages the new files and commits them only when all are written, so a failed job preserves
        the existing data. It does not touch a partition with no new rows, so that partition is cleared afterwards.
        """
        write_metrics = Observation()
        season_df = _filter_by_season(
            _with_competition_and_season(fact_events, dim_match), season_id
        ).hint("rebalance")
        writer = season_df.observe(
            write_metrics, count("*").alias("rows")
        ).write.partitionBy("season_id")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.location
        )
        if not write_metrics.get["rows"]:
            partition = NULL_PARTITION if season_id is None else int(season_id)
            store(
                empty_table(self.spark, season_df.drop("season_id").schema),
                f"{self.location}/season_id={partition}",
            )

    def read(self) -> DataFrame:
        """Read all stored events."""
        schema = extend_schema(
            declared_schema(self.spark, "fact_events"),
            competition_id=BIGINT,
            season_id=BIGINT,
        )
        return self.spark.read.schema(schema).parquet(self.location)

    def read_season(self, season_id: int | None) -> DataFrame:
        """Read one season's events using partition pruning."""
        return _filter_by_season(self.read(), season_id)

    def summary(self) -> DataFrame:
        """Return the event count, match count and total expected goals for each season and competition."""
        return (
            self.read()
            .groupBy("season_id", "competition_id")
            .agg(*alias_columns(**SUMMARY_MEASURES))
        )


def _with_competition_and_season(
    fact_events: DataFrame, dim_match: DataFrame
) -> DataFrame:
    return lookup_join(
        fact_events,
        dim_match.select("match_id", "competition_id", "season_id"),
        ["match_id"],
    )


def _filter_by_season(df: DataFrame, season_id: int | None) -> DataFrame:
    season_column = col("season_id")
    return df.filter(
        season_column.isNull() if season_id is None else season_column == season_id
    )
