"""Registry of the twelve star schema tables, with the builder and raw source table for each."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchlake.sources.schemas import ARCHIVE_TABLES
from pitchlake.sources.tables import empty_table
from pitchlake.star import dimensions, event_types, facts

# Resolves a table name to a DataFrame.
TableSource = Callable[[str], DataFrame]

STAR_TABLES = {
    "dim_competition": (dimensions.dim_competition, "raw_competitions"),
    "dim_season": (dimensions.dim_season, "raw_competitions"),
    "dim_manager": (dimensions.dim_manager, "raw_matches"),
    "dim_referee": (dimensions.dim_referee, "raw_matches"),
    "dim_stadium": (dimensions.dim_stadium, "raw_matches"),
    "dim_team": (dimensions.dim_team, "raw_matches"),
    "dim_match": (dimensions.dim_match, "raw_matches"),
    "dim_player": (dimensions.dim_player, "raw_lineups"),
    "dim_position": (dimensions.dim_position, "raw_lineups"),
    "dim_event_type": (event_types.dim_event_type, "raw_events"),
    "fact_lineups": (facts.fact_lineups, "raw_lineups"),
    "fact_events": (facts.fact_events, "raw_events"),
}


def star_table(raw: TableSource, name: str) -> DataFrame:
    """Build the named star schema table from its raw source table."""
    build, raw_name = STAR_TABLES[name]
    return build(raw(raw_name))


@cache
def declared_schema(spark: SparkSession, name: str) -> StructType:
    """Derive the schema of a dimension or fact table from the declared source schemas."""
    return star_table(
        lambda raw_name: empty_table(spark, ARCHIVE_TABLES[raw_name]), name
    ).schema.toNullable()
