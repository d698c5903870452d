"""Star schema integrity checks: orphan foreign keys, conflicting names and sparse columns."""

from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, get, lit, posexplode

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.operators.joins import anti_join
from pitchlake.star import dimensions
from pitchlake.star.catalog import TableSource
from pitchlake.star.facts import EVENT_FACT

# Maps each table's foreign key columns to the entity they reference, whose dimension is `dim_<entity>`.
FOREIGN_KEYS = {
    "fact_events": {
        "match_id": "match",
        "team_id": "team",
        "possession_team_id": "team",
        "player_id": "player",
        "pass_recipient_id": "player",
    },
    "fact_lineups": {"match_id": "match", "team_id": "team"},
    "dim_match": {"competition_id": "competition", "season_id": "season"},
}

OPTIONAL_EVENT_COLUMNS = list(dropwhile(lambda name: name != "location_x", EVENT_FACT))


def find_orphan_keys(star: TableSource) -> DataFrame:
    """Return each foreign key value that has no matching dimension row, with its row count.

    Each table is scanned once for all its foreign keys, and only the distinct ids are joined to the dimensions.
    """

    def count_foreign_keys(table: str) -> DataFrame:
        columns, entities = (list(names) for names in zip(*FOREIGN_KEYS[table].items()))
        ids = star(table).select(
            posexplode(array(*columns)).alias("slot", "missing_id")
        )
        id_counts = (
            ids.filter("missing_id IS NOT NULL").groupBy("slot", "missing_id").count()
        )
        return id_counts.select(
            *alias_columns(
                table_name=lit(table), column_name=get(lit(columns), "slot")
            ),
            "missing_id",
            *alias_columns(row_count="count", entity=get(lit(entities), "slot")),
        )

    entities = sorted(
        {entity for columns in FOREIGN_KEYS.values() for entity in columns.values()}
    )
    dimension_ids = union_all(
        star(f"dim_{entity}").select(
            *alias_columns(entity=lit(entity), id=f"{entity}_id")
        )
        for entity in entities
    )
    referenced_ids = union_all(count_foreign_keys(table) for table in FOREIGN_KEYS)
    return anti_join(
        referenced_ids, dimension_ids, {"entity": "entity", "missing_id": "id"}
    ).drop("entity")


def find_name_conflicts(
    raw_competitions: DataFrame, raw_matches: DataFrame, raw_lineups: DataFrame
) -> DataFrame:
    """Return ids with multiple names in the raw data. The deduplicated dimensions hide these conflicts."""
    records_by_entity = {
        "competition": dimensions.extract_competition_records(raw_competitions),
        "team": dimensions.extract_team_records(raw_matches),
        "manager": dimensions.extract_manager_records(raw_matches),
        "referee": dimensions.extract_optional_entity_records(raw_matches, "referee"),
        "stadium": dimensions.extract_optional_entity_records(raw_matches, "stadium"),
        "player": dimensions.extract_player_records(raw_lineups),
    }
    names = union_all(
        df.select(
            *alias_columns(
                entity=lit(entity), entity_id=f"{entity}_id", name=f"{entity}_name"
            )
        )
        for entity, df in records_by_entity.items()
    )
    return (
        names.dropna()
        .groupBy("entity", "entity_id", "name")
        .count()
        .groupBy("entity", "entity_id")
        .agg(
            *alias_columns(
                mentions="sum(count)",
                spellings="count(*)",
                commonest_name="min(struct(-count, name)).name",
            )
        )
        .filter("spellings > 1")
    )


def sparse_column_profile(named_events: DataFrame) -> DataFrame:
    """Return the non-null count and fill rate of each optional event fact column, per event type."""
    non_null_counts = {name: f"count({name})" for name in OPTIONAL_EVENT_COLUMNS}
    return (
        named_events.groupBy("event_type_name")
        .agg(*alias_columns(event_rows="count(*)", **non_null_counts))
        .unpivot(
            ["event_type_name", "event_rows"],
            OPTIONAL_EVENT_COLUMNS,
            "column_name",
            "filled_rows",
        )
        .select("event_type_name", "column_name", "event_rows", "filled_rows")
        .withColumn("filled_share", expr("filled_rows / event_rows"))
    )
