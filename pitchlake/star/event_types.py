"""The event type dimension and its natural and surrogate keys."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns

# Nested fields that can supply an event's subtype, in priority order.
SUBTYPE_SOURCES = (
    "pass.type",
    "shot.type",
    "duel.type",
    "foul_committed.type",
    "goalkeeper.type",
    "dribble.outcome",
    "interception.outcome",
)


def _coalesce_subtype_sql(field: str) -> str:
    return f"coalesce({', '.join(f'{source}.{field}' for source in SUBTYPE_SOURCES)})"


TYPE_FIELDS = {
    "type_id": "type.id",
    "event_type_name": "type.name",
    "subtype_id": _coalesce_subtype_sql("id"),
    "event_subtype_name": _coalesce_subtype_sql("name"),
}


def surrogate_key(fields: Iterable[str]) -> str:
    """Build the SQL expression for an event type's surrogate key from the expressions for its four fields.

    A hash key needs no lookup join and is deterministic across runs. `xxhash64` skips nulls, so the `isnull` flags
    prevent collisions between rows that have the same value in different fields.
    """
    return f"xxhash64({', '.join(f'isnull({field}), {field}' for field in fields)})"


def dim_event_type(raw_events: DataFrame) -> DataFrame:
    """Return one row per combination of type and highest-priority subtype, with its surrogate key."""
    event_types = raw_events.select(*alias_columns(**TYPE_FIELDS)).distinct()
    return event_types.select(
        "*",
        *alias_columns(
            event_category="'Action'", event_type_sk=surrogate_key(TYPE_FIELDS)
        ),
    )
