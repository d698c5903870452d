"""An event table with schema evolution, which retains every field the provider sends."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, date_format, inline, lit, struct
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from pitchlake.functions.columns import alias_columns
from pitchlake.functions.dates import to_utc_date
from pitchlake.ingest.deliveries import classify_files, parse_files
from pitchlake.operators.joins import anti_join
from pitchlake.session import session_settings, run_concurrently
from pitchlake.sources.filesystem import Folder, Journal
from pitchlake.sources.schemas import BIGINT, EVENT
from pitchlake.sources.scratch import materialize
from pitchlake.sources.tables import empty_table

# JSON keys that differ only in case are different fields.
CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}
INITIAL_SCHEMA = StructType([EVENT["id"]])

# Valid JSON has line breaks only between tokens, so a whole file can be put on one line.
JSON_LINE_SQL = r"""concat('{"delivery_id": ', delivery_id, ', "match_id": ', coalesce(string(match_id), 'null'),
                         ', "events": ', regexp_replace(content, '[\r\n]', ' '), '}')"""


def widen_type(old: DataType, new: DataType) -> DataType:
    """Return the narrowest common type: merge structs, widen mixed numerics to double and conflicts to string."""
    if old == new:
        return old
    if isinstance(old, StructType) and isinstance(new, StructType):
        fields = {field.name: field.dataType for field in old}
        for field in new:
            fields[field.name] = widen_type(
                fields.get(field.name, field.dataType), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in fields.items()]
        )
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(widen_type(old.elementType, new.elementType))
    return (
        DoubleType()
        if isinstance(old, NumericType) and isinstance(new, NumericType)
        else StringType()
    )


def iter_leaf_types(
    schema: StructType, parents: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], str]]:
    """Yield the path and type of every non-struct field. Arrays are treated as leaves."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_types(field.dataType, (*parents, field.name))
        else:
            yield (*parents, field.name), field.dataType.simpleString()


class EvolvingEventTable:
    """A table of delivered events with an inferred schema, stored alongside the source JSON.

    A new field widens the schema and reads as null in older rows. When a field changes type, older
    deliveries are replayed from their JSON using the wider type. Each change is committed atomically.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._journal = Journal(spark, f"{location}/versions")
        self._state = self._journal.latest() or {"schemas": [], "json": [], "rows": []}

    @property
    def schema(self) -> StructType:
        """The current type of the `event` column."""
        history = self._state["schemas"]
        return StructType.fromJson(history[-1]["schema"]) if history else INITIAL_SCHEMA

    def read(self) -> DataFrame:
        """Return one row per delivered record, with `delivery_id`, `match_id` and the nested `event`."""
        schema = _row_schema("event", self.schema)
        folders = self._folders(self._state["rows"])
        with session_settings(self.spark, CASE_SENSITIVE_CONF):
            return (
                self.spark.read.schema(schema).parquet(*folders)
                if folders
                else empty_table(self.spark, schema)
            )

    def land(self, deliveries: DataFrame) -> None:
        """Ingest the valid event files that are not in the table yet, widening the schema month by month."""
        with session_settings(self.spark, CASE_SENSITIVE_CONF):
            new_partitions = self._keep_json(
                anti_join(deliveries, self.read(), ["delivery_id"])
            )
            if not new_partitions:
                return
            schema, history = self.schema, list(self._state["schemas"])
            for folder, inferred_schema in run_concurrently(
                self.spark, self._infer, new_partitions
            ).items():
                schema = widen_type(schema, inferred_schema)
                history.append(
                    {"month": folder.rpartition("=")[2], "schema": schema.jsonValue()}
                )

            all_partitions = self._state["json"] + new_partitions
            if set(iter_leaf_types(self.schema)) <= set(iter_leaf_types(schema)):
                row_folders = [
                    *self._state["rows"],
                    self._write_rows(new_partitions, schema),
                ]
            else:
                row_folders = [self._write_rows(all_partitions, schema)]
        self._publish({"schemas": history, "json": all_partitions, "rows": row_folders})

    def replay(self) -> None:
        """Rebuild all rows from the stored JSON using the current schema."""
        if self._state["json"]:
            with session_settings(self.spark, CASE_SENSITIVE_CONF):
                self._publish(
                    self._state
                    | {"rows": [self._write_rows(self._state["json"], self.schema)]}
                )

    def field_report(self) -> DataFrame:
        """Report each stored field's type, first-seen month, earlier types and non-null row count."""
        history = [
            (
                entry["month"],
                dict(iter_leaf_types(StructType.fromJson(entry["schema"]))),
            )
            for entry in self._state["schemas"]
        ]
        declared_types = dict(iter_leaf_types(EVENT))
        fields = []
        for path, data_type in iter_leaf_types(self.schema):
            type_history = [
                (month, types[path]) for month, types in history if path in types
            ]
            earlier_types = list(
                dict.fromkeys(old for _, old in type_history if old != data_type)
            )
            quoted_path = ".".join(f"`{name.replace('`', '``')}`" for name in path)
            columns = alias_columns(
                field_path=lit(".".join(path)),
                data_type=lit(data_type),
                is_declared=lit(path in declared_types),
                first_month=lit(type_history[0][0] if type_history else None).cast(
                    "string"
                ),
                earlier_types=lit(", ".join(earlier_types) or None).cast("string"),
                filled_rows=f"count(event.{quoted_path})",
                stored_rows="count(*)",
            )
            fields.append(struct(*columns))
        with session_settings(self.spark, CASE_SENSITIVE_CONF):
            return materialize(
                self.read().agg(array(*fields).alias("fields")).select(inline("fields"))
            )

    def _keep_json(self, deliveries: DataFrame) -> list[str]:
        """Write valid, non-empty event files as JSON Lines and return one partition folder per landing month."""
        folder = f"json/{uuid.uuid4().hex}"
        valid = parse_files(classify_files(deliveries), "events").filter(
            "size(records) > 0"
        )
        lines = valid.select(
            *alias_columns(
                line=JSON_LINE_SQL,
                month=date_format(to_utc_date("landed_at"), "yyyy-MM"),
            )
        )
        lines.write.partitionBy("month").text(
            f"{self.location}/{folder}", compression="lz4"
        )
        return [
            f"{folder}/{month}"
            for month in Folder(self.spark, f"{self.location}/{folder}").names()
        ]

    def _infer(self, folder: str) -> StructType:
        # The type of an all-null field cannot be inferred, so omit it until a month has values for it.
        schema = self.spark.read.json(
            self._folders([folder]), dropFieldIfAllNull=True
        ).schema
        return (
            schema["events"].dataType.elementType
            if "events" in schema.names
            else StructType()
        )

    def _write_rows(self, json_folders: list[str], schema: StructType) -> str:
        name = f"rows/{uuid.uuid4().hex}"
        files = self.spark.read.schema(_row_schema("events", ArrayType(schema))).json(
            self._folders(json_folders)
        )
        files.selectExpr(
            "delivery_id", "match_id", "explode(events) AS event"
        ).write.parquet(f"{self.location}/{name}")
        return name

    def _folders(self, names: list[str]) -> list[str]:
        return [f"{self.location}/{name}" for name in names]

    def _publish(self, state: dict) -> None:
        self._journal.append(state)
        self._state = state


def _row_schema(name: str, data_type: DataType) -> StructType:
    return (
        StructType()
        .add("delivery_id", BIGINT)
        .add("match_id", BIGINT)
        .add(name, data_type)
    )
