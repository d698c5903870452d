"""Persist the records and validation results of processed deliveries, so each is parsed only once."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.ingest.deliveries import (
    IS_FIRST_ROW_OF_FILE,
    classify_files,
    landed_since_filter,
    parse_files,
    quarantine,
)
from pitchlake.ingest.json_folder import ParsedFolder, to_record_rows
from pitchlake.operators.joins import anti_join
from pitchlake.session import run_concurrently
from pitchlake.sources.filesystem import Journal
from pitchlake.sources.schemas import ARCHIVE_TABLES, FILE_RECORDS
from pitchlake.sources.scratch import materialize
from pitchlake.sources.tables import empty_table, store

VALIDATION_COLUMNS = (
    "delivery_id",
    "landed_at",
    "malformed_content IS NULL AS is_valid",
)


class ParsedDeliveries:
    """Stores parsed deliveries in one subfolder per load. A load is committed once it is recorded in the journal."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._journal = Journal(spark, f"{location}/loads")

    def take_in(self, deliveries: DataFrame, quarantine_dir: str) -> None:
        """Parse unprocessed deliveries, store their records, and quarantine the malformed ones."""
        supported = classify_files(deliveries).filter("kind != 'other'")
        processed = self.verdicts()
        # Few recent deliveries are already processed, so filtering by landing time keeps that side of the join small.
        is_recent = landed_since_filter(
            anti_join(supported, processed, ["delivery_id"])
        )
        pending = anti_join(
            supported.filter(is_recent),
            materialize(processed.filter(is_recent)),
            ["delivery_id"],
        )
        if pending.isEmpty():
            return
        load_id = uuid.uuid4().hex

        def write_records(kind: str) -> DataFrame:
            return (
                store(_rows(pending, kind), f"{self._location}/{load_id}/{kind}")
                .filter(IS_FIRST_ROW_OF_FILE)
                .drop("record")
            )

        files = union_all(
            run_concurrently(self._spark, write_records, FILE_RECORDS).values()
        )
        malformed = files.select(
            "*", *alias_columns(content="malformed_content")
        ).filter("content IS NOT NULL")
        quarantine(malformed.select(deliveries.columns), quarantine_dir)
        store(
            files.selectExpr(*VALIDATION_COLUMNS),
            f"{self._location}/{load_id}/verdicts",
        )
        self._journal.append(load_id)

    def verdicts(self) -> DataFrame:
        """Return the id, landing time and `is_valid` flag of each parsed delivery."""
        return self._read(
            "verdicts", like=self._no_rows("events").selectExpr(*VALIDATION_COLUMNS)
        )

    def records_of(self, delivery_ids: DataFrame) -> ParsedFolder:
        """Return the records for `delivery_ids`, which is expected to cover most of the parsed deliveries."""
        excluded = materialize(
            anti_join(self.verdicts(), delivery_ids, ["delivery_id"])
        )
        rows_by_kind = {
            kind: self._read(kind, like=self._no_rows(kind)) for kind in FILE_RECORDS
        }
        return ParsedFolder(
            {
                kind: anti_join(rows, excluded, ["delivery_id"])
                for kind, rows in rows_by_kind.items()
            }
        )

    def _no_rows(self, kind: str) -> DataFrame:
        return _rows(
            classify_files(empty_table(self._spark, ARCHIVE_TABLES["landing_files"])),
            kind,
        )

    def _read(self, dataset: str, like: DataFrame) -> DataFrame:
        paths = [
            f"{self._location}/{load_id}/{dataset}"
            for load_id in self._journal.entries()
        ]
        return self._spark.read.schema(like.schema).parquet(*paths) if paths else like


def _rows(classified_files: DataFrame, kind: str) -> DataFrame:
    return to_record_rows(parse_files(classified_files, kind), "delivery_id")
