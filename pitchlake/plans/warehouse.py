"""Warehouse catalog tables, loaded from the star schema's Parquet directories and read by the models."""

import atexit
import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchlake.session import run_concurrently
from pitchlake.sources.filesystem import Folder, Journal
from pitchlake.sources.scratch import scratch_folder
from pitchlake.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    COMPRESSION_OPTIONS,
    store,
)
from pitchlake.star.catalog import declared_schema

SOURCE_TABLES = (
    "fact_events",
    "dim_match",
    "dim_player",
    "dim_team",
    "dim_event_type",
    "fact_lineups",
)


class RebuiltSourceError(ValueError):
    """Raised when a source directory was rebuilt after the warehouse loaded it."""


@dataclass(frozen=True)
class Warehouse:
    """A database in the session catalog whose tables are Parquet directories under `location`."""

    spark: SparkSession
    location: str
    database: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an isolated warehouse in a scratch directory, for results that need not outlive the application."""
        warehouse = cls(spark, scratch_folder(spark), f"pitchlake_{uuid.uuid4().hex}")

        @atexit.register
        def drop_database() -> None:
            if SparkSession.getActiveSession():
                spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE")

        return warehouse

    def table(self, name: str) -> DataFrame:
        """Read a table's current contents through the catalog."""
        return self.spark.table(f"{self.database}.{name}")

    def stored(self, name: str) -> DataFrame:
        """Read a published table by path, which works even if it is not registered in the session catalog."""
        return self.spark.read.parquet(f"{self.location}/{name}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create the table from `df`, or overwrite its data and schema if it exists."""
        self._register(
            name, store(df, f"{self.location}/{name}", **COMPRESSION_OPTIONS).schema
        )
        return self.table(name)

    def load(self, star_dir: str) -> dict[str, int]:
        """Append new files to the six source tables and return the number of rows added to each.

        A rebuilt star schema is rejected, because its new file names would cause duplicate rows. Load it into
        a new `location` instead; each catalog table is repointed there when its load completes.
        """
        for name in SOURCE_TABLES:
            self._record_files(name, star_dir)
        return run_concurrently(
            self.spark, lambda name: self._load_table(name, star_dir), SOURCE_TABLES
        )

    def source_files(self, name: str) -> set[str]:
        """Return the files loaded into a source table, including any still pending from an interrupted load."""
        return {file for entry in self._ledger(name).entries() for file in entry}

    def _ledger(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.location}/load_history/{name}/files")

    def _record_files(self, name: str, star_dir: str) -> None:
        current_files = set(Folder(self.spark, f"{star_dir}/{name}").names())
        recorded_files = self.source_files(name)
        if not recorded_files <= current_files:
            raise RebuiltSourceError(
                f"{star_dir}/{name} lacks files that were loaded before; use a new warehouse"
            )
        if current_files != recorded_files:
            self._ledger(name).append(sorted(current_files - recorded_files))

    def _load_table(self, name: str, star_dir: str) -> int:
        """Load new files with an `availableNow` streaming query, which is safe to interrupt at any point.

        The checkpoint tracks processed files, and the table's commit log exposes only complete batches.
        """
        schema = declared_schema(self.spark, name)
        stream = (
            self.spark.readStream.schema(schema)
            .options(**UNLIMITED_FILE_AGE_OPTIONS)
            .parquet(f"{star_dir}/{name}")
        )
        checkpoint = f"{self.location}/load_history/{name}/checkpoint"
        writer = stream.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", checkpoint
        )
        query = writer.start(
            f"{self.location}/{name}", "parquet", **COMPRESSION_OPTIONS
        )
        query.awaitTermination()
        self._register(name, schema)
        return sum(progress.numInputRows for progress in query.recentProgress)

    def _register(self, name: str, schema: StructType) -> None:
        """Register the table's directory as an external table, or repoint the existing catalog table to it."""
        catalog = self.spark.catalog
        folder = Folder(self.spark, f"{self.location}/{name}")
        folder.create()
        full_name = f"{self.database}.{name}"
        if not catalog.tableExists(full_name):
            sql_args = {
                "name": self.database,
                "path": Folder(self.spark, self.location).path,
            }
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
                sql_args,
            )
        elif catalog.getTable(full_name).tableType != "EXTERNAL":
            raise ValueError(f"{full_name} exists and is not an external table")
        elif self.table(name).schema == schema.toNullable():
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                {"name": full_name, "path": folder.path},
            )
            return
        else:
            # Dropping an external table removes only its catalog entry, not its data files.
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": full_name})
        catalog.createTable(full_name, folder.path, "parquet", schema)
