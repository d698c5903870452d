"""Monthly refresh pipeline: ingest new files, rebuild the star schema, load the warehouse and rebuild the marts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchlake.ingest.deliveries import PER_MATCH_KINDS
from pitchlake.ingest.json_folder import ParsedFolder
from pitchlake.ingest.raw_zone import RawZone
from pitchlake.operators.joins import anti_join
from pitchlake.plans.marts_build import build_marts
from pitchlake.plans.runs import (
    MAX_ATTEMPTS,
    INITIAL_BACKOFF_SECONDS,
    read_run_history,
    run_stages,
)
from pitchlake.plans.star_build import read_star_table, write_star_schema
from pitchlake.plans.warehouse import Warehouse
from pitchlake.sources.scratch import materialize
from pitchlake.sources.tables import read_archive


def refreshed_raw_table(
    archived: DataFrame, delivered: ParsedFolder, table_name: str
) -> DataFrame:
    """Combine an archive table with delivered records. Per-match files replace their match's rows; others append."""
    kind = table_name.removeprefix("raw_")
    if kind not in PER_MATCH_KINDS:
        return archived.unionByName(delivered.raw(table_name))
    # Materialize the match IDs, or Spark estimates their size from the full records and shuffles the archive to join.
    retained = anti_join(
        archived, materialize(delivered.delivered_matches(kind)), ["match_id"]
    )
    return retained.unionByName(
        delivered.raw(table_name).filter("match_id IS NOT NULL")
    )


@dataclass(frozen=True)
class RefreshRun:
    """A single refresh run, such as '2024-12', over the archive in `data_dir`.

    All runs share the raw zone and run history in `lake_dir`. Each run writes to its own directory, and a
    catalog table is repointed there only once it is fully written, so readers see the previous run's table
    until then. Rerunning a run ID resumes from its first incomplete stage.
    """

    spark: SparkSession
    data_dir: str
    lake_dir: str
    run_id: str
    database: str = "pitchlake"

    @property
    def star_dir(self) -> str:
        return f"{self.lake_dir}/runs/{self.run_id}/star"

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, f"{self.lake_dir}/runs/{self.run_id}/warehouse", self.database
        )

    def run(
        self,
        attempts: int = MAX_ATTEMPTS,
        pause_seconds: float = INITIAL_BACKOFF_SECONDS,
    ) -> None:
        """Run the four stages in order."""
        stages = {
            "sync": self.sync,
            "transform": self.transform,
            "load": self.load,
            "models": self.models,
        }
        run_stages(
            self.spark,
            f"{self.lake_dir}/history",
            self.run_id,
            stages,
            attempts,
            pause_seconds,
        )

    def history(self) -> DataFrame:
        """Return the stage history of this run and all earlier runs."""
        return read_run_history(self.spark, f"{self.lake_dir}/history")

    def sync(self) -> None:
        """Sync valid deliveries to the raw zone and quarantine malformed ones."""
        self._raw_zone().sync_valid(
            read_archive(self.spark, self.data_dir, "landing_files")
        )

    def transform(self) -> None:
        """Build the star schema from the archive and the raw zone."""
        delivered = self._raw_zone().current_records()

        def read_raw_table(table_name: str) -> DataFrame:
            return refreshed_raw_table(
                read_archive(self.spark, self.data_dir, table_name),
                delivered,
                table_name,
            )

        write_star_schema(self.spark, read_raw_table, self.star_dir)

    def load(self) -> None:
        """Load the warehouse's source tables."""
        self.warehouse.load(self.star_dir)

    def models(self) -> None:
        """Build and test the marts. Sources are read by path because the catalog may be empty after a restart."""
        build_marts(
            partial(read_star_table, self.spark, self.warehouse.location),
            self.warehouse,
        )

    def _raw_zone(self) -> RawZone:
        return RawZone(self.spark, f"{self.lake_dir}/raw")
