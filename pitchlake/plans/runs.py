"""Sequential stage execution with retries and a run history for resuming interrupted runs."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchlake.sources.filesystem import Journal

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
INITIAL_BACKOFF_SECONDS = 5.0
HISTORY_SCHEMA = "run_id string, stage string, attempt int, status string, recorded_at timestamp, error string"


def run_stages(
    spark: SparkSession,
    history_dir: str,
    run_id: str,
    stages: Mapping[str, Callable[[], object]],
    attempts: int = MAX_ATTEMPTS,
    pause_seconds: float = INITIAL_BACKOFF_SECONDS,
) -> None:
    """Run the stages that have not yet succeeded for `run_id`. Each stage must be idempotent.

    A failed stage is retried with exponential backoff. If its final attempt fails, the error is
    re-raised and later stages do not run.
    """
    history = Journal(spark, f"{history_dir}/{run_id}")
    completed_stages = {
        entry["stage"] for entry in history.entries() if entry["status"] == "succeeded"
    }

    def record_status(
        stage: str, attempt: int, status: str, error: str | None = None
    ) -> None:
        log.info("run %s, stage %s, attempt %d: %s", run_id, stage, attempt, status)
        entry = {
            "run_id": run_id,
            "stage": stage,
            "attempt": attempt,
            "status": status,
            "error": error,
        }
        history.append(entry | {"recorded_at": datetime.now(UTC).isoformat()})

    for stage in (name for name in stages if name not in completed_stages):
        for attempt in range(1, attempts + 1):
            record_status(stage, attempt, "started")
            try:
                stages[stage]()
            except Exception as error:
                record_status(
                    stage, attempt, "failed", f"{type(error).__name__}: {error}"
                )
                if attempt == attempts:
                    raise
                time.sleep(pause_seconds * 2 ** (attempt - 1))
            else:
                record_status(stage, attempt, "succeeded")
                break


def read_run_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Read the stage start, failure and success records for all runs."""
    return spark.read.schema(HISTORY_SCHEMA).json(history_dir, recursiveFileLookup=True)
