"""Materialize intermediate tables in the cluster's shared checkpoint directory.

These tables truncate lineage, survive executor loss, and give the optimizer accurate sizes for join planning.
"""

from collections.abc import Callable
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pitchlake.session import is_local_mode, session_settings
from pitchlake.sources.filesystem import TemporaryFolder
from pitchlake.sources.tables import store

# Shuffle files are unused once a table is written, but by default Spark keeps them until the next garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A single-machine session without one uses its warehouse folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Create a unique directory on shared storage, deleted on application exit, and return its path."""
    return TemporaryFolder(spark, shared_folder(spark)).path


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so downstream steps do not recompute it."""
    return store(df, f"{scratch_folder(df.sparkSession)}/table")


class ScratchTables:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._numbers = count()

    def __enter__(self) -> Self:
        self._folder = TemporaryFolder(self._spark, shared_folder(self._spark))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return an unused temporary path scoped to this context."""
        return f"{self._folder.path}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is only readable within this context."""
        with session_settings(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            return store(df, self.new_path())

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that remains readable after the context exits."""
        with session_settings(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            return materialize(df)


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    should_stop: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `should_stop` is true, materializing each new state and then deleting the previous one."""
    spark = state.sparkSession
    current_dir = TemporaryFolder(spark, shared_folder(spark))
    state = store(state, f"{current_dir.path}/state")
    while not should_stop(state):
        previous_dir = current_dir
        current_dir = TemporaryFolder(spark, shared_folder(spark))
        state = store(step(state), f"{current_dir.path}/state")
        previous_dir.remove()
    return state
