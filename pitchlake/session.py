"""Helpers for creating and configuring a Spark session and running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The models share many stages. These settings let jobs reuse compiled classes from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording every column's Python call site and every re-planned stage's details slows planning down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)

_settings_lock = RLock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or in local mode if `local_cores` is set."""
    local_conf = _local_settings(local_cores) if local_cores else {}
    conf = {**DEFAULT_SETTINGS, **local_conf, **(settings or {})}
    return SparkSession.builder.appName("pitchlake").config(map=conf).getOrCreate()


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Local files are cheap to open, so even a table of a few megabytes is worth partitioning across cores.
        "spark.sql.files.openCostInBytes": "256k",
        # Every sort and aggregation first zeroes a full memory page (64 MB by default), regardless of row count.
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
    }


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs all its tasks in one local process."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Holds a lock for the whole block so that one thread cannot save and restore another's temporary value.
    """
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run one Spark action per name concurrently, so that small tables do not queue behind large ones."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
