"""Utilities for starting streaming queries and writing their micro-batches exactly once.

Each job stores its checkpoint and tables under one directory, and resumes when restarted with that directory.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from pitchlake.functions.columns import alias_columns
from pitchlake.session import is_local_mode, session_settings
from pitchlake.sources.filesystem import Journal
from pitchlake.sources.tables import read_folder
from pitchlake.sources.versioned import VersionedTable

# Duplicates can arrive arbitrarily late, so state must not be evicted by a watermark. RocksDB keeps state on disk,
# off the heap, and checkpoints only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Destination:
    """A streaming sink. Triggers every `interval` (e.g. '1 minute'), or if unset processes available data and stops."""

    location: str
    interval: str | None = None

    def each_batch(
        self,
        stream: DataFrame,
        write_fn: Callable[[DataFrame, int], None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Start a `foreachBatch` query. `write_fn` must be idempotent because batches can be replayed."""
        spark = stream.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(write_fn)
        )
        with session_settings(
            spark,
            STATE_SETTINGS | {SHUFFLE_PARTITIONS_KEY: str(state_partitions(spark))},
        ):
            return writer.start(checkpointLocation=f"{self.location}/checkpoint")

    def remembered(self, spark: SparkSession, name: str, first_choice: int) -> int:
        """Return a setting that must not change once a checkpoint exists, saving `first_choice` on the first run."""
        journal = Journal(spark, f"{self.location}/settings/{name}")
        if journal.latest() is None:
            journal.append(first_choice)
        return journal.latest()

    def write_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its own partition of an append-only table, so a replay overwrites only its own rows."""
        df.write.mode("overwrite").parquet(f"{self.location}/{table}/batch={batch_id}")

    def read_batches(self, table: str, like: DataFrame) -> DataFrame:
        """Read all batches of an append-only table using the schema of `like`."""
        return read_folder(
            like.sparkSession, f"{self.location}/{table}", like.schema
        ).drop("batch")

    def append(self, stream: DataFrame, mode: str = "update") -> LiveTable:
        """Append every row emitted by the stream to the output table."""
        query = self.each_batch(
            stream,
            lambda batch_df, batch_id: self.write_batch("table", batch_df, batch_id),
            mode,
        )
        return LiveTable(query, lambda: self.read_batches("table", stream))

    def merge(
        self,
        stream: DataFrame,
        key: str,
        summarise: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ) -> LiveTable:
        """Upsert each batch: `summarise` it, then `combine` the summary with the existing rows for the same keys.

        The batch id is committed together with the new rows, so a replayed batch is not merged twice.
        """
        table = VersionedTable(stream.sparkSession, f"{self.location}/table", key)
        table.create_if_missing(summarise(stream).schema.toNullable())

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            summary = summarise(batch_df).persist()
            try:
                # Fully evaluate the batch even if it is already merged, or its state updates would be lost.
                if summary.count() and not table.has_batch(batch_id):
                    table.replace(
                        summary,
                        combine(table.read_keys(summary).unionByName(summary)),
                        batch_id,
                    )
            finally:
                summary.unpersist()

        return LiveTable(self.each_batch(stream, merge_batch), table.read)

    def accumulate(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        agg_fn: Callable[[DataFrame], DataFrame],
    ) -> LiveTable:
        """Add each batch's `agg_fn` result to the stored totals. All non-key columns must be additive."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            sum_exprs = {
                name: f"sum({name})" for name in df.columns if name not in keys
            }
            return df.groupBy(*keys).agg(*alias_columns(**sum_exprs))

        return self.merge(stream, keys[0], agg_fn, sum_by_key)


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions to use when a query first starts."""
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    # Adaptive query execution cannot coalesce state partitions, and each one opens its own state store.
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else num_partitions
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the batch where it first appears, dropping duplicates however late they arrive.

    The state holds a SHA-256 digest per row. Each task deduplicates within its Arrow batches first to limit skew;
    otherwise all copies of a row would be shuffled to a single task.
    """
    # Adding zero normalises -0.0 to 0.0, so both produce the same digest.
    hash_columns = [
        (col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in stream.dtypes
    ]
    hashed = stream.withColumn(
        "digest", unhex(sha2(to_json(struct(*hash_columns)), 256))
    )
    return (
        hashed.mapInArrow(_deduplicate_batches, hashed.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
