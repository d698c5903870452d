"""A versioned Parquet table with atomic upserts and deletes by key."""

import uuid
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket
from pyspark.sql.types import StructType

from pitchlake.functions.columns import alias_columns
from pitchlake.operators.joins import semi_join, lookup_join
from pitchlake.sources.filesystem import Folder, Journal
from pitchlake.sources.tables import empty_table

NUM_KEY_RANGES = 64


@dataclass(frozen=True)
class Version:
    """Snapshot metadata: the table's schema, its load ids (oldest first) and the last committed micro-batch id."""

    schema: dict
    loads: list[str]
    batch_id: int = -1


class VersionedTable:
    """A merge-on-read table with one key column. Supports a single writer at a time.

    Each change writes only its new rows and the replaced keys as a new load, then commits a small version file,
    so a failure at any point leaves either the old or the new version. Reads resolve each key to the latest load
    that contains it, until `compact` merges the loads. Files are never deleted, so existing DataFrames stay valid.
    """

    def __init__(self, spark: SparkSession, location: str, key: str):
        self.spark = spark
        self.location = location
        self.key = key
        self._history = Journal(spark, f"{location}/versions")
        latest_commit = self._history.latest()
        self.version = Version(**latest_commit) if latest_commit else None

    def create_if_missing(self, df_or_schema: DataFrame | StructType) -> None:
        """Create the table if it does not exist, either from a DataFrame or empty with the given schema."""
        if self.version:
            return
        if isinstance(df_or_schema, StructType):
            self._publish(Version(df_or_schema.jsonValue(), []))
        else:
            self._publish(
                Version(df_or_schema.schema.jsonValue(), [self._write(df_or_schema, 0)])
            )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        schema = StructType.fromJson(self._current().schema)
        load_ids = self._current().loads
        if not load_ids:
            return empty_table(self.spark, schema)
        df = self._read(load_ids, "rows", schema)
        if len(load_ids) > 1:
            tombstones = self._read(
                load_ids[1:], "keys", StructType([schema[self.key]])
            )
            latest_tombstones = tombstones.groupBy(self.key).agg(
                *alias_columns(_replaced_in="max(_load)")
            )
            df = lookup_join(
                df, latest_tombstones, [self.key], nulls_match=True
            ).filter("_load >= coalesce(_replaced_in, 0)")
        return df.select(schema.names)

    def read_keys(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the current rows whose key is in `lookup_keys`, which is evaluated several times.

        Stored rows are sorted by key, so a few range predicates covering the keys enable Parquet data skipping.
        """
        if not self._current().loads:
            return self.read()
        key = col(self.key)
        keys = lookup_keys.select(
            key, *alias_columns(place=key.cast("string").try_cast("double"))
        )
        min_key, max_key = keys.selectExpr("min(place)", "max(place)").first()
        bucket = width_bucket("place", lit(min_key), lit(max_key), NUM_KEY_RANGES)
        ranges = (
            keys.groupBy(key.isNull(), bucket).agg(F.min(key), F.max(key)).collect()
        )
        predicates = (
            key.isNull() if is_null else key.between(lower, upper)
            for is_null, _, lower, upper in ranges
        )
        return semi_join(
            self.read().filter(reduce(or_, predicates, lit(False))),
            lookup_keys,
            [self.key],
            nulls_match=True,
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch is already committed, so that a replay can skip it."""
        return batch_id <= self._current().batch_id

    def replace(
        self, affected_keys: DataFrame, df: DataFrame, batch_id: int = -1
    ) -> None:
        """Delete the rows whose key is in `affected_keys` (null-safe match) and insert the rows of `df`."""
        version = self._current()
        if affected_keys.isEmpty():
            return
        load_index = len(version.loads)
        load_id = self._write(
            df.select(StructType.fromJson(version.schema).names), load_index
        )
        if load_index:
            tombstones = (
                affected_keys.select(self.key)
                .distinct()
                .withColumn("_load", lit(load_index))
            )
            tombstones.write.parquet(f"{self.location}/data/{load_id}/keys")
        self._publish(
            Version(
                version.schema,
                [*version.loads, load_id],
                max(batch_id, version.batch_id),
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing any existing rows with the same key."""
        self.replace(df, df)

    def compact(self) -> None:
        """Rewrite the table as one load, dropping replaced rows. Run periodically, with no concurrent writers."""
        version = self._current()
        self._publish(
            Version(version.schema, [self._write(self.read(), 0)], version.batch_id)
        )

    def superseded_loads(self) -> list[str]:
        """List the load directories not referenced by the current version, for a retention policy to expire."""
        unreferenced = set(Folder(self.spark, f"{self.location}/data").names()) - set(
            self._current().loads
        )
        return [f"{self.location}/data/{load_id}" for load_id in sorted(unreferenced)]

    def _current(self) -> Version:
        if self.version is None:
            raise FileNotFoundError(f"no table has been created at {self.location}")
        return self.version

    def _read(self, load_ids: list[str], subdir: str, schema: StructType) -> DataFrame:
        load_schema = StructType(list(schema)).add("_load", "integer")
        return self.spark.read.schema(load_schema).parquet(
            *(f"{self.location}/data/{load_id}/{subdir}" for load_id in load_ids)
        )

    def _write(self, df: DataFrame, load_index: int) -> str:
        load_id = uuid.uuid4().hex
        # Rebalancing clusters rows by key into evenly sized files and splits skewed keys across files.
        sorted_df = df.hint("rebalance", self.key).sortWithinPartitions(self.key)
        sorted_df.withColumn("_load", lit(load_index)).write.parquet(
            f"{self.location}/data/{load_id}/rows"
        )
        return load_id

    def _publish(self, version: Version) -> None:
        self._history.append(asdict(version))
        self.version = version
