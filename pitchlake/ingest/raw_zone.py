"""The raw zone: a folder with an unmodified copy of the latest delivery for each path, plus a manifest."""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.ingest.deliveries import (
    classify_files,
    landed_since_filter,
    get_latest_deliveries,
)
from pitchlake.ingest.json_folder import ParsedFolder
from pitchlake.ingest.parsed_deliveries import ParsedDeliveries
from pitchlake.operators.joins import semi_join
from pitchlake.operators.ordered import RangePartitionedRows
from pitchlake.operators.ranking import with_group_totals
from pitchlake.sources.filesystem import Folder, resolve_filesystem_on_executor
from pitchlake.sources.scratch import materialize
from pitchlake.sources.versioned import VersionedTable

CHECKSUM = "sha2(content, 256)"
MANIFEST_SCHEMA = "file_path string, stored_path string, delivery_id bigint, landed_at timestamp, checksum string"

# Paths that are safe to use as is. Only the last segment has a dot, so file and folder names cannot collide.
SAFE_PATH_PATTERN = (
    r"\A([A-Za-z0-9][\w-]{0,99}/){0,7}[A-Za-z0-9][\w-]{0,99}\.[\w.-]{1,99}\z"
)

# A file with an unsafe path is stored in its own folder, under a name that preserves its kind and match id.
FALLBACK_NAME_SQL = """CASE kind WHEN 'competitions' THEN 'competitions.json'
                             WHEN 'matches' THEN 'matches/any/any.json'
                             WHEN 'other' THEN 'content.txt'
                             ELSE concat(kind, '/', coalesce(string(match_id), 'unnumbered'), '.json') END"""


def delivery_actions(deliveries: DataFrame) -> DataFrame:
    """Classify each delivery as 'new', 'changed' or 'unchanged' relative to the previous delivery for its path.

    Only checksums are shuffled, never the content.
    """
    order_by = ["landed_at", "delivery_id"]
    digest_cols = alias_columns(
        size_bytes="bigint(octet_length(content))", checksum=CHECKSUM
    )
    summaries = materialize(deliveries.select("file_path", *order_by, *digest_cols))
    history = (
        RangePartitionedRows.of(summaries, ["file_path"], order_by)
        .preceding("before", "checksum", 1)
        .to_frame()
    )
    action = "CASE WHEN size(before) = 0 THEN 'new' WHEN get(before, 0) = checksum THEN 'unchanged' ELSE 'changed' END"
    return with_group_totals(
        history, ["file_path"], latest="max(struct(landed_at, delivery_id))"
    ).select(
        "delivery_id",
        "file_path",
        *alias_columns(action=action, is_latest="delivery_id = latest.delivery_id"),
        "size_bytes",
        "checksum",
    )


class RawZone:
    """Syncs deliveries to `<location>/files` and tracks the stored files in a manifest table."""

    def __init__(self, spark: SparkSession, location: str):
        self.files_dir = f"{location}/files"
        self.quarantine_dir = f"{location}/quarantine"
        self._spark = spark
        self._parsed_dir = f"{location}/parsed"
        self._files = Folder(spark, self.files_dir)
        self._files.create()
        self._manifest = VersionedTable(spark, f"{location}/manifest", "file_path")
        self._manifest.create_if_missing(StructType.fromDDL(MANIFEST_SCHEMA))

    def manifest(self) -> DataFrame:
        """Return the current delivery, checksum and stored path for each source path."""
        return self._manifest.read()

    def arrivals(self) -> DataFrame:
        """Return the landing time of each stored file."""
        return self.manifest().select(
            *alias_columns(file_path="stored_path"), "landed_at"
        )

    def sync(self, deliveries: DataFrame, eligible_ids: DataFrame | None = None) -> int:
        """Copy deliveries that are newer than the stored versions, and return the number of files copied.

        If `eligible_ids` is given, only those deliveries are considered. Executors write the files and skip any
        whose content already matches, so retrying a sync that was interrupted before the manifest update does not
        copy completed files again.
        """
        key_cols = ["file_path", "landed_at", "delivery_id"]
        incoming = deliveries.select(*key_cols)
        stored = self.manifest().select(*key_cols)
        if eligible_ids is not None:
            incoming = semi_join(incoming, eligible_ids, ["delivery_id"])
        newer = materialize(
            get_latest_deliveries(union_all([incoming, stored])).join(
                stored, "delivery_id", "left_anti"
            )
        )
        to_copy = semi_join(
            deliveries.filter(landed_since_filter(newer)), newer, ["delivery_id"]
        )
        entries = classify_files(to_copy).withColumns(
            {"stored_path": _stored_path(), "checksum": expr(CHECKSUM)}
        )
        entries = entries.select(*self.manifest().columns, "content")
        copy_files = partial(_copy_files, self._files.uri)
        copy_results = materialize(
            entries.mapInArrow(copy_files, f"{MANIFEST_SCHEMA}, copied boolean")
        )
        self._manifest.upsert(copy_results.drop("copied"))
        return copy_results.filter("copied").count()

    def sync_valid(self, deliveries: DataFrame) -> int:
        """Like `sync`, but quarantine malformed deliveries so they never overwrite a valid file.

        Only unprocessed deliveries are parsed, and their records are stored for `current_records`.
        """
        parsed = ParsedDeliveries(self._spark, self._parsed_dir)
        parsed.take_in(deliveries, self.quarantine_dir)
        return self.sync(deliveries, parsed.verdicts().filter("is_valid"))

    def current_records(self) -> ParsedFolder:
        """Return the records of the current files written by `sync_valid`, without parsing them again."""
        return ParsedDeliveries(self._spark, self._parsed_dir).records_of(
            self.manifest()
        )


def _stored_path() -> Column:
    """Sanitize untrusted paths, renaming any that could escape the zone, be hidden or be invalid on a file system."""
    fallback_path = expr(
        f"concat('renamed.d/', sha2(file_path, 256), '/', {FALLBACK_NAME_SQL})"
    )
    return when(col("file_path").rlike(SAFE_PATH_PATTERN), col("file_path")).otherwise(
        fallback_path
    )


def _copy_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem_on_executor(folder_uri)
    for batch in batches:
        copied = [
            _write_if_different(filesystem, f"{folder}/{path}", content.as_buffer())
            for path, content in zip(batch["stored_path"].to_pylist(), batch["content"])
        ]
        yield batch.drop_columns("content").append_column(
            "copied", pa.array(copied, pa.bool_())
        )


def _write_if_different(
    filesystem: fs.FileSystem, path: str, content: pa.Buffer
) -> bool:
    if filesystem.get_file_info(path).size == content.size:
        with filesystem.open_input_stream(path, compression=None) as existing:
            if existing.read_buffer(content.size).equals(content):
                return False
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
    return True
