"""Parse a folder of multi-line JSON files into the four raw tables."""

import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, lit

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.ingest.deliveries import (
    IS_FIRST_ROW_OF_FILE,
    IS_RECORD,
    PER_MATCH_KINDS,
    classify_files,
    explode_records,
    parse_files,
)
from pitchlake.operators.joins import lookup_join
from pitchlake.session import run_concurrently
from pitchlake.sources.filesystem import Folder, resolve_filesystem_on_executor
from pitchlake.sources.schemas import FILE_RECORDS
from pitchlake.sources.scratch import materialize

HIDDEN_PATH_PATTERN = r"(\A|/)[_.]"


@dataclass(frozen=True)
class TrialScope:
    """Limits a build to the files of one match. Without a match id only the competitions are read."""

    match_id: int | None

    def by_path(self, classified_files: DataFrame) -> DataFrame:
        """Filter out the event and lineup files of other matches by path, so they are never opened."""
        return classified_files.filter(
            ~col("kind").isin(PER_MATCH_KINDS) | (col("match_id") == self._wanted())
        )

    def choose(self, parsed_files: DataFrame, kind: str) -> DataFrame:
        """Filter parsed files to the selected match. Match lists that contain it are kept in full."""
        contains_match = array_contains("records.match_id", self._wanted())
        return (
            parsed_files.filter(contains_match)
            if kind == "matches"
            else self.by_path(parsed_files)
        )

    def _wanted(self) -> Column:
        return lit(self.match_id).cast("bigint")


def read_json_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recursively read the relative path, modification time and content of each `.json` file.

    Hidden and empty files are skipped; see `read_hidden_and_empty_files`.
    """
    files = spark.read.text(
        raw_dir, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    relative_path = f"substring(_metadata.file_path, {len(Folder(spark, raw_dir).uri.rstrip('/')) + 2})"
    return files.select(
        *alias_columns(
            file_path=f"url_decode(replace({relative_path}, '+', '%2B'))",
            landed_at="_metadata.file_modification_time",
            content="value",
        )
    ).filter(~col("file_path").rlike(HIDDEN_PATH_PATTERN))


def read_hidden_and_empty_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the `.json` files that Spark skips: empty files and those with a path segment starting with '_' or '.'.

    Executors walk the folder's subtrees, so the full file listing is never collected in one place.
    """
    uri = Folder(spark, raw_dir).uri

    def list_root_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem_on_executor(uri)
        paths = [
            entry.path for entry in filesystem.get_file_info(fs.FileSelector(root))
        ]
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem_on_executor(uri)
        pending = [
            entry
            for batch in batches
            for entry in filesystem.get_file_info(batch["path"].to_pylist())
        ]
        while pending:
            entry = pending.pop()
            path = posixpath.relpath(entry.path, root)
            if not entry.is_file:
                pending += filesystem.get_file_info(
                    fs.FileSelector(entry.path, allow_not_found=True)
                )
            elif path.endswith(".json") and (
                entry.size == 0 or re.search(HIDDEN_PATH_PATTERN, path)
            ):
                with filesystem.open_input_stream(entry.path) as stream:
                    content = stream.read().decode(errors="replace")
                yield pa.record_batch(
                    {
                        "file_path": [path],
                        "landed_at": [entry.mtime],
                        "content": [content],
                    }
                )

    subtrees = spark.range(1, numPartitions=1).mapInArrow(
        list_root_entries, "path string"
    )
    repartitioned = subtrees.repartition(spark.sparkContext.defaultParallelism)
    return materialize(
        repartitioned.mapInArrow(
            walk, "file_path string, landed_at timestamp, content string"
        )
    )


def to_record_rows(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode parsed files into `ParsedFolder` rows. A malformed file yields a single row with its raw content."""
    malformed_cols = alias_columns(
        malformed_content="if(records IS NULL, content, NULL)"
    )
    return explode_records(
        parsed.select(
            *extra_cols,
            "file_path",
            "match_id",
            "landed_at",
            *malformed_cols,
            "records",
        )
    )


@dataclass(frozen=True)
class ParsedFolder:
    """The records of a JSON folder, parsed once and materialized as Parquet for reuse by downstream tables."""

    rows: dict[str, DataFrame]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        raw_dir: str,
        arrivals: DataFrame | None = None,
        trial: TrialScope | None = None,
    ) -> Self:
        """Parse the folder.

        For a raw zone, `arrivals` maps each `file_path` to a `landed_at` that overrides the file's modification time.
        """
        files = read_json_files(spark, raw_dir)
        # A raw zone contains no hidden or empty files.
        files = classify_files(
            files.union(read_hidden_and_empty_files(spark, raw_dir))
            if arrivals is None
            else files
        )

        def load_records(kind: str) -> DataFrame:
            return materialize(
                to_record_rows(
                    trial.choose(parse_files(files, kind), kind)
                    if trial
                    else parse_files(files, kind)
                )
            )

        rows = run_concurrently(spark, load_records, FILE_RECORDS)
        if arrivals is not None:
            # Dimensions use landing times to choose between record versions. No table needs them for events.
            delivery_times = arrivals.select(
                "file_path", *alias_columns(delivered_at="landed_at")
            )
            for kind in rows.keys() - {"events"}:
                joined = lookup_join(rows[kind], delivery_times, ["file_path"])
                rows[kind] = joined.withColumn(
                    "landed_at", coalesce("delivered_at", "landed_at")
                )
        return cls(rows)

    def raw(self, table: str) -> DataFrame:
        """Return the records from valid files in the schema of the given archive table."""
        kind = table.removeprefix("raw_")
        metadata_cols = (
            ["match_id", "landed_at"] if kind in PER_MATCH_KINDS else ["landed_at"]
        )
        return self.rows[kind].filter(IS_RECORD).select("record.*", *metadata_cols)

    def delivered_matches(self, kind: str) -> DataFrame:
        """Return the non-null `match_id` of each valid file of a per-match kind, even if it holds an empty array."""
        first_rows = self.rows[kind].filter(IS_FIRST_ROW_OF_FILE)
        return first_rows.filter(
            "malformed_content IS NULL AND match_id IS NOT NULL"
        ).select("match_id")

    def malformed_files(self) -> DataFrame:
        """Return the path and full content of every malformed file."""
        files = (
            rows.select("file_path", *alias_columns(content="malformed_content"))
            for rows in self.rows.values()
        )
        return union_all(files).filter("content IS NOT NULL")
