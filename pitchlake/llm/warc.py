"""Write and read web pages as dictionary-compressed WARC files.

Records are compressed individually to allow random access. To offset the lower compression ratio, a dictionary is
trained on the archived records and embedded at the start of every file.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from pitchlake.functions.columns import alias_columns
from pitchlake.llm.sampling import select_text_metadata, sample_texts
from pitchlake.llm.texts import SLICE_BYTES, text_key, join_text_results
from pitchlake.llm.warc_format import (
    build_warcinfo_record,
    build_page_record,
    parse_page,
    read_file,
    train_dictionary,
    write_file,
)
from pitchlake.sources.filesystem import Folder, resolve_filesystem_on_executor
from pitchlake.sources.scratch import ScratchTables

BUFFER_BYTES = 2**20
FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 110 * 2**10,
    sample_rows: int = 1000,
    sample_bytes: int = 4 * 2**20,
    level: int = 3,
) -> DataFrame:
    """Write a record per row of `page_id`, `url` and `html`; return each file's `path`, `n_records` and `n_bytes`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets a response
    record and the others get revisit records. Rows tied for that id are all responses, and null ids sort lowest.
    Null HTML becomes an empty payload, and a null URL becomes 'about:blank'. Spaces, control characters and
    non-ASCII characters in URLs are percent-encoded. The dictionary is trained on at most `sample_rows` distinct
    payloads and `sample_bytes` in total.

    The output directory must be empty. Each non-empty partition is written to a temporary file that is renamed on
    completion, so a retried task overwrites only its own output.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} already holds files")
    target.create()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select("page_id", "url", "html")

    payloads = pages.select(*alias_columns(label="'page'", text="html"))
    sample = sample_texts(
        payloads, select_text_metadata(payloads, "label"), sample_rows, sample_bytes
    ).get("page", [""])
    records = [
        build_page_record(
            {"page_id": 0, "url": None, "html": html, "original": None}, date
        )
        for html in sample
    ]
    partition_writer = partial(
        _write_partition,
        target.uri,
        date,
        train_dictionary(records, dictionary_bytes),
        level,
    )

    with ScratchTables(pages.sparkSession) as scratch:
        joined_df = join_text_results(
            pages, scratch.store(_find_original_pages(pages, min_revisit_bytes)), "html"
        )
        joined_df = joined_df.withColumn(
            "original", expr("if(page_id <=> original.page_id, NULL, original)")
        )
        return scratch.result(
            joined_df.mapInArrow(partition_writer, from_arrow_schema(FILES_SCHEMA))
        )


def list_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the `path` of every archive in a directory."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(archive_dir)
    )
    return files.select(*alias_columns(path="_metadata.file_path"))


def read_archives(files: DataFrame) -> DataFrame:
    """Stream the response and revisit records from the archive at each `path`, verifying payload digests.

    `payload_bytes` and `payload_digest` describe the full payload. A revisit record has a null `payload`, and its
    `refers_to` is the id of the page that stores the payload.
    """
    return (
        files.select("path")
        .repartition(max(1, files.count()))
        .mapInArrow(_read_files, from_arrow_schema(PAGES_SCHEMA))
    )


def _find_original_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `original` page for each duplicated payload of at least `min_bytes`."""
    eligible_df = pages.where(f"coalesce(octet_length(html), 0) >= {min_bytes}").select(
        text_key("html"), "page_id", "url"
    )
    counts_df = eligible_df.groupBy("text_key").agg(
        *alias_columns(copies="count(*)", original="max(struct(page_id, url))")
    )
    return counts_df.where("copies > 1").drop("copies")


def _write_partition(
    folder_uri: str,
    date: str,
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        build_page_record(row.as_py(), date)
        for batch in batches
        for row in batch.to_struct_array()
    )
    first_record = next(records, None)
    if first_record is None:
        return
    filesystem, output_dir = resolve_filesystem_on_executor(folder_uri)
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.zst"
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        n_records = write_file(
            stream,
            chain([build_warcinfo_record(file_name, date), first_record], records),
            dictionary,
            level,
        )
        file_stats = {
            "path": f"{folder_uri}/{file_name}",
            "n_records": n_records,
            "n_bytes": stream.tell(),
        }
    filesystem.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.RecordBatch.from_pylist([file_stats], FILES_SCHEMA)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = resolve_filesystem_on_executor(uri)
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            for headers, block in read_file(stream):
                if headers["warc-type"] in ("response", "revisit"):
                    pages.append(parse_page(headers, block))
                    buffered_bytes += len(block)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, PAGES_SCHEMA)
                    pages, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, PAGES_SCHEMA)
