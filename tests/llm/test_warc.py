"""Tests for WARC archive round trips and the on-disk format, verified with an independent reader."""

import base64
import hashlib
import io
import re
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from pitchlake.llm.queries import archived_pages
from pitchlake.llm.tables import read_corpus
from pitchlake.llm.warc import list_archive_files, read_archives, write_archives
from pitchlake.llm.warc_format import (
    build_page_record,
    parse_page,
    read_file,
    write_file,
)
from tests.llm.support import LONG_TEXT, create_df, with_colliding_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_dictionary_and_records(path):
    data = path.read_bytes()
    magic, length = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + length])
    remaining = data[8 + length :]
    records = []
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    return dictionary, records


def test_corpus_round_trip_with_trained_dictionary_and_one_frame_per_record(
    spark, corpus_dir, tmp_path
):
    pages = read_corpus(spark, corpus_dir, "pages").collect()
    expected = [
        (page.page_id, *payload_length_and_digest(page.html), "response", None)
        for page in pages
    ]
    assert sorted(archived_pages(spark, corpus_dir, str(tmp_path)).collect()) == sorted(
        expected
    )

    (path,) = tmp_path.iterdir()
    dictionary, records = read_dictionary_and_records(path)
    assert dictionary.dict_id() and len(records) == len(pages) + 1
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    size_without_dictionary = sum(len(zstandard.compress(record)) for record in records)
    assert path.stat().st_size - len(dictionary) < 0.8 * size_without_dictionary


def test_round_trip_with_revisit_records_and_edge_case_rows(spark, tmp_path):
    # The last row's url and html are crafted to look like the headers of another record.
    pages_and_original_ids = [
        ((1, "http://a/1", "é same"), 9),
        ((9, "http://a/9", "é same"), None),
        ((9, "http://a/9", "é same"), None),
        ((None, None, "é same"), 9),
        ((2, None, None), 3),
        ((3, "", ""), None),
        ((None, "http://a/long", LONG_TEXT), None),
        (
            (
                5,
                "http://a/ü\r\nPage-ID: 6",
                "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
            ),
            None,
        ),
    ]
    pages_df = with_colliding_columns(
        create_df(spark, [page for page, _ in pages_and_original_ids], PAGE_SCHEMA)
    )
    archive_dir = tmp_path / "my archivé"
    write_archives(
        pages_df.repartition(3), str(archive_dir), datetime(2024, 5, 6, tzinfo=UTC)
    )
    rows = (
        read_archives(list_archive_files(spark, str(archive_dir))).drop("url").collect()
    )
    assert Counter(rows) == Counter(
        (
            (page_id, "revisit", original_id, *payload_length_and_digest(html), None)
            if original_id
            else (
                page_id,
                "response",
                None,
                *payload_length_and_digest(html),
                (html or "").encode(),
            )
        )
        for (page_id, _, html), original_id in pages_and_original_ids
    )

    warc_bytes = b"".join(
        record
        for path in archive_dir.iterdir()
        for record in read_dictionary_and_records(path)[1]
    )
    references = set(re.findall(rb"WARC-Refers-To: (\S+)", warc_bytes))
    assert len(references) == 2 and references < set(
        re.findall(rb"WARC-Record-ID: (\S+)", warc_bytes)
    )
    assert set(re.findall(rb"WARC-Date: (\S+)", warc_bytes)) == {
        b"2024-05-06T00:00:00Z"
    }
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        PAGE_SCHEMA,
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path), min_revisit_bytes=4)
    )
    assert dict(records_df.select("page_id", "refers_to").collect()) == {
        1: None,
        2: None,
        3: 4,
        4: None,
    }


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        read_archives(
            write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )
    assert list(tmp_path.iterdir()) == []


def test_corrupt_or_truncated_record_raises():
    def read(record, cut=None):
        stream = io.BytesIO()
        write_file(stream, [record], b"some content", level=3)
        return [
            parse_page(*record_parts)
            for record_parts in read_file(io.BytesIO(stream.getvalue()[:cut]))
        ]

    record = build_page_record(
        {"page_id": 1, "url": "u", "html": "hello", "original": None},
        "2024-01-01T00:00:00Z",
    )
    assert read(record)[0]["payload"] == b"hello"
    # Simulate a corrupted payload and a truncated file.
    with pytest.raises(ValueError, match="digest"):
        read(record.replace(b"hello", b"jello"))
    with pytest.raises(ValueError, match="middle of a record"):
        read(record, cut=-3)
