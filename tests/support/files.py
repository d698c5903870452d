"""Pure-Python reference implementation of file ingestion, used to verify the Spark jobs."""

import json
import re

from pyspark.sql.types import ArrayType, DataType, StructType

from pitchlake.sources.schemas import FILE_RECORDS
from tests.support.compare import group_rows

INTEGER_BITS = {"int": 32, "bigint": 64}


def get_file_kind(path: str) -> str:
    *folders, name = ["", "", "", *path.split("/")]
    if name == "competitions.json":
        return "competitions"
    if name.endswith(".json") and folders[-2] == "matches":
        return "matches"
    return (
        folders[-1]
        if name.endswith(".json") and folders[-1] in ("lineups", "events")
        else "other"
    )


def fits(value, data_type: DataType) -> bool:
    type_name = data_type.simpleString()
    if value is None or type_name == "string":
        return True
    if isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            fits(value.get(field.name), field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            fits(item, data_type.elementType) for item in value
        )
    if type_name in INTEGER_BITS:
        return type(value) is int and value.bit_length() < INTEGER_BITS[type_name]
    return type(value) in ((bool,) if type_name == "boolean" else (int, float))


def parse_records(content: str, kind: str) -> list[dict] | None:
    try:
        records = json.loads(content)
    except ValueError:
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) and fits(record, FILE_RECORDS[kind])
        for record in records
    )
    return records if is_valid else None


def audited(deliveries: list[dict]) -> list[dict]:
    """Annotate each delivery with its kind, match ID, status, parsed records and `is_current` flag."""
    files = []
    for delivery in deliveries:
        kind = get_file_kind(delivery["file_path"])
        digits = re.search(r"([0-9]+)\.json\Z", delivery["file_path"])
        has_match_id = (
            kind in ("lineups", "events") and digits and int(digits[1]) < 2**63
        )
        records = None if kind == "other" else parse_records(delivery["content"], kind)
        audit_fields = {
            "kind": kind,
            "match_id": int(digits[1]) if has_match_id else None,
            "status": (
                "ignored"
                if kind == "other"
                else "malformed" if records is None else "ok"
            ),
            "record_count": None if records is None else len(records),
            "records": records,
            "is_current": False,
        }
        files.append(delivery | audit_fields)
    for versions in group_rows(
        (file for file in files if file["status"] == "ok"), "file_path"
    ).values():
        max(versions, key=lambda file: (file["landed_at"], file["delivery_id"]))[
            "is_current"
        ] = True
    return files


def current_deliveries(deliveries: list[dict], kind: str | None = None) -> list[dict]:
    return [
        file
        for file in audited(deliveries)
        if file["is_current"] and kind in (None, file["kind"])
    ]


def raw_rows(files: list[dict]) -> list[dict]:
    """Flatten the records of audited files into raw table rows."""
    rows = []
    for file in files:
        metadata_columns = (
            ["landed_at", "match_id"]
            if file["kind"] in ("lineups", "events")
            else ["landed_at"]
        )
        rows += [
            record | {name: file[name] for name in metadata_columns}
            for record in file["records"]
        ]
    return rows


def raw_tables(files: list[dict]) -> dict[str, list[dict]]:
    return {
        f"raw_{kind}": raw_rows([file for file in files if file["kind"] == kind])
        for kind in FILE_RECORDS
    }


def with_matches_replaced(archived_rows: list[dict], files: list[dict]) -> list[dict]:
    """Replace the archived events or lineups of each delivered match, ignoring files without a match ID."""
    match_files = [file for file in files if file["match_id"] is not None]
    delivered_match_ids = {file["match_id"] for file in match_files}
    return [
        row for row in archived_rows if row["match_id"] not in delivered_match_ids
    ] + raw_rows(match_files)
