"""Schema drift detection: find fields sent by the provider that are missing from the declared schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from pitchlake.functions.columns import alias_columns
from pitchlake.ingest.deliveries import classify_files, with_record_count
from pitchlake.sources.schemas import ARCHIVE_TABLES, FILE_RECORDS, TEXT


def detect_schema_drift(deliveries: DataFrame) -> DataFrame:
    """Return the file count, record count and first landing time of each unknown field path in valid deliveries.

    Paths do not include array indices, and fields nested inside an unknown field are not reported.
    """
    valid_files = with_record_count(classify_files(deliveries)).filter(
        "record_count > 0"
    )
    records = valid_files.select(
        "*", *alias_columns(record="explode(from_json(content, 'array<string>'))")
    )
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {_unknown_paths_sql('array(record)', ARCHIVE_TABLES[f'raw_{kind}'], '')}"
        for kind in FILE_RECORDS
    )
    occurrences = records.select(
        "*",
        *alias_columns(
            field_path=f"explode(array_distinct(CASE kind {when_clauses} END))"
        ),
    )
    return occurrences.groupBy("kind", "field_path").agg(
        *alias_columns(
            deliveries="count(DISTINCT delivery_id)",
            records="count(*)",
            first_landed_at="min(landed_at)",
        )
    )


def _unknown_paths_sql(json_strings: str, schema: StructType, prefix: str) -> str:
    """Build SQL that recursively finds unknown field paths in an array of JSON object strings."""
    json_var, map_var = (f"{name}{prefix.count('.')}" for name in ("text", "fields"))
    known_keys = ", ".join(f"'{name}'" for name in schema.names)
    paths = [
        _prefix_keys_sql(
            f"filter(map_keys({map_var}), key -> key NOT IN ({known_keys}))", prefix
        )
    ]
    for field in schema:
        value = f"{map_var}['{field.name}']"
        child_prefix = f"{prefix}{field.name}."
        is_array = isinstance(field.dataType, ArrayType)
        element_type = field.dataType.elementType if is_array else field.dataType
        if isinstance(element_type, StructType):
            objects = (
                f"from_json({value}, 'array<string>')"
                if is_array
                else f"array({value})"
            )
            paths.append(_unknown_paths_sql(objects, element_type, child_prefix))
        elif element_type == TEXT:
            unexpected_paths = _prefix_keys_sql(
                _text_field_keys_sql(json_var, field.name), child_prefix
            )
            paths.append(f"if(contains({value}, '{{'), {unexpected_paths}, NULL)")
    parsed = f"array(from_json({json_var}, 'map<string, string>'))"
    object_paths = f"transform({parsed}, {map_var} -> {_flatten_arrays_sql('array(' + ', '.join(paths) + ')')})[0]"
    return _flatten_arrays_sql(
        f"transform(array_compact({json_strings}), {json_var} -> {object_paths})"
    )


def _text_field_keys_sql(json_string: str, field_name: str) -> str:
    """Build SQL that extracts the keys of an object, or array of objects, sent in a field declared as a string.

    Parsing as a variant distinguishes a real object from a string that only looks like one.
    """
    value = f"try_variant_get(try_parse_json({json_string}), '$.{field_name}')"
    items = f"coalesce(try_cast({value} AS array<variant>), array({value}))"
    return _flatten_arrays_sql(
        f"transform({items}, item -> map_keys(try_cast(item AS map<string, variant>)))"
    )


def _prefix_keys_sql(keys: str, prefix: str) -> str:
    return f"transform({keys}, key -> '{prefix}' || key)"


def _flatten_arrays_sql(arrays: str) -> str:
    return f"flatten(array_compact({arrays}))"
