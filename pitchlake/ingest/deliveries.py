"""Classify, validate and parse delivered JSON files, each stored as a row with `file_path` and `content`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    forall,
    from_json,
    get,
    lit,
    regexp_extract,
    size,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from pitchlake.functions.columns import alias_columns
from pitchlake.operators.joins import anti_join, lookup_join
from pitchlake.operators.ranking import top_n_per_group
from pitchlake.sources.schemas import BIGINT, FILE_RECORDS
from pitchlake.sources.scratch import materialize
from pitchlake.sources.tables import read_folder
from pitchlake.star.facts import fact_events

# The provider's file layout. The first pattern that matches the end of a path determines the file's kind.
KIND_PATTERNS = {
    "competitions": r"(\A|/)competitions\.json\z",
    "matches": r"(\A|/)matches/[^/]*/[^/]*\.json\z",
    "lineups": r"(\A|/)lineups/[^/]*\.json\z",
    "events": r"(\A|/)events/[^/]*\.json\z",
}
# Records of these kinds have no match id, so it is extracted from the file name.
PER_MATCH_KINDS = ["lineups", "events"]
MATCH_ID_PATTERN = r"([0-9]+)\.json\z"
MATCH_PARSE_BATCH_SIZE = 16

# Predicates on the output of `explode_records`.
IS_RECORD = "position IS NOT NULL"
IS_FIRST_ROW_OF_FILE = "coalesce(position, 0) = 0"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def classify_files(files: DataFrame) -> DataFrame:
    """Add each file's `kind` ('other' if unrecognised) and, for per-match files, the `match_id` from its name."""
    path = col("file_path")
    kinds = [when(path.rlike(pattern), kind) for kind, pattern in KIND_PATTERNS.items()]
    match_id = regexp_extract(path, MATCH_ID_PATTERN, 1).try_cast("bigint")
    with_kind = files.withColumn("kind", coalesce(*kinds, lit("other")))
    return with_kind.withColumn(
        "match_id", when(col("kind").isin(PER_MATCH_KINDS), match_id)
    )


def _parse_content(kind: str) -> Column:
    """Parse `content` into a single-element array. The element holds the records, or is null for malformed content.

    By default, Spark's parser accepts a single object as an array, ignores trailing content and hides type errors
    inside an array. Wrapping the content in an envelope detects all three in a single pass. A sentinel on each side
    holds the content's checksum, so content that escapes the envelope cannot forge both.
    """
    record_schema = FILE_RECORDS[kind]
    envelope_schema = (
        StructType()
        .add("values", ArrayType(ArrayType(record_schema)))
        .add("fault", "string")
    )
    hash_key = next(field.name for field in record_schema if field.dataType == BIGINT)
    checksum = xxhash64("content")
    sentinel = concat(lit(f'[{{"{hash_key}": '), checksum.cast("string"), lit("}]"))
    envelope_json = concat(
        lit('{"values": ['),
        sentinel,
        lit(","),
        "content",
        lit(","),
        sentinel,
        lit("]}"),
    )

    def get_records_if_valid(parsed: Column) -> Column:
        first, records, last = (get(parsed["values"], index) for index in range(3))
        sentinels_match = (get(first, 0)[hash_key] == checksum) & (
            get(last, 0)[hash_key] == checksum
        )
        is_well_formed = (
            parsed["fault"].isNull() & sentinels_match & (size(parsed["values"]) == 3)
        )
        return when(
            is_well_formed & forall(records, lambda record: record.isNotNull()), records
        )

    return transform(
        array(from_json(envelope_json, envelope_schema, STRICT_JSON_OPTIONS)),
        get_records_if_valid,
    )


def parse_files(classified: DataFrame, kind: str) -> DataFrame:
    """Parse files of one kind into `records`, which is null unless the content is an array matching the schema."""
    # The generator stops the optimizer from inlining the parse into downstream filters and evaluating it twice.
    return classified.filter(col("kind") == kind).withColumn(
        "records", explode(_parse_content(kind))
    )


def with_record_count(classified: DataFrame) -> DataFrame:
    """Add `record_count` to files of all kinds. The count is null unless the file is valid."""
    counts = [
        when(col("kind") == kind, array_size(_parse_content(kind)[0]))
        for kind in FILE_RECORDS
    ]
    return classified.withColumn(
        "record_count", explode(array(coalesce(*counts).cast("bigint")))
    )


def explode_records(parsed_files: DataFrame) -> DataFrame:
    """Explode `records` into `position` and `record`. An empty or malformed file yields one row with both null."""
    return parsed_files.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (position, record)"
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each path by `landed_at`, breaking ties by highest `delivery_id`."""
    return top_n_per_group(
        deliveries, ["file_path"], [desc("landed_at"), desc("delivery_id")], 1
    )


def landed_since_filter(deliveries: DataFrame) -> Column:
    """Build a predicate that lets a log scan skip rows that landed before the earliest of these deliveries."""
    (min_landed_micros,) = deliveries.select(unix_micros(F.min("landed_at"))).first()
    return col("landed_at") >= timestamp_micros(lit(min_landed_micros).cast("bigint"))


def get_latest_valid_files(deliveries: DataFrame, kind: str) -> DataFrame:
    """Return each path's latest valid delivery of the given kind, replacing `content` with parsed `records`."""
    valid_files = parse_files(classify_files(deliveries), kind).filter(
        "records IS NOT NULL"
    )
    return get_latest_deliveries(valid_files.drop("content"))


def extract_events(parsed_files: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract event fact rows from parsed event files, appending the file columns or type fields in `extra_cols`."""
    return fact_events(
        parsed_files.selectExpr("* EXCEPT (records)", "inline(records)"), extra_cols
    )


def get_min_valid_match_id(deliveries: DataFrame) -> int | None:
    """Return the smallest match id with a valid event file, parsing in small batches until one is found."""
    remaining = classify_files(deliveries).filter(
        "kind = 'events' AND match_id IS NOT NULL"
    )
    while (
        batch := remaining.select("match_id")
        .distinct()
        .orderBy("match_id")
        .take(MATCH_PARSE_BATCH_SIZE)
    ):
        in_batch = col("match_id") <= batch[-1].match_id
        valid_files = parse_files(remaining.filter(in_batch), "events").filter(
            "records IS NOT NULL"
        )
        (min_match_id,) = valid_files.select(F.min("match_id")).first()
        if min_match_id is not None:
            return min_match_id
        remaining = remaining.filter(~in_batch)
    return None


def quarantine(malformed: DataFrame, quarantine_dir: str) -> None:
    """Append the full delivery rows to the quarantine table, skipping those already quarantined."""
    quarantined = read_folder(malformed.sparkSession, quarantine_dir, malformed.schema)
    anti_join(malformed, quarantined, ["delivery_id"]).write.mode("append").parquet(
        quarantine_dir
    )


def audit_deliveries(deliveries: DataFrame, quarantine_dir: str) -> DataFrame:
    """Return each delivery's kind, status and record count, and whether it is the latest valid version of its path.

    Malformed deliveries never fail the job. Each is appended in full, exactly once, to the table in `quarantine_dir`.
    """
    status_expr = "CASE WHEN kind = 'other' THEN 'ignored' WHEN record_count IS NULL THEN 'malformed' ELSE 'ok' END"
    audited = materialize(
        with_record_count(classify_files(deliveries))
        .withColumn("status", expr(status_expr))
        .withColumn("content", expr("if(status = 'malformed', content, NULL)"))
    )
    quarantine(
        audited.filter("status = 'malformed'").select(deliveries.columns),
        quarantine_dir,
    )

    current = get_latest_deliveries(audited.filter("status = 'ok'")).select(
        "delivery_id", *alias_columns(latest="true")
    )
    return lookup_join(audited, current, ["delivery_id"]).select(
        "delivery_id",
        "file_path",
        "kind",
        "match_id",
        "status",
        "record_count",
        *alias_columns(is_current="latest IS NOT NULL"),
    )
