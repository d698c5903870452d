"""Transformation job that converts nested records into one Parquet directory per star schema table."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.ingest.deliveries import audit_deliveries, classify_files
from pitchlake.ingest.json_folder import ParsedFolder, TrialScope
from pitchlake.ingest.raw_zone import RawZone
from pitchlake.quality.checks import unique
from pitchlake.session import run_concurrently
from pitchlake.sources.scratch import ScratchTables
from pitchlake.sources.tables import (
    COMPRESSION_OPTIONS,
    read_archive,
    read_folder,
    store,
)
from pitchlake.star.catalog import STAR_TABLES, TableSource, declared_schema, star_table


def write_star_schema(
    spark: SparkSession,
    raw: TableSource,
    out_dir: str,
    tables: Iterable[str] = STAR_TABLES,
) -> dict[str, DataFrame]:
    """Write each table to `<out_dir>/<table>`, overwriting existing data, and return the written tables."""

    def write_table(name: str) -> DataFrame:
        written = store(
            star_table(raw, name), f"{out_dir}/{name}", **COMPRESSION_OPTIONS
        )
        if (
            name == "dim_event_type"
            and not unique("event_type_sk").failing_keys(written).isEmpty()
        ):
            raise RuntimeError("two event types hash to the same surrogate key")
        return written

    return run_concurrently(spark, write_table, tables)


def read_star_table(spark: SparkSession, star_dir: str, name: str) -> DataFrame:
    """Read a table written by `write_star_schema`, using its declared schema."""
    return spark.read.schema(declared_schema(spark, name)).parquet(f"{star_dir}/{name}")


def build_from_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    tables: Iterable[str] = STAR_TABLES,
) -> dict[str, DataFrame]:
    """Build the star schema from the archive's raw tables."""
    return write_star_schema(
        spark, partial(read_archive, spark, data_dir), out_dir, tables
    )


def build_from_json(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    arrivals: DataFrame | None = None,
    trial: TrialScope | None = None,
    quarantined: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the star schema from a directory of JSON files, limited to one match's files if `trial` is set.

    Malformed files are skipped and written with their paths to `<out_dir>/malformed_files`, along with any files
    `quarantined` before they reached `raw_dir`.
    """
    parsed = ParsedFolder.read(spark, raw_dir, arrivals, trial)
    quarantined_dfs = (
        [] if quarantined is None else [quarantined.select("file_path", "content")]
    )
    store(
        union_all([parsed.malformed_files(), *quarantined_dfs]),
        f"{out_dir}/malformed_files",
    )
    return write_star_schema(spark, parsed.raw, out_dir)


def build_from_deliveries(
    deliveries: DataFrame, out_dir: str, trial: TrialScope | None = None
) -> dict[str, DataFrame]:
    """Stage the current deliveries as files and build the star schema from them. A trial skips other matches' files."""
    spark = deliveries.sparkSession
    if trial:
        deliveries = trial.by_path(classify_files(deliveries)).select(
            deliveries.columns
        )
    with ScratchTables(spark) as scratch:
        raw_zone = RawZone(spark, scratch.new_path())
        raw_zone.sync(
            deliveries,
            audit_deliveries(deliveries, raw_zone.quarantine_dir).filter("is_current"),
        )
        quarantined = read_folder(spark, raw_zone.quarantine_dir, deliveries.schema)
        return build_from_json(
            spark, raw_zone.files_dir, out_dir, raw_zone.arrivals(), trial, quarantined
        )


def table_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, column count and number of distinct non-null values in its first column."""

    def select_keys(name: str, df: DataFrame) -> DataFrame:
        metadata_columns = alias_columns(
            table_name=lit(name), column_count=lit(len(df.columns))
        )
        keys = df.select(
            *metadata_columns,
            *alias_columns(key=f"string(`{df.columns[0]}`)", is_row="true"),
        )
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            *metadata_columns
        )
        return union_all([keys, placeholder])

    # Use a single aggregation for all tables. Placeholder rows keep empty tables in the report.
    return (
        union_all(select_keys(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_count")
        .agg(*alias_columns(row_count="count(is_row)", key_count="count(DISTINCT key)"))
        .select("table_name", "row_count", "column_count", "key_count")
    )
