"""Archive readers and helpers for reading and writing Parquet directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pitchlake.sources.filesystem import Folder
from pitchlake.sources.schemas import ARCHIVE_TABLES

# Approximate input limit per micro-batch, so a failure during a backlog causes little reprocessing.
BYTES_PER_BATCH = 256 * 2**30
# By default a file stream ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# The star schema and warehouse are retained and each refresh adds a copy of both, so optimize for storage size.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def read_archive(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an archive table from the file or directory `<data_dir>/<table>.parquet`."""
    return spark.read.schema(ARCHIVE_TABLES[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_archive(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an archive table as a stream that processes each file once."""
    reader = spark.readStream.schema(ARCHIVE_TABLES[table]).options(
        maxBytesPerTrigger=bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def store(table: DataFrame, folder: str, **options: str) -> DataFrame:
    """Overwrite `folder` with the table as Parquet and return a DataFrame that reads the written files."""
    table.write.mode("overwrite").options(**options).parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a job's Parquet output directory, creating an empty one if it does not exist."""
    Folder(spark, folder).create()
    return spark.read.schema(schema).parquet(folder)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given columns that the optimizer recognises as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter("false")
