"""Test archives that can be queried with both Spark and DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pitchlake.catalog import queries, build_sql
from pitchlake.sources.schemas import ARCHIVE_TABLES
from pitchlake.sources.tables import read_archive
from tests.support.compare import collect_rows


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an archive table's schema. Missing fields are null; unknown fields are dropped."""
    return pa.Table.from_pylist(rows, to_arrow_schema(ARCHIVE_TABLES[table_name]))


def write_archive(output_dir: Path, **tables: list[dict]) -> str:
    for table_name in ARCHIVE_TABLES:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
            row_group_size=1000,
        )
    return str(output_dir)


def sql_table(name: str, **tables: list[dict] | pa.Table) -> pa.Table:
    """Run the named catalog SQL query in DuckDB against the given archive tables."""
    with duckdb.connect() as connection:
        for table_name, rows in tables.items():
            connection.register(
                table_name,
                rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows),
            )
        return connection.sql(build_sql(name)).to_arrow_table()


def run_sql(name: str, **tables: list[dict] | pa.Table) -> list[dict]:
    return sql_table(name, **tables).to_pylist()


class SampleArchive:
    """A queryable archive directory. Results are cached because many tests share the same few queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = {
            table_name: pq.read_table(f"{folder}/{table_name}.parquet")
            for table_name in ARCHIVE_TABLES
        }
        self.query = cache(
            lambda name, **options: collect_rows(
                queries()[name](spark, folder, **options)
            )
        )
        self.sql = cache(lambda name: run_sql(name, **self.tables))
        self.rows = cache(lambda table_name: self.tables[table_name].to_pylist())

    def run_all_queries(self) -> None:
        """Run all queries concurrently to warm the cache. Failed queries are not cached and raise again in their tests."""
        with ThreadPoolExecutor(max_workers=5) as pool:
            for name in queries():
                pool.submit(self.query, name)

    def row_count(self, name: str) -> int:
        return len(sql_table(name, **self.tables))

    def read(self, table_name: str) -> DataFrame:
        return read_archive(self.spark, self.folder, table_name)
