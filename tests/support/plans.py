"""Helpers for inspecting executed Spark query plans."""

import contextlib
import io
from collections.abc import Iterator
from unittest import mock

from pyspark.sql import DataFrame

from pitchlake.sources import scratch

# Spread a small table over many partitions to simulate a large one.
MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextlib.contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the final plan of every intermediate table materialized inside the block."""
    plans, original_store = [], scratch.store

    def capture_and_store(df: DataFrame, folder: str) -> DataFrame:
        plans.append(final_plan(df))
        return original_store(df, folder)

    with mock.patch.object(scratch, "store", capture_and_store):
        yield plans
