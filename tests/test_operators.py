"""Test that join, ranking and running-value operators match native joins and windows while handling skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, lag, rank, row_number, zeroifnull

from pitchlake.operators.joins import anti_join, semi_join, lookup_join
from pitchlake.operators.ordered import RangePartitionedRows
from pitchlake.operators.ranking import top_n_per_group, with_group_totals, with_rank
from pitchlake.operators.survivors import latest_per_key
from pitchlake.session import session_settings
from tests.support.compare import assert_same_rows
from tests.support.plans import MANY_PARTITIONS, final_plan


@pytest.fixture
def skewed(spark):
    """A DataFrame in which about half of the rows share one key. Keys and values may be null."""
    choice = random.Random(3).choice
    rows = [
        (choice([7] * 5 + [None, 0, 1, 2, 9]), step, choice([None, 0, 1, 2, 5]))
        for step in range(120)
    ]
    return spark.createDataFrame(rows, "key bigint, step bigint, value bigint")


def test_null_safe_joins_are_opt_in(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "key bigint")
    lookup_df = spark.createDataFrame(
        [(0, "zero"), (None, "none")], "id bigint, name string"
    )
    join_keys = {"key": "id"}
    assert dict(lookup_join(df, lookup_df, join_keys).collect()) == {
        0: "zero",
        1: None,
        None: None,
    }
    assert dict(lookup_join(df, lookup_df, join_keys, nulls_match=True).collect()) == {
        0: "zero",
        1: None,
        None: "none",
    }
    assert {key for (key,) in semi_join(df, lookup_df, join_keys).collect()} == {0}
    assert {key for (key,) in anti_join(df, lookup_df, join_keys).collect()} == {
        1,
        None,
    }
    assert {
        key
        for (key,) in anti_join(df, lookup_df, join_keys, nulls_match=True).collect()
    } == {1}


def test_lookup_join_on_deduplicated_dimension_uses_skew_join(spark):
    fact_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 7, id % 5000) AS key", "xxhash64(id) AS payload"
    )
    dimension_df = latest_per_key(
        spark.range(10_000).selectExpr("id % 5000 AS key", "id AS landed_at"), "key"
    )
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_settings):
        assert "skew=true" in final_plan(lookup_join(fact_df, dimension_df, ["key"]))


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_greatest_values(spark):
    rows = [
        (1, "old", "x", 1),
        (1, None, None, 2),
        (2, "a", "z", 5),
        (2, "b", None, 5),
        (None, None, "z", 3),
    ]
    df = spark.createDataFrame(
        [*rows, (None, "a", None, 3)],
        "key int, name string, note string, landed_at int",
    )
    assert set(latest_per_key(df, "key").collect()) == {
        (1, None, None, 2),
        (2, "b", None, 5),
        (None, "a", None, 3),
    }


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("step")], 2, "rank")
    assert "row_number(), 2, Partial" in final_plan(top_df)
    assert sorted(row.rank for row in top_df.collect()) == [1] * 6 + [2] * 6


def test_rank_and_totals_match_window_functions(skewed):
    window = Window.partitionBy("key")
    totals_df = skewed.withColumn("total", F.sum("step").over(window))
    assert_same_rows(with_group_totals(skewed, ["key"], total="sum(step)"), totals_df)
    ranked_df = totals_df.withColumn("rank", rank().over(window.orderBy(desc("value"))))
    assert_same_rows(
        with_rank(skewed, ["key"], ["value"], "rank", total="step"), ranked_df
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_span_partitions_smaller_than_window_frame(spark, skewed, keys):
    with session_settings(spark, MANY_PARTITIONS):
        partitioned = RangePartitionedRows.of(skewed, keys, ["step"])
    assert (
        partitioned.blocks.groupBy("_block").count().agg(F.max("count")).first()[0] <= 4
    )

    window = Window.partitionBy(*keys).orderBy("step")
    lags = array(*(lag("value", offset).over(window) for offset in range(1, 8)))
    expected_df = skewed.select(
        "*",
        row_number().over(window).alias("position"),
        zeroifnull(F.sum("value").over(window)).alias("total"),
        F.slice(lags, 1, row_number().over(window) - 1).alias("earlier"),
    )
    actual_df = (
        partitioned.running_sums(position="1", total="value")
        .preceding("earlier", "value", 7)
        .to_frame()
    )
    assert_same_rows(actual_df, expected_df)
