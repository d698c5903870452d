"""Running sums and trailing windows over ordered groups of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    reverse,
    struct,
    zeroifnull,
)

from pitchlake.functions.columns import alias_columns
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.ranking import top_n_per_group
from pitchlake.sources.scratch import materialize


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned into evenly sized blocks by their group keys and sort columns.

    A plain window processes a whole group in one task. Here a window covers one block, and a second window over
    one summary row per block carries forward the contribution of the group's preceding blocks.
    """

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition by `keys` and ascending `order`, which must be unique per group; no keys means one group."""
        blocks = df.repartitionByRange(*keys, *order).select(
            "*", *alias_columns(_block="spark_partition_id()", _whole="true")
        )
        # Range boundaries are sampled, so materialise the blocks to keep them consistent across later steps.
        return cls(materialize(blocks), keys or ["_whole"], order)

    def running_sums(self, **expressions: str) -> Self:
        """Add each SQL expression's running sum within the group, including the current row; nulls count as 0."""
        expressions = {
            name: f"coalesce({expr}, 0)" for name, expr in expressions.items()
        }
        block_totals = self.blocks.groupBy(*self._block_keys).agg(
            *alias_columns(
                **{name: f"sum({expr})" for name, expr in expressions.items()}
            )
        )
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover = block_totals.select(
            *self._block_keys,
            F.count("*").over(preceding_blocks).alias("_earlier_blocks"),
            struct(
                *(
                    F.sum(name).over(preceding_blocks).alias(name)
                    for name in expressions
                )
            ).alias("_carried"),
        ).filter("_earlier_blocks > 0")

        running_window = self._within_block().rowsBetween(Window.unboundedPreceding, 0)
        df = self._with_carried(carryover).withColumns(
            {
                name: F.sum(F.expr(expr)).over(running_window)
                + zeroifnull(f"_carried.{name}")
                for name, expr in expressions.items()
            }
        )
        return replace(self, blocks=df.drop("_carried"))

    def preceding(self, output_column: str, column: str, count: int) -> Self:
        """Add an array of `column` from up to `count` preceding rows in the group, nearest first, including nulls."""
        block_tails = (
            top_n_per_group(
                self.blocks,
                self._block_keys,
                [desc(name) for name in self.order],
                count,
                "_age",
            )
            .groupBy(*self._block_keys)
            .agg(
                *alias_columns(
                    _tail=f"sort_array(collect_list(struct(_age, {column} AS value)), false).value"
                )
            )
        )
        preceding_blocks = self._across_blocks().rowsBetween(-count, -1)
        carryover = block_tails.withColumn(
            "_carried", flatten(collect_list("_tail").over(preceding_blocks))
        )

        trailing_window = self._within_block().rowsBetween(-count, -1)
        block_history = collect_list(struct(col(column).alias("value"))).over(
            trailing_window
        )["value"]
        history = concat(coalesce("_carried", array()), block_history)
        df = self._with_carried(carryover.filter("size(_carried) > 0"))
        df = df.withColumn(output_column, F.slice(reverse(history), 1, count))
        return replace(self, blocks=df.drop("_carried"))

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the added columns and without the internal partitioning columns."""
        return self.blocks.drop("_block", "_whole")

    @property
    def _block_keys(self) -> list[str]:
        return [*self.keys, "_block"]

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block_keys).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_block")

    def _with_carried(self, carryover: DataFrame) -> DataFrame:
        # Safe to broadcast: only a block's first group can start in an earlier block, so each has at most one row.
        broadcast_carryover = broadcast(carryover.select(*self._block_keys, "_carried"))
        return lookup_join(
            self.blocks, broadcast_carryover, self._block_keys, nulls_match=True
        )
