"""Window computations that stay parallel when group sizes are skewed.

A standard window processes each group in a single task. Here each group is split into blocks along
its sort order. Windows run within each block, and a second window over one summary row per block
propagates results across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirhouse.sinks.location import Workspace

_BLOCK = "_block"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def highest(value: Column | str) -> MergeableAggregate:
    """Return a max aggregate. On a struct starting with the sort columns, it picks the last row."""
    return MergeableAggregate(value, F.max, F.greatest)


def lowest(value: Column | str) -> MergeableAggregate:
    """Return a min aggregate. On a struct starting with the sort columns, it picks the first row."""
    return MergeableAggregate(value, F.min, F.least)


def sum_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a sum aggregate."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def offset_block() -> Column:
    """Return a block ID that covers at most 65,536 distinct messages of a Kafka partition."""
    return F.shiftright("msg_offset", 16)


@dataclass(frozen=True)
class BlockSpec:
    """Groups rows by ``keys`` and sorts by ``order``; ``block`` must be non-decreasing in that order."""

    keys: Sequence[str]
    block: Column
    order: Sequence[str]

    def scan(
        self,
        df: DataFrame,
        earlier: Mapping[str, MergeableAggregate] | None = None,
        later: Mapping[str, MergeableAggregate] | None = None,
    ) -> DataFrame:
        """Add running aggregates over the group's rows strictly before or after each row; null if none."""
        aggregates = [
            (name, agg, direction)
            for direction, aggs_by_name in ((F.asc, earlier), (F.desc, later))
            for name, agg in (aggs_by_name or {}).items()
        ]
        block_keys = [*self.keys, _BLOCK]
        blocked_df = df.withColumn(_BLOCK, self.block)
        summaries_df = blocked_df.groupBy(*block_keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg, _ in aggregates)
        )
        cross_block_df = summaries_df.withColumns(
            {
                name: agg.aggregate(name).over(
                    _preceding_rows_window(self.keys, [_BLOCK], direction)
                )
                for name, agg, direction in aggregates
            }
        )
        in_block_aggs = {
            name: agg.aggregate(agg.value).over(
                _preceding_rows_window(block_keys, self.order, direction)
            )
            for name, agg, direction in aggregates
        }
        results = [
            agg.combine(F.col(name), in_block_aggs[name]).alias(name)
            for name, agg, _ in aggregates
        ]
        return blocked_df.join(cross_block_df.hint("merge"), block_keys).select(
            *df.columns, *results
        )

    def preceding(
        self, df: DataFrame, value_column: str, count: int, output_column: str
    ) -> DataFrame:
        """Add an array of the last ``count`` non-null values before each row, oldest first."""

        def take_last(values: Column) -> Column:
            return F.slice(
                values, F.greatest(F.size(values) - count + 1, F.lit(1)), count
            )

        block_keys = [*self.keys, _BLOCK]
        in_block_window = (
            Window.partitionBy(*block_keys).orderBy(*self.order).rowsBetween(-count, -1)
        )
        cross_block_window = (
            Window.partitionBy(*self.keys).orderBy(_BLOCK).rowsBetween(-count, -1)
        )
        blocked_df = df.withColumn(_BLOCK, self.block)
        blocked_df = blocked_df.withColumn(
            output_column, F.collect_list(value_column).over(in_block_window)
        )
        tail = F.max_by(
            F.array_append(output_column, F.col(value_column)), F.struct(*self.order)
        )
        tails_df = blocked_df.groupBy(*block_keys).agg(tail.alias("_tail"))
        cross_block_df = tails_df.withColumn(
            "_tail",
            take_last(F.flatten(F.collect_list("_tail").over(cross_block_window))),
        )
        joined_df = blocked_df.join(cross_block_df.hint("merge"), block_keys)
        return joined_df.select(
            *df.columns,
            take_last(F.concat("_tail", output_column)).alias(output_column)
        )


def assign_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], workspace: Workspace
) -> tuple[DataFrame, BlockSpec]:
    """Range-partition rows into similarly sized blocks, for when fixed ranges cannot bound block size.

    A burst within one second is split like any other range of rows. Boundaries come from sampling,
    so the rows are materialized with their ``block_no`` before anything depends on it.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "block_no", F.spark_partition_id()
    )
    return workspace.materialize(partitioned_df), BlockSpec(
        keys, F.col("block_no"), order_by
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], direction: Callable[[str], Column]
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
