"""Window calculations that scale to groups of any size.

A standard window processes each group in a single task. Here the rows are first range-partitioned
into similar sizes, so a large group spans many partitions. Windows run within each partition, and
a summary supplies the values carried across partition boundaries. Only one group can cross each
boundary, so the summary has fewer rows than there are partitions and is safe to broadcast.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    isnotnull,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from coverhouse.functions import ColumnOrName
from coverhouse.session import create_literal_df
from coverhouse.storage.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    start: float

    @classmethod
    def count(cls) -> RunningAggregate:
        return cls.sum(lit(1))

    @classmethod
    def sum(cls, value: Column) -> RunningAggregate:
        return cls(value, F.sum, operator.add, 0)

    @classmethod
    def product(cls, factor: Column) -> RunningAggregate:
        return cls(factor, F.product, operator.mul, 1.0)


def _partition_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort, adding a partition id `_range` and consecutive `_position` in each.

    Spark resamples the boundaries on every evaluation, so the result is materialized before use.
    """
    ranged_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(ranged_df.withColumns(position_cols))


def _join_partition_carry(
    ranged_df: DataFrame, carry_df: DataFrame, group_col: str
) -> DataFrame:
    carry_df = carry_df.withColumnsRenamed(
        {"_range": "_carry_range", group_col: "_carry_group"}
    )
    join_condition = expr(f"_range = _carry_range AND {group_col} <=> _carry_group")
    return ranged_df.join(broadcast(carry_df), join_condition, "left")


def add_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName], start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`. `order_by` must have no ties."""
    ranged_df = _partition_by_range(df, order_by)
    partition_stats = (
        ranged_df.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = []
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets.append((partition_id, start - first_position))
        start += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    joined_df = ranged_df.join(broadcast(offsets_df), "_range")
    return joined_df.select(*df.columns, expr("_position + _shift").alias(output_col))


def add_preceding_aggregates(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates over each group's preceding rows, excluding the current row."""
    ranged_df = _partition_by_range(df, [group_col, *order_by])
    partials_df = ranged_df.groupBy("_range", group_col).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    frame = (Window.unboundedPreceding, -1)
    carry_window = Window.partitionBy(group_col).orderBy("_range").rowsBetween(*frame)
    carry_df = partials_df.select(
        "_range",
        group_col,
        F.count("*").over(carry_window).alias("_earlier_ranges"),
        *[
            agg.aggregate(name).over(carry_window).alias(name)
            for name, agg in aggregates.items()
        ],
    ).filter("_earlier_ranges > 0")

    local_window = (
        Window.partitionBy("_range", group_col).orderBy(*order_by).rowsBetween(*frame)
    )
    running_cols = [
        agg.combine(
            coalesce(name, lit(agg.start)),
            coalesce(agg.aggregate(agg.value).over(local_window), lit(agg.start)),
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    return _join_partition_carry(ranged_df, carry_df, group_col).select(
        *df.columns, *running_cols
    )


def add_next_value(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the `lead` of the first `order_by` column, which must be non-null, within each group."""
    value_col = order_by[0]
    ranged_df = _partition_by_range(df, [group_col, *order_by])
    next_partition_min = lead(F.min(value_col)).over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    carry_df = (
        ranged_df.groupBy("_range", group_col)
        .agg(next_partition_min.alias(output_col))
        .filter(isnotnull(output_col))
    )
    local_lead = lead(value_col).over(
        Window.partitionBy("_range", group_col).orderBy(*order_by)
    )
    next_value = coalesce(local_lead, output_col).alias(output_col)
    return _join_partition_carry(ranged_df, carry_df, group_col).select(
        *df.columns, next_value
    )
