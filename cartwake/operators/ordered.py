"""Order-dependent operations on groups that may be too large for one task.

A window function shuffles an entire group into one task. This module splits large groups into contiguous slices
instead. Each slice is reduced to a partial aggregate, the partial aggregates are accumulated in order, and each
slice's window starts from a seed row holding the aggregate of all preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    get,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cartwake.functions.lookups import collection_literal
from cartwake.functions.text import ColumnOrName, blank_to_null
from cartwake.operators.columns import quoted, union_by_name
from cartwake.operators.skew import HotKeys
from cartwake.session import checkpoint, materialize, get_shuffle_partitions

# "last" returns the last non-null value.
CumulativeAgg = Literal["sum", "max", "last"]
_CUMULATIVE_AGGS = {"sum": F.sum, "max": F.max, "last": partial(last, ignorenulls=True)}

# Slice IDs increase with the sort order and are null for groups that are not sliced.
_SLICE_COLUMN = "_slice"

FILL_BLOCK_ROWS = 8192


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by the `order` columns."""

    keys: Sequence[str]
    order: Sequence[str]

    def slice_hot(self, df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Range-partition the hot groups of `df` into equal-sized slices that `fold` can process in parallel.

        Pass `hot_keys` if they can be detected on a table that is cheaper to scan than `df`.
        """
        hot_keys = HotKeys.find(df, self.keys) if hot_keys is None else hot_keys
        if not hot_keys:
            return df
        partitioned = df.filter(hot_keys.rows).repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *self.keys, *self.order
        )
        # Range boundaries are sampled, so materialize the slices to keep them stable.
        sliced = materialize(
            partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()), "slices"
        )
        return union_by_name(df.filter(~hot_keys.rows), sliced)

    def fold(
        self,
        df: DataFrame,
        aggs: Mapping[str, CumulativeAgg],
        include_own: bool = False,
    ) -> DataFrame:
        """Replace each column in `aggs` with its cumulative aggregate over the group's preceding rows; null if none."""
        frame_end = Window.currentRow if include_own else -1
        if _SLICE_COLUMN not in df.columns:
            return _aggregate_over_window(
                df, aggs, Window.partitionBy(*self.keys).orderBy(*self.order), frame_end
            )
        partial_aggs = (
            df.filter(f"{_SLICE_COLUMN} IS NOT NULL")
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(self._summary(name, agg).alias(name) for name, agg in aggs.items()))
        )
        seeds = _aggregate_over_window(
            partial_aggs,
            aggs,
            Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN),
            -1,
        )
        seeded = union_by_name(
            df.withColumn("_is_row", lit(True)), seeds.withColumn("_is_row", lit(False))
        )
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            "_is_row", *self.order
        )
        return (
            _aggregate_over_window(seeded, aggs, slice_window, frame_end)
            .filter("_is_row")
            .drop("_is_row")
        )

    def _summary(self, column: str, agg: CumulativeAgg) -> Column:
        if agg != "last":
            return _CUMULATIVE_AGGS[agg](quoted(column))
        sort_key = f"struct({', '.join(map(quoted, self.order))})"
        return expr(
            f"max_by({quoted(column)}, {sort_key}) FILTER (WHERE {quoted(column)} IS NOT NULL)"
        )


def _aggregate_over_window(
    df: DataFrame, aggs: Mapping[str, CumulativeAgg], window: WindowSpec, frame_end: int
) -> DataFrame:
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return df.withColumns(
        {
            name: _CUMULATIVE_AGGS[agg](quoted(name)).over(frame)
            for name, agg in aggs.items()
        }
    )


def fill_down(
    df: DataFrame,
    columns: Sequence[str],
    file_col: str,
    row_no_col: str,
    block_rows: int = FILL_BLOCK_ROWS,
) -> DataFrame:
    """Forward-fill blank values with the last non-blank value in the same file, with no limit on the gap.

    Row numbers are unique within a file, so fixed-width ranges of them form slices of bounded size.
    """
    sliced = df.withColumns(
        {name: blank_to_null(name) for name in columns}
        | {_SLICE_COLUMN: expr(f"{quoted(row_no_col)} DIV {block_rows}")}
    )
    return (
        OrderedGroups([file_col], [row_no_col])
        .fold(sliced, dict.fromkeys(columns, "last"), include_own=True)
        .drop(_SLICE_COLUMN)
    )


def sort_and_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort `df` by `order_by` and prepend a 1-based row number, without using a single-partition window."""
    sorted_df = checkpoint(df.orderBy(*order_by))
    partition_sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    # The lower 33 bits of the generated ID hold the row index within the partition.
    index_in_partition = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    row_number = (
        get(collection_literal(offsets, "array<bigint>"), spark_partition_id())
        + index_in_partition
    )
    return sorted_df.select(row_number.alias(output_col), "*")
