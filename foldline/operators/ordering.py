"""Skew-tolerant row numbering and running aggregates within groups.

A window partitioned by group processes each group in a single task, which fails when one class, run or model
accounts for a third of the table. This module first splits each group into consecutive *blocks*. Rows are sorted
only within their block, and the results are combined with one row of partial aggregates per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.session import materialize, get_shuffle_partitions

_BLOCK_COLUMN = "_block"
_DRAW_COLUMN = "_draw"


class WindowFrame(Enum):
    """Window frame bounds within a group, relative to the current row."""

    THROUGH = (Window.unboundedPreceding, Window.currentRow)
    BEFORE = (Window.unboundedPreceding, -1)
    ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


class RunningAggregate(NamedTuple):
    """An aggregate over a window frame, with a function to combine its partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    span: WindowFrame


def total(
    value: Column | int = 1, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Build a running integer sum. A boolean ``value`` counts the rows where it is true."""

    def add(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    return RunningAggregate(F.sum, add, F.lit(value).cast("bigint"), span)


def running_max(
    value: Column, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value, span)


def running_min(
    value: Column, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(F.min, F.least, value, span)


@dataclass(frozen=True)
class Ordered:
    """A DataFrame ordered within groups. Group columns must be non-null, and the sort order must have no ties."""

    blocked: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]
    # Rows of the groups that may span multiple blocks, or None if no group does.
    divided: DataFrame | None
    # Whether those groups have few enough blocks in total to broadcast their partial aggregates.
    few_blocks: bool = False

    @classmethod
    def by(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column | str],
    ) -> "Ordered":
        """Order by arbitrary columns, using Spark's range partitions as evenly sized blocks.

        Range bounds are sampled, so the rows are materialized to ensure all consumers see the same blocks.
        """
        partitioned = df.repartitionByRange(*group_cols, *order_cols)
        blocked = materialize(
            partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )
        n_partitions = blocked.rdd.getNumPartitions()
        if n_partitions <= 1:
            return cls(blocked, group_cols, order_cols, divided=None)
        # Only a partition's first group can start in an earlier one, so at most two blocks per partition qualify.
        first_groups = (
            blocked.groupBy(_BLOCK_COLUMN)
            .agg(F.min(F.struct(*group_cols)).alias("opener"))
            .select("opener.*")
        )
        divided = (
            blocked.join(
                F.broadcast(materialize(first_groups)), list(group_cols), "left_semi"
            )
            if group_cols
            else blocked
        )
        blocked, divided = (
            frame.repartitionById(n_partitions, _BLOCK_COLUMN)
            for frame in (blocked, divided)
        )
        return cls(blocked, group_cols, order_cols, divided, few_blocks=True)

    @classmethod
    def in_blocks(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column | str],
        block_id: Column,
    ) -> "Ordered":
        """Order lazily using the given ``block_id``, which must be non-decreasing in the sort order."""
        # Filter nulls up front so the partial aggregates and the rows have the same plan and reuse its shuffle.
        for name in group_cols:
            df = df.filter(F.col(name).isNotNull())
        blocked = df.withColumn(
            _BLOCK_COLUMN, F.coalesce(block_id, F.lit(0))
        ).repartition(*group_cols, _BLOCK_COLUMN)
        return cls(blocked, group_cols, order_cols, divided=blocked)

    @classmethod
    def bounded(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column | str],
    ) -> "Ordered":
        """Order groups of bounded size, such as the bins of a histogram, using one block per group."""
        return cls(
            df.withColumn(_BLOCK_COLUMN, F.lit(0)), group_cols, order_cols, divided=None
        )

    @classmethod
    def at_random(
        cls, df: DataFrame, group_cols: Sequence[str], key_col: str, seed: Column | int
    ) -> "Ordered":
        """Order each group pseudo-randomly, based only on the seed, the group and the unique ``key_col``."""
        hashed = df.withColumn(
            _DRAW_COLUMN, F.xxhash64(F.lit(seed).cast("bigint"), *group_cols, key_col)
        )
        block_bits = get_shuffle_partitions(df.sparkSession).bit_length()
        return cls.in_blocks(
            hashed,
            group_cols,
            [_DRAW_COLUMN, key_col],
            F.shiftright(_DRAW_COLUMN, 64 - block_bits),
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(_BLOCK_COLUMN, _DRAW_COLUMN)

    def running(self, **aggs: RunningAggregate) -> "Ordered":
        """Add one column per aggregate. Chained calls can reference columns added by earlier calls."""
        if self.divided is None:
            return replace(self, blocked=self._measured(self.blocked, aggs, None))
        cross_block_df = self._from_other_blocks(aggs)
        blocked = self._measured(self.blocked, aggs, cross_block_df)
        divided = (
            self._measured(self.divided, aggs, cross_block_df)
            if self.few_blocks
            else blocked
        )
        return replace(self, blocked=blocked, divided=divided)

    def numbered(self, position_col: str, size_col: str | None = None) -> DataFrame:
        """Return the rows with their zero-based position in the group and, optionally, the group size."""
        size_aggs = {size_col: total(span=WindowFrame.ALL)} if size_col else {}
        return self.running(
            **{position_col: total(span=WindowFrame.BEFORE)}, **size_aggs
        ).rows

    def _measured(
        self,
        df: DataFrame,
        aggs: dict[str, RunningAggregate],
        cross_block_df: DataFrame | None,
    ) -> DataFrame:
        block_keys = [*self.group, _BLOCK_COLUMN]
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        columns = {}
        for name, agg in aggs.items():
            in_block_value = agg.aggregate(agg.value).over(
                block_window.rowsBetween(*agg.span.value)
            )
            cross_block_value = (
                F.lit(None) if cross_block_df is None else F.col(f"_{name}")
            )
            if agg.span is WindowFrame.ALL:
                columns[name] = agg.combine(
                    F.coalesce(cross_block_value, in_block_value), F.lit(None)
                )
            else:
                columns[name] = agg.combine(in_block_value, cross_block_value)
        joined = (
            df
            if cross_block_df is None
            else df.join(cross_block_df, block_keys, "left")
        )
        return joined.select(
            *df.columns, *[column.alias(name) for name, column in columns.items()]
        )

    def _from_other_blocks(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """For each block of a multi-block group, aggregate the preceding blocks (all blocks for an ``ALL`` frame)."""
        partials = self.divided.groupBy(*self.group, _BLOCK_COLUMN).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
        )
        group_window = Window.partitionBy(*self.group).orderBy(_BLOCK_COLUMN)
        columns = []
        for name, agg in aggs.items():
            span = WindowFrame.BEFORE if agg.span is WindowFrame.THROUGH else agg.span
            columns.append(
                agg.aggregate(F.col(name))
                .over(group_window.rowsBetween(*span.value))
                .alias(f"_{name}")
            )
        cross_block_df = partials.select(*self.group, _BLOCK_COLUMN, *columns)
        return (
            F.broadcast(materialize(cross_block_df))
            if self.few_blocks
            else cross_block_df
        )
