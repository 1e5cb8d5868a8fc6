"""Window calculations over ordered groups of any size.

A Spark window sends each group to one task. This module splits a hot group into consecutive slices and
processes them in parallel. Each slice is aggregated to one summary row, and the summaries provide the value
carried into each slice from the others: a parallel prefix scan. Without hot groups, the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.joins import join_back
from skyledger.operators.skew import hot_key_condition
from skyledger.scratch import materialize
from skyledger.session import shuffle_partitions

# The slice ID increases with the sort order within a hot group, and is null for all other groups.
_SLICE = "_slice"
_TASK = "_task"


@dataclass(frozen=True)
class WindowScan:
    """A window calculation that can be computed per slice and then merged.

    ``within`` computes it inside a slice, ``summary`` aggregates a slice to one value (given the sort key),
    ``across`` derives each slice's carry value from the group's summaries, and ``merge`` combines the local
    result with the carry.
    """

    value: Column
    within: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the sum of a non-null value up to and including the current row."""
    return _running_scan(
        value, F.sum, lambda local, carry: F.coalesce(local + carry, local)
    )


def running_min(value: Column) -> WindowScan:
    """Build a scan for the minimum non-null value up to and including the current row."""
    return _running_scan(value, F.min, F.least)


def group_sum(value: Column) -> WindowScan:
    """Build a scan for the sum over the row's whole group."""

    def unbounded_sum(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return WindowScan(
        value,
        unbounded_sum,
        lambda name, _: F.sum(name),
        unbounded_sum,
        lambda local, total: F.coalesce(total, local),
    )


def previous_non_null(value: Column) -> WindowScan:
    """Build a scan for the nearest non-null value in the preceding rows."""
    return _nearest_non_null_scan(value, "lag", F.max_by)


def next_non_null(value: Column) -> WindowScan:
    """Build a scan for the nearest non-null value in the following rows."""
    return _nearest_non_null_scan(value, "lead", F.min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. Rows that tie must be interchangeable.

    Create instances with ``of``, unless it is known that no group is hot.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Detect hot groups and slice them.

        ``sized_by`` is a DataFrame with the key columns that is cheaper to count than ``rows`` and has at
        least as many rows per key.
        """
        is_hot = hot_key_condition(rows if sized_by is None else sized_by, keys)
        return (
            cls(rows, keys, order)
            if is_hot is None
            else cls.slicing(rows, keys, order, is_hot)
        )

    @classmethod
    def slicing(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], is_hot: Column
    ) -> Self:
        """Slice the groups matching ``is_hot``. There must be at most a few per shuffle partition."""
        num_partitions = shuffle_partitions(rows.sparkSession)
        range_partitioned = rows.where(is_hot).repartitionByRange(
            num_partitions, *keys, *order
        )
        # Materialize because the range boundaries would differ between evaluations.
        slices = materialize(
            range_partitioned.withColumn(_SLICE, F.spark_partition_id())
        )
        repartitioned = (
            slices.unionByName(rows.where(~is_hot), allowMissingColumns=True)
            .withColumn(_TASK, F.coalesce(_SLICE, F.hash(*keys)))
            .repartitionById(num_partitions, _TASK)
        )
        return cls(repartitioned, keys, order, sliced=True)

    def scan(self, **scans: WindowScan) -> Self:
        """Add one column per calculation. Chained calls share one shuffle and sort."""
        inputs = self.rows.withColumns(
            {name: scan.value for name, scan in scans.items()}
        )
        rows = inputs.withColumns(
            {name: scan.within(name, self._window()) for name, scan in scans.items()}
        )
        if not self.sliced:
            return replace(self, rows=rows)

        slice_keys = [*self.keys, _SLICE]
        sort_key = F.struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = {name: f"_carry_{name}" for name in scans}
        carry_df = (
            inputs.where(F.col(_SLICE).isNotNull())
            .groupBy(slice_keys)
            .agg(
                *[
                    scan.summary(name, sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
            .select(
                *slice_keys,
                *[
                    scan.across(name, slice_window).alias(carry_cols[name])
                    for name, scan in scans.items()
                ],
            )
        )
        # Safe to broadcast: one row per range plus one per hot key, bounded by task count rather than data size.
        rows = join_back(
            rows, F.broadcast(carry_df), *slice_keys, how="left"
        ).withColumns(
            {
                name: scan.merge(F.col(name), F.col(carry_cols[name]))
                for name, scan in scans.items()
            }
        )
        return replace(self, rows=rows.drop(*carry_cols.values()))

    def where(self, condition: Column) -> Self:
        """Filter the rows for subsequent calculations."""
        return replace(self, rows=self.rows.where(condition))

    def result(self) -> DataFrame:
        """Return the rows with all columns calculated so far."""
        return self.rows.drop(_SLICE, _TASK)

    def _window(self) -> WindowSpec:
        partition_cols = [*self.keys, _SLICE, _TASK] if self.sliced else [*self.keys]
        return Window.partitionBy(partition_cols).orderBy(*self.order)


def _running_scan(
    value: Column, agg_func: Callable[[str], Column], merge: Callable[..., Column]
) -> WindowScan:
    def aggregate_up_to(frame_end: int) -> Callable[[str, WindowSpec], Column]:
        return lambda name, window: agg_func(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return WindowScan(
        value,
        aggregate_up_to(0),
        lambda name, _: agg_func(name),
        aggregate_up_to(-1),
        merge,
    )


def _nearest_non_null_scan(
    value: Column, offset_function: str, agg_func: Callable[[str, Column], Column]
) -> WindowScan:
    def nearest_non_null(name: str, window: WindowSpec) -> Column:
        return F.expr(f"{offset_function}(`{name}`) IGNORE NULLS").over(window)

    def boundary_non_null(name: str, sort_key: Column) -> Column:
        return agg_func(name, F.when(F.col(name).isNotNull(), sort_key))

    return WindowScan(
        value, nearest_non_null, boundary_non_null, nearest_non_null, F.coalesce
    )
