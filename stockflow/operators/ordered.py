"""Skew-tolerant running aggregates over ordered groups of any size.

A window function processes each group in a single task, and one material can account for a third
of all rows, so group sizes are checked first. Groups that fit in a task use a regular window.
Larger ones are range-sorted across the cluster and split into bounded slices. Each slice gets its
own window, and the aggregate of the preceding slices is joined in from a table with one row per
slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from stockflow.functions import exact
from stockflow.functions.values import as_column
from stockflow.operators.frames import union_all
from stockflow.operators.skew import (
    KEY_NUMBER,
    find_hot_keys,
    is_top_hot_key,
    join_null_safe,
    repartition_by_key,
)
from stockflow.schema import STOCK_KEY, order_by_selectivity
from stockflow.session import get_max_task_rows
from stockflow.sources.scratch import materialize

# Helper columns on sliced rows: the group id, a position that increases in the group's sort order,
# and the slice id, which increases with the position.
GROUP = "_group"
POSITION = "_position"
SLICE = "_slice"


class WindowFrame(Enum):
    """Window frame bounds for an aggregate, relative to the current row."""

    THROUGH = (Window.unboundedPreceding, Window.currentRow)
    BEFORE = (Window.unboundedPreceding, -1)
    WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that ignores nulls, with a function that merges two partial results.

    ``per`` lists extra partition columns that apply to this aggregate only. ``parts`` lists the
    fields of a struct value, each of which is aggregated separately.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame: WindowFrame
    per: tuple[str, ...] = ()
    parts: tuple[str, ...] = ()

    def of(self, value: Column, window: WindowSpec | None = None) -> Column:
        """Aggregate ``value`` over ``window``, or as a group aggregate if no window is given."""

        def apply_aggregate(column: Column) -> Column:
            return (
                self.aggregate(column).over(window)
                if window
                else self.aggregate(column)
            )

        if not self.parts:
            return apply_aggregate(value)
        return struct(
            *(apply_aggregate(value[field]).alias(field) for field in self.parts)
        )


def running_sum(
    value: Column | str,
    frame: WindowFrame = WindowFrame.THROUGH,
    per: Sequence[str] = (),
) -> RunningAggregate:
    """Sum values over the frame. The result is null if the frame has no non-null values."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add, frame, tuple(per))


def running_total(
    quantity: Column | str,
    frame: WindowFrame = WindowFrame.THROUGH,
    per: Sequence[str] = (),
) -> RunningAggregate:
    """Sum exact quantities over the frame. The result does not depend on how the group is sliced."""
    return RunningAggregate(
        as_column(quantity), F.sum, exact.plus, frame, tuple(per), exact.STRUCT_FIELDS
    )


def running_count(frame: WindowFrame = WindowFrame.THROUGH) -> RunningAggregate:
    """Count the rows in the frame. With the default frame, this is the 1-based row number."""
    return running_sum(lit(1), frame)


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Take the maximum value over the frame."""
    return RunningAggregate(as_column(value), F.max, greatest, frame)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    transform_slices: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and ordered by ``order_by``.

    Null keys form their own groups, and ``order_by`` should be unique within a group. The result
    also has :data:`SLICE`, which is 0 for groups that were not split. ``transform_slices`` is
    applied while each slice's rows are still co-located, so it can group by keys and slice without
    a shuffle.
    """
    small_groups, sliced_df = split_oversized_groups(df, keys, order_by)
    results = [
        aggregate_over_windows(small_groups, keys, order_by, aggregates).withColumn(
            SLICE, lit(0).cast("long")
        )
    ]
    if sliced_df is not None:
        results.append(
            aggregate_over_slices(sliced_df, aggregates).drop(GROUP, POSITION)
        )
    return union_all(map(transform_slices, results) if transform_slices else results)


def with_running_aggregates_lazy(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    slice_id: Column,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but runs no job until read, as required for a view.

    Large groups are split wherever ``slice_id`` changes. It must be non-decreasing in ``order_by``.
    """
    is_hot = is_top_hot_key(df, keys)
    helper_cols = {GROUP: struct(*keys), POSITION: struct(*order_by), SLICE: slice_id}
    sliced_df = aggregate_over_slices(
        df.filter(is_hot).withColumns(helper_cols), aggregates, store=lambda plan: plan
    )
    small_groups = aggregate_over_windows(
        df.filter(~is_hot), keys, order_by, aggregates
    )
    return small_groups.unionByName(sliced_df.drop(*helper_cols))


def split_oversized_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups that fit in a task, and the sliced rows of the rest (or ``None``).

    With no keys, all rows form a single group, which is always sliced.
    """
    if not keys:
        return df.limit(0), _materialize_slices(df.withColumn(GROUP, lit(0)), order_by)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    oversized_df = join_null_safe(
        df, hot_keys.select(*keys, col(KEY_NUMBER).alias(GROUP)), keys
    )
    return join_null_safe(df, hot_keys, keys, "left_anti"), _materialize_slices(
        oversized_df, order_by
    )


def _materialize_slices(
    oversized_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign slices and materialize them, so they are stable across reads and task retries."""
    return materialize(
        oversized_df.orderBy(GROUP, *order_by)
        .withColumn(POSITION, monotonically_increasing_id())
        .withColumn(
            SLICE,
            expr(f"{POSITION} div {get_max_task_rows(oversized_df.sparkSession)}"),
        )
    )


def aggregate_over_slices(
    sliced_df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add the aggregates to sliced rows from :func:`split_oversized_groups`, or a subset of them."""
    result = aggregate_over_windows(
        repartition_by_key(sliced_df, SLICE), [SLICE, GROUP], [POSITION], aggregates
    )
    for per, specs in _group_by_subpartition(aggregates):
        slice_key = [SLICE, GROUP, *per]
        slice_totals = sliced_df.groupBy(*slice_key).agg(
            *(spec.of(spec.value).alias(name) for name, spec in specs.items())
        )
        carry = struct(
            *(_slice_carry(name, spec).alias(name) for name, spec in specs.items())
        )
        carry_df = store(slice_totals.select(*slice_key, carry.alias("_carry")))
        merged_cols = {name: _merge_carry(name, spec) for name, spec in specs.items()}
        result = (
            join_null_safe(result, carry_df, slice_key, "left")
            .withColumns(merged_cols)
            .drop("_carry")
        )
    return result


def _slice_carry(name: str, spec: RunningAggregate) -> Column:
    frame = WindowFrame.WHOLE if spec.frame is WindowFrame.WHOLE else WindowFrame.BEFORE
    window = (
        Window.partitionBy(GROUP, *spec.per).orderBy(SLICE).rowsBetween(*frame.value)
    )
    return spec.of(col(name), window)


def _merge_carry(name: str, spec: RunningAggregate) -> Column:
    carry = col("_carry")[name]
    return carry if spec.frame is WindowFrame.WHOLE else spec.merge(carry, col(name))


def aggregate_over_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add the aggregates using regular window functions. Each group must fit in a task."""
    for per, specs in _group_by_subpartition(aggregates):
        window = Window.partitionBy(*order_by_selectivity(keys), *per).orderBy(
            *order_by
        )
        df = df.withColumns(
            {
                name: spec.of(spec.value, window.rowsBetween(*spec.frame.value))
                for name, spec in specs.items()
            }
        )
    return df


def monthly_series_window(month_col: str) -> WindowSpec:
    """Return a window by material and location, ordered by month. The month count bounds its size."""
    return Window.partitionBy(*order_by_selectivity(STOCK_KEY)).orderBy(month_col)


def _group_by_subpartition(
    aggregates: Mapping[str, RunningAggregate],
) -> list[tuple[tuple[str, ...], dict[str, RunningAggregate]]]:
    """Group aggregates by ``per`` columns, coarsest first so that finer windows reuse its shuffle."""
    subpartitions = sorted({spec.per for spec in aggregates.values()})
    return [
        (per, {name: spec for name, spec in aggregates.items() if spec.per == per})
        for per in subpartitions
    ]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies a small limit within each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
