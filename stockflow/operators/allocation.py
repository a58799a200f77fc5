"""First-come, first-served stock allocation without partial fulfilment.

Each allocation depends on all earlier ones in its group. Groups with enough stock for their total
demand are allocated in full. Groups with a shortage are processed sequentially, in parallel across
groups. Groups too large for one task are resolved iteratively with running totals. Quantities use
exact arithmetic (:mod:`stockflow.functions.exact`), so all three strategies give the same result.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from stockflow.functions import exact
from stockflow.functions.values import default_if_null
from stockflow.operators.frames import union_all
from stockflow.operators.ordered import (
    GROUP,
    POSITION,
    SLICE,
    WindowFrame,
    aggregate_over_slices,
    aggregate_over_windows,
    running_count,
    running_total,
    split_oversized_groups,
)
from stockflow.operators.skew import join_summary
from stockflow.sources.scratch import RollingCheckpoint, materialize


def allocate_lines(
    lines: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Allocate each group's stock to its lines in order, adding ``allocated`` and ``stock_after``.

    Each line needs a positive ``quantity`` and its group's opening ``stock``, both as exact values.
    A line is allocated in full if enough stock remains; otherwise it is skipped and later lines are
    still considered. ``stock_after`` is a double.
    """
    unsliced, sliced = split_oversized_groups(lines, keys, order)
    window_aggs = {
        "_turn": running_count(),
        "_queued": running_total("quantity"),
        "_demand": running_total("quantity", WindowFrame.WHOLE),
    }
    with_totals = aggregate_over_windows(unsliced, keys, order, window_aggs)
    has_enough_stock = exact.less_or_equal("_demand", "stock")
    allocated_cols = {
        "allocated": lit(True),
        "stock_after": exact.subtract_to_double("stock", "_queued"),
    }
    shortage_lines = (
        with_totals.filter(~has_enough_stock)
        .drop("_queued", "_demand")
        .sortWithinPartitions(*keys, *order)
    )
    parts = [
        with_totals.filter(has_enough_stock).withColumns(allocated_cols),
        _allocate_sequentially(shortage_lines),
    ]
    if sliced is not None:
        parts.append(_allocate_sliced(sliced))
    return union_all(parts).drop(*window_aggs)


def _allocate_sequentially(sorted_lines: DataFrame) -> DataFrame:
    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        subtract = decimal.Context(prec=38).subtract
        for batch in batches:
            allocated, stock_after = [], []
            columns = (
                batch[name].to_pylist() for name in ("_turn", "stock", "quantity")
            )
            for row_number, stock, quantity in zip(*columns, strict=True):
                if row_number == 1:
                    decimal_part, residual = stock.values()
                balance = (
                    subtract(decimal_part, quantity["digits"]),
                    residual - quantity["rest"],
                )
                allocated.append(float(balance[0]) + balance[1] >= 0)
                if allocated[-1]:
                    decimal_part, residual = balance
                stock_after.append(float(decimal_part) + residual)
            with_allocated = batch.append_column(
                "allocated", pa.array(allocated, pa.bool_())
            )
            yield with_allocated.append_column(
                "stock_after", pa.array(stock_after, pa.float64())
            )

    schema = StructType(list(sorted_lines.schema)).add("allocated", "boolean")
    return sorted_lines.mapInArrow(
        allocate_partition, schema.add("stock_after", "double")
    )


def _allocate_sliced(sliced: DataFrame) -> DataFrame:
    allocated_positions = _find_allocated_positions(sliced).withColumn(
        "allocated", lit(True)
    )
    with_allocated = sliced.join(allocated_positions, POSITION, "left")
    allocated_total = running_total(when(col("allocated"), col("quantity")))
    stock_after = exact.subtract_to_double("stock", exact.zero_if_null("_taken"))
    return (
        aggregate_over_slices(with_allocated, {"_taken": allocated_total})
        .withColumns(
            {
                "allocated": default_if_null("allocated", False),
                "stock_after": stock_after,
            }
        )
        .drop(GROUP, POSITION, SLICE, "_taken")
    )


def _find_allocated_positions(sliced: DataFrame) -> DataFrame:
    """Return the positions of the allocated lines in oversized groups.

    A line is small if it requests at most half the stock left at the start of an iteration. The
    pivot is the first small line that does not fit or large line that does. Before it, exactly the
    small lines are allocated, so one running total resolves a group up to its pivot. Less than half
    the stock remains after the pivot, which bounds the number of iterations.
    """
    is_small = exact.to_double("quantity") <= exact.to_double("stock") / 2
    is_feasible = exact.less_or_equal("quantity", "stock")
    fits = exact.less_or_equal("quantity", "_left")
    stock_after = when(fits, exact.minus("_left", "quantity")).otherwise(col("_left"))
    pivot = F.min(struct(POSITION, stock_after.alias("stock"))).alias("_turn")
    is_after_pivot = default_if_null(col(POSITION) > col("_turn")[POSITION], False)
    allocated_before = running_total(
        when(is_small, col("quantity")), WindowFrame.BEFORE
    )
    stock_before = exact.minus("stock", exact.zero_if_null("_taken"))
    line_cols = [GROUP, SLICE, POSITION, "quantity"]

    checkpoint = RollingCheckpoint()
    allocated_parts = [sliced.select(POSITION).limit(0)]
    pending = sliced.select(*line_cols, "stock").filter(is_feasible)
    while not pending.isEmpty():
        with_totals = checkpoint.advance(
            aggregate_over_slices(pending, {"_taken": allocated_before}).withColumn(
                "_left", stock_before
            )
        )
        pivots = with_totals.filter(is_small != fits).groupBy(GROUP).agg(pivot)
        with_pivots = join_summary(with_totals, pivots, [GROUP], "left")
        allocated_parts.append(
            materialize(with_pivots.filter(fits & ~is_after_pivot).select(POSITION))
        )
        pending = checkpoint.advance(
            with_pivots.filter(is_after_pivot)
            .select(*line_cols, "_turn.stock")
            .filter(is_feasible)
        )
    checkpoint.release()
    return union_all(allocated_parts)
