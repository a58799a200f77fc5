"""Consecutive row numbering that avoids moving all rows to a single partition.

Rows are numbered within task-sized chunks, then offset by the row count of all preceding chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from stockflow.operators.skew import materialize_for_planning
from stockflow.session import get_max_task_rows
from stockflow.sources.scratch import materialize


def assign_row_numbers(
    df: DataFrame, chunk_cols: Sequence[str], counter_col: str, output_col: str
) -> DataFrame:
    """Number materialized rows from 1, given a ``counter_col`` that is consecutive within each chunk.

    A chunk is the set of rows that one task read or wrote. Chunks are identified and ordered by
    ``chunk_cols``.
    """
    chunk_stats = df.groupBy(*chunk_cols).agg(
        F.min(counter_col).alias("_lowest"), count("*").alias("count")
    )
    offset = (_run_offset(chunk_cols) + 1 - col("_lowest")).alias("_offset")
    with_offsets = df.join(
        materialize_for_planning(chunk_stats.coalesce(1).select(*chunk_cols, offset)),
        list(chunk_cols),
        "left",
    )
    row_number = col(counter_col) + col("_offset")
    return with_offsets.withColumn(output_col, row_number).drop(
        *chunk_cols, counter_col, "_offset"
    )


def _run_offset(chunk_cols: Sequence[str]) -> Column:
    """Return the total ``count`` of all preceding chunks, given a table with one row per chunk."""
    window = (
        Window.partitionBy(lit(0))
        .orderBy(*chunk_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(window) - col("count")


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add each row's 1-based rank in a total ordering of all rows.

    The rows are range-sorted and materialized, so ranks are stable across task retries.
    """
    position_cols = {
        "_partition": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    return assign_row_numbers(sorted_df, ["_partition"], "_place", output_col)


def assign_ids(
    df: DataFrame, output_col: str, last_id: Column | int, order_by: str
) -> DataFrame:
    """Assign consecutive ids starting at ``last_id + 1``, ordered by a unique integer column.

    Each chunk is a fixed range of that column, so no global sort or materialization is needed. Ids
    depend only on the column's values and are deterministic across task retries.
    """
    chunked = df.withColumn(
        "_run", expr(f"{order_by} div {get_max_task_rows(df.sparkSession)}")
    )
    chunk_sizes = chunked.groupBy("_run").count().coalesce(1)
    offsets = chunk_sizes.select(
        "_run", (_run_offset(["_run"]) + last_id).alias("_offset")
    )
    row_number = F.row_number().over(Window.partitionBy("_run").orderBy(order_by))
    numbered = chunked.join(offsets, "_run").withColumn(
        output_col, col("_offset") + row_number
    )
    return numbered.drop("_run", "_offset")
