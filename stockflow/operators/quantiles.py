"""Exact quantiles for groups that are too large to fit in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from stockflow.operators.ordered import (
    WindowFrame,
    with_running_aggregates,
    running_sum,
)
from stockflow.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``count``, ``mean`` and the named, linearly interpolated quantiles for each group.

    Spark's built-in exact percentile keeps all of a group's values in memory. This function instead
    builds a histogram of distinct values and uses cumulative counts to find the values at the
    requested ranks. Null values are ignored.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    histogram = materialize(
        non_null_df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    )
    aggregates = {
        "_end": running_sum("_copies"),
        "_all": running_sum("_copies", WindowFrame.WHOLE),
    }
    cumulative_counts = with_running_aggregates(
        histogram, keys, [value_col], aggregates
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("count"),
        (F.sum(col(value_col) * col("_copies")) / F.sum("_copies")).alias("mean"),
        *(
            _interpolate_quantile(col(value_col), probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def _interpolate_quantile(value: Column, probability: float) -> Column:
    position = (col("_all") - 1) * float(probability)
    lower = F.min(when(col("_end") > floor(position), value))
    upper = F.min(when(col("_end") > ceil(position), value))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
