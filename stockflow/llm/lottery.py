"""Seeded random row ordering that is independent of the input partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from stockflow.llm.columns import row_hash
from stockflow.operators.skew import find_hot_keys, join_null_safe, repartition_by_key
from stockflow.session import get_max_task_rows
from stockflow.sources.scratch import materialize

# Each group is split into at least 2 ** _MIN_CELL_BITS cells (ranges of the random sort key).
_MIN_CELL_BITS = 10


@dataclass(frozen=True)
class RandomizedRows:
    """Rows with a random sort key, ``draw``.

    ``rows`` contains the ``record`` struct, the requested measures and ``draw``. The original
    columns are nested in ``record`` to avoid name collisions with intermediate columns. ``ledger``
    is a materialized copy without ``record``, used for cheap aggregations.
    """

    rows: DataFrame
    ledger: DataFrame

    def with_total_before(
        self, key_col: str, value_col: str, lookup_df: DataFrame | None = None
    ) -> DataFrame:
        """Add ``before`` to ``rows``: the exclusive running sum of a measure per key, by ``draw``.

        Each key's rows are bucketed into cells by the leading bits of ``draw``, so even skewed keys
        are evenly distributed and the rows are shuffled only once. If given, ``lookup_df`` must
        have one row per key and is inner-joined: its columns are added and unmatched rows are
        dropped. Null is treated as a regular key.
        """
        num_tasks = self.ledger.count() // get_max_task_rows(self.ledger.sparkSession)
        cell_bits = max(_MIN_CELL_BITS, (8 * num_tasks).bit_length())
        draw_range = shiftright("draw", 64 - cell_bits).alias("range")
        # Use a single key column so the join and the window can share a partitioning.
        cell = to_json(struct("range", key_col)).alias("cell")

        cell_totals = self.ledger.groupBy(key_col, draw_range).agg(
            F.sum(value_col).alias(value_col)
        )
        offsets = cell_totals.select(
            cell,
            key_col,
            exclusive_cumsum(value_col, key_col, "range").alias("carried"),
        )
        if lookup_df is not None:
            offsets = join_null_safe(offsets, lookup_df, [key_col])
        joined_df = (
            self.rows.select("*", draw_range)
            .select("*", cell)
            .join(offsets.drop(key_col), "cell")
        )
        total_before = col("carried") + exclusive_cumsum(value_col, "cell", "draw")
        return joined_df.withColumn("before", total_before).drop(
            "range", "cell", "carried"
        )


def assign_random_keys(df: DataFrame, seed: int, **measures: Column) -> RandomizedRows:
    """Assign each row a random sort key, computed as a seeded hash of all its columns.

    Duplicate rows share a key and are interchangeable. If a row has too many duplicates for one
    task, they are collapsed to a count and regenerated with a salted key for each copy.
    """
    measure_cols = [measure.alias(name) for name, measure in measures.items()]
    random_key = row_hash(df, seed).alias("draw")
    keyed_df = df.select(struct("*").alias("record"), *measure_cols, random_key)
    measures_df = materialize(keyed_df.drop("record"))
    hot_keys = find_hot_keys(measures_df, ["draw"])
    if hot_keys is None:
        return RandomizedRows(keyed_df, measures_df)
    return RandomizedRows(
        _salt_hot_keys(keyed_df, hot_keys),
        materialize(_salt_hot_keys(measures_df, hot_keys)),
    )


def exclusive_cumsum(
    value_col: str, partition_by: Column | str, order_by: str
) -> Column:
    """Return the sum over the preceding rows of a window partition, or 0 for the first row."""
    window = (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    chunk_size = lit(get_max_task_rows(df.sparkSession)).cast("long")
    counts_df = df.join(hot_keys, "draw", "left_semi").groupBy(*df.columns).count()
    chunk_starts = sequence(lit(0).cast("long"), col("count") - 1, chunk_size)
    chunks_df = repartition_by_key(
        counts_df.withColumn("first", explode(chunk_starts)), "draw", "first"
    )
    salts = sequence("first", least(col("first") + chunk_size, "count") - 1)
    copies_df = chunks_df.withColumn("copy", explode(salts))
    salted_df = copies_df.withColumn("draw", xxhash64("draw", "copy")).select(
        *df.columns
    )
    return salted_df.unionByName(df.join(hot_keys, "draw", "left_anti"))
