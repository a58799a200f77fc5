"""Hot key detection and skew-resistant joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
)

from stockflow.functions.values import default_if_null
from stockflow.operators.frames import create_local_df
from stockflow.session import get_max_broadcast_bytes, get_max_task_rows
from stockflow.sources.scratch import materialize

# Hot key metadata columns: the number of tasks the key needs, and a unique ID for the key.
TASKS, KEY_NUMBER = "_tasks", "_key_number"
_SALT_COLUMN = "_salt"

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
_SAMPLED_ROWS = 100
# Results up to this many rows are inlined in the query plan; larger ones are materialized.
_SMALL_RESULT_ROWS = 1000
# Maximum ratio of a key hash table's in-memory size to the size of those keys in Parquet.
_EXPANSION_FACTOR = 64


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the keys that exceed the per-task row limit, or ``None`` if there are none.

    The result is computed eagerly, so every consumer sees keys from the same sample.
    """
    max_task_rows = get_max_task_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS / max_task_rows)
    return _find_keys_over_limit(
        df.select(*key).sample(fraction, 0), key, max_task_rows * fraction
    )


def _find_keys_over_limit(
    df: DataFrame, key: Sequence[str], rows_per_task: float
) -> DataFrame | None:
    num_tasks = ceil(count("*") / rows_per_task).cast("int").alias(TASKS)
    hot_keys = df.groupBy(*key).agg(num_tasks).filter(col(TASKS) > 1)
    numbered_keys = hot_keys.withColumn(KEY_NUMBER, monotonically_increasing_id())
    head_rows = numbered_keys.take(_SMALL_RESULT_ROWS + 1)
    if len(head_rows) > _SMALL_RESULT_ROWS:
        return materialize(numbered_keys)
    # Broadcast the hot keys: a shuffle join on them would cause the very skew we want to avoid.
    return (
        broadcast(create_local_df(df.sparkSession, head_rows, numbered_keys.schema))
        if head_rows
        else None
    )


def is_top_hot_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate matching the 1,000 hottest keys, which are computed lazily in a subquery.

    Any other key either fits in one task or accounts for less than 0.1% of the rows.
    """
    key_counts = df.groupBy(struct(*key).alias("key")).count()
    hot_keys = key_counts.filter(col("count") > get_max_task_rows(df.sparkSession))
    top_keys = (
        hot_keys.orderBy(desc("count"), "key")
        .limit(_SMALL_RESULT_ROWS)
        .agg(collect_list("key"))
    )
    return array_contains(top_keys.scalar(), struct(*key))


def materialize_for_planning(df: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame expected to be small, so the optimizer knows its actual size."""
    head_rows = df.take(_SMALL_RESULT_ROWS + 1)
    if len(head_rows) > _SMALL_RESULT_ROWS:
        return materialize(df)
    return create_local_df(df.sparkSession, head_rows, df.schema)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size fits both the broadcast threshold and driver memory."""
    driver_limit_bytes = get_max_broadcast_bytes(df.sparkSession) // _EXPANSION_FACTOR
    return _estimated_bytes(df) <= min(_broadcast_threshold(df), driver_limit_bytes)


def prepare_join_side(df: DataFrame, key: Sequence[str], *columns: str) -> DataFrame:
    """Select the key and ``columns`` for a join's right side, avoiding an oversized broadcast.

    Spark estimates a stored table's size from its compressed files, so it may build a hash table
    of a million keys on the driver. Such a table gets a shuffle hash join hint instead. A table
    already estimated above the broadcast threshold needs no hint and keeps a join that can spill.
    """
    right_df = df.select(*key, *columns)
    # After column pruning, Spark may base its size estimate on the join key alone.
    if is_broadcastable(right_df) or _estimated_bytes(
        right_df.select(*key)
    ) > _broadcast_threshold(right_df):
        return right_df
    return right_df.hint("shuffle_hash")


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key with an explicit count, so AQE cannot coalesce well-compressed data."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *key)


def materialize_if_shuffled(joined_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Materialize a reused join result if ``right_df`` is too large to broadcast."""
    return joined_df if is_broadcastable(right_df) else materialize(joined_df)


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join distinct rows with a possibly skewed key to a derived table with few rows per key.

    AQE splits a skewed join only if both sides come directly from a shuffle, not if one is the
    output of an aggregation or window on the key. A potentially large summary is therefore
    materialized to get its actual size. If it is still too large to broadcast, hot keys are salted.
    """
    if not is_broadcastable(summary_df):
        summary_df = materialize(summary_df)
        if (
            not is_broadcastable(summary_df)
            and (hot_keys := find_hot_keys(df, key)) is not None
        ):
            df, summary_df = _salt_join_sides(df, summary_df, key, hot_keys)
            key = [*key, _SALT_COLUMN]
        summary_df = prepare_join_side(
            summary_df, key, *(name for name in summary_df.columns if name not in key)
        )
    renamed_df = summary_df.withColumnsRenamed({name: f"_other_{name}" for name in key})
    join_conditions = [col(name) == col(f"_other_{name}") for name in key]
    joined_df = df.join(
        renamed_df, join_conditions if where is None else [*join_conditions, where], how
    )
    return joined_df.drop(_SALT_COLUMN, *(f"_other_{name}" for name in key))


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality, consistent with ``groupBy``."""
    renamed_df = right.withColumnsRenamed({name: f"_other_{name}" for name in key})
    join_conditions = [col(name).eqNullSafe(col(f"_other_{name}")) for name in key]
    return left.join(renamed_df, join_conditions, how).drop(
        *(f"_other_{name}" for name in key)
    )


def tile_side_length(df: DataFrame) -> int:
    """Return the largest ``n`` for which an ``n`` by ``n`` cross join fits in one task."""
    return math.isqrt(get_max_task_rows(df.sparkSession))


def tiled_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their output across tasks.

    AQE detects skew from input size, so it misses keys with few input rows but a large fan-out.
    """
    hot_keys = _find_keys_over_limit(left, key, tile_side_length(left))
    if hot_keys is None:
        return left.join(right, key)
    salted_left, replicated_right = (
        repartition_by_key(df, *key, _SALT_COLUMN)
        for df in _salt_join_sides(left, right, key, hot_keys)
    )
    return salted_left.join(replicated_right, [*key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def _salt_join_sides(
    left: DataFrame, right: DataFrame, key: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each left row of a hot key and replicate its right rows for every salt."""
    num_salts = default_if_null(TASKS, 1)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return join_null_safe(df, hot_keys, key, "left").select(
            *df.columns, salt.alias(_SALT_COLUMN)
        )

    return (
        with_salt(left, pmod(F.hash(*left.columns), num_salts)),
        with_salt(right, explode(sequence(lit(0), num_salts - 1))),
    )
