"""Shuffle a corpus into training shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second runs
a Fisher-Yates shuffle on each bucket. Concatenating the buckets gives a uniformly random
permutation of all records, which is split into shards whose row counts differ by at most one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    concat,
    expr,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
)

from stockflow.functions.values import bind_once
from stockflow.llm.columns import text_or_empty
from stockflow.llm.lottery import assign_random_keys, exclusive_cumsum
from stockflow.operators.skew import repartition_by_key
from stockflow.sources.scratch import materialize

# A bucket is also the smallest unit written to a file, so a much lower value risks small files.
BUCKET_BYTES = 64 << 20
# Per-record memory overhead, excluding the text.
_RECORD_BYTES = 256
# Minimum bucket count, so that small inputs are still spread evenly across the cluster.
_MIN_BUCKETS = 1024


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new directory and read it back.

    Each shard is a ``shard=<n>`` partition under ``path``, with Parquet files sorted by ``slot``.
    """
    sharded = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    The result depends on the rows and the seed, not on input partitioning. Rows with nulls, empty
    texts and duplicate rows each get their own slot, texts larger than a bucket are not split, and
    empty input gives empty output. Other columns pass through; existing ``shard`` and ``slot``
    columns are overwritten.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be at least 1")
    size = octet_length(text_or_empty()).cast("long") + _RECORD_BYTES
    keyed = assign_random_keys(docs.drop("shard", "slot"), seed, size=size)
    total_rows, total_bytes = keyed.ledger.agg(F.count("*"), F.sum("size")).first()
    num_buckets = max(_MIN_BUCKETS, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = pmod("draw", lit(num_buckets)).alias("bucket")

    offsets = _with_bucket_offsets(
        materialize(keyed.ledger.groupBy(bucket).count()), num_buckets
    )
    positions = fisher_yates_positions(col("count"), xxhash64(lit(seed), "bucket"))
    permutations = repartition_by_key(offsets, "bucket").select(
        "bucket", "first", positions.alias("places")
    )

    row_index = row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1
    bucketed = keyed.rows.select("record", "draw", bucket).withColumn(
        "arrival", row_index
    )
    position = col("first") + col("places")[col("arrival")]
    shuffled = bucketed.join(permutations.hint("merge"), "bucket").withColumn(
        "position", position
    )

    num_rows = max(total_rows, 1)
    shard_sql = f"position * {shards} div {num_rows}"
    slot_sql = f"position - (({shard_sql}) * {num_rows} + {shards - 1}) div {shards}"
    return shuffled.selectExpr(
        "record.*", f"{slot_sql} AS slot", f"int({shard_sql}) AS shard"
    )


def _with_bucket_offsets(counts: DataFrame, num_buckets: int) -> DataFrame:
    """Add ``first``, the record count of earlier buckets. A two-level sum keeps windows small."""
    grouped = counts.withColumn("group", expr(f"bucket div {math.isqrt(num_buckets)}"))
    totals = grouped.groupBy("group").agg(F.sum("count").alias("count"))
    group_offsets = totals.select(
        "group", exclusive_cumsum("count", lit(0), "group").alias("carried")
    )
    offset = col("carried") + exclusive_cumsum("count", "group", "bucket")
    return grouped.join(group_offsets, "group").select(
        "bucket", "count", offset.alias("first")
    )


def swap_index(step: Column, seed: Column) -> Column:
    """Return the pseudorandom index in ``[0, step]`` to swap with index ``step``."""
    return pmod(xxhash64(seed, step), step + 1)


def fisher_yates_positions(count: Column, seed: Column) -> Column:
    """Return the final position of each of ``count`` items after a Fisher-Yates shuffle.

    Spark arrays are immutable, so this traces each item instead of swapping in place. Step i puts
    item i at its swap index. A later step t with the same swap index moves it to position t, where
    it remains until another step targets t, and so on. Sorting these placements by position links
    each to its successor, and pointer doubling resolves all chains in O(n log n).
    """
    steps = sequence(lit(0).cast("long"), count - 1)
    # Each placement packs (position, step, whether the item was displaced there) into one long.
    inserted = transform(
        steps, lambda step: (swap_index(step, seed) * count + step) * 2
    )
    displaced = transform(steps, lambda step: (step * count + step) * 2 + 1)
    radix = 2 * count

    def build_successors(placements: Column) -> Column:
        """Map each placement, indexed by step and flag, to its successor, or to itself if final."""

        def encode_edge(placement: Column, i: Column) -> Column:
            following = get(placements, i + 1)
            same_position = (
                following - following % radix == placement - placement % radix
            )
            successor = when(same_position, (following % radix).bitwiseOR(1)).otherwise(
                placement % radix
            )
            return placement % radix * radix + successor

        return transform(
            sort_array(transform(placements, encode_edge)), lambda edge: edge % radix
        )

    def decode_positions(final_placements: Column) -> Column:
        def decode_position(item: Column) -> Column:
            placement = final_placements[item * 2]
            step = shiftright(placement, 1)
            return (
                when(placement % 2 == 1, step)
                .otherwise(swap_index(step, seed))
                .cast("int")
            )

        return transform(steps, decode_position)

    return aggregate(
        sequence(lit(0), ceil(log2(count))),
        bind_once(sort_array(concat(inserted, displaced)), build_successors).cast(
            "array<long>"
        ),
        lambda successors, _: transform(
            successors, lambda placement: successors[placement]
        ),
        decode_positions,
    )
