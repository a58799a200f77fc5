"""Incremental join of two streams: reservation lines and the outflows posted against them.

Either side may arrive first and lateness is unbounded, so a stream-stream join could never evict
state. Instead, both sides are stored as Parquet, partitioned by date bucket. Each batch joins its
new rows only to the buckets of the other side that can contain a match. The bucket is part of the
join key, and skewed keys are split.
"""

from __future__ import annotations

from collections.abc import Container, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    datediff,
    explode,
    floor,
    isnull,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators.frames import union_all
from stockflow.operators.skew import tiled_join
from stockflow.schema import RESERVATION_KEY
from stockflow.sources.warehouse import StagedVersion, read_folders
from stockflow.streaming.tables import (
    Sink,
    append_batch,
    append_partitioned,
    list_partitions,
    stream_table,
)

_ARRIVALS = "arrivals"
_LINES = "lines"
_ISSUES = "issues"
_PAIRS = "pairs"
_BUCKET_DAYS = 64
_MATCH_KEY = ["reservation_id", "material_id"]
_SCHEMAS = {
    _LINES: (
        "reservation_id string, material_id string, reservation_item_id bigint, creation_date date"
    ),
    _ISSUES: (
        "reservation_id string, material_id string, "
        "movement_id bigint, quantity double, entry_date date"
    ),
    _PAIRS: (
        "reservation_id string, reservation_item_id bigint, movement_id bigint, "
        "material_id string, issued_quantity double, days_to_issue int"
    ),
}


def start_reservation_issues(
    reservations: DataFrame, movements: DataFrame, sink: Sink, max_days: int = 90
) -> StreamingQuery:
    """Join lines to outflows up to ``max_days`` after their creation, writing each match once."""
    lines = reservations.select(
        *_MATCH_KEY, "reservation_item_id", "creation_date"
    ).dropna()
    outflows = movements.filter(col("quantity") < 0)
    issues = outflows.select(
        *_MATCH_KEY, "movement_id", "quantity", "entry_date"
    ).dropna()

    side = when(isnull("movement_id"), _LINES).otherwise(_ISSUES)
    partition_expr = concat(side, _date_bucket(coalesce("creation_date", "entry_date")))
    bucket_offsets = range(-(-max_days // _BUCKET_DAYS) + 1)

    def write_batch(staged: StagedVersion, batch: DataFrame) -> None:
        spark = staged.spark
        old_folders = staged.folders(_ARRIVALS)
        new_folders = [append_partitioned(staged, _ARRIVALS, batch, partition_expr)]
        issue_buckets = {
            bucket + offset
            for bucket, _ in _list_bucket_partitions(spark, new_folders, _LINES)
            for offset in bucket_offsets
        }
        line_buckets = {
            bucket - offset
            for bucket, _ in _list_bucket_partitions(spark, new_folders, _ISSUES)
            for offset in bucket_offsets
        }
        join_inputs = [
            (
                _read_buckets(spark, new_folders, _LINES),
                _read_buckets(spark, old_folders + new_folders, _ISSUES, issue_buckets),
            )
        ]
        if old_folders:
            join_inputs.append(
                (
                    _read_buckets(spark, old_folders, _LINES, line_buckets),
                    _read_buckets(spark, new_folders, _ISSUES),
                )
            )
        append_batch(
            staged,
            _PAIRS,
            union_all(
                _join_lines_to_issues(*inputs, max_days) for inputs in join_inputs
            ),
        )

    return sink.start(union_all([lines, issues]), write_batch)


def _date_bucket(day: Column) -> Column:
    return floor(unix_date(day) / _BUCKET_DAYS)


def _list_bucket_partitions(
    spark: SparkSession, folders: Sequence[str], side: str
) -> list[tuple[int, str]]:
    """Return the bucket and path of each partition for one side of the join."""
    partitions = list_partitions(spark, folders)
    return [
        (int(name.removeprefix(side)), path)
        for name, path in partitions
        if name.startswith(side)
    ]


def _read_buckets(
    spark: SparkSession,
    folders: Sequence[str],
    side: str,
    buckets: Container[int] | None = None,
) -> DataFrame:
    partitions = _list_bucket_partitions(spark, folders, side)
    paths = [
        path for bucket, path in partitions if buckets is None or bucket in buckets
    ]
    return read_folders(spark, paths, _SCHEMAS[side])


def _join_lines_to_issues(
    lines: DataFrame, issues: DataFrame, max_days: int
) -> DataFrame:
    created = col("creation_date")
    days_to_issue = datediff("entry_date", "creation_date")
    bucket_range = sequence(
        _date_bucket(created), _date_bucket(date_add(created, max_days))
    )
    matches = tiled_join(
        lines.withColumn("bucket", explode(bucket_range)),
        issues.withColumn("bucket", _date_bucket(col("entry_date"))),
        [*_MATCH_KEY, "bucket"],
    ).filter(days_to_issue.between(0, max_days))
    return matches.select(
        *RESERVATION_KEY,
        "movement_id",
        "material_id",
        (-col("quantity")).alias("issued_quantity"),
        days_to_issue.alias("days_to_issue"),
    )


def read_reservation_issues(sink: Sink) -> DataFrame:
    """Read the matches so far, plus one row with null movement columns per unmatched line."""
    snapshot = sink.snapshot()
    pairs = snapshot.read(_PAIRS, _SCHEMAS[_PAIRS])
    matched_keys = pairs.select(*RESERVATION_KEY).distinct()
    lines = _read_buckets(snapshot.spark, snapshot.folders(_ARRIVALS), _LINES)
    unmatched_lines = lines.join(matched_keys, RESERVATION_KEY, "left_anti")
    return union_all([pairs, unmatched_lines.drop("creation_date")])


def run_reservation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reservations and movements in ``data_dir``; return matches and unmatched lines."""
    sink = Sink.scratch(spark)
    reservations, movements = (
        stream_table(spark, data_dir, table) for table in ("zmb25", "mb51")
    )
    start_reservation_issues(reservations, movements, sink).awaitTermination()
    return read_reservation_issues(sink)
