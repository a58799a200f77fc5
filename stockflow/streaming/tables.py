"""Streaming sources and a sink that commits each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockflow.sources.files import Folder
from stockflow.sources.scratch import scratch_path
from stockflow.sources.warehouse import (
    SCHEMAS,
    StagedVersion,
    Manifest,
    Snapshot,
    Warehouse,
    read_folders,
)

_ROWS, _APPENDED = "rows", "appended"
# Compaction threshold: each batch writes its own folder, and this many are compacted into one.
_MERGE_AT = 16


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the file or directory ``<table>.parquet`` using the table's declared schema."""
    if not Folder(spark, data_dir).exists(f"{table}.parquet"):
        raise FileNotFoundError(
            f"{data_dir} has no {table}.parquet for a stream to watch"
        )
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Files moved in with an old modification time must still be processed.
    reader = reader.option("maxFileAge", "36500d")
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


class Sink:
    """Storage for one stream's checkpoint and tables; batch ``n`` publishes version ``n + 1``.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs indefinitely. Without one it
    processes all available data and stops.
    """

    def __init__(self, spark: SparkSession, root: str, interval: str | None = None):
        self._warehouse = Warehouse(spark, root)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Sink:
        """Create a temporary sink in the shared checkpoint directory."""
        return cls(spark, scratch_path(spark, "stream"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the committed batches, empty if there are none."""
        if not self._warehouse.latest_version():
            return Snapshot(self._warehouse.spark, Manifest())
        return self._warehouse.snapshot()

    def start(
        self, stream: DataFrame, write_batch: Callable[[StagedVersion, DataFrame], None]
    ) -> StreamingQuery:
        """Stage each batch's new or updated rows with ``write_batch``, then publish the version."""
        root = self._warehouse.root.path

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            warehouse = Warehouse(batch.sparkSession, root)
            latest_version = warehouse.latest_version()
            if latest_version == batch_id:
                staged = (
                    warehouse.draft() if latest_version else warehouse.blank_draft()
                )
                write_batch(staged, batch)
                staged.publish()
            elif latest_version == batch_id + 1:
                # Replay of a batch published before a crash. It must run to update the state store.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"batch {batch_id} cannot follow version {latest_version} of {root}"
                )

        return self._launch(
            stream.writeStream.outputMode("update").foreachBatch(commit_batch)
        )

    def start_appending(self, stream: DataFrame, partition_by: str) -> StreamingQuery:
        """Write an append-only stream using Spark's built-in file sink."""
        writer = stream.writeStream.format("parquet").partitionBy(partition_by)
        return self._launch(
            writer.option("path", f"{self._warehouse.root.path}/{_APPENDED}")
        )

    def appended(self, schema: str) -> DataFrame:
        """Read the rows committed by :meth:`start_appending`."""
        root = self._warehouse.root
        folders = [f"{root.path}/{_APPENDED}"] if root.exists(_APPENDED) else []
        return read_folders(self._warehouse.spark, folders, schema)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint = f"{self._warehouse.root.path}/_checkpoint"
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**self._trigger)
            .start()
        )


def append_batch(staged: StagedVersion, dataset: str, rows: DataFrame) -> DataFrame:
    """Append rows to a dataset and return them as written. Every batch must append to the dataset.

    Compaction is tiered: folders holding the same number of batches are merged, so the folder
    count and write amplification both grow only logarithmically with the number of batches.
    """
    written = staged.append(dataset, rows)

    def compact(folders: list[str]) -> str:
        return staged.write(dataset, read_folders(staged.spark, folders, rows.schema))

    _compact_recent_batches(staged, dataset, compact)
    return written


def _compact_recent_batches(
    staged: StagedVersion, dataset: str, compact: Callable[[list[str]], str]
) -> None:
    folders = staged.manifest.folders[dataset]
    batch_count = staged.manifest.version
    while batch_count % _MERGE_AT == 0:
        folders[-_MERGE_AT:] = [compact(folders[-_MERGE_AT:])]
        batch_count //= _MERGE_AT


def append_partitioned(
    staged: StagedVersion, dataset: str, rows: DataFrame, partition_expr: Column
) -> str:
    """Like :func:`append_batch`, but partition by ``partition_expr``. Return the batch's folder."""

    def write_partitions(batch: DataFrame) -> str:
        rebalanced = batch.withColumn("part", partition_expr).hint("rebalance", "part")
        return staged.write(dataset, rebalanced, partition_by="part")

    def compact(folders: list[str]) -> str:
        paths = [path for _, path in list_partitions(staged.spark, folders)]
        return write_partitions(read_folders(staged.spark, paths, rows.schema))

    staged.manifest.folders.setdefault(dataset, []).append(
        folder := write_partitions(rows)
    )
    _compact_recent_batches(staged, dataset, compact)
    return folder


def list_partitions(
    spark: SparkSession, folders: Sequence[str]
) -> list[tuple[str, str]]:
    """Return the value and path of each partition written by :func:`append_partitioned`."""
    return [
        (name.removeprefix("part="), f"{folder}/{name}")
        for folder in folders
        for name in Folder(spark, folder).names()
        if name.startswith("part=")
    ]


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    Each batch writes only the changed keys, and readers select the latest row for each key.
    """

    def __init__(self, key: Sequence[str], schema: str):
        self.key = list(key)
        self.schema = schema

    def upsert(self, staged: StagedVersion, updates: DataFrame) -> None:
        version = lit(staged.manifest.version).cast("long")
        staged.append(_ROWS, updates.withColumn("_version", version))
        if len(staged.folders(_ROWS)) >= _MERGE_AT:
            staged.replace(_ROWS, self.read(staged).withColumn("_version", version))

    def read(self, snapshot: Snapshot) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        rows = snapshot.read(_ROWS, f"{self.schema}, _version bigint")
        if len(snapshot.folders(_ROWS)) <= 1:
            return rows.select(*columns)
        latest_row = max_by(struct(*columns), "_version").alias("newest")
        return rows.groupBy(*self.key).agg(latest_row).select("newest.*")
