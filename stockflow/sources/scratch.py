"""Storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.files import TemporaryFolder, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temp folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _create_run_folder(spark: SparkSession, root: str) -> str:
    return TemporaryFolder(spark, root, "stockflow").path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    return f"{_create_run_folder(spark, checkpoint_root(spark))}/{unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, so they run once and survive executor loss.

    Unlike a checkpoint, the copy supports column pruning and gives the planner size statistics.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "step"))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class RollingCheckpoint:
    """A checkpoint for iterative jobs that retains only the latest iteration's state."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the rows as :func:`materialize` does, then delete the previous checkpoint."""
        spark = rows.sparkSession
        folder = TemporaryFolder(
            spark, _create_run_folder(spark, checkpoint_root(spark)), "loop"
        )
        checkpoint_df = _write_and_reload(rows, f"{folder.path}/rows")
        self.release()
        self._folder = folder
        return checkpoint_df

    def release(self) -> None:
        """Delete the latest checkpoint. It must not be read afterwards."""
        if self._folder:
            self._folder.remove()
            self._folder = None
