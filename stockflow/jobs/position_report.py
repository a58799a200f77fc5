"""Incrementally maintain the materialized stock position report from new movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.loading import load_delivery
from stockflow.plans.views import (
    LAST_MOVEMENTS,
    POSITION_JOB,
    last_movements,
    stock_position,
)
from stockflow.schema import file_of
from stockflow.sources.archive import Archive
from stockflow.sources.warehouse import (
    StagedVersion,
    Snapshot,
    open_tables,
    create_scratch_warehouse,
)

_REPORT = "stock_position"


def update_position_report(draft: StagedVersion) -> None:
    """Rebuild the report for the draft's stock, reading only movements added since the last run.

    Last movements are tracked for all materials, in stock or not, so that a stock row that appears
    later still gets its dates from the full history.
    """
    draft.replace(LAST_MOVEMENTS, last_movements(draft))
    draft.mark_seen(["mb51"], POSITION_JOB)
    draft.replace(_REPORT, stock_position(draft))


def position_report(tables: Snapshot) -> DataFrame:
    """Read the most recently written report."""
    if _REPORT not in tables:
        raise FileNotFoundError(
            "no stock position report has been written in this warehouse yet"
        )
    return tables.spark.read.parquet(*tables.manifest.folders[_REPORT])


def run_refreshed_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report, update it after each archived delivery and return its final content."""
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables)
    draft = warehouse.draft()
    update_position_report(draft)
    draft.publish()
    file_names = [file_of(table) for table in ("mb51", "mb52", "zmrp")]
    for delivery in Archive.beside(tables, file_names).deliveries().values():
        draft = warehouse.draft()
        load_delivery(draft, delivery)
        update_position_report(draft)
        draft.publish()
    return position_report(warehouse.snapshot())
