"""Refresh of the warehouse's derived tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stockflow.jobs.position_report import update_position_report
from stockflow.jobs.stock_versions import merge_stock_snapshot
from stockflow.session import together
from stockflow.sources.warehouse import Snapshot, Warehouse


def update_derived_tables(spark: SparkSession, root: str) -> Snapshot:
    """Update the materialized stock position and merge current stock into its version history.

    Run this after every refresh, since the next one overwrites the snapshot. It is idempotent.
    """
    draft = Warehouse(spark, root).draft()
    latest_delivery = draft.manifest.newest_delivery.get("mb52")
    together(
        spark,
        lambda: update_position_report(draft),
        lambda: merge_stock_snapshot(draft, draft["mb52"], latest_delivery),
    )
    return draft.publish()
