"""Control totals of the SQL views at each stage of a warehouse's lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.loading import create_tables
from stockflow.jobs.refresh import REFRESHED_FILES, refresh
from stockflow.jobs.repair import repair_warehouse
from stockflow.jobs.serving import open_warehouse
from stockflow.jobs.supplement import supplement_master
from stockflow.operators.frames import create_local_df
from stockflow.plans.admission import with_categories
from stockflow.schema import MASTER_SUPPLEMENT, TABLES
from stockflow.session import run_in_parallel
from stockflow.sources.archive import Archive
from stockflow.sources.scratch import scratch_path
from stockflow.sources.warehouse import Warehouse, open_tables, provisional_dataset_name

_CONTROL_TOTALS = {
    "mb52_view": "sum(abs(unrestricted))",
    "mcba_current_view": "sum(abs(stock_value_euro))",
    "zmb25_view": "sum(abs(leftover_stock))",
    "mb51_view": "sum(abs(movement_value_euro))",
    "zmm001_view": "count(unit)",
    "mcba_view": "sum(abs(stock_sp_value_euro))",
    "zmrp_view": "count(mrp_priority)",
    "locations_view": "count(project)",
    "missing_materials": "count(material_id)",
}


def control_totals(spark: SparkSession) -> DataFrame:
    """Return each registered view's row count and control total, for reconciling reports."""
    queries = (
        f"SELECT '{view}' AS view_name, count(*) AS row_count, "
        f"double(coalesce({total_expr}, 0)) AS control_total FROM {view}"
        for view, total_expr in _CONTROL_TOTALS.items()
    )
    return spark.sql(" UNION ALL ".join(queries))


def run_views_follow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an empty warehouse once and record the views' control totals after each type of job."""
    tables = open_tables(spark, data_dir)
    extract_dirs = Archive.beside(
        tables, [*REFRESHED_FILES, MASTER_SUPPLEMENT]
    ).restore()
    warehouse = Warehouse(spark, root := scratch_path(spark, "warehouse"))
    report_rows = []

    def record_totals(stage: str, delivery_no: int | None = None) -> None:
        report_rows.extend(
            (stage, delivery_no, *row) for row in control_totals(spark).collect()
        )

    create_tables(warehouse).publish()
    open_warehouse(spark, root)
    record_totals("empty")
    draft = warehouse.draft()
    source_tables = with_categories(tables)
    run_in_parallel(
        spark,
        lambda table: draft.append(
            provisional_dataset_name(table), source_tables[table]
        ),
        TABLES,
    )
    draft.publish()
    record_totals("loaded")
    repair_warehouse(spark, root)
    record_totals("repaired")
    for delivery_no, extract_dir in extract_dirs.items():
        refresh(spark, extract_dir, delivery_no, root)
        record_totals("refreshed", delivery_no)
    supplement_master(spark, extract_dirs, root)
    record_totals("supplemented")
    totals_schema = "view_name string, row_count bigint, control_total double"
    return create_local_df(
        spark, report_rows, f"stage string, delivery_no bigint, {totals_schema}"
    )
