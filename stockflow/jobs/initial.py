"""Initial load of a new warehouse from its first delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.load_log import close_delivery, load_log
from stockflow.jobs.loading import create_tables, seed_dimension
from stockflow.jobs.refresh import load_with_checkpoints
from stockflow.jobs.serving import describe_columns, open_warehouse
from stockflow.schema import EXTRACTED_TABLES, file_of
from stockflow.session import together
from stockflow.sources.archive import Archive
from stockflow.sources.files import Folder
from stockflow.sources.scratch import scratch_path
from stockflow.sources.warehouse import Snapshot, Warehouse, open_tables

_INITIAL_FILES = [file_of(table) for table in EXTRACTED_TABLES]


def initial_load(
    spark: SparkSession,
    extract_dir: str,
    locations: DataFrame,
    movement_types: DataFrame,
    root: str,
    delivery_no: int = 1,
) -> Snapshot:
    """Create or reset the warehouse at ``root`` from CSV extracts and two seed dimensions.

    Rejected lines are quarantined, missing materials are added to the worklist, and the dimensions
    are backfilled. An invalid row in a seed dimension aborts the load. The result is published as a
    single version, and the warehouse is opened in the session so its views reflect all later loads.
    """
    draft = create_tables(Warehouse(spark, root))
    extract_loads, *seed_loads = together(
        spark,
        lambda: load_with_checkpoints(
            draft, extract_dir, delivery_no, _INITIAL_FILES, kind="initial"
        ),
        lambda: seed_dimension(draft, "locations", locations),
        lambda: seed_dimension(draft, "movement_types", movement_types),
    )
    close_delivery(draft, delivery_no, [*seed_loads, *extract_loads])
    return open_warehouse(spark, root)


def _build_from_archive(spark: SparkSession, data_dir: str) -> str:
    tables = open_tables(spark, data_dir)
    extract_dirs = Archive.beside(tables, _INITIAL_FILES).first().restore()
    if not extract_dirs:
        extract_dirs = {1: scratch_path(spark, "no-extracts")}
        Folder(spark, extract_dirs[1]).make()
    [(delivery_no, extract_dir)] = extract_dirs.items()
    root = scratch_path(spark, "warehouse")
    initial_load(
        spark,
        extract_dir,
        tables["locations"],
        tables["movement_types"],
        root,
        delivery_no,
    )
    return root


def run_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the first archived delivery and return load counts per table."""
    return load_log(open_tables(spark, _build_from_archive(spark, data_dir))).drop(
        "delivery_no"
    )


def run_extracts_to_stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the first archived delivery and query its stock valuation."""
    _build_from_archive(spark, data_dir)
    return spark.sql("SELECT * FROM mcba_current_view")


def run_reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, open it in a new session and describe every column visible to SQL."""
    root = _build_from_archive(spark, data_dir)
    new_session = spark.newSession()
    open_warehouse(new_session, root)
    return describe_columns(new_session)
