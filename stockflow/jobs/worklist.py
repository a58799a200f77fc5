"""Export and read the worklist, a text file of material ids whose master data must be requested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators.filters import filter_material_prefix
from stockflow.plans.views import missing_materials
from stockflow.sources.warehouse import (
    StagedVersion,
    Snapshot,
    open_tables,
    create_scratch_warehouse,
)

WORKLIST = "worklist"


def _get_dataset_name(delivery_no: int | None) -> str:
    return WORKLIST if delivery_no is None else f"delivery_worklists/{delivery_no}"


def export_worklist(
    draft: StagedVersion, missing_df: DataFrame, delivery_no: int | None = None
) -> None:
    """Write the missing ids that have a requestable prefix, one per line, as the current worklist.

    A delivery's worklist also stays available under its delivery number.
    """
    folder = draft.new_folder(WORKLIST)
    filter_material_prefix(missing_df).select("material_id").write.text(
        folder, lineSep="\n"
    )
    draft.manifest.folders.update(
        {WORKLIST: [folder], _get_dataset_name(delivery_no): [folder]}
    )


def read_worklist(tables: Snapshot, delivery_no: int | None = None) -> DataFrame:
    """Read the material ids on the current worklist, or on the given delivery's worklist."""
    folders = tables.folders(_get_dataset_name(delivery_no))
    if not folders:
        raise FileNotFoundError(
            f"{_get_dataset_name(delivery_no)} has not been written in this warehouse"
        )
    return tables.spark.read.text(folders, lineSep="\n").toDF("material_id")


def run_export_missing_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the worklist for the current tables and read it back."""
    draft = create_scratch_warehouse(open_tables(spark, data_dir)).draft()
    export_worklist(draft, missing_materials(draft))
    return read_worklist(draft.publish())
