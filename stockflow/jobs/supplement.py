"""Load the supplementary master records requested through the worklist."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.loading import append_load
from stockflow.jobs.refresh import prepare_scratch_warehouse
from stockflow.jobs.repair import backfill_from_master
from stockflow.operators.frames import union_all
from stockflow.plans.admission import STORED
from stockflow.schema import MASTER_SUPPLEMENT, TABLES
from stockflow.session import run_in_parallel
from stockflow.sources.deliveries import Delivery, read_delivery
from stockflow.sources.warehouse import Snapshot, Warehouse


def supplement_master(
    spark: SparkSession, extract_dirs: Mapping[int, str], root: str
) -> Snapshot:
    """Merge the supplements in ``extract_dirs``, keyed by delivery number, into the master.

    The earliest valid line per material is inserted or replaces its placeholder; real records are
    never updated. New materials get a similarity group and a category. The merge is idempotent.
    """

    def read_supplement(delivery_no: int) -> Delivery:
        return read_delivery(
            spark, extract_dirs[delivery_no], delivery_no, [MASTER_SUPPLEMENT]
        )

    draft = Warehouse(spark, root).draft()
    deliveries = run_in_parallel(spark, read_supplement, extract_dirs).values()
    extracts = [delivery[MASTER_SUPPLEMENT] for delivery in deliveries if delivery]
    if extracts:
        append_load(draft, "zmm001", union_all(extracts))
    backfill_from_master(draft)
    return draft.publish()


def run_supplement_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all archived supplements and return the master with origin, group and category."""
    warehouse, extract_dirs = prepare_scratch_warehouse(
        spark, data_dir, [MASTER_SUPPLEMENT]
    )
    tables = supplement_master(spark, extract_dirs, warehouse.root.path)
    return (
        tables.with_lineage("zmm001")
        .select(*TABLES["zmm001"].columns, "origin")
        .fillna({"origin": STORED})
        .join(tables["picps"], "material_id")
        .join(tables["monos_categories"], "material_id")
    )
