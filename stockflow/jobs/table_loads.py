"""Load one table's archived extracts into a scratch warehouse and read the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.loading import (
    QUARANTINE,
    append_load,
    create_tables,
    load_delivery,
    quarantined_lines,
)
from stockflow.plans.admission import STORED
from stockflow.plans.extract_quality import faulty_lines
from stockflow.plans.valuation import restate_history
from stockflow.schema import TABLES, file_of
from stockflow.sources.archive import Archive
from stockflow.sources.deliveries import read_delivery
from stockflow.sources.warehouse import Snapshot, open_tables, create_scratch_warehouse


def _load_sequentially(tables: Snapshot, archive: Archive) -> Snapshot:
    warehouse = create_scratch_warehouse(tables)
    for delivery in archive.deliveries().values():
        draft = warehouse.draft()
        load_delivery(draft, delivery)
        draft.publish()
    return warehouse.snapshot()


def _load_latest(tables: Snapshot, table: str) -> DataFrame:
    return _load_sequentially(
        tables, Archive.beside(tables, [file_of(table)]).newest()
    )[table]


def _load_backlog(tables: Snapshot, table: str) -> DataFrame:
    """Append all deliveries of a keyed table in one batch, so its history is scanned only once."""
    draft = create_scratch_warehouse(tables).draft()
    append_load(draft, table, Archive.beside(tables).parsed(file_of(table)))
    return draft.publish().with_lineage(table)


def run_append_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered movements and return them typed, with ids continuing the sequence."""
    tables = open_tables(spark, data_dir)
    loaded_tables = _load_sequentially(
        tables, Archive.beside(tables, [file_of("mb51")])
    )
    appended_df = loaded_tables.with_lineage("mb51").filter("delivery_no IS NOT NULL")
    return appended_df.select("delivery_no", "line_no", *TABLES["mb51"].columns)


def run_append_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock history with the delivered balances appended, skipping existing keys."""
    history_df = _load_backlog(open_tables(spark, data_dir), "mcba")
    return history_df.select(*TABLES["mcba"].columns, "delivery_no")


def run_merge_plant_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plant valuations after delivered rows are inserted or replace placeholders."""
    valuations_df = _load_backlog(open_tables(spark, data_dir), "sp99")
    return valuations_df.select(*TABLES["sp99"].columns, "origin").fillna(
        {"origin": STORED}
    )


def run_replace_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite current stock with the latest delivered snapshot and return it."""
    return _load_latest(open_tables(spark, data_dir), "mb52")


def run_replace_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the reservations with the latest delivered snapshot and return them."""
    return _load_latest(open_tables(spark, data_dir), "zmb25")


def run_revalue_at_new_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest exchange rates and restate the full stock history at those rates."""
    tables = open_tables(spark, data_dir)
    return restate_history(tables, new_rates=_load_latest(tables, "zfi"))


def run_load_material_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first delivery's material master CSV file into an empty table and return it."""
    tables = open_tables(spark, data_dir)
    file_names = [file_of("zmm001")]
    draft = create_tables(create_scratch_warehouse(tables))
    for delivery_no, extract_dir in (
        Archive.beside(tables, file_names).first().restore().items()
    ):
        load_delivery(draft, read_delivery(spark, extract_dir, delivery_no, file_names))
    return draft.publish()["zmm001"]


def run_quarantine_faulty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines of all deliveries without loading any table."""
    tables = open_tables(spark, data_dir)
    draft = create_scratch_warehouse(tables).draft()
    draft.append(QUARANTINE, faulty_lines(tables))
    return quarantined_lines(draft.publish())
