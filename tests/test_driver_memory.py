"""Test that repeated refreshes do not leak driver memory. All data is synthetic."""

import gc
import logging

import pytest

from stockflow.jobs.load_log import close_delivery, load_log, count_table_rows
from stockflow.jobs.refresh import load_with_checkpoints, refresh
from stockflow.jobs.repair import adopt_tables
from stockflow.operators.frames import create_local_df
from stockflow.plans.integrity import find_foreign_key_violations, unresolved_violations
from stockflow.schema import FOREIGN_KEYS
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import open_tables
from tests.building import write_extracts, write_tables
from tests.measuring import broadcasts_run, count_broadcasts

BASE_BALANCE_ROW = {"plant_id": "P001", "warehouse_id": "W001", "material_id": "A"}
BALANCE_KEY_SCHEMA = (
    "plant_id string, warehouse_id string, material_id string, month_of_stock string"
)
MONTHS = [f"{year}-{month:02d}" for year in (2021, 2022) for month in range(1, 13)]


@pytest.fixture
def warehouse(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"mcba": [BASE_BALANCE_ROW | {"month_of_stock": "2020-12"}]}
    )
    return adopt_tables(open_tables(spark, data_dir), str(tmp_path / "stock + 100%"))


@pytest.fixture
def paused_collector():
    gc.disable()
    yield
    gc.enable()


def test_highly_compressible_backfilled_keys_are_not_broadcast(spark):
    balances_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "concat('P00', id % 10) AS plant_id",
        "concat('M', id div 100) AS material_id",
        "concat('201', id div 10 % 10, '-01') AS month_of_stock",
    )
    sp99_foreign_keys = [key for key in FOREIGN_KEYS if key.parent == "sp99"]
    violations = find_foreign_key_violations(
        {"mcba": balances_df, "sp99": balances_df.limit(0)}, None, sp99_foreign_keys
    )
    backfilled = {"sp99": materialize(balances_df.filter("material_id != 'M7'"))}
    with broadcasts_run(spark) as broadcast_sizes:
        unresolved = unresolved_violations(violations, backfilled).collect()
    assert [violation.key[1] for violation in unresolved] == ["M7"] * 100
    assert not broadcast_sizes


def test_close_delivery_does_not_scan_each_folder_separately(spark, warehouse):
    def count_close_broadcasts(delivery_no, batches):
        draft = warehouse.draft()
        for months in batches:
            rows = [(*BASE_BALANCE_ROW.values(), month) for month in months]
            draft.append("mcba", create_local_df(spark, rows, BALANCE_KEY_SCHEMA))
        return count_broadcasts(spark, lambda: close_delivery(draft, delivery_no, []))

    batches = [MONTHS[:2], MONTHS[2:5], [], *([month] for month in MONTHS[5:])]
    single_batch_broadcasts = count_close_broadcasts(1, batches[:1])
    multi_batch_broadcasts = count_close_broadcasts(2, batches[1:])
    tables = warehouse.snapshot()
    row_counts = tables.manifest.row_counts
    latest_months = tables.manifest.newest_month
    assert [
        (row_counts[folder], latest_months[folder]) for folder in tables.folders("mcba")
    ] == [(len(months), max(months, default="")) for months in [["2020-12"], *batches]]
    log_df = (
        load_log(tables)
        .filter("table_name = 'mcba'")
        .select("delivery_no", "rows_final")
    )
    assert dict(log_df.collect()) == {1: 3, 2: 25}
    assert multi_batch_broadcasts <= single_batch_broadcasts + 3


def test_resumed_refresh_releases_driver_memory_from_earlier_jobs(
    spark, warehouse, tmp_path, monkeypatch, caplog, paused_collector
):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    delivery_dir = write_extracts(
        tmp_path / "delivery", {"mb51.csv": ["9,P001,W001,A,1,,1/2/2021,,5,"]}
    )
    abandoned_draft = warehouse.draft()
    load_with_checkpoints(abandoned_draft, delivery_dir, 1, ["mb51.csv"])
    plan_ref = spark._jvm.java.lang.ref.WeakReference(abandoned_draft["mb51"]._jdf)
    # A reference cycle keeps the draft alive, as the traceback of a failed attempt would.
    abandoned_draft.itself = abandoned_draft
    del abandoned_draft
    with caplog.at_level(logging.INFO, "stockflow.session"):
        resumed = refresh(spark, delivery_dir, 1, warehouse.root.path)
        subsequent = refresh(spark, delivery_dir, 2, warehouse.root.path)
    assert plan_ref.get() is None
    assert "native memory" not in caplog.text
    assert [
        count_table_rows(tables, ["mb51"])["mb51"] for tables in (resumed, subsequent)
    ] == [1, 2]
