"""Test that tables that are small on disk but large in memory are not broadcast. All data is synthetic."""

import hashlib

import pytest

from stockflow.jobs.load_log import count_table_rows
from stockflow.jobs.refresh import load_with_checkpoints, refresh, refresh_deliveries
from stockflow.jobs.repair import (
    complete_scratch_warehouse,
    repair_warehouse,
    read_violations,
)
from stockflow.jobs.serving import open_warehouse
from stockflow.jobs.strict_refresh import ValidationResult, refresh_all_or_nothing
from stockflow.jobs.view_totals import control_totals
from stockflow.sources.warehouse import open_tables
from tests.building import write_extracts, write_tables
from tests.measuring import broadcasts_run

MATERIALS = [hashlib.sha256(b"%d" % n).hexdigest()[:20].upper() for n in range(8000)]
KNOWN = MATERIALS[:4000]
UNKNOWN = MATERIALS[4000:]
BASE_STOCK_ROW = {
    "plant_id": "P001",
    "warehouse_id": "W001",
    "month_of_stock": "2021-01",
}
SMALL_ROW_COUNT = 100


def make_valuation_lines(materials):
    return [f"{material_id},2,PC,5,EUR,P001,2021-01" for material_id in materials]


@pytest.fixture
def session(spark):
    """Return a session with broadcast thresholds that allow only a few rows."""
    session = spark.newSession()
    session.conf.set("spark.stockflow.broadcastBytes", "200000")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "50k")
    return session


@pytest.fixture
def warehouse(session, tmp_path):
    def make_rows(materials):
        return [
            BASE_STOCK_ROW | {"material_id": material_id, "pic_number": material_id}
            for material_id in materials
        ]

    rows_by_table = {
        "locations": [BASE_STOCK_ROW],
        **dict.fromkeys(["mb52", "mcba"], make_rows(MATERIALS)),
        **dict.fromkeys(["zmm001", "picps", "sp99", "zmrp"], make_rows(KNOWN)),
    }
    return complete_scratch_warehouse(
        open_tables(session, write_tables(tmp_path, rows_by_table))
    )


def test_repair_does_not_broadcast_large_parent_tables_or_backfilled_rows(
    session, warehouse
):
    with broadcasts_run(session) as broadcast_sizes:
        repaired = repair_warehouse(session, warehouse.root.path)
    parent_tables = ["zmm001", "picps", "monos_categories", "sp99", "zmrp"]
    assert count_table_rows(repaired, parent_tables) == dict.fromkeys(
        parent_tables, len(MATERIALS)
    )
    assert read_violations(repaired).isEmpty()
    assert 0 < max(broadcast_sizes) <= SMALL_ROW_COUNT


def test_strict_refresh_does_not_broadcast_large_conflict_set(
    session, warehouse, tmp_path
):
    delivery_dir = write_extracts(
        tmp_path / "delivery", {"sp99.csv": make_valuation_lines(UNKNOWN * 2)}
    )
    with broadcasts_run(session) as broadcast_sizes:
        result = refresh_all_or_nothing(session, delivery_dir, 1, warehouse.root.path)
    assert result == ValidationResult(key_conflicts=len(UNKNOWN))
    assert max(broadcast_sizes, default=0) <= SMALL_ROW_COUNT


def test_refresh_does_not_broadcast_large_set_of_replaced_placeholders(
    session, warehouse, tmp_path
):
    delivery_dir = write_extracts(
        tmp_path / "delivery", {"sp99.csv": make_valuation_lines(KNOWN)}
    )
    with broadcasts_run(session) as broadcast_sizes:
        sp99 = refresh_deliveries(session, {1: delivery_dir}, warehouse.root.path)[
            "sp99"
        ]
    assert dict(sp99.groupBy("quantity").count().collect()) == {
        2: len(KNOWN),
        None: len(UNKNOWN),
    }
    assert 0 < max(broadcast_sizes) <= SMALL_ROW_COUNT


def test_views_do_not_broadcast_large_lookup_tables(session, warehouse):
    open_warehouse(session, warehouse.root.path)
    with broadcasts_run(session) as broadcast_sizes:
        counts = {
            view.view_name: view.row_count for view in control_totals(session).collect()
        }
    assert counts["mb52_view"] == counts["mcba_view"] == len(MATERIALS)
    assert counts["missing_materials"] == len(UNKNOWN)
    assert 0 < max(broadcast_sizes) <= SMALL_ROW_COUNT


def test_resumed_refresh_does_not_broadcast_large_tables(session, warehouse, tmp_path):
    movements = [
        f"9,P001,W001,{material_id},1,,1/2/2021,,5," for material_id in UNKNOWN
    ]
    files = {"mb51.csv": movements, "sp99.csv": make_valuation_lines(KNOWN)}
    delivery_dir = write_extracts(tmp_path / "delivery", files)
    load_with_checkpoints(warehouse.draft(), delivery_dir, 1, ["mb51.csv"])
    with broadcasts_run(session) as broadcast_sizes:
        resumed = refresh(session, delivery_dir, 1, warehouse.root.path)
    assert count_table_rows(resumed, ["mb51", "sp99"]) == {
        "mb51": len(UNKNOWN),
        "sp99": len(MATERIALS),
    }
    assert 0 < max(broadcast_sizes) <= SMALL_ROW_COUNT
