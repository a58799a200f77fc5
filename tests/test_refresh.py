"""Test warehouse loads and refreshes. All extracts, including the invalid lines, are synthetic."""

import re
from functools import partial
from urllib.parse import unquote

import pytest

from stockflow.jobs import refresh as refresh_module
from stockflow.jobs.dimensions import replace_dimension
from stockflow.jobs.initial import initial_load
from stockflow.jobs.load_log import load_log, count_table_rows
from stockflow.jobs.loading import (
    DimensionValidationError,
    create_tables,
    quarantined_lines,
    seed_dimension,
)
from stockflow.jobs.refresh import (
    UnreadableSnapshotError,
    load_with_checkpoints,
    refresh,
)
from stockflow.jobs.repair import repair_integrity, repair_warehouse, read_violations
from stockflow.jobs.serving import open_warehouse
from stockflow.jobs.strict_refresh import (
    ValidationResult,
    refresh_all_or_nothing,
    stored_objections,
)
from stockflow.jobs.supplement import supplement_master
from stockflow.jobs.worklist import read_worklist
from stockflow.operators.frames import count_rows
from stockflow.plans.integrity import check_foreign_keys, describe_violations
from stockflow.plans.views import current_stock_valuation, publish_views
from stockflow.schema import MASTER_SUPPLEMENT, TABLES
from stockflow.sources.warehouse import Warehouse
from tests.building import table, tables, write_extracts
from tests.comparing import assert_rows_equal
from tests.measuring import tasks_run


def make_movement_line(material="F1", plant="P001", movement_type="101"):
    return f"9,{plant},W001,{material},1,{movement_type},1/2/2021,,5,"


def describe_stored_violations(snapshot):
    return describe_violations(read_violations(snapshot))


def make_dimension_tables(spark):
    return {
        "locations": table(spark, "locations", "currency", (None,)),
        "movement_types": table(spark, "movement_types", "movement_type", ("101",)),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "ware house"))
    draft = create_tables(warehouse)
    for name, df in make_dimension_tables(spark).items():
        seed_dimension(draft, name, df)
    draft.publish()
    return warehouse


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def load_delivery(delivery_no, files, job=refresh):
        folder = write_extracts(tmp_path / f"delivery{delivery_no}", files)
        return job(spark, folder, delivery_no, warehouse.root.path)

    return load_delivery


def test_initial_load_resets_warehouse_and_publishes_views(
    spark, warehouse, deliver, tmp_path
):
    previous = deliver(1, {"mb51.csv": [make_movement_line("F0")]})
    files = {
        "mb51.csv": [make_movement_line("f1 "), "broken"],
        "mb52.csv": ["P001,,9X,2,,,"],
    }
    folder = write_extracts(tmp_path / "first", files)
    snapshot = initial_load(
        spark, folder, root=warehouse.root.path, **make_dimension_tables(spark)
    )

    assert_rows_equal(
        snapshot["mb51"].select("movement_id", "material_id"), [(1, "F1")]
    )
    assert_rows_equal(read_worklist(snapshot), [("F1",)])
    assert_rows_equal(
        quarantined_lines(snapshot), [(1, "mb51.csv", 3, "shape", None, "broken")]
    )
    assert_rows_equal(
        describe_stored_violations(snapshot), [("fk_mb52_locations", "P001|USTK", 1)]
    )
    assert_rows_equal(
        spark.sql("SELECT material FROM zmm001_view"), [("F1 - ",), ("9X - ",)]
    )
    assert (
        warehouse.snapshot(previous.manifest.version)["mb51"].first().material_id
        == "F0"
    )


def test_refresh_appends_history_overwrites_snapshots_and_replaces_placeholders(
    deliver,
):
    balance_template = "P001,F1,W001,,01.2021,,,{},,,"
    first = {
        "mb51.csv": [
            make_movement_line(),
            make_movement_line(),
            make_movement_line(plant="P404"),
        ],
        "mcba.csv": [balance_template.format(1), balance_template.format(2)],
        "mb52.csv": ["P404,W001,F1,1,,,"],
    }
    second = {
        "mb51.csv": [make_movement_line(plant="P404"), make_movement_line("42")],
        "mcba.csv": [balance_template.format(3)],
        "sp99.csv": ["F1,7,,,,P001,2021-01"],
        "mb52.csv": [],
    }
    assert_rows_equal(deliver(1, first)["sp99"].select("quantity"), [(None,)])
    after = deliver(2, second)

    assert_rows_equal(
        after["mb51"].select("movement_id"), [(number,) for number in range(1, 6)]
    )
    assert_rows_equal(after["mcba"].select("stock_quantity"), [(1.0,)])
    assert_rows_equal(
        after.with_lineage("sp99").select("quantity", "origin"), [(7.0, "replaced")]
    )
    assert after["mb52"].isEmpty()
    quarantined = quarantined_lines(after).select("delivery_no", "line_no", "fault")
    assert_rows_equal(quarantined, [(1, 3, "repeated_key"), (2, 2, "key_exists")])
    assert_rows_equal(read_worklist(after, 1), [("F1",)])
    assert_rows_equal(read_worklist(after), [("42",)])
    for violations in (describe_stored_violations(after), check_foreign_keys(after)):
        assert_rows_equal(violations, [("fk_mb51_locations", "P404|W001", 2)])


@pytest.mark.parametrize("job", [refresh, refresh_all_or_nothing])
def test_late_delivery_appends_history_without_overwriting_newer_snapshot(
    warehouse, deliver, job
):
    deliver(2, {"mb52.csv": ["P001,W001,NEW,1,,,"]}, job)
    late = {
        "mb51.csv": [make_movement_line()],
        "mb52.csv": ["P001,W001,OLD,1,,,"],
        "zfi.csv": ["EUR,,,1"],
    }
    deliver(1, late, job)
    after = warehouse.snapshot()
    assert_rows_equal(after["mb52"].select("material_id"), [("NEW",)])
    assert count_table_rows(after, ["mb51", "zfi"]) == {"mb51": 1, "zfi": 1}


def test_repeated_repair_adds_no_rows_but_detects_dimension_changes(
    spark, warehouse, deliver
):
    deliver(
        1, {"mb51.csv": [make_movement_line(), make_movement_line(movement_type="201")]}
    )
    draft = warehouse.draft()
    issue_types = table(spark, "movement_types", "movement_type", ("201",))
    seed_dimension(draft, "movement_types", issue_types)
    assert not any(count_rows(repair_integrity(draft).added).values())
    assert_rows_equal(
        describe_stored_violations(draft), [("fk_mb51_movement_types", "101", 1)]
    )


def test_crashed_refresh_publishes_nothing_and_resumes_from_checkpoint(
    spark, warehouse, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("the cluster went away")

    folder = write_extracts(
        tmp_path / "delivery",
        {"mb51.csv": [make_movement_line(), make_movement_line()]},
    )
    counts_before = count_table_rows(warehouse.snapshot())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(refresh_module, "close_delivery", crash)
        refresh(spark, folder, 1, warehouse.root.path)
    assert count_table_rows(warehouse.snapshot()) == counts_before

    monkeypatch.setattr(refresh_module, "read_extract", crash)
    resumed = refresh(spark, folder, 1, warehouse.root.path)
    assert_rows_equal(
        load_log(resumed).filter("rows_loaded > 0"), [(1, "mb51", 2, 0, 0, 2)]
    )
    assert refresh(spark, folder, 1, warehouse.root.path).manifest == resumed.manifest


def test_file_corrected_after_crash_is_reloaded(warehouse, deliver, tmp_path):
    folder = write_extracts(
        tmp_path / "delivery1", {"mb51.csv": [make_movement_line("WRONG")]}
    )
    load_with_checkpoints(warehouse.draft(), folder, 1)
    assert_rows_equal(
        deliver(1, {"mb51.csv": [make_movement_line()]})["mb51"].select("material_id"),
        [("F1",)],
    )


def test_rejected_delivery_leaves_tables_unchanged_and_can_be_resubmitted(
    warehouse, deliver
):
    before = warehouse.snapshot()
    invalid_files = {
        "mb51.csv": [
            make_movement_line(),
            make_movement_line(plant="P404", movement_type="404"),
            "broken",
        ],
        "zfi.csv": ["EUR,,,1", "eur,,,2"],
    }
    assert deliver(1, invalid_files, refresh_all_or_nothing) == ValidationResult(
        1, 1, 1
    )
    after = warehouse.snapshot()
    assert all(after.folders(name) == before.folders(name) for name in TABLES)
    assert_rows_equal(
        stored_objections(after).select("file_name", "line_no", "fault"),
        [
            ("mb51.csv", 3, "unknown_parent"),
            ("mb51.csv", 4, "shape"),
            ("zfi.csv", 3, "repeated_key"),
        ],
    )

    valid_files = {"mb51.csv": [make_movement_line(movement_type="")], "zfi.csv": []}
    assert deliver(1, valid_files, refresh_all_or_nothing).published
    assert warehouse.snapshot()["mb51"].count() == 1
    assert stored_objections(warehouse.snapshot()).isEmpty()


def test_supplement_replaces_only_placeholders(spark, warehouse, deliver, tmp_path):
    deliver(1, {"mb51.csv": [make_movement_line()]})
    for delivery_no, description in enumerate(["Bolt", "Nut"], start=2):
        files = {MASTER_SUPPLEMENT: [f"f1,{description},G,,,z1,1/1/2020,1/1/2020"]}
        folders = {delivery_no: write_extracts(tmp_path / description, files)}
        master = supplement_master(spark, folders, warehouse.root.path)["zmm001"]
        assert_rows_equal(
            master.select("material_description", "material_type"), [("Bolt", "Z1  ")]
        )


def test_second_concurrent_writer_fails_to_publish(warehouse):
    first = warehouse.draft()
    second = warehouse.draft()
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()


def test_open_views_reflect_updates_from_every_job_type(
    spark, warehouse, deliver, tmp_path
):
    root = warehouse.root.path
    client = spark.newSession()
    open_warehouse(client, root)
    assert_rows_equal(client.sql("SELECT * FROM mb52_view"), [])
    for delivery_no, job in enumerate([refresh, refresh_all_or_nothing], start=1):
        deliver(delivery_no, {"mb52.csv": [f"P001,W001,F{delivery_no},1,,,"]}, job)
        for name in ("mb52", "mb52_view"):
            assert_rows_equal(
                client.sql(f"SELECT material_id FROM {name}"), [(f"F{delivery_no}",)]
            )

    files = {MASTER_SUPPLEMENT: ["F1,Bolt,G,,,z1,1/1/2020,1/1/2020"]}
    supplement_master(spark, {3: write_extracts(tmp_path / "extra", files)}, root)
    assert_rows_equal(
        client.sql("SELECT material FROM zmm001_view"), [("F1 - Bolt",), ("F2 - ",)]
    )
    repair_warehouse(
        spark, root, {"locations": table(spark, "locations", "project", ("Dam",))}
    )
    assert_rows_equal(client.sql("SELECT project FROM locations_view"), [("Dam",)])

    publish_views(tables(client))
    replace_dimension("locations", make_dimension_tables(spark)["locations"], root)
    assert_rows_equal(client.sql("SELECT * FROM locations_view"), [])


def test_open_warehouse_triggers_no_spark_jobs(spark, awkward_dir):
    client = spark.newSession()
    client.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with tasks_run(client) as tasks:
        open_warehouse(client, awkward_dir)
    assert not tasks and client.catalog.tableExists("zmb25_view")


def test_invalid_dimension_is_rejected_before_publishing(spark, warehouse, tmp_path):
    root = warehouse.root.path
    version = warehouse.latest_version()
    plants = zip(["P001", "P001", "P002", None, "P0003"])
    invalid_dims = make_dimension_tables(spark) | {
        "locations": table(spark, "locations", "plant_id", *plants)
    }
    with pytest.raises(DimensionValidationError) as exc_info:
        replace_dimension("locations", invalid_dims["locations"], root)
    assert_rows_equal(
        exc_info.value.offences.select("plant_id", "fault"),
        [("P001", "repeated_key")] * 2 + [(None, "missing"), ("P0003", "too_long")],
    )
    with pytest.raises(DimensionValidationError):
        initial_load(
            spark, write_extracts(tmp_path / "first", {}), root=root, **invalid_dims
        )
    assert warehouse.latest_version() == version


def test_snapshot_guard_rejects_file_with_only_invalid_lines(warehouse, deliver):
    guarded_refresh = partial(refresh, guard_snapshots=True)
    version = warehouse.latest_version()
    crlf_files = {"mb52.csv": ["P001,W001,F1,1,,,\r"]}
    with pytest.raises(UnreadableSnapshotError, match="mb52.csv"):
        deliver(1, crlf_files, guarded_refresh)
    assert warehouse.latest_version() == version
    partially_valid = {
        "mb52.csv": ["P001,W001,F1,1,,,", "broken"],
        "zfi.csv": [],
        "mb51.csv": ["bad"],
    }
    assert deliver(1, partially_valid, guarded_refresh)["mb52"].count() == 1
    assert deliver(2, crlf_files)["mb52"].isEmpty()


def test_current_valuation_prunes_files_of_earlier_months(spark, deliver):
    def make_monthly_extracts(*months):
        return {
            "mcba.csv": [f"P001,F1,W001,,2021-0{n},,,{n},,," for n in months],
            "sp99.csv": [f"F1,1,,10,,P001,2021-0{n}" for n in months[1:]],
        }

    deliver(1, make_monthly_extracts(2, 3))
    current = current_stock_valuation(deliver(2, make_monthly_extracts(1, 4, 5)))
    assert_rows_equal(
        current.select("month_of_stock", "stock_sp_value_euro"), [("2021-05", 50.0)]
    )
    input_files = [
        unquote(file)
        for file in current.inputFiles()
        if re.search("/(mcba|sp99)/", file)
    ]
    assert_rows_equal(
        spark.read.parquet(*input_files).select("month_of_stock"), [("2021-05",)] * 2
    )
