"""Test full delivery sequences against a pure-Python reference model of the warehouse."""

import copy

import pytest

from stockflow.jobs.initial import run_reopen_warehouse
from stockflow.jobs.refresh import run_periodic_refresh, run_refresh_restart
from stockflow.jobs.strict_refresh import run_refresh_all_or_nothing
from stockflow.jobs.view_totals import run_views_follow_loads
from stockflow.plans.views import VIEWS
from stockflow.schema import (
    FACT_TABLES,
    HISTORY_TABLES,
    MATERIAL_CHILD_TABLES,
    SNAPSHOT_TABLES,
    TABLES,
)
from stockflow.sql_specs import spec_sql
from tests.comparing import assert_rows_equal, query


class ReferenceModel:
    """In-memory warehouse that stores each table as a dict from primary key to row."""

    def __init__(self, data_dir):
        self.tables = {}
        for name, spec in TABLES.items():
            sql = (
                spec_sql("first_categories")
                if name == "monos_categories"
                else f"FROM {name}"
            )
            self.tables[name] = {
                tuple(r[c] for c in spec.key): r for r in query(data_dir, sql)
            }

    def load(self, name, lines):
        if name in SNAPSHOT_TABLES:
            self.tables[name] = {}
        rows = self.tables[name]
        seen_keys = set()
        loaded_count = 0
        for line in (line for line in lines if not line["fault"]):
            key = tuple(line["key"])
            can_upsert = key not in rows or (
                name == "sp99"
                and all(rows[key].get(c) is None for c in TABLES[name].placeholder)
            )
            if can_upsert and key not in seen_keys:
                rows[key] = line["v"]
                loaded_count += 1
            seen_keys.add(key)
        return loaded_count, len(lines) - loaded_count

    def apply(self, files):
        tables = self.tables
        load_counts = {name: self.load(name, lines) for name, lines in files.items()}
        sizes_before_repair = self.sizes()
        material_rows = (
            row
            for name in [*MATERIAL_CHILD_TABLES, "zmm001"]
            for row in tables[name].values()
        )
        material_keys = {(row["material_id"],) for row in material_rows} - {(None,)}
        required_keys = dict.fromkeys(
            ["zmm001", "picps", "monos_categories"], material_keys
        ) | {
            "sp99": {
                (plant, material, month) for plant, material, _, month in tables["mcba"]
            },
            "zmrp": {key[1:] for key in tables["mb52"]},
        }
        for name, keys in required_keys.items():
            for key in keys:
                tables[name].setdefault(
                    key, dict(zip(TABLES[name].key, key, strict=True))
                )
        return [
            (
                name,
                *load_counts.get(name, (0, 0)),
                size - sizes_before_repair[name],
                size,
            )
            for name, size in self.sizes().items()
        ]

    def sizes(self):
        return {name: len(rows) for name, rows in self.tables.items()}

    def is_unknown(self, name, row):
        valid_types = {*self.tables["movement_types"], (None,)}
        has_unknown_type = name == "mb51" and (row["movement_type"],) not in valid_types
        location = row["plant_id"], row["warehouse_id"]
        return has_unknown_type or location not in self.tables["locations"]


def deliveries(data_dir):
    """Return the refreshed tables' lines with their validation results, by delivery and table."""
    table_by_file = {
        f"{name}.csv": name for name in [*HISTORY_TABLES, *SNAPSHOT_TABLES]
    }
    by_delivery = {}
    files_sql = (
        "SELECT DISTINCT delivery_no, file_name FROM extract_lines ORDER BY delivery_no"
    )
    for file in query(data_dir, files_sql):
        files = by_delivery.setdefault(file["delivery_no"], {})
        if file["file_name"] in table_by_file:
            files[table_by_file[file["file_name"]]] = []
    for line in query(data_dir, f"FROM ({spec_sql('judged_lines')}) ORDER BY line_no"):
        if line["file_name"] in table_by_file:
            by_delivery[line["delivery_no"]][table_by_file[line["file_name"]]].append(
                line
            )
    return by_delivery


def test_periodic_refresh(spark, data_dir):
    model = ReferenceModel(data_dir)
    expected = [
        (delivery_no, *entry)
        for delivery_no, files in deliveries(data_dir).items()
        for entry in model.apply(files)
    ]
    assert_rows_equal(run_periodic_refresh(spark, data_dir), expected)


def test_refresh_restart(spark, awkward_dir):
    model = ReferenceModel(awkward_dir)
    for files in deliveries(awkward_dir).values():
        sizes_before = model.sizes()
        model.apply(files)
    stages = {
        "stopped": sizes_before,
        "resumed": model.sizes(),
        "replayed": model.sizes(),
    }
    expected = [
        (stage, *size) for stage, sizes in stages.items() for size in sizes.items()
    ]
    assert_rows_equal(run_refresh_restart(spark, awkward_dir), expected)


def test_refresh_all_or_nothing(spark, data_dir):
    model, expected = ReferenceModel(data_dir), []
    for delivery_no, files in deliveries(data_dir).items():
        lines = [
            (name, line) for name, file_lines in files.items() for line in file_lines
        ]
        invalid_count = sum(bool(line["fault"]) for _, line in lines)
        valid_rows = [(name, line["v"]) for name, line in lines if not line["fault"]]
        orphan_count = sum(
            model.is_unknown(name, row)
            for name, row in valid_rows
            if name in FACT_TABLES
        )
        staged = copy.deepcopy(model)
        conflict_count = (
            sum(rejected for _, _, rejected, _, _ in staged.apply(files))
            - invalid_count
        )
        published = not (invalid_count or conflict_count or orphan_count)
        model = staged if published else model
        sizes = [model.sizes()[name] for name in ("mb51", "mb52")]
        expected.append(
            (
                delivery_no,
                invalid_count,
                conflict_count,
                orphan_count,
                published,
                *sizes,
            )
        )
    assert_rows_equal(run_refresh_all_or_nothing(spark, data_dir), expected)


def test_new_session_sees_tables_and_views_from_initial_load(spark, awkward_dir):
    catalog_rows = run_reopen_warehouse(spark, awkward_dir).collect()
    load_summary = query(awkward_dir, spec_sql("initial_load"))
    sizes = {row["table_name"]: row["rows_final"] for row in load_summary}
    assert_rows_equal(
        [row[:-1] for row in catalog_rows if row.object_kind == "table"],
        [
            (
                name,
                "table",
                field.name,
                position,
                field.data_type.simpleString(),
                sizes[name],
            )
            for name, spec in TABLES.items()
            for position, field in enumerate(spec.fields, start=1)
        ],
    )
    assert {
        row.object_name for row in catalog_rows if row.object_kind == "view"
    } == set(VIEWS)
    valuations = query(awkward_dir, spec_sql("extracts_to_stock_valuation"))
    for row in (row for row in catalog_rows if row.object_name == "mcba_current_view"):
        assert row[-2:] == (
            len(valuations),
            sum(record[row.column_name] is None for record in valuations),
        )


def test_views_reflect_tables_at_every_load_stage(spark, awkward_dir):
    view_totals = {
        row[:3]: row for row in run_views_follow_loads(spark, awkward_dir).collect()
    }
    assert all(view_totals["empty", None, view][3:] == (0, 0.0) for view in VIEWS)
    coverage = query(awkward_dir, spec_sql("reservation_coverage"))
    leftover_total = sum(abs(row["leftover_stock"] or 0) for row in coverage)
    assert view_totals["loaded", None, "zmb25_view"].control_total == pytest.approx(
        leftover_total
    )

    def assert_row_counts(stage, delivery_no=None):
        for name in [*FACT_TABLES, "zmm001"]:
            assert (
                view_totals[stage, delivery_no, f"{name}_view"].row_count
                == model.sizes()[name]
            )

    model = ReferenceModel(awkward_dir)
    assert_row_counts("loaded")
    model.apply({})
    assert_row_counts("repaired")
    for delivery_no, files in deliveries(awkward_dir).items():
        model.apply(files)
        assert_row_counts("refreshed", delivery_no)
    supplemented_total = view_totals["supplemented", None, "zmm001_view"].control_total
    assert (
        supplemented_total
        > view_totals["refreshed", delivery_no, "zmm001_view"].control_total
    )
