"""Invariants that must hold for any input tables, checked against the edge-case dataset."""

import pytest

from stockflow.jobs.loading import append_load
from stockflow.jobs.repair import (
    complete_scratch_warehouse,
    repair_integrity,
    read_violations,
)
from stockflow.plans import views
from stockflow.plans.integrity import check_foreign_keys, describe_violations
from stockflow.schema import MONTHLY_TABLES, TABLES, file_of
from stockflow.sources.archive import Archive
from stockflow.sources.warehouse import open_tables, create_scratch_warehouse
from tests.comparing import assert_matches_spec, assert_rows_equal


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    return open_tables(spark, awkward_dir)


@pytest.fixture(scope="module")
def repaired(stored):
    draft = complete_scratch_warehouse(stored).draft()
    repair_integrity(draft)
    return draft.publish()


@pytest.mark.parametrize(
    "view", [views.stock_position, views.reservation_coverage, views.stock_history]
)
def test_placeholders_do_not_change_view_results(repaired, awkward_dir, view):
    assert_matches_spec(view(repaired), view.__name__, awkward_dir)


def test_foreign_key_check_matches_violations_recorded_by_repair(repaired):
    recorded = describe_violations(read_violations(repaired)).collect()
    assert recorded
    assert_rows_equal(check_foreign_keys(repaired), recorded)
    assert views.missing_materials(repaired).dropna().isEmpty()


@pytest.mark.parametrize("table", ["mcba", "sp99"])
def test_append_load_is_idempotent(stored, table):
    draft = create_scratch_warehouse(stored).draft()
    parsed_lines = Archive.beside(stored).parsed(file_of(table))
    append_load(draft, table, parsed_lines)
    rows_after_first_load = draft[table].collect()
    append_load(draft, table, parsed_lines)
    assert len(rows_after_first_load) > stored[table].count()
    assert_rows_equal(draft[table], rows_after_first_load)


@pytest.mark.parametrize("table", ["mb51", "mcba"])
def test_history_files_are_sorted_by_date(spark, stored, table):
    parsed_lines = Archive.beside(stored).first().parsed(file_of(table))
    load_result = append_load(
        create_scratch_warehouse(stored).draft(), table, parsed_lines
    )
    file_dfs = map(
        spark.read.parquet, spark.read.parquet(*load_result.loaded).inputFiles()
    )
    dates_per_file = sorted(
        df.select(TABLES[table].period).dropna().collect() for df in file_dfs
    )
    if table in MONTHLY_TABLES:
        [latest_month] = set(dates_per_file.pop())
        assert all(max(dates) < latest_month for dates in dates_per_file)
    assert dates_per_file and all(
        len(set(dates)) > 1 and dates == sorted(dates) for dates in dates_per_file
    )
