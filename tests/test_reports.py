"""Hand-computed test cases for report calculations that are error-prone in both PySpark and SQL."""

import pytest

from stockflow.operators.frames import create_local_df
from stockflow.plans.costing import stock_write_downs
from stockflow.plans.extract_quality import compare_deliveries
from stockflow.plans.purchasing import purchase_price_gaps, reorder_points
from stockflow.plans.stock import stock_at_date
from stockflow.plans.valuation import stock_value_bridge
from stockflow.schema import ARCHIVE_SCHEMA, ARCHIVE_TABLE, LOCATION_KEY, STOCK_KEY
from tests.building import day, tables
from tests.comparing import assert_rows_equal

# P001 uses EUR; P002 uses PLN at an exchange rate of 0.5.
EXCHANGE_RATE_TABLES = {
    "locations": ("plant_id currency", ("P001", "EUR"), ("P002", "PLN")),
    "zfi": ("from_currency exchange_rate", ("EUR", 1.0), ("PLN", 0.5)),
}


def test_value_bridge_separates_volume_price_and_assortment_effects(spark):
    balances = (
        "material_id month_of_stock stock_quantity stock_value",
        ("stays", "2019-12", 10.0, 100.0),
        ("stays", "2020-01", 12.0, 132.0),
        ("ends", "2019-12", 1.0, 7.0),
        ("starts", "2020-01", 1.0, 5.0),
    )
    assert_rows_equal(
        stock_value_bridge(tables(spark, mcba=balances, **EXCHANGE_RATE_TABLES)).drop(
            "plant_id"
        ),
        [
            ("2019-12", 0.0, 107.0, 0.0, 0.0, 0.0, 107.0),
            ("2020-01", 107.0, 5.0, -7.0, 20.0, 12.0, 137.0),
        ],
    )


def test_aged_stock_is_written_down_despite_recent_receipt(spark):
    inputs = tables(
        spark,
        mb52=("material_id unrestricted", ("old", 5.0), ("young", 1.0)),
        mb51=(
            "movement_id material_id entry_date quantity movement_value",
            (1, "old", day("2019-06-01"), 10.0, 100.0),
            (2, "old", day("2020-12-01"), 1.0, 20.0),
            (3, "young", day("2018-01-01"), 9.0, 9.0),
            (4, "young", day("2020-12-01"), 1.0, 1.0),
        ),
        **EXCHANGE_RATE_TABLES,
    )
    assert_rows_equal(
        stock_write_downs(inputs).drop(*LOCATION_KEY),
        [("old", day("2019-06-01"), 4.0, 60.0, 20.0)],
    )


def test_stock_at_date_rolls_back_only_later_movements(spark):
    inputs = tables(
        spark,
        mb52=("material_id unrestricted blocked in_transit", ("A", 5.0, 1.0, 99.0)),
        mb51=(
            "material_id entry_date quantity",
            ("A", day("2020-03-31"), 50.0),
            ("A", day("2020-04-01"), 2.0),
            ("used up", day("2020-05-01"), -3.0),
        ),
    )
    as_of_df = stock_at_date(inputs, day("2020-03-31")).select(
        "material_id", "stock_then"
    )
    assert_rows_equal(as_of_df, [("A", 4.0), ("used up", 3.0)])


def test_only_variable_demand_needs_safety_stock_with_constant_lead_time(spark):
    inputs = tables(
        spark,
        mcba=(
            "material_id month_of_stock issued_quantity",
            ("even", "2020-11", 6.0),
            ("even", "2020-12", 6.0),
            ("uneven", "2020-12", 12.0),
        ),
        mb52=("material_id unrestricted in_transit", ("even", 4.0, 1.0)),
        zmb25=("material_id remaining_quantity", ("even", 3.0)),
        mb51=(
            "material_id movement_type requisition_date entry_date",
            ("even", "101", day("2020-04-01"), day("2020-05-01")),
        ),
    )
    even, uneven = (
        reorder_points(inputs).orderBy("material_id").drop(*STOCK_KEY).collect()
    )
    assert tuple(even) == (6.0, 30.0, 0.0, 6.0, 2.0, 4.0)
    assert tuple(uneven) == pytest.approx(
        (6.0, 30.0, 9.869, 15.869, 0.0, 15.869), abs=0.001
    )


def test_purchase_prices_are_compared_in_euros_within_a_year(spark):
    receipts = (
        "plant_id material_id movement_type entry_date quantity movement_value",
        ("P001", "A", "101", day("2020-02-01"), 4.0, 40.0),
        ("P002", "A", "101", day("2020-09-01"), 1.0, 16.0),
        ("P002", "A", "101", day("2019-09-01"), 1.0, 2.0),
    )
    assert_rows_equal(
        purchase_price_gaps(tables(spark, mb51=receipts, **EXCHANGE_RATE_TABLES)),
        [("A", 2020, "P001", 4.0, 10.0, "P002", 8.0, 8.0)],
    )


def test_compare_deliveries_detects_resent_and_truncated_files(spark):
    deliveries = {1: ["header", "a", "b"], 2: ["header", "b", "a"], 4: ["header"]}
    lines = [
        (delivery_no, "mb52.csv", line_no, text)
        for delivery_no, file_lines in deliveries.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    archive = {ARCHIVE_TABLE: create_local_df(spark, lines, ARCHIVE_SCHEMA)}
    assert_rows_equal(
        compare_deliveries(archive).drop("file_name"),
        [(1, 2, 0, None, None), (2, 2, 2, 1, 1.0), (4, 0, 0, 2, 0.0)],
    )
