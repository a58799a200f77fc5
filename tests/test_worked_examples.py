"""Small hand-computed test cases, so that no report is verified only against its SQL spec."""

from stockflow.plans import (
    consumption,
    controlling,
    master_data,
    movements,
    reconciliation,
    sourcing,
    stock,
    supply,
    valuation,
)
from stockflow.schema import LOCATION_KEY, STOCK_KEY
from tests.building import day, tables
from tests.comparing import assert_rows_equal

# P001-P003 are in the same country and use EUR; P004 uses PLN at an exchange rate of 0.5.
LOCATION_TABLES = {
    "locations": (
        "plant_id currency country_code",
        *((f"P00{n}", "EUR", "PT") for n in (1, 2, 3)),
        ("P004", "PLN", "PL"),
    ),
    "zfi": ("from_currency exchange_rate", ("EUR", 1.0), ("PLN", 0.5)),
}
JANUARY = day("2020-01-20")
FEBRUARY = day("2020-02-03")


def test_transfer_plan_fills_largest_shortage_first_within_same_country(spark):
    inputs = tables(
        spark,
        mb52=(
            "plant_id material_id unrestricted",
            ("P001", "A", 9.0),
            ("P004", "A", 99.0),
        ),
        zmb25=(
            "plant_id material_id remaining_quantity",
            ("P001", "A", 1.0),
            ("P002", "A", 4.0),
            ("P003", "A", 5.0),
        ),
        **LOCATION_TABLES,
    )
    transfers_df = supply.transfer_plan(inputs).select(
        "from_plant_id", "to_plant_id", "quantity"
    )
    assert_rows_equal(transfers_df, [("P001", "P003", 5.0), ("P001", "P002", 3.0)])


def test_substitutes_are_ranked_by_surplus_stock(spark):
    inputs = tables(
        spark,
        mb52=(
            "material_id unrestricted",
            ("B", 9.0),
            ("C", 6.0),
            ("D", 2.0),
            ("E", 2.0),
        ),
        zmb25=("material_id remaining_quantity", ("A", 5.0), ("B", 6.0)),
        picps=("material_id pic_number", *((material, "G") for material in "ABCDE")),
    )
    assert_rows_equal(
        supply.substitute_suggestions(inputs).drop(*STOCK_KEY),
        [(1, "C", 5.0, 6.0, 5.0), (2, "B", 5.0, 3.0, 3.0), (3, "D", 5.0, 2.0, 2.0)],
    )


def test_abc_class_uses_cumulative_share_of_higher_ranked_materials(spark):
    values = {"A": 70.0, "B": 10.0, "C": 10.0, "D": 5.0, "E": 5.0, "F": 0.0}
    rows = ((material, "2020-01", value) for material, value in values.items())
    inputs = tables(
        spark,
        mcba=("material_id month_of_stock issued_value", *rows),
        **LOCATION_TABLES,
    )
    assert_rows_equal(
        valuation.abc_classes(inputs).drop("issued_value_euro", "value_rank"),
        zip("ABCDE", [0.7, 0.8, 0.9, 0.95, 1.0], "AABBC", strict=True),
    )


def test_rollup_total_counts_distinct_materials_across_plants(spark):
    balances = (
        "plant_id material_id month_of_stock stock_quantity stock_value",
        ("P001", "A", "2020-01", 1.0, 10.0),
        ("P004", "A", "2020-01", 1.0, 10.0),
        ("P404", "B", "2020-01", 0.0, 10.0),
    )
    rollup_df = valuation.stock_value_rollup(
        tables(spark, mcba=balances, **LOCATION_TABLES)
    )
    columns = ["plant_id", "stock_value_euro", "unrated_rows", "materials_in_stock"]
    assert_rows_equal(
        rollup_df.filter("level_name IN ('total', 'plant')").select(columns),
        [
            (None, 15.0, 1, 1),
            ("P001", 10.0, 0, 1),
            ("P004", 5.0, 0, 1),
            ("P404", 0.0, 1, 0),
        ],
    )


def test_value_bridge_reports_stock_as_ended_in_missing_plant_month(spark):
    plant_months = [("P001", "2019-12"), ("P002", "2020-01"), ("P001", "2020-02")]
    rows = ((*plant_month, 1.0, 100.0) for plant_month in plant_months)
    balances = ("plant_id month_of_stock stock_quantity stock_value", *rows)
    bridge_df = valuation.stock_value_bridge(
        tables(spark, mcba=balances, **LOCATION_TABLES)
    )
    assert_rows_equal(
        bridge_df.drop("volume_euro", "price_euro"),
        [
            ("P001", "2019-12", 0.0, 100.0, 0.0, 100.0),
            ("P001", "2020-01", 100.0, 0.0, -100.0, 0.0),
            ("P001", "2020-02", 0.0, 100.0, 0.0, 100.0),
            ("P002", "2020-01", 0.0, 100.0, 0.0, 100.0),
            ("P002", "2020-02", 100.0, 0.0, -100.0, 0.0),
        ],
    )


def test_reversal_matches_latest_preceding_offsetting_posting(spark):
    postings = (
        "movement_id material_id movement_type quantity movement_value entry_date",
        (1, "A", "101", 2.0, 8.0, JANUARY),
        (2, "A", "101", 2.0, 8.0, JANUARY),
        (3, "A", "102", -2.0, -8.0, FEBRUARY),
        (4, "A", "101", 2.0, 8.0, FEBRUARY),
        (5, "A", "102", -2.0, -9.0, FEBRUARY),
    )
    matched_df = movements.match_reversals(tables(spark, mb51=postings))
    assert_rows_equal(matched_df, [(3, 2, 14), (5, None, None)])


def test_dead_stock_is_idle_over_a_year_and_not_reserved_locally(spark):
    inputs = tables(
        spark,
        mb52=(
            "material_id unrestricted",
            ("dead", 4.0),
            ("young", 1.0),
            ("reserved", 1.0),
        ),
        mb51=(
            "material_id movement_type entry_date",
            ("dead", "101", day("2019-12-31")),
            ("young", "101", day("2020-01-01")),
        ),
        zmb25=(
            "plant_id material_id remaining_quantity",
            ("P001", "reserved", 1.0),
            ("P002", "dead", 3.0),
        ),
        sp99=(
            "material_id month_of_stock quantity total_euro_value",
            ("dead", "2020-01", 2.0, 5.0),
            ("dead", "2020-02", 0.0, 9.0),
        ),
    )
    dead_stock_df = stock.dead_stock(inputs).drop(*LOCATION_KEY, "last_movement")
    assert_rows_equal(dead_stock_df, [("dead", 4.0, 366, 10.0, 3.0)])


MONTHLY_STOCK_SERIES = (
    "material_id month_of_stock stock_quantity issued_quantity",
    ("A", "2019-12", 0.0, None),
    ("A", "2020-01", -2.0, 10.0),
    ("A", "2020-05", 0.0, 20.0),
    ("A", "2020-06", 6.0, 0.0),
)


def test_missing_month_ends_stockout_without_recovery(spark):
    stockouts_df = consumption.stockout_spells(tables(spark, mcba=MONTHLY_STOCK_SERIES))
    expected = [("2019-12", "2020-01", 2, False), ("2020-05", "2020-05", 1, True)]
    assert_rows_equal(stockouts_df.drop(*STOCK_KEY, "mrp_priority"), expected)


def test_turnover_averages_over_observed_months(spark):
    turnover_df = consumption.inventory_turnover(
        tables(spark, mcba=MONTHLY_STOCK_SERIES)
    )
    assert_rows_equal(turnover_df, [("P001", "A", 30.0, 1.0, 6.0, 30.0, 0.8)])


def test_demand_sizes_and_intervals_are_smoothed_separately(spark):
    rates_df = consumption.intermittent_demand_rate(
        tables(spark, mcba=MONTHLY_STOCK_SERIES)
    )
    assert_rows_equal(rates_df.drop(*STOCK_KEY), [(2, 11.0, 2.2, 5.0)])


def test_minority_unit_in_group_is_flagged_as_mismatch(spark):
    inputs = tables(
        spark,
        zmm001=("material_id unit", ("A", "M"), ("B", "M"), ("C", "KG"), ("D", None)),
        picps=("material_id pic_number", *((material, "G") for material in "ABCD")),
    )
    result_df = master_data.mismatched_group_units(inputs).select(
        "material_id", "unit", "group_unit"
    )
    assert_rows_equal(result_df, [("C", "KG", "M")])


def test_movements_and_snapshot_are_reconciled_with_history(spark):
    quantities = [("agrees", 3.0), ("differs", -1.0), ("unbooked", 2.0)]
    inputs = tables(
        spark,
        mcba=(
            "material_id month_of_stock received_quantity stock_quantity",
            *(
                (material, "2020-01", 3.0, 3.0)
                for material in ("agrees", "differs", "booked")
            ),
        ),
        mb51=(
            "material_id quantity entry_date",
            *((*row, JANUARY) for row in quantities),
            ("agrees", 7.0, FEBRUARY),
        ),
        mb52=("material_id unrestricted", *quantities),
    )
    discrepancies_df = reconciliation.reconcile_movements_with_history(inputs)
    assert_rows_equal(
        discrepancies_df.drop(*LOCATION_KEY, "month_of_stock"),
        [
            ("differs", 0.0, 1.0, 3.0, 0.0, "differs"),
            ("unbooked", 2.0, 0.0, 0.0, 0.0, "no_history"),
            ("booked", 0.0, 0.0, 3.0, 0.0, "no_movements"),
        ],
    )
    assert_rows_equal(
        reconciliation.reconcile_stock_snapshot(inputs).drop(*LOCATION_KEY),
        [
            ("differs", -1.0, 3.0, "differs"),
            ("unbooked", 2.0, 0.0, "no_history"),
            ("booked", 0.0, 3.0, "no_snapshot"),
        ],
    )


def test_placeholder_valuation_is_treated_as_missing(spark):
    inputs = tables(
        spark,
        mcba=(
            "material_id month_of_stock stock_quantity stock_value",
            *((material, "2020-01", 2.0, 10.0) for material in "ABC"),
        ),
        sp99=(
            "material_id month_of_stock quantity total_euro_value",
            ("A", "2020-01", 2.0, 12.0),
            ("B", "2020-01", 4.0, 12.0),
            ("C", "2020-01", None, None),
            ("D", "2020-01", 1.0, 1.0),
        ),
        **LOCATION_TABLES,
    )
    expected = [("P001", "2020-01", 2, 1, 1, 1, 20.0, 18.0)]
    assert_rows_equal(reconciliation.reconcile_plant_valuation(inputs), expected)


def test_issues_are_charged_to_cost_object_of_first_reservation_line(spark):
    inputs = tables(
        spark,
        movement_types=(
            "movement_type is_used_in_reservations",
            ("261", True),
            ("262", True),
        ),
        mb51=(
            "reservation_id material_id movement_type movement_value",
            ("7", "A", "261", -10.0),
            ("7", "A", "262", 4.0),
            (None, "A", "261", -1.0),
            ("7", "A", "101", 99.0),
        ),
        zmb25=(
            "reservation_id reservation_item_id material_id maintenance_order "
            "destination_cost_centre remaining_quantity",
            ("7", 1, "A", None, "C1", 0.0),
            ("7", 2, "A", "O1", "C1", 3.0),
            ("7", 3, "B", "O1", None, 1.0),
        ),
        sp99=(
            "material_id month_of_stock quantity total_euro_value",
            ("A", "2020-01", 2.0, 5.0),
        ),
        **LOCATION_TABLES,
    )
    assert_rows_equal(
        controlling.charge_material_costs(inputs).drop("plant_id"),
        [
            ("cost_centre", "C1", 2, 0, 6.0, 0.0, 0),
            ("order", "O1", 0, 2, 0.0, 7.5, 1),
            ("unassigned", None, 1, 0, 1.0, 0.0, 0),
        ],
    )


POSTINGS = (
    "movement_id plant_id material_id movement_type quantity movement_value entry_date",
    (1, "P001", "A", "301", -2.0, -8.0, JANUARY),
    (2, "P002", "A", "301", -2.0, -8.0, JANUARY),
    (5, "P003", "A", "301", 2.0, 8.0, FEBRUARY),
    (9, "P004", "A", "301", 2.0, 20.0, JANUARY),
)


def test_out_of_order_movement_is_counted_as_late(spark):
    delays_df = controlling.month_close_delays(
        tables(spark, mb51=POSTINGS, **LOCATION_TABLES)
    )
    assert_rows_equal(
        delays_df.filter("late_movements > 0"),
        [("P004", "2020-01", 1, 1, 14, 1, 10.0, 3)],
    )


def test_same_day_dispatches_and_receipts_are_matched_in_order(spark):
    routes_df = sourcing.internal_supply_routes(
        tables(spark, mb51=POSTINGS, **LOCATION_TABLES)
    )
    assert_rows_equal(
        routes_df.select(
            "status", "from_plant_id", "to_plant_id", "sent_euro", "received_euro"
        ),
        [
            ("paired", "P001", "P004", 8.0, 10.0),
            ("not_received", "P002", None, 8.0, None),
            ("not_sent", None, "P003", None, 8.0),
        ],
    )


def test_purchase_is_avoidable_only_with_idle_stock_elsewhere_in_country(spark):
    balances = [
        ("P001", "A", 50.0, 0.0),
        ("P004", "A", 50.0, 0.0),
        ("P003", "A", 50.0, None),
    ]
    balances += [("P002", "A", 1.0, 0.0), ("P003", "B", 3.0, 0.0)]
    inputs = tables(
        spark,
        mb51=(
            "movement_id material_id movement_type quantity movement_value requisition_date",
            (1, "A", "101", 10.0, 50.0, FEBRUARY),
            (2, "A", "101", 10.0, 50.0, JANUARY),
        ),
        mcba=(
            "plant_id material_id stock_quantity issued_quantity received_quantity month_of_stock",
            *((*row, 0.0, "2020-01") for row in balances),
        ),
        picps=("material_id pic_number", ("A", "G"), ("B", "G")),
        **LOCATION_TABLES,
    )
    expected = [(1, "2020-01", 4.0, "P003", "W001", "B", 4.0, 20.0)]
    assert_rows_equal(sourcing.avoidable_purchases(inputs), expected)
