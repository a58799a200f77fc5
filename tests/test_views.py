"""Hand-computed test cases for the views, to catch mistakes shared by the code and its SQL spec."""

from stockflow.plans import views
from stockflow.plans.integrity import audit_tables
from stockflow.sources.warehouse import open_tables
from stockflow.sql_specs import spec_sql
from tests.building import day, tables
from tests.comparing import assert_matches_spec, assert_rows_equal, query


def test_reservations_consume_own_and_pooled_stock_in_due_date_order(spark):
    def march(day_of_month):
        return day(f"2021-03-{day_of_month:02d}")

    columns = (
        "reservation_id material_id remaining_quantity is_deleted is_final_issue "
        "delivery_date required_date"
    )
    inputs = tables(
        spark,
        mb52=("material_id unrestricted blocked", ("A", 10.0, 99.0), ("B", 5.0, None)),
        picps=("material_id pic_number", ("A", "G1"), ("B", "G1")),
        zmb25=(
            columns,
            ("R1", "A", 4.0, False, False, march(10), march(5)),
            ("R2", "A", 9.0, True, False, march(11), march(11)),
            ("R3", "B", 6.0, False, False, None, march(12)),
            ("R4", "A", 5.0, False, False, march(13), march(13)),
            ("R5", "A", 3.0, None, None, march(13), march(13)),
            ("R6", "C", 2.0, False, False, march(14), march(14)),
            ("R7", "C", None, False, False, None, None),
            ("R8", "B", -1.0, False, False, march(15), march(15)),
            ("R9", "B", 7.0, False, True, march(16), march(16)),
        ),
    )
    assert_rows_equal(
        views.reservation_coverage(inputs).select(
            "reservation_id",
            "corrected_remaining_quantity",
            "leftover_stock",
            "leftover_similar_stock",
        ),
        [
            ("R1", 4.0, 6.0, 11.0),
            ("R2", 0.0, 6.0, 11.0),
            ("R3", 6.0, -1.0, 5.0),
            ("R4", 5.0, 1.0, 0.0),
            ("R5", 3.0, -2.0, -3.0),
            ("R6", 2.0, -2.0, -2.0),
            ("R7", None, None, None),
            ("R8", 0.0, -1.0, -3.0),
            ("R9", 0.0, -1.0, -3.0),
        ],
    )


def test_last_movement_excludes_bookkeeping_ignores_plant_and_has_no_lower_bound(spark):
    inputs = tables(
        spark,
        mb52=("material_id", ("booked",), ("ancient",), ("elsewhere",)),
        mb51=(
            "plant_id material_id movement_type entry_date",
            ("P001", "booked", "561", day("2020-01-01")),
            ("P001", "booked", None, day("2020-01-01")),
            ("P001", "ancient", "101", day("2016-05-02")),
            ("P002", "elsewhere", "201", day("2020-06-01")),
        ),
    )
    assert dict(
        views.stock_position(inputs).select("material_id", "last_movement").collect()
    ) == {
        "booked": day("2018-01-01"),
        "ancient": day("2016-05-02"),
        "elsewhere": day("2020-06-01"),
    }


def test_stock_is_valued_by_exchange_rate_and_by_plant_price(spark):
    inputs = tables(
        spark,
        locations=("currency", ("PLN",)),
        zfi=("from_currency exchange_rate", ("PLN", 0.25)),
        mcba=(
            "warehouse_id material_id month_of_stock stock_quantity stock_value",
            ("W001", "priced", "2020-12", 4.0, 100.0),
            ("W001", "no divisor", "2020-12", 4.0, 100.0),
            ("W999", "unknown", "2020-12", 4.0, 100.0),
            ("W001", "ended", "2020-11", 4.0, 100.0),
        ),
        sp99=(
            "material_id month_of_stock quantity total_euro_value",
            ("priced", "2020-12", 10.0, 50.0),
            ("no divisor", "2020-12", 0.0, 50.0),
        ),
    )
    valuation_df = views.current_stock_valuation(inputs)
    assert_rows_equal(
        valuation_df.select("material_id", "stock_value_euro", "stock_sp_value_euro"),
        [("priced", 25.0, 20.0), ("no divisor", 25.0, None), ("unknown", None, None)],
    )


def test_valuation_does_not_fall_back_when_latest_month_has_no_stock(spark):
    columns = "material_id month_of_stock stock_quantity"
    balances = (columns, ("A", "2020-11", 3.0), ("A", "2020-12", 0.0))
    assert views.current_stock_valuation(tables(spark, mcba=balances)).isEmpty()


def test_shared_warehouse_code_fans_out_except_for_default_code(spark):
    locations = [
        (plant, code) for plant in ("P001", "P002") for code in ("W001", "USTK")
    ]
    inputs = tables(
        spark,
        locations=("plant_id warehouse_id", *locations),
        zmrp=("warehouse_id material_id", ("W001", "A"), ("USTK", "A")),
    )
    location_ids_df = views.planning_priorities(inputs).select("location_id")
    assert_rows_equal(location_ids_df, [("P001W001",), ("P002W001",), ("USTK",)])


def test_labels_keep_separator_when_name_is_missing(spark):
    inputs = tables(spark, zmm001=("material_id material_group", ("F77", "0000000")))
    labels_df = views.material_catalog(inputs).select("material", "material_group")
    assert_rows_equal(labels_df, [("F77 - ", "0000000 - ")])


def test_published_views_replace_existing_views_and_are_queryable(
    spark, empty_dir, awkward_dir
):
    views.run_publish_views(spark, empty_dir)
    expected = []
    for name, view in views.VIEWS.items():
        rows = query(awkward_dir, spec_sql(getattr(view, "func", view).__name__))
        expected.append((name, len(rows), ",".join(sorted(rows[0]))))
    assert_rows_equal(views.run_publish_views(spark, awkward_dir), expected)


def test_deferred_coverage_matches_spec_when_splitting_oversized_pools(
    spark, awkward_dir, limit_task_rows
):
    limit_task_rows(4)
    coverage_df = views.reservation_coverage(
        open_tables(spark, awkward_dir), deferred=True
    )
    assert_matches_spec(coverage_df, "reservation_coverage", awkward_dir)


def test_audit_reports_violations_of_load_constraints(spark):
    inputs = tables(
        spark,
        mcba=(
            "material_id month_of_stock stock_value",
            ("A", "2020-01", 1.0),
            ("A", "2020-01", float("inf")),
            ("A" * 21, "01.2020", float("nan")),
            (None, "2020-02", None),
        ),
    )
    assert_rows_equal(
        audit_tables({"mcba": inputs["mcba"]}).filter("violations > 0"),
        [
            ("mcba", "material_id", "missing", 1),
            ("mcba", "material_id", "too_long", 1),
            ("mcba", "month_of_stock", "bad_value", 1),
            ("mcba", "stock_value", "bad_value", 2),
            ("mcba", None, "repeated_key", 1),
        ],
    )
