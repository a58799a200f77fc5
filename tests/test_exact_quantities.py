"""Test that stock allocation is independent of group size for quantities that doubles cannot represent exactly."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from stockflow.functions import exact
from stockflow.operators.frames import create_local_df
from stockflow.plans import demand, supply, views
from stockflow.session import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING, run_in_parallel
from stockflow.sources.warehouse import open_tables
from tests.building import write_tables

TASK_ROW_LIMITS = [2, 25, DEFAULT_TASK_ROWS]
REPORTS = [
    supply.release_complete_orders,
    supply.allocate_whole_lines,
    demand.material_shortages,
    demand.maintenance_order_readiness,
    demand.coverage_by_priority,
    views.reservation_coverage,
    views.VIEWS["zmb25_view"],
]


def generate_allocation_cases():
    """Yield (stock, line quantities) per material; many cases use up the stock exactly."""
    yield from [(0.4, [0.1] * 4), (0.7, [0.1, 0.1, 0.1, 0.4]), (1.0, [0.9, 0.1])]
    yield from [(1.0, [0.9, 0.5, 0.1]), (0.3, [1e300, 0.1, 0.2]), (0.0, [1e-300])]
    rng = random.Random(3)
    for num_lines in (3, 5, 8, 40):
        hundredths = [rng.choice([1, 7, 10, 10, 30, 70]) for _ in range(num_lines)]
        yield sum(hundredths[: 2 * num_lines // 3]) / 100, [
            value / 100 for value in hundredths
        ]


STOCK_BY_MATERIAL = {
    f"M{case_idx}": stock
    for case_idx, (stock, _) in enumerate(generate_allocation_cases())
}
RESERVATION_LINES = [
    (f"{case_idx}{line_idx:02d}", f"M{case_idx}", quantity)
    for case_idx, (_, quantities) in enumerate(generate_allocation_cases())
    for line_idx, quantity in enumerate(quantities)
]


def to_exact_fraction(quantity):
    return Fraction(repr(quantity))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    location = {"plant_id": "P001", "warehouse_id": "W001"}
    rows_by_table = {
        "mb52": [
            location | {"material_id": material, "unrestricted": stock}
            for material, stock in STOCK_BY_MATERIAL.items()
        ],
        "zmb25": [
            location
            | {
                "reservation_id": line_id,
                "reservation_item_id": 1,
                "maintenance_order": line_id,
            }
            | {"material_id": material, "remaining_quantity": quantity}
            for line_id, material, quantity in RESERVATION_LINES
        ],
        "picps": [
            {"material_id": material, "pic_number": "G"}
            for material in ("M0", "M1", "M7")
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("decimals"), rows_by_table)

    def run_report(case):
        report, limit = case
        session = spark.newSession()
        session.conf.set(TASK_ROWS_SETTING, str(limit))
        return report(open_tables(session, data_dir)).collect()

    return run_in_parallel(
        spark,
        run_report,
        [(report, limit) for report in REPORTS for limit in TASK_ROW_LIMITS],
    )


def test_finite_doubles_round_trip_losslessly(spark):
    values = [
        0.0,
        0.1,
        -2.675,
        1 / 3,
        1e-3 / 3,
        2.0**36,
        123456789012.1,
        1e300,
        -5e-324,
        None,
    ]
    df = create_local_df(spark, zip(values), "x double")
    assert [
        x for (x,) in df.select(exact.to_double(exact.of(col("x")))).collect()
    ] == values


@pytest.mark.parametrize("report", REPORTS)
def test_results_are_identical_across_task_row_limits(results, report):
    baseline, *others = (Counter(results[report, limit]) for limit in TASK_ROW_LIMITS)
    assert baseline and all(other == baseline for other in others)


def test_line_and_order_allocation_matches_exact_arithmetic(results):
    remaining = {
        material: to_exact_fraction(stock)
        for material, stock in STOCK_BY_MATERIAL.items()
    }
    expected = {}
    for line_id, material, quantity in RESERVATION_LINES:
        fits = to_exact_fraction(quantity) <= remaining[material]
        remaining[material] -= to_exact_fraction(quantity) * fits
        expected[line_id] = fits, float(remaining[material])
    allocated = results[supply.allocate_whole_lines, 2]
    assert {
        row.reservation_id: (row.allocated, row.stock_after) for row in allocated
    } == expected
    released = {
        row[0]: row.released for row in results[supply.release_complete_orders, 2]
    }
    assert released == {line_id: fits for line_id, (fits, _) in expected.items()}
    covered = [
        row for row in results[views.reservation_coverage, 2] if row.leftover_stock >= 0
    ]
    assert covered and all(expected[row.reservation_id][0] for row in covered)


def test_demand_equal_to_stock_is_not_a_shortage(results):
    net_demand = defaultdict(
        Fraction,
        {
            material: -to_exact_fraction(stock)
            for material, stock in STOCK_BY_MATERIAL.items()
        },
    )
    for _, material, quantity in RESERVATION_LINES:
        net_demand[material] += to_exact_fraction(quantity)
    actual = {
        row.material_id: row.shortage for row in results[demand.material_shortages, 2]
    }
    assert actual == {
        material: float(shortage)
        for material, shortage in net_demand.items()
        if shortage > 0
    }
