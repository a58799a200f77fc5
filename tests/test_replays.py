"""Test reports that cannot be expressed in SQL against sequential Python reference implementations."""

import datetime
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from stockflow.plans.costing import run_moving_average_cost
from stockflow.plans.replenishment import run_simulate_replenishment
from stockflow.plans.stock import stock_count_sample
from stockflow.plans.supply import run_release_complete_orders
from stockflow.schema import STOCK_KEY
from stockflow.session import DEFAULT_TASK_ROWS
from stockflow.sources.warehouse import open_tables
from stockflow.sql_specs import spec_sql
from tests.building import write_tables
from tests.comparing import assert_rows_equal, query


def stock_key(row):
    return tuple(row[name] for name in STOCK_KEY)


@pytest.mark.parametrize("limit", [DEFAULT_TASK_ROWS, 20])
def test_moving_average_cost(spark, data_dir, limit_task_rows, limit):
    limit_task_rows(limit)
    movements_sql = "FROM mb51 WHERE quantity <> 0 AND entry_date IS NOT NULL"
    state_by_key = defaultdict(lambda: (0, 0.0, None, 0.0))
    for row in query(data_dir, f"{movements_sql} ORDER BY entry_date, movement_id"):
        count, stock, price, cost = state_by_key[stock_key(row)]
        quantity = row["quantity"]
        value = row["movement_value"]
        if quantity < 0:
            cost -= quantity * (price or 0.0)
        else:
            price = (
                value / quantity
                if stock <= 0
                else (stock * price + value) / (stock + quantity)
            )
        state_by_key[stock_key(row)] = (count + 1, stock + quantity, price, cost)
    expected = [key + state for key, state in state_by_key.items()]
    assert_rows_equal(run_moving_average_cost(spark, data_dir), expected)


def test_release_complete_orders(spark, data_dir):
    assert_matches_sequential_release(spark, data_dir)


def test_release_orders_competing_for_one_scarce_material(
    spark, tmp_path, limit_task_rows
):
    rng = random.Random(2)
    location = {"plant_id": "P001", "warehouse_id": "W001"}
    stock = {"hot": 60.0} | {f"part{n}": 4.0 for n in range(16)}
    lines = [
        {
            "maintenance_order": f"O{n:02d}",
            "material_id": material,
            "remaining_quantity": quantity,
        }
        for n in range(90)
        for material, quantity in [
            ("hot", 2.0),
            (f"part{n // 6}", rng.choice([1.0, 2.0, 3.0])),
        ]
    ]
    rows_by_table = {
        "mb52": [
            location | {"material_id": name, "unrestricted": n}
            for name, n in stock.items()
        ],
        "zmb25": [location | line for line in lines],
    }
    limit_task_rows(20)
    assert_matches_sequential_release(spark, write_tables(tmp_path, rows_by_table))


def assert_matches_sequential_release(spark, data_dir):
    stock = query(data_dir, "FROM mb52 WHERE unrestricted > 0")
    remaining = Counter({stock_key(row): row["unrestricted"] for row in stock})
    orders = defaultdict(list)
    for line in query(data_dir, spec_sql("open_lines")):
        if None not in (line["maintenance_order"], *stock_key(line)):
            orders[line["maintenance_order"]].append(line)
    due_dates = {
        order: min(
            (line["due_date"] for line in lines if line["due_date"]), default=None
        )
        for order, lines in orders.items()
    }
    expected = []
    for order in sorted(
        orders, key=lambda order: (due_dates[order] or datetime.date.min, order)
    ):
        demand = Counter()
        for line in orders[order]:
            demand[stock_key(line)] += line["remaining_quantity"]
        released = demand <= remaining
        if released:
            remaining -= demand
        expected.append((order, due_dates[order], len(orders[order]), released))
    assert_rows_equal(run_release_complete_orders(spark, data_dir), expected)


def test_count_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, large_dir, limit_task_rows
):
    mb52 = open_tables(spark, large_dir)["mb52"]
    sample = stock_count_sample({"mb52": mb52}).collect()
    population = query(
        large_dir,
        """SELECT *, count(*) OVER location AS n,
               (row_number() OVER (location ORDER BY material_id) - 0.5) / n AS by_id,
               (row_number() OVER (location ORDER BY unrestricted, material_id) - 0.5) / n
                   AS by_stock
           FROM mb52 WHERE unrestricted > 0
           WINDOW location AS (PARTITION BY plant_id, warehouse_id)""",
    )
    rows_by_key = {stock_key(row): row for row in population}
    quotas = {key[:2]: math.ceil(row["n"] / 20) for key, row in rows_by_key.items()}
    assert Counter(stock_key(row)[:2] for row in sample) == quotas
    assert sum(row.weight for row in sample) == pytest.approx(len(population))
    for rank_col in ("by_id", "by_stock"):
        mean_rank = sum(rows_by_key[stock_key(row)][rank_col] for row in sample) / len(
            sample
        )
        assert abs(mean_rank - 0.5) < 1.2 / math.sqrt(len(sample))

    assert set(stock_count_sample({"mb52": mb52}, seed=1).collect()) != set(sample)
    limit_task_rows(50)
    assert_rows_equal(stock_count_sample({"mb52": mb52.repartition(7)}), sample)


def test_replenishment_matches_day_by_day_simulation(spark, data_dir):
    issues_sql = (
        "FROM mb51 WHERE movement_type IN ('201', '221', '261') AND quantity < 0"
    )
    demands = defaultdict(Counter)
    for row in query(data_dir, f"{issues_sql} AND year(entry_date) = 2020"):
        day = row["entry_date"].timetuple().tm_yday
        demands[stock_key(row)][day] -= Decimal(repr(row["quantity"]))

    def simulate(policy, demand):
        total_demand = sum(demand.values())
        if policy["reorder_point"] is None:
            return None, None, float(total_demand), None, None, None, None, None
        min_level = math.ceil(round(policy["reorder_point"], 6))
        stock = max_level = min_level + math.ceil(round(policy["monthly_demand"], 6))
        on_order = {}
        served = 0
        shortage_days = 0
        order_count = 0
        closing_stock_sum = 0
        for day in range(1, 367):
            stock += on_order.pop(day, 0)
            issued = min(stock, demand[day])
            stock, served = stock - issued, served + issued
            shortage_days += issued < demand[day]
            if (inventory_position := stock + sum(on_order.values())) < min_level:
                on_order[day + max(1, math.ceil(policy["lead_days"]))] = (
                    max_level - inventory_position
                )
                order_count += 1
            closing_stock_sum += stock
        quantities = map(float, (min_level, max_level, total_demand, served))
        fill_rate = float(served / total_demand) if total_demand else None
        return (
            *quantities,
            fill_rate,
            shortage_days,
            order_count,
            float(closing_stock_sum / 366),
        )

    policies = query(data_dir, spec_sql("reorder_points"))
    expected = [
        stock_key(policy) + simulate(policy, demands[stock_key(policy)])
        for policy in policies
    ]
    assert_rows_equal(run_simulate_replenishment(spark, data_dir), expected)
