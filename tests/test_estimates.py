"""Test that sketch-based estimates stay within their documented error bounds."""

import itertools
import math

import pytest

from stockflow.operators.frames import union_all
from stockflow.plans import estimates
from stockflow.sql_specs import spec_sql
from tests.comparing import query

REAL_MOVEMENTS_SUBQUERY = f"({spec_sql('real_movements')})"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_materials(spark, folder):
    exact_rows = query(
        folder,
        f"""SELECT plant_id, strftime(entry_date, '%Y-%m') AS entry_month, count(*) AS movements,
                count(DISTINCT material_id) AS materials
            FROM {REAL_MOVEMENTS_SUBQUERY} WHERE entry_date IS NOT NULL GROUP BY CUBE (plant_id, entry_month)""",
    )
    rows = estimates.run_approx_active_materials(spark, folder).collect()
    rows_by_key = {(row.plant_id, row.entry_month): row for row in rows}
    assert len(rows) == len(exact_rows)
    for expected in exact_rows:
        row = rows_by_key[expected["plant_id"], expected["entry_month"]]
        dimensions = ["plant"] * bool(row.plant_id) + ["month"] * bool(row.entry_month)
        assert row.level_name == ("_".join(dimensions) or "total")
        assert row.movements == expected["movements"]
        assert row.distinct_materials == pytest.approx(
            expected["materials"], rel=0.05, abs=2
        )


def test_movement_value_quantiles(spark, folder):
    exact_rows = query(
        folder,
        f"""SELECT plant_id, movement_type, list(abs(euros)) AS sizes
            FROM ({spec_sql("valued_movements")}) WHERE euros IS NOT NULL GROUP BY ALL""",
    )
    values_by_group = {
        (row["plant_id"], row["movement_type"]): sorted(row["sizes"])
        for row in exact_rows
    }
    for row in estimates.run_approx_movement_value_quantiles(spark, folder).collect():
        values = values_by_group.pop((row.plant_id, row.movement_type))
        assert (row.movements, row.max_euro) == (len(values), values[-1])
        for quantile, estimate in (
            (0.5, row.p50_euro),
            (0.9, row.p90_euro),
            (0.99, row.p99_euro),
        ):
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not values_by_group


def test_busiest_materials(spark, folder):
    exact_rows = query(
        folder,
        f"""SELECT plant_id, material_id, count(*) AS own,
                sum(count(*)) OVER (PARTITION BY plant_id) AS total
            FROM {REAL_MOVEMENTS_SUBQUERY} GROUP BY plant_id, material_id""",
    )
    rows = estimates.run_approx_busiest_materials(spark, folder).collect()
    rows_by_key = {(row.plant_id, row.material_id): row for row in rows}
    for expected in exact_rows:
        material_movements = expected["own"]
        plant_movements = expected["total"]
        if row := rows_by_key.pop(
            (expected["plant_id"], expected["material_id"]), None
        ):
            assert (
                material_movements >= 0.005 * plant_movements
                and row.plant_movements == plant_movements
            )
            assert (
                abs(row.estimated_movements - material_movements)
                <= 0.005 * plant_movements
            )
        else:
            assert material_movements < 0.01 * plant_movements
    assert not rows_by_key


def test_plant_overlap_when_cardinality_exceeds_sketch_size(spark):
    ids_by_plant = {
        "A": range(150_000),
        "B": range(100_000, 300_000),
        "C": range(400_000, 400_003),
    }
    movement_dfs = [
        spark.range(ids.start, ids.stop).selectExpr(
            f"'{plant}' AS plant_id",
            "string(id) AS material_id",
            "'101' AS movement_type",
        )
        for plant, ids in ids_by_plant.items()
    ]
    rows = estimates.approx_plant_overlap({"mb51": union_all(movement_dfs)}).collect()
    assert sorted(row[:2] for row in rows) == list(
        itertools.combinations(ids_by_plant, 2)
    )
    for row in rows:
        a = set(ids_by_plant[row.plant_a])
        b = set(ids_by_plant[row.plant_b])
        assert abs(row.shared_materials - len(a & b)) <= 0.05 * len(a | b)
        assert abs(row.jaccard - len(a & b) / len(a | b)) <= 0.05
