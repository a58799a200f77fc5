"""Scalability tests that check Spark task metrics in a session without the recommended tuning."""

import pytest
from pyspark.sql.functions import expr, lit

from stockflow.functions import exact
from stockflow.models.anomalies import score_movement_anomalies
from stockflow.models.lead_time import predict_lead_time
from stockflow.models.material_groups import suggest_material_group
from stockflow.operators import kits
from stockflow.operators.components import connected_components
from stockflow.operators.frames import create_local_df
from stockflow.plans.demand import material_shortages
from stockflow.plans.views import VIEWS
from stockflow.schema import TABLES
from stockflow.session import TASK_ROWS_SETTING
from stockflow.sources.files import Folder
from stockflow.sources.scratch import CHECKPOINT_SETTING, RollingCheckpoint, materialize
from tests.building import tables
from tests.measuring import tasks_run

ROW_COUNT = 6000


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Scale the per-task row limit and skew thresholds down to the size of the test data.
    session.conf.set(TASK_ROWS_SETTING, "100")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


def generate_tables(session, table, rows, **columns):
    """Return all tables, populating only ``table`` from SQL expressions over the row ``id``."""
    exprs = {"plant_id": "'P001'", "warehouse_id": "'W001'"} | columns
    fields = TABLES[table].fields
    cols = [
        expr(exprs.get(f.name, "NULL")).cast(f.data_type).alias(f.name) for f in fields
    ]
    return tables(session) | {table: materialize(session.range(rows).select(cols))}


@pytest.mark.parametrize("report", [material_shortages, VIEWS["zmb25_view"]])
def test_skewed_reservations_are_split_across_tasks(plain, report):
    key_expr = "if(id % 2 = 0, 'hot', string(id))"
    exprs = {"reservation_id": "id", "material_id": key_expr, "remaining_quantity": "1"}
    inputs = generate_tables(plain, "zmb25", ROW_COUNT, **exprs)
    inputs["mb52"] = generate_tables(
        plain, "mb52", 2, material_id=key_expr, unrestricted="5"
    )["mb52"]
    with tasks_run(plain) as tasks:
        assert len(report(inputs).collect()) >= ROW_COUNT / 2
    assert 0 < max(task.shuffled_in for task in tasks) < ROW_COUNT / 3


def test_skewed_receipts_are_split_across_tasks(plain):
    exprs = {
        "movement_id": "id",
        "material_id": "if(id % 2 = 0, 'hot', string(id % 300))",
        "movement_type": "'101'",
        "entry_date": "if(id < 600, DATE '2020-02-01', DATE '2020-11-01')",
        "requisition_date": "DATE '2020-01-01'",
    }
    inputs = generate_tables(plain, "mb51", ROW_COUNT + 600, **exprs)
    with tasks_run(plain) as tasks:
        assert len(predict_lead_time(inputs).collect()) == ROW_COUNT
    assert 0 < max(task.shuffled_in for task in tasks) < ROW_COUNT / 3


def test_material_group_suggestion_avoids_cross_join(plain):
    exprs = {
        "material_id": "id",
        "material_group": "id % 100",
        "material_description": "if(id = 999, '', concat('word', id % 100))",
        "created_date": "if(id < 501, DATE '2019-01-01', DATE '2020-06-01')",
    }
    inputs = generate_tables(plain, "zmm001", 1000, **exprs)
    with tasks_run(plain) as tasks:
        *with_description, without_description = sorted(
            suggest_material_group(inputs).collect()
        )
    assert all(row.suggested_group == row.material_group for row in with_description)
    assert without_description[2:] == ("0", pytest.approx(6 / 501))
    assert sum(task.shuffled_out for task in tasks) < 499 * 100 / 5


def test_rows_written_scale_linearly_with_kit_chain_length(
    spark, limit_task_rows, monkeypatch
):
    calls, original = [], kits.with_component
    monkeypatch.setattr(
        kits, "with_component", lambda *args: calls.append(1) or original(*args)
    )
    limit_task_rows(100)
    one, rows_written = exact.of(lit(1.0)), []
    for length in (200, 400):
        demand_df = spark.range(length).selectExpr(
            "string(id) AS kit",
            "id AS due",
            "explode(array(string(id), string(id + 1))) AS item",
        )
        with tasks_run(spark) as tasks:
            result_df = kits.release_kits(
                demand_df.withColumns({"quantity": one, "stock": one})
            )
            assert dict(result_df.collect()) == {
                str(n): n % 2 == 0 for n in range(length)
            }
        rows_written.append(sum(task.written for task in tasks))
    assert len(calls) == 2 and 1.8 < rows_written[1] / rows_written[0] < 2.3


def test_kit_component_splits_once_shared_item_is_exhausted(
    spark, limit_task_rows, monkeypatch
):
    calls, original = [], kits._replay
    monkeypatch.setattr(kits, "_replay", lambda rows: calls.append(1) or original(rows))
    limit_task_rows(40)
    kit_items = []
    for chain in range(30):
        kit_items += [[f"{chain}-{link}", f"{chain}-{link + 1}"] for link in range(8)]
        kit_items.append([f"{chain}-8", "hot"])
    allocated, expected = set(), {}
    for kit_id, items in enumerate(kit_items):
        expected[str(kit_id)] = allocated.isdisjoint(items)
        allocated.update(items if expected[str(kit_id)] else [])
    rows = [
        (str(kit_id), kit_id, item)
        for kit_id, items in enumerate(kit_items)
        for item in items
    ]
    demand_df = create_local_df(spark, rows, "kit string, due long, item string")
    one = exact.of(lit(1.0))
    result_df = kits.release_kits(
        demand_df.withColumns({"quantity": one, "stock": one})
    )
    assert sorted(result_df.collect()) == sorted(expected.items())
    assert len(calls) == 1


def test_scored_movements_are_written_once(spark):
    exprs = {"movement_id": "id", "material_id": "id % 10", "quantity": "id % 97"}
    inputs = generate_tables(spark, "mb51", ROW_COUNT, **exprs)
    with tasks_run(spark) as tasks:
        ranks = [row.audit_rank for row in score_movement_anomalies(inputs).collect()]
    assert sorted(ranks) == list(range(1, ROW_COUNT + 1))
    assert ROW_COUNT <= sum(task.written for task in tasks) < 1.1 * ROW_COUNT


def test_connected_components_cleans_up_intermediate_checkpoints(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    session.conf.set(TASK_ROWS_SETTING, "100")
    edges_df = session.range(300).selectExpr("string(id) AS a", "string(id + 1) AS b")
    assert dict(connected_components(edges_df).collect()) == {
        str(n): "0" for n in range(301)
    }
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


def test_rolling_checkpoint_keeps_only_latest_checkpoint(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.advance(spark.range(3))
    files = [
        first_df.inputFiles()[0],
        checkpoint.advance(first_df.filter("id > 0")).inputFiles()[0],
    ]
    assert [Folder(spark, file).exists() for file in files] == [False, True]
    checkpoint.release()
    assert not Folder(spark, files[1]).exists()
