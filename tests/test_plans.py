"""Test the physical plan properties that determine whether a report scales."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from stockflow.catalog import discover_queries
from stockflow.session import run_in_parallel
from stockflow.sources.scratch import checkpoint_root, materialize

QUERIES = discover_queries()
JOBS = [
    "initial_load",
    "append_movements",
    "merge_plant_valuations",
    "stock_snapshot_versions",
]
CHECKED_QUERIES = [*JOBS, *discover_queries("models", "plans")]
# A window spec lists partition columns first, so an unpartitioned one starts with its order or frame.
# The ID offset window is exempt: its input has only one row per task-sized batch of movements.
UNPARTITIONED_WINDOW_PATTERN = (
    r"windowspecdefinition\((?:(?!_run#)\w+#\w+ (?:ASC|DESC)|specifiedwindowframe)"
)


def get_formatted_plan(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def steps(spark, sample_dir):
    """Yield a function that returns a named query's plans: one per Parquet write, then the result's."""
    write_plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        write_plans[writer._spark].append(get_formatted_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def collect_plans(name, broadcast_threshold="10m"):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        result_plan = get_formatted_plan(QUERIES[name](session, sample_dir))
        return [*write_plans.pop(session, []), result_plan]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield collect_plans


@pytest.fixture(scope="module")
def without_broadcasts(spark, steps):
    return run_in_parallel(
        spark, lambda name: "\n".join(steps(name, "-1")), CHECKED_QUERIES
    )


def shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", CHECKED_QUERIES)
def test_plans_have_no_forced_broadcast_cross_join_global_window_or_row_udf(
    without_broadcasts, name
):
    plan_text = without_broadcasts[name]
    assert not re.findall("Broadcast|CartesianProduct|BatchEvalPython", plan_text)
    assert not re.findall(UNPARTITIONED_WINDOW_PATTERN, plan_text)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("movement_ledger", [0]),
        ("fifo_stock_layers", [1]),
        ("intermittent_demand_rate", [1]),
        ("match_reversals", [1, 1]),
        ("material_shortages", [1]),
        ("missing_material_impact", [1]),
        ("moving_average_cost", [1]),
        ("running_stock_balance", [1]),
        ("stockout_spells", [1]),
        ("reservation_coverage", [1]),
    ],
)
def test_shuffle_count_per_step(steps, name, expected):
    assert list(map(shuffles, steps(name))) == expected


def test_stock_position_pushes_down_filter_and_prunes_movement_columns(steps):
    [plan] = steps("stock_position")
    [scan] = [section for section in plan.split("\n\n") if "mb51.parquet" in section]
    assert "Not(In(movement_type" in scan
    columns = (
        "warehouse_id:string,material_id:string,movement_type:string,entry_date:date"
    )
    assert f"struct<{columns}>" in scan


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        checkpoint_root(spark).split(":")[-1] in file for file in files
    )
