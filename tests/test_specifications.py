"""Check every query that has a SQL specification against that specification."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockflow.catalog import discover_queries
from stockflow.session import RECOMMENDED_SETTINGS, TASK_ROWS_SETTING
from stockflow.sql_specs import has_spec
from tests.comparing import assert_matches_spec

QUERIES = discover_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if has_spec(name)]
# Queries that use a different code path when a group exceeds the per-task row limit and
# broadcast joins are disabled.
PARTITION_SPLITTING_QUERIES = [
    "abc_classes",
    "allocate_whole_lines",
    "append_movements",
    "avoidable_purchases",
    "fifo_stock_layers",
    "match_reversals",
    "material_families",
    "material_shortages",
    "materials_reserved_together",
    "merge_plant_valuations",
    "mismatched_group_units",
    "month_close_delays",
    "movements_at_plant_price",
    "near_duplicate_materials",
    "price_outliers",
    "receipt_lead_times",
    "reorder_points",
    "reservation_clusters",
    "reservation_coverage",
    "running_stock_balance",
    "substitute_suggestions",
]
CASES = [
    *(
        (name, dataset)
        for name in QUERIES_WITH_SPECS
        for dataset in ("sample", "awkward")
    ),
    *((name, "split") for name in PARTITION_SPLITTING_QUERIES),
    *((name, "empty") for name in QUERIES),
]


def get_spark_settings(name, dataset):
    if dataset != "split":
        return RECOMMENDED_SETTINGS
    return RECOMMENDED_SETTINGS | {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        TASK_ROWS_SETTING: "1" if name == "match_reversals" else "4",
    }


def check(session, name, data_dir, settings):
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, data_dir)
    if has_spec(name):
        assert_matches_spec(result_df, name, data_dir)
    else:
        # In this module, queries without a SQL spec run only against the empty dataset.
        rows = result_df.drop("column_position").collect()
        counts = [value for row in rows for value in row if isinstance(value, int)]
        assert not any(counts)


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir, empty_dir):
    """Yield futures for the selected cases, run concurrently as one case leaves most cores idle."""
    dirs = {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "split": awkward_dir,
        "empty": empty_dir,
    }
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            dataset = item.callspec.params["tables"]
            args = (
                spark.newSession(),
                name,
                dirs[dataset],
                get_spark_settings(name, dataset),
            )
            futures[name, dataset] = pool.submit(check, *args)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_spec(outcomes, name, tables):
    outcomes[name, tables].result()
