"""End-to-end CLI tests of the warehouse lifecycle, using synthetic extracts."""

import pytest

from stockflow.cli import main
from stockflow.session import build_session
from tests.building import table, write_extracts
from tests.comparing import assert_matches_spec, assert_rows_equal


def test_list_describes_every_query(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert (
        "dead_stock: Unreserved stock" in listing
        and "stream_stock_balance: " in listing
    )
    assert (
        ":func:" not in listing
        and "[report_day=2020-12-31] [idle_limit=365]" in listing
    )


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a CLI command and returns its full result as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("answer") / "result")
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_init_refresh_query_and_repair(spark, sample_dir, tmp_path, capsys, ask):
    root = str(tmp_path / "warehouse")
    first_delivery = write_extracts(tmp_path / "first", {"mb52.csv": ["P001,,F1,2,,,"]})
    second_delivery = write_extracts(
        tmp_path / "second", {"mb52.csv": ["P001,,F2,3,,,", "broken"]}
    )
    dimension_args = [
        f"--locations={sample_dir}/locations.parquet",
        f"--movement-types={sample_dir}/movement_types.parquet",
    ]
    main(["init", root, first_delivery, "--delivery=1", *dimension_args])
    main(["derive", root])
    with pytest.raises(SystemExit, match="refused"):
        main(["refresh", root, second_delivery, "--delivery=2", "--all-or-nothing"])
    main(["refresh", root, second_delivery, "--delivery=2"])
    main(["derive", root])
    main(["derive", root])

    for position_df in (
        ask("query", root, "stock_position"),
        ask("show", root, "position"),
    ):
        assert_rows_equal(
            position_df.select("material_id", "unrestricted"), [("F2", 3.0)]
        )
    versions_df = ask("show", root, "stock_versions")
    assert_rows_equal(
        versions_df.select("material_id", "from_delivery_no", "to_delivery_no"),
        [("F1", 1, 2), ("F2", 2, None)],
    )
    main(["show", root, "quarantine"])
    assert "broken" in capsys.readouterr().out
    main(
        [
            "sql",
            root,
            "SELECT location_id FROM mb52_view JOIN picps USING (material_id)",
        ]
    )
    assert "P001USTK" in capsys.readouterr().out

    assert "P001|USTK" in [
        row.key_text for row in ask("show", root, "violations").collect()
    ]
    table(spark, "locations", "warehouse_id", ("USTK",)).write.parquet(
        str(tmp_path / "locations")
    )
    main(["repair", root, f"--locations={tmp_path}/locations"])
    assert ask("show", root, "violations").isEmpty()
    assert_rows_equal(ask("show", root, "worklist"), [("F2",)])


def test_extracts_can_be_inspected_before_loading(empty_dir, tmp_path, ask):
    first_delivery = write_extracts(
        tmp_path / "first", {"mb52.csv": ["P001,,F1,2,,,", "p001,,f1 ,3,,,"]}
    )
    second_delivery = write_extracts(
        tmp_path / "second", {"mb52.csv": ["P001,,F1,many,,,"]}
    )

    def run_inspect(check):
        return ask("inspect", empty_dir, check, first_delivery, second_delivery).drop(
            "file_name", "line_text"
        )

    assert_rows_equal(run_inspect("faults"), [(2, 2, "bad_value", "unrestricted")])
    assert_rows_equal(run_inspect("keys"), [(1, 2, "P001|USTK|F1", 2, 0)])
    assert_rows_equal(run_inspect("sizes"), [(1, 2, 0, None, None), (2, 1, 0, 1, 0.5)])


def test_stream_rerun_is_idempotent(awkward_dir, tmp_path, ask):
    for _ in range(2):
        result = ask("stream", awkward_dir, "last_movement", awkward_dir, str(tmp_path))
        assert_matches_spec(result, "stream_last_movement", awkward_dir)


def test_options_are_passed_to_report(awkward_dir, ask):
    bands_df = ask(
        "query", awkward_dir, "stock_ageing_bands", "--set", "report_day=2030-01-01"
    )
    assert_rows_equal(bands_df.select("age_band").distinct(), [("366+",)])
    with pytest.raises(SystemExit, match="no option day"):
        main(["query", awkward_dir, "stock_ageing_bands", "--set", "day=2030-01-01"])


def test_build_session_preserves_user_config(spark, setting):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(conf_key) == "true"
    setting(conf_key, "false")
    assert build_session().conf.get(conf_key) == "false"
