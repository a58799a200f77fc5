"""Command-line interface. See ``python -m stockflow --help``."""

from __future__ import annotations

import argparse
import logging
from collections import ChainMap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stockflow.catalog import discover_queries, get_query_options, summary, with_options
from stockflow.jobs.derived import update_derived_tables
from stockflow.jobs.initial import initial_load
from stockflow.jobs.load_log import load_log
from stockflow.jobs.loading import DimensionValidationError, quarantined_lines
from stockflow.jobs.position_report import position_report
from stockflow.jobs.refresh import UnreadableSnapshotError, refresh
from stockflow.jobs.repair import adopt_tables, repair_warehouse, read_violations
from stockflow.jobs.serving import open_warehouse
from stockflow.jobs.stock_versions import stock_versions
from stockflow.jobs.strict_refresh import refresh_all_or_nothing, stored_objections
from stockflow.jobs.supplement import supplement_master
from stockflow.jobs.worklist import read_worklist
from stockflow.plans import extract_quality
from stockflow.plans.integrity import describe_violations
from stockflow.schema import ARCHIVE_TABLE, SEEDED_TABLES
from stockflow.session import build_session
from stockflow.sources.deliveries import read_lines
from stockflow.sources.warehouse import Snapshot, Tables, Warehouse, open_tables
from stockflow.streaming.inbox import STREAMS
from stockflow.streaming.tables import Sink

_AUDIT_READERS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "loads": load_log,
    "quarantine": quarantined_lines,
    "objections": stored_objections,
    "violations": lambda tables: describe_violations(read_violations(tables)),
    "worklist": read_worklist,
    "position": position_report,
    "stock_versions": stock_versions,
}
_INSPECTIONS: dict[str, Callable[[Tables], DataFrame]] = {
    "faults": extract_quality.faulty_lines,
    "columns": extract_quality.profile_extract_columns,
    "keys": extract_quality.check_primary_keys,
    "sizes": extract_quality.compare_deliveries,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {},
    "text": {},
    # Trailing spaces in codes are significant, and other tools expect quotes escaped by doubling.
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    locations = spark.read.parquet(args.locations)
    movement_types = spark.read.parquet(args.movement_types)
    initial_load(
        spark, args.extracts, locations, movement_types, args.warehouse, args.delivery
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    adopt_tables(open_tables(spark, args.tables), args.warehouse)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = read_lines(spark, dict(enumerate(args.extracts, start=1)))
    tables = ChainMap({ARCHIVE_TABLE: lines}, open_tables(spark, args.tables))
    _output_result(_INSPECTIONS[args.aspect](tables), args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    if not args.all_or_nothing:
        refresh(
            spark, args.extracts, args.delivery, args.warehouse, args.guard_snapshots
        )
        return
    result = refresh_all_or_nothing(spark, args.extracts, args.delivery, args.warehouse)
    if not result.published:
        raise SystemExit(f"delivery {args.delivery} was refused: {result}")


def _supplement(spark: SparkSession, args: argparse.Namespace) -> None:
    supplement_master(spark, {args.delivery: args.extracts}, args.warehouse)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = {table: getattr(args, table) for table in SEEDED_TABLES}
    dimensions = {
        table: spark.read.parquet(path) for table, path in paths.items() if path
    }
    repair_warehouse(spark, args.warehouse, dimensions)


def _derive(spark: SparkSession, args: argparse.Namespace) -> None:
    update_derived_tables(spark, args.warehouse)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream = STREAMS[args.name]
    sink = Sink(spark, args.sink, args.interval)
    stream.follow(
        spark, args.inbox, open_tables(spark, args.tables), sink
    ).awaitTermination()
    _output_result(stream.read(sink), args)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(
        _AUDIT_READERS[args.record](Warehouse(spark, args.warehouse).snapshot()), args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    try:
        query = with_options(discover_queries()[args.name], *args.set)
    except ValueError as error:
        raise SystemExit(f"{args.name}: {error}") from error
    _output_result(query(spark, args.tables), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    open_warehouse(spark, args.tables)
    _output_result(spark.sql(args.statement), args)


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, **_WRITE_OPTIONS[args.format])
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="the root folder of the warehouse")
    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "tables", help="a warehouse, or a folder of <table>.parquet tables"
    )
    delivery_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    delivery_args.add_argument("extracts", help="the folder of CSV extracts")
    delivery_args.add_argument(
        "--delivery", type=int, required=True, help="the delivery's number"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new folder"
    )
    output_args.add_argument(
        "--format", choices=_WRITE_OPTIONS, default="parquet", help="of the output"
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="otherwise, how many rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="stockflow", description="An inventory warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str, action: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    init_cmd = add_command(
        "init", _init, "build a warehouse from a first delivery", delivery_args
    )
    init_cmd.add_argument(
        "--locations", required=True, help="a Parquet table of the locations"
    )
    init_cmd.add_argument(
        "--movement-types", required=True, help="a Parquet table of movement types"
    )
    add_command(
        "adopt",
        _adopt,
        "start a warehouse from existing tables",
        warehouse_args,
        table_args,
    )
    inspect_cmd = add_command(
        "inspect", _inspect, "look over extracts before a load", table_args, output_args
    )
    inspect_cmd.add_argument("aspect", choices=_INSPECTIONS)
    inspect_cmd.add_argument(
        "extracts", nargs="+", help="folders of CSV extracts, oldest first"
    )
    refresh_cmd = add_command("refresh", _refresh, "apply a delivery", delivery_args)
    refresh_cmd.add_argument(
        "--all-or-nothing", action="store_true", help="refuse it over any bad line"
    )
    refresh_cmd.add_argument(
        "--guard-snapshots",
        action="store_true",
        help="refuse it if a snapshot has no sound line",
    )
    add_command(
        "supplement", _supplement, "merge requested master records", delivery_args
    )
    repair_cmd = add_command(
        "repair", _repair, "backfill the dimensions and check all keys", warehouse_args
    )
    repair_cmd.add_argument(
        "--locations", help="first replace the locations with this table"
    )
    repair_cmd.add_argument(
        "--movement-types", help="first replace the movement types with this table"
    )
    add_command(
        "derive",
        _derive,
        "update the stock position and the stock versions",
        warehouse_args,
    )
    show_cmd = add_command(
        "show", _show, "show what the jobs have recorded", warehouse_args, output_args
    )
    show_cmd.add_argument("record", choices=_AUDIT_READERS)
    query_cmd = add_command(
        "query", _query, "run a query by name", table_args, output_args
    )
    query_cmd.add_argument("name", choices=discover_queries(), metavar="name")
    query_cmd.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    sql_cmd = add_command(
        "sql",
        _sql,
        "run SQL over the tables and the nine views",
        table_args,
        output_args,
    )
    sql_cmd.add_argument("statement")
    stream_cmd = add_command(
        "stream", _stream, "start or resume a stream", table_args, output_args
    )
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "inbox", help="the folder whose <table>.parquet subfolders receive files"
    )
    stream_cmd.add_argument(
        "sink", help="the folder for the stream's checkpoint and result"
    )
    stream_cmd.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            defaults = [
                f"[{option}={value}]"
                for option, value in get_query_options(query).items()
            ]
            print(f"{name}: {summary(query)}", *defaults)
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("stockflow").setLevel(logging.INFO)
        try:
            args.action(build_session(), args)
        except (DimensionValidationError, UnreadableSnapshotError) as error:
            raise SystemExit(str(error)) from error
