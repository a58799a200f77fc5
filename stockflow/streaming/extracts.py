"""Streaming queries over raw extract lines: the euro ledger and the stock balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.values import sum_or_zero
from stockflow.operators.frames import union_all
from stockflow.plans.views import to_ledger_entries
from stockflow.schema import ARCHIVE_TABLE, STOCK_KEY, file_of
from stockflow.sources.parsing import (
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    parse_file,
    sound,
)
from stockflow.sources.warehouse import Tables, open_tables
from stockflow.streaming.tables import KeyedTable, Sink, stream_table

_MOVEMENTS_FILE = file_of("mb51")
_INGESTED_SCHEMA = (
    "delivery_no bigint, line_no bigint, location_id string, material_id string, quantity double, "
    "movement_type string, entry_date date, requisition_date date, movement_value_euro double, "
    f"reservation_id string, mrp_priority string, rejection struct<{QUARANTINE_SCHEMA}>, "
    "sound boolean"
)

STOCK_BALANCES = KeyedTable(
    STOCK_KEY,
    "plant_id string, warehouse_id string, material_id string, "
    "opening_stock double, movements bigint, current_stock double",
)


def start_movement_ingest(
    lines: DataFrame, tables: Tables, sink: Sink
) -> StreamingQuery:
    """Append valid movement lines to the euro ledger and quarantine invalid ones.

    Both are partitions of the same output, so each line is parsed and committed only once.
    """
    is_valid = col("fault").isNull()
    status_cols = {
        "sound": is_valid,
        "rejection": when(~is_valid, struct(*QUARANTINE_COLUMNS)),
    }
    parsed = parse_file(lines, _MOVEMENTS_FILE).withColumns(status_cols)
    entries = to_ledger_entries(parsed, tables, "delivery_no", "line_no", *status_cols)
    return sink.start_appending(entries, partition_by="sound")


def read_ledger(sink: Sink) -> DataFrame:
    """Read the ledger entries committed by :func:`start_movement_ingest`."""
    return sink.appended(_INGESTED_SCHEMA).filter("sound").drop("sound", "rejection")


def read_quarantine(sink: Sink) -> DataFrame:
    """Read the lines quarantined by :func:`start_movement_ingest`, with their rejection reasons."""
    return sink.appended(_INGESTED_SCHEMA).filter("NOT sound").select("rejection.*")


def start_stock_balance(
    lines: DataFrame, opening_stock: DataFrame, sink: Sink
) -> StreamingQuery:
    """Update :data:`STOCK_BALANCES` by applying incoming movement lines to a stock snapshot.

    The snapshot is also a stream, so it is loaded into state once and not reread by later batches.
    """
    movements = sound(parse_file(lines, _MOVEMENTS_FILE)).select(
        *STOCK_KEY, "line_no", "quantity"
    )
    changes = union_all([opening_stock.select(*STOCK_KEY, "unrestricted"), movements])
    balances = changes.groupBy(*STOCK_KEY).agg(
        sum_or_zero("unrestricted").alias("opening_stock"),
        count("line_no").alias("movements"),
        (sum_or_zero("unrestricted") + sum_or_zero("quantity")).alias("current_stock"),
    )
    return sink.start(balances, STOCK_BALANCES.upsert)


def run_movement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived lines in ``data_dir`` and return the resulting ledger."""
    sink = Sink.scratch(spark)
    lines = stream_table(spark, data_dir, ARCHIVE_TABLE)
    start_movement_ingest(lines, open_tables(spark, data_dir), sink).awaitTermination()
    return read_ledger(sink)


def run_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived lines and stock snapshot in ``data_dir`` and return the balances."""
    sink = Sink.scratch(spark)
    lines = stream_table(spark, data_dir, ARCHIVE_TABLE)
    start_stock_balance(
        lines, stream_table(spark, data_dir, "mb52"), sink
    ).awaitTermination()
    return STOCK_BALANCES.read(sink.snapshot())
