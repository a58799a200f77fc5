"""Registry of named streams that read from an inbox, the landing directory for new table files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.schema import ARCHIVE_TABLE
from stockflow.sources.warehouse import Tables
from stockflow.streaming import extracts, movements, reservations
from stockflow.streaming.tables import Sink, stream_table

# Maps a table name to its streaming DataFrame.
StreamSourceFactory = Callable[[str], DataFrame]


@dataclass(frozen=True)
class StreamDefinition:
    """Callbacks to start a query from streaming and static tables, and to read its output."""

    start: Callable[[StreamSourceFactory, Tables, Sink], StreamingQuery]
    read: Callable[[Sink], DataFrame]

    def follow(
        self, spark: SparkSession, inbox: str, tables: Tables, sink: Sink
    ) -> StreamingQuery:
        """Start or resume the stream on the files in ``inbox``."""
        return self.start(partial(stream_table, spark, inbox), tables, sink)


STREAMS = {
    "movement_ingest": StreamDefinition(
        lambda src, tables, sink: extracts.start_movement_ingest(
            src(ARCHIVE_TABLE), tables, sink
        ),
        extracts.read_ledger,
    ),
    "stock_balance": StreamDefinition(
        lambda src, _, sink: extracts.start_stock_balance(
            src(ARCHIVE_TABLE), src("mb52"), sink
        ),
        lambda sink: extracts.STOCK_BALANCES.read(sink.snapshot()),
    ),
    "last_movement": StreamDefinition(
        lambda src, _, sink: movements.start_last_movement(src("mb51"), sink),
        lambda sink: movements.LAST_MOVEMENTS.read(sink.snapshot()),
    ),
    "weekly_movement_value": StreamDefinition(
        lambda src, tables, sink: movements.start_weekly_movement_value(
            src("mb51"), tables, sink
        ),
        lambda sink: movements.WEEKLY_VALUES.read(sink.snapshot()),
    ),
    "missing_materials": StreamDefinition(
        lambda src, tables, sink: movements.start_missing_materials(
            src("mb51"), tables, sink
        ),
        lambda sink: movements.reported_materials(sink.snapshot()),
    ),
    "reservation_issues": StreamDefinition(
        lambda src, _, sink: reservations.start_reservation_issues(
            src("zmb25"), src("mb51"), sink
        ),
        reservations.read_reservation_issues,
    ),
}
