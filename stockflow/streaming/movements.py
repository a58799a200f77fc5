"""Streaming queries over typed movements.

Movements can arrive months late and must still be counted, so no query sets a watermark. State
holds one row per result key, never the individual movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.calendar import week_start
from stockflow.operators.filters import filter_material_prefix, real_movements
from stockflow.operators.keys import find_orphan_keys
from stockflow.operators.lookups import with_exchange_rate
from stockflow.plans.movements import POSTING_ORDER, euro_flow_aggregates
from stockflow.schema import LOCATION_KEY, PLANNING_KEY
from stockflow.sources.warehouse import StagedVersion, Snapshot, Tables, open_tables
from stockflow.streaming.tables import KeyedTable, Sink, append_batch, stream_table

LAST_MOVEMENTS = KeyedTable(
    PLANNING_KEY,
    "warehouse_id string, material_id string, last_movement date, "
    "last_movement_id bigint, last_plant_id string, real_movements bigint",
)
WEEKLY_VALUES = KeyedTable(
    [*LOCATION_KEY, "week_start"],
    "plant_id string, warehouse_id string, week_start date, movements bigint, "
    "inflow_euro double, outflow_euro double, unrated_movements bigint",
)

_REPORTED_DATASET = "reported_materials"


def start_last_movement(movements: DataFrame, sink: Sink) -> StreamingQuery:
    """Update :data:`LAST_MOVEMENTS`. Late rows are counted but never overwrite a newer movement."""
    latest = F.max(struct(*POSTING_ORDER, "plant_id"))
    summary = (
        real_movements(movements)
        .dropna(subset=["warehouse_id", "entry_date"])
        .groupBy(*PLANNING_KEY)
        .agg(
            latest["entry_date"].alias("last_movement"),
            latest["movement_id"].alias("last_movement_id"),
            latest["plant_id"].alias("last_plant_id"),
            count("*").alias("real_movements"),
        )
    )
    return sink.start(summary, LAST_MOVEMENTS.upsert)


def start_weekly_movement_value(
    movements: DataFrame, tables: Tables, sink: Sink
) -> StreamingQuery:
    """Update :data:`WEEKLY_VALUES`, correcting past weeks when late rows arrive."""
    dated_movements = real_movements(movements).dropna(subset="entry_date")
    weekly_totals = (
        with_exchange_rate(dated_movements, tables["locations"], tables["zfi"])
        .groupBy(*LOCATION_KEY, week_start("entry_date").alias("week_start"))
        .agg(count("*").alias("movements"), *euro_flow_aggregates())
    )
    return sink.start(weekly_totals, WEEKLY_VALUES.upsert)


def start_missing_materials(
    movements: DataFrame, tables: Tables, sink: Sink
) -> StreamingQuery:
    """Report each requestable material missing from the material master once, when first seen.

    Each batch is deduplicated against the existing output. Streaming deduplication would shuffle
    all rows of a hot material to one task, whereas here each task first reduces them to one row.
    """

    def write_batch(staged: StagedVersion, batch: DataFrame) -> None:
        known_ids = (
            tables["zmm001"].select("material_id").union(reported_materials(staged))
        )
        append_batch(
            staged,
            _REPORTED_DATASET,
            find_orphan_keys(batch, known_ids, ["material_id"]),
        )

    return sink.start(
        filter_material_prefix(movements).select("material_id"), write_batch
    )


def reported_materials(snapshot: Snapshot) -> DataFrame:
    """Read the material IDs reported so far by :func:`start_missing_materials`."""
    return snapshot.read(_REPORTED_DATASET, "material_id string")


def run_last_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``data_dir`` and return the latest real movement per warehouse and material."""
    sink = Sink.scratch(spark)
    start_last_movement(stream_table(spark, data_dir, "mb51"), sink).awaitTermination()
    return LAST_MOVEMENTS.read(sink.snapshot())


def run_weekly_movement_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the movements in ``data_dir`` and return the weekly euro flows per location."""
    sink = Sink.scratch(spark)
    movements = stream_table(spark, data_dir, "mb51")
    start_weekly_movement_value(
        movements, open_tables(spark, data_dir), sink
    ).awaitTermination()
    return WEEKLY_VALUES.read(sink.snapshot())


def run_missing_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the movements in ``data_dir`` and return the materials reported as missing."""
    sink = Sink.scratch(spark)
    movements = stream_table(spark, data_dir, "mb51")
    start_missing_materials(
        movements, open_tables(spark, data_dir), sink
    ).awaitTermination()
    return reported_materials(sink.snapshot())
