"""Rank movements for audit by their deviation from the material's usual posting pattern.

Normal behaviour is modelled as sums and sums of squares per cell (location, material and movement
type). These statistics roll up to any broader peer group and allow leave-one-out scoring, so an
outlier cannot mask itself by inflating the variance it is compared against.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    datediff,
    desc,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stockflow.functions.values import clip_at_zero, zero_if_null, to_euro
from stockflow.operators.lookups import lookup, with_exchange_rate
from stockflow.operators.numbering import with_global_rank
from stockflow.operators.skew import join_null_safe, join_summary
from stockflow.schema import STOCK_KEY
from stockflow.session import run_in_parallel
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

_CELL_COLUMNS = [*STOCK_KEY, "movement_type"]
# The cell hash is a cheap, non-null join key. Adding the material makes collisions negligible.
_CELL_KEY = ["cell", "material_id"]
_PEER_GROUP_KEYS = {
    "stock_row": STOCK_KEY,
    "material": ["material_id"],
    "material_group": ["material_group"],
    "plant_and_type": ["plant_id", "movement_type"],
    "plant": ["plant_id"],
}


@dataclass(frozen=True)
class _Signal:
    """A metric with its peer group, fallback group for sparse data, and standard deviation floor."""

    name: str
    peers: str
    wider_peers: str
    min_spread: float


_SIGNALS = [
    _Signal("size", "cell", "material", 0.25),
    _Signal("price", "material", "material_group", 0.1),
    _Signal("timing", "cell", "plant_and_type", 0.25),
]
_SUM_COLUMNS = [
    "movements",
    *(f"{signal.name}_{power}" for signal in _SIGNALS for power in range(3)),
]


def _with_signals(tables: Tables) -> DataFrame:
    """Add the cell hash and log-scaled quantity, euro unit price and days since requisition."""
    unit_price = try_divide(F.abs(to_euro("movement_value")), F.abs("quantity"))
    return with_exchange_rate(
        tables["mb51"], tables["locations"], tables["zfi"]
    ).withColumns(
        {
            "cell": xxhash64(*_CELL_COLUMNS, *map(isnull, _CELL_COLUMNS)),
            "size": log1p(F.abs("quantity")),
            "price": log(unit_price + 0.01),
            "timing": asinh(datediff("entry_date", "requisition_date")),
        }
    )


def _moment_terms(value: Column) -> list[Column]:
    return [when(value.isNotNull(), 1.0), value, value * value]


def _aggregate_peer_sums(movements: DataFrame, zmm001: DataFrame) -> DataFrame:
    """Return one row per cell, with an ``of_<group>`` struct of sums for it and each peer group."""
    sums = [
        F.sum(term).alias(f"{signal.name}_{power}")
        for signal in _SIGNALS
        for power, term in enumerate(_moment_terms(col(signal.name)))
    ]
    cell_sums = movements.groupBy("cell", *_CELL_COLUMNS).agg(
        F.count("*").alias("movements"), *sums
    )
    cells = materialize(lookup(cell_sums, zmm001, ["material_id"], "material_group"))
    totals = struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))

    def aggregate_group(group: str) -> DataFrame:
        return materialize(
            cells.groupBy(*_PEER_GROUP_KEYS[group]).agg(totals.alias(f"of_{group}"))
        )

    result = cells.withColumn("of_cell", struct(*_SUM_COLUMNS))
    for group, group_sums in run_in_parallel(
        cells.sparkSession, aggregate_group, _PEER_GROUP_KEYS
    ).items():
        result = join_null_safe(result, group_sums, _PEER_GROUP_KEYS[group], "left")
    return result


def _fit_peer_profiles(movements: DataFrame, zmm001: DataFrame) -> DataFrame:
    """Return each cell's movement type share and signal sums.

    Both are smoothed by counting the broader peer group as one pseudo-observation.
    """

    def smooth_sums(signal: _Signal) -> list[Column]:
        peers = col(f"of_{signal.peers}")
        fallback = col(f"of_{signal.wider_peers}")
        count_col, *sum_cols = (f"{signal.name}_{power}" for power in range(3))
        smoothed = [
            (peers[name] + fallback[name] / fallback[count_col]).alias(name)
            for name in sum_cols
        ]
        return [peers[count_col].alias(count_col), *smoothed]

    plant_share = col("of_plant_and_type.movements") / col("of_plant.movements")
    type_share = (col("of_cell.movements") - 1 + plant_share) / col(
        "of_stock_row.movements"
    )
    sums = [column for signal in _SIGNALS for column in smooth_sums(signal)]
    return _aggregate_peer_sums(movements, zmm001).select(
        *_CELL_KEY, type_share.alias("type_share"), *sums
    )


def _leave_one_out_z_score(signal: _Signal) -> Column:
    """Return the absolute z-score against the peer group, excluding the movement itself."""
    value = col(signal.name)
    count, total, sum_squares = (col(f"{signal.name}_{power}") for power in range(3))
    mean = (total - value) / count
    variance = clip_at_zero((sum_squares - value * value) / count - mean * mean)
    return zero_if_null(F.abs(value - mean) / sqrt(variance + signal.min_spread**2))


def _type_rarity_score() -> Column:
    """Convert the movement type's frequency within its stock key to an approximate z-score."""
    return sqrt(F.abs(2 * log("type_share")))


def score_movement_anomalies(tables: Tables) -> DataFrame:
    """Return every movement with per-signal scores, a combined ``score`` and an ``audit_rank``.

    Scores are in standard deviations, or 0 where a signal cannot be computed. ``reason`` names the
    highest-scoring signal. Rank 1 is the most anomalous movement.
    """
    movements = _with_signals(tables)
    score_exprs = {
        signal.name: _leave_one_out_z_score(signal) for signal in _SIGNALS
    } | {"type": _type_rarity_score()}
    profiles = _fit_peer_profiles(movements, tables["zmm001"])
    signal_scores = join_summary(movements, profiles, _CELL_KEY, "left").select(
        "movement_id",
        *_CELL_COLUMNS,
        "entry_date",
        "quantity",
        to_euro("movement_value").alias("movement_value_euro"),
        *(
            (rint(score * 1000) / 1000).alias(f"{name}_score")
            for name, score in score_exprs.items()
        ),
    )
    score_cols = {name: col(f"{name}_score") for name in score_exprs}
    named_scores = [
        struct(z.alias("z"), lit(name).alias("name")) for name, z in score_cols.items()
    ]
    scored = signal_scores.select(
        "*",
        sqrt(sum(score * score for score in score_cols.values())).alias("score"),
        greatest(*named_scores)["name"].alias("reason"),
    )
    return with_global_rank(scored, [desc("score"), "movement_id"], "audit_rank")


def run_unusual_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`score_movement_anomalies` on the tables in ``data_dir``."""
    return score_movement_anomalies(open_tables(spark, data_dir))
