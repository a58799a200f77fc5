"""Approximate reports using sketches, with a single scan of movements and a bounded shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from stockflow.functions.calendar import format_month, month_start
from stockflow.functions.values import to_euro
from stockflow.operators.filters import real_movements
from stockflow.operators.lookups import with_exchange_rate
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

# Sketches of 2**14 entries have a relative standard error of about 0.8%.
_LOG_NOMINAL_ENTRIES = 14
# The reciprocal of the maximum quantile rank error.
_QUANTILE_ACCURACY = 2000
# Enough counters to keep the frequency error below 0.1% of all rows, regardless of row order.
_SKETCH_COUNTERS = 4096
# Level names indexed by grouping ID, where the high bit is the plant and the low bit is the month.
_GROUPING_LEVELS = ["plant_month", "plant", "month", "total"]


def approx_active_materials(tables: Tables) -> DataFrame:
    """Estimate distinct materials with real movements per plant and month, including totals."""
    monthly_sketches = (
        real_movements(tables["mb51"])
        .dropna(subset="entry_date")
        .groupBy("plant_id", month_start("entry_date").alias("entry_month"))
        .agg(
            count("*").alias("movements"),
            hll_sketch_agg(xxhash64("material_id"), _LOG_NOMINAL_ENTRIES).alias(
                "materials"
            ),
        )
        .withColumn("entry_month", format_month("entry_month"))
    )
    cube_df = monthly_sketches.cube("plant_id", "entry_month").agg(
        lit(_GROUPING_LEVELS)[grouping_id()].alias("level_name"),
        F.sum("movements").alias("movements"),
        hll_sketch_estimate(hll_union_agg("materials")).alias("distinct_materials"),
    )
    return cube_df.select(
        "level_name", "plant_id", "entry_month", "movements", "distinct_materials"
    )


def approx_movement_value_quantiles(tables: Tables) -> DataFrame:
    """Estimate p50, p90 and p99 of the absolute euro value per plant and movement type."""
    quantiles = {"p50_euro": 0.5, "p90_euro": 0.9, "p99_euro": 0.99}
    abs_value_euro = F.abs(to_euro("movement_value"))
    estimates = percentile_approx(
        abs_value_euro, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        with_exchange_rate(tables["mb51"], tables["locations"], tables["zfi"])
        .dropna(subset="exchange_rate")
        .groupBy("plant_id", "movement_type")
        .agg(
            count("*").alias("movements"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(abs_value_euro).alias("max_euro"),
        )
    )


def approx_busiest_materials(tables: Tables) -> DataFrame:
    """Return all materials with at least 1% of a plant's real movements, and none below 0.5%."""
    min_share = 0.0075
    top_k = call_function(
        "approx_top_k",
        col("material_id"),
        lit(int(2 / min_share)),
        lit(_SKETCH_COUNTERS),
    )
    return (
        real_movements(tables["mb51"])
        .groupBy("plant_id")
        .agg(top_k.alias("top"), count("*").alias("plant_movements"))
        .select(
            "plant_id",
            inline("top").alias("material_id", "estimated_movements"),
            "plant_movements",
        )
        .filter(col("estimated_movements") >= min_share * col("plant_movements"))
    )


def approx_plant_overlap(tables: Tables) -> DataFrame:
    """Estimate the material overlap of each pair of plants, to find plants that could share stock.

    Each plant is first aggregated to one theta sketch, so the self-join pairs plants, not movements.
    """
    sketch = theta_sketch_agg(xxhash64("material_id"), _LOG_NOMINAL_ENTRIES).alias(
        "range"
    )
    plant_sketches = materialize(
        real_movements(tables["mb51"]).groupBy("plant_id").agg(sketch)
    )
    all_plants = plant_sketches.agg(collect_list("plant_id")).scalar()
    intersection_size = theta_sketch_estimate(theta_intersection("range_a", "range_b"))
    union_size = theta_sketch_estimate(
        theta_union("range_a", "range_b", _LOG_NOMINAL_ENTRIES)
    )
    return (
        plant_sketches.toDF("plant_a", "range_a")
        .withColumn("plant_b", explode(all_plants))
        .filter(col("plant_a") < col("plant_b"))
        .join(plant_sketches.toDF("plant_b", "range_b"), "plant_b")
        .select(
            "plant_a",
            "plant_b",
            intersection_size.alias("shared_materials"),
            least(intersection_size / union_size, lit(1.0)).alias("jaccard"),
        )
    )


def run_approx_active_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`approx_active_materials` on the tables in ``data_dir``."""
    return approx_active_materials(open_tables(spark, data_dir))


def run_approx_movement_value_quantiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run :func:`approx_movement_value_quantiles` on the tables in ``data_dir``."""
    return approx_movement_value_quantiles(open_tables(spark, data_dir))


def run_approx_busiest_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`approx_busiest_materials` on the tables in ``data_dir``."""
    return approx_busiest_materials(open_tables(spark, data_dir))


def run_approx_plant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`approx_plant_overlap` on the tables in ``data_dir``."""
    return approx_plant_overlap(open_tables(spark, data_dir))
