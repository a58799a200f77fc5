"""Purchasing reports: reorder points and purchase price gaps between plants."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    least,
    sqrt,
    struct,
    var_pop,
    year,
)

from stockflow.functions.rules import RECEIPT_TYPE
from stockflow.functions.values import clip_at_zero, zero_if_null, sum_or_zero, to_euro
from stockflow.operators.filters import (
    latest_months,
    open_lines,
    receipts_with_lead_time,
)
from stockflow.operators.frames import union_all
from stockflow.operators.lookups import with_exchange_rate
from stockflow.operators.skew import join_summary
from stockflow.schema import STOCK_KEY
from stockflow.sources.warehouse import Tables, open_tables

_DAYS_PER_MONTH = 30


def _demand_and_position(tables: Tables, months: int) -> DataFrame:
    """Compute the mean and variance of monthly issues, and unreserved on-hand and inbound stock."""
    lookback_months = latest_months(tables["mcba"], months)
    issued = col("issued_quantity")
    issues_df = tables["mcba"].filter(
        col("month_of_stock").isin(lookback_months) & (issued > 0)
    )
    supply = (
        zero_if_null("unrestricted")
        + zero_if_null("in_transfer")
        + zero_if_null("in_transit")
    )
    source_dfs = [
        issues_df.select(*STOCK_KEY, issued),
        tables["mb52"].select(*STOCK_KEY, supply.alias("supply")),
        open_lines(tables["zmb25"]).select(*STOCK_KEY, "remaining_quantity"),
    ]
    mean = F.sum(issued) / len(lookback_months)
    return (
        union_all(source_dfs)
        .groupBy(*STOCK_KEY)
        .agg(
            mean.alias("monthly_demand"),
            clip_at_zero(
                F.sum(issued * issued) / len(lookback_months) - mean * mean
            ).alias("variance"),
            (sum_or_zero("supply") - sum_or_zero("remaining_quantity")).alias(
                "available"
            ),
        )
        .dropna(subset="monthly_demand")
    )


def _with_lead_time(df: DataFrame, mb51_df: DataFrame) -> DataFrame:
    """Add ``lead``, the mean and variance of the lead time in days per plant and material.

    Falls back to the plant-wide statistics if the material has no lead times at that plant.
    """
    receipts_df = receipts_with_lead_time(mb51_df)
    lead_stats = struct(
        avg("lead_days").alias("mean"), var_pop("lead_days").alias("variance")
    )
    material_stats_df = receipts_df.groupBy("plant_id", "material_id").agg(
        lead_stats.alias("own")
    )
    plant_stats_df = receipts_df.groupBy("plant_id").agg(lead_stats.alias("usual"))
    joined_df = df.join(material_stats_df, ["plant_id", "material_id"], "left")
    joined_df = join_summary(joined_df, plant_stats_df, ["plant_id"], "left")
    return joined_df.select(*df.columns, coalesce("own", "usual").alias("lead"))


def reorder_points(
    tables: Tables, service_level: float = 0.95, months: int = 12
) -> DataFrame:
    """Compute the reorder point and current shortfall for each material with demand.

    The reorder point is the expected lead time demand plus a safety stock, sized to cover demand
    and lead time variability in a ``service_level`` fraction of order cycles. Months without a row
    count as zero demand. The reorder point is null at plants with no lead time data.
    """
    demand = col("monthly_demand")
    lead_months = col("lead.mean") / _DAYS_PER_MONTH
    lead_variance = col("lead.variance") / _DAYS_PER_MONTH**2
    lead_demand_stddev = sqrt(
        lead_months * col("variance") + demand * demand * lead_variance
    )
    safety_stock = lead_demand_stddev * NormalDist().inv_cdf(service_level)
    reorder_point = demand * lead_months + safety_stock
    return _with_lead_time(_demand_and_position(tables, months), tables["mb51"]).select(
        *STOCK_KEY,
        demand,
        col("lead.mean").alias("lead_days"),
        safety_stock.alias("safety_stock"),
        reorder_point.alias("reorder_point"),
        "available",
        (reorder_point - least(reorder_point, "available")).alias("shortfall"),
    )


def purchase_price_gaps(tables: Tables, min_premium: float = 0.05) -> DataFrame:
    """Find plants that paid over ``min_premium`` more than the cheapest plant, per material and year.

    Prices are quantity-weighted euro averages over a year's goods receipts. ``excess_euro`` is what
    the plant would have saved at the best price.
    """
    has_positive_amounts = (col("quantity") > 0) & (to_euro("movement_value") > 0)
    price = col("unit_price_euro")
    best_price = col("best.unit_price_euro")
    # Each window partition has at most one row per plant.
    material_year_window = Window.partitionBy("material_id", "entry_year")
    return (
        with_exchange_rate(tables["mb51"], tables["locations"], tables["zfi"])
        .filter(
            (col("movement_type") == RECEIPT_TYPE)
            & has_positive_amounts
            & isnotnull("entry_date")
        )
        .groupBy("material_id", year("entry_date").alias("entry_year"), "plant_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            (F.sum(to_euro("movement_value")) / F.sum("quantity")).alias(
                "unit_price_euro"
            ),
        )
        .withColumn("best", F.min(struct(price, "plant_id")).over(material_year_window))
        .filter(price > best_price * (1 + min_premium))
        .withColumns(
            {
                "best_plant_id": col("best.plant_id"),
                "best_price_euro": best_price,
                "excess_euro": (price - best_price) * col("quantity"),
            }
        )
        .drop("best")
    )


def run_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`reorder_points` on the tables in ``data_dir``."""
    return reorder_points(open_tables(spark, data_dir))


def run_purchase_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`purchase_price_gaps` on the tables in ``data_dir``."""
    return purchase_price_gaps(open_tables(spark, data_dir))
