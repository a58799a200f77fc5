"""Monthly consumption reports: inventory turnover, stockouts and demand rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from stockflow.functions.values import QUANTITY_TOLERANCE, default_if_null, sum_or_zero
from stockflow.operators.filters import filter_valid_months, latest_months
from stockflow.operators.lookups import with_mrp_priority
from stockflow.operators.ordered import WindowFrame, monthly_series_window
from stockflow.schema import STOCK_KEY
from stockflow.sources.warehouse import Tables, open_tables


def inventory_turnover(tables: Tables, months: int = 12) -> DataFrame:
    """Compute stock turns and months of cover per plant and material over the latest ``months``."""
    recent_months = latest_months(tables["mcba"], months)
    closing_stock = when(
        col("month_of_stock").isin(recent_months[:1]), col("stock_quantity")
    )

    def safe_divide(dividend: Column, divisor: str) -> Column:
        return when(col(divisor) > QUANTITY_TOLERANCE, dividend / col(divisor))

    return (
        tables["mcba"]
        .filter(col("month_of_stock").isin(recent_months))
        .groupBy("plant_id", "material_id")
        .agg(
            sum_or_zero("issued_quantity").alias("issued_quantity"),
            (sum_or_zero("stock_quantity") / len(recent_months)).alias("average_stock"),
            sum_or_zero(closing_stock).alias("closing_stock"),
        )
        .select(
            "*",
            safe_divide(col("issued_quantity"), "average_stock").alias("turns"),
            safe_divide(
                col("closing_stock") * len(recent_months), "issued_quantity"
            ).alias("months_of_cover"),
        )
    )


def stockout_spells(tables: Tables) -> DataFrame:
    """Find runs of consecutive month-end stockouts per material, and whether stock recovered."""
    series_window = monthly_series_window("month_number")
    month = col("month_number")
    stock = col("stock_quantity")
    restocked_next_month = lead(when(stock > 0, month)).over(series_window) == month + 1
    spells = (
        filter_valid_months(tables["mcba"])
        .withColumn("restocked_next", default_if_null(restocked_next_month, False))
        .filter(stock <= 0)
        .withColumn("spell", month - row_number().over(series_window))
        .groupBy(*STOCK_KEY, "spell")
        .agg(
            F.min("month_of_stock").alias("first_month"),
            F.max("month_of_stock").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            bool_or("restocked_next").alias("recovered"),
        )
    )
    return with_mrp_priority(spells, tables["zmrp"]).select(
        *STOCK_KEY,
        "first_month",
        "last_month",
        "month_count",
        "recovered",
        "mrp_priority",
    )


def intermittent_demand_rate(tables: Tables, alpha: float = 0.1) -> DataFrame:
    """Estimate monthly demand for rarely issued materials using Croston's method.

    Issue sizes and intervals are exponentially smoothed separately. The recurrence is unrolled
    into a weighted sum, in which each later issue decays all earlier weights by ``1 - alpha``.
    """
    series_window = monthly_series_window("month_number")
    unbounded_window = series_window.rowsBetween(*WindowFrame.WHOLE.value)
    previous_month = coalesce(
        lag("month_number").over(series_window), col("first_month") - 1
    )
    later_issue_count = count("*").over(unbounded_window) - row_number().over(
        series_window
    )
    initial_weight = when(row_number().over(series_window) == 1, 1.0).otherwise(alpha)
    return (
        filter_valid_months(tables["mcba"])
        .withColumn("first_month", F.min("month_number").over(series_window))
        .filter(col("issued_quantity") > 0)
        .withColumns(
            {
                "gap": col("month_number") - previous_month,
                "share": initial_weight * F.pow(lit(1 - alpha), later_issue_count),
            }
        )
        .groupBy(*STOCK_KEY)
        .agg(
            count("*").alias("demand_months"),
            F.sum(col("share") * col("issued_quantity")).alias("smoothed_size"),
            F.sum(col("share") * col("gap")).alias("smoothed_interval"),
        )
        .withColumn("monthly_rate", col("smoothed_size") / col("smoothed_interval"))
    )


def run_inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`inventory_turnover` on the tables in ``data_dir``."""
    return inventory_turnover(open_tables(spark, data_dir))


def run_stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stockout_spells` on the tables in ``data_dir``."""
    return stockout_spells(open_tables(spark, data_dir))


def run_intermittent_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`intermittent_demand_rate` on the tables in ``data_dir``."""
    return intermittent_demand_rate(open_tables(spark, data_dir))
