"""Controlling reports: material cost allocation and month-end close delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    last_day,
    lit,
    min_by,
    struct,
    when,
)

from stockflow.functions.calendar import format_month
from stockflow.functions.values import sum_or_zero, to_euro, value_at_plant_price
from stockflow.operators.filters import latest_unit_prices, open_lines
from stockflow.operators.frames import union_all
from stockflow.operators.lookups import with_exchange_rate
from stockflow.operators.ordered import with_running_aggregates, running_max
from stockflow.schema import LOCATION_KEY
from stockflow.sources.warehouse import Tables, open_tables

# Tolerance for the floating-point error left when an issue and its reversal are summed.
_EURO_TOLERANCE = 0.000001


def charge_material_costs(tables: Tables) -> DataFrame:
    """Compute actual and committed material costs in euros per maintenance order and cost centre.

    A movement is charged to the receiver of its reservation's first line for that material, or is
    unassigned if none exists. Reversals reduce the cost. Open lines use the plant's latest price.
    """
    join_key = ["reservation_id", "material_id"]
    receiver_columns = ["receiver_kind", "receiver_id"]
    receiver_kind = when(isnotnull("maintenance_order"), "order").when(
        isnotnull("destination_cost_centre"), "cost_centre"
    )
    receiver_id = coalesce("maintenance_order", "destination_cost_centre")
    lines = tables["zmb25"].withColumns(
        {"receiver_kind": receiver_kind, "receiver_id": receiver_id}
    )
    first_receiver = min_by(struct(*receiver_columns), "reservation_item_id").alias(
        "first"
    )
    receivers = (
        lines.groupBy(*join_key).agg(first_receiver).select(*join_key, "first.*")
    )

    chargeable_types = tables["movement_types"].filter("is_used_in_reservations")
    chargeable_movements = tables["mb51"].join(
        chargeable_types, "movement_type", "left_semi"
    )
    actual_costs = (
        with_exchange_rate(chargeable_movements, tables["locations"], tables["zfi"])
        .groupBy(*join_key, "plant_id")
        .agg(
            count("*").alias("movements"),
            F.sum(-to_euro("movement_value")).alias("actual_euro"),
            count_if(isnull("exchange_rate")).alias("unvalued_items"),
        )
        .join(receivers, join_key, "left")
    )
    prices = latest_unit_prices(tables["sp99"])
    priced_lines = open_lines(lines).join(prices, ["material_id", "plant_id"], "left")
    committed_costs = priced_lines.select(
        "plant_id",
        *receiver_columns,
        lit(1).alias("open_lines"),
        value_at_plant_price("remaining_quantity").alias("committed_euro"),
        isnull("unit_price_euro").cast("long").alias("unvalued_items"),
    )

    def sum_euros(column_name: str) -> Column:
        total = F.sum(column_name)
        return (
            when(F.abs(total) > _EURO_TOLERANCE, total)
            .otherwise(0.0)
            .alias(column_name)
        )

    return (
        union_all([actual_costs, committed_costs])
        .fillna({"receiver_kind": "unassigned"})
        .groupBy("plant_id", *receiver_columns)
        .agg(
            sum_or_zero("movements").alias("movements"),
            sum_or_zero("open_lines").alias("open_lines"),
            sum_euros("actual_euro"),
            sum_euros("committed_euro"),
            F.sum("unvalued_items").alias("unvalued_items"),
        )
    )


def month_close_delays(tables: Tables, percent_loaded: int = 99) -> DataFrame:
    """Report late-arriving movements and the days needed to close each month, per plant.

    IDs follow load order, so the running maximum of ``entry_date`` is a lower bound on load date.
    """
    movements = tables["mb51"].select(
        "movement_id", *LOCATION_KEY, "entry_date", "movement_value"
    )
    aggregates = {"load_day": running_max("entry_date")}
    loaded_movements = with_running_aggregates(
        movements.dropna(subset="entry_date"), [], ["movement_id"], aggregates
    )
    month_end = last_day("entry_date")
    delay_days = datediff("load_day", "entry_date")
    days_overdue = greatest(datediff("load_day", month_end), lit(0))
    daily_totals = (
        with_exchange_rate(loaded_movements, tables["locations"], tables["zfi"])
        .groupBy(
            "plant_id", month_end.alias("month_end"), days_overdue.alias("overdue")
        )
        .agg(
            count("*").alias("movements"),
            count_if(delay_days > 0).alias("late"),
            F.max(delay_days).alias("delay"),
            F.sum(F.abs("movement_value") * col("exchange_rate")).alias("euros"),
        )
    )
    # Window partitions stay small: each plant and month has at most one row per calendar day.
    month_window = Window.partitionBy("plant_id", "month_end")
    cumulative_count, total_count = (
        F.sum("movements").over(window)
        for window in (month_window.orderBy("overdue"), month_window)
    )
    is_after_month_end = col("overdue") > 0
    return (
        daily_totals.withColumn(
            "closable", 100 * cumulative_count >= percent_loaded * total_count
        )
        .groupBy("plant_id", format_month("month_end").alias("entry_month"))
        .agg(
            F.sum("movements").alias("movements"),
            F.sum("late").alias("late_movements"),
            F.max("delay").alias("max_delay_days"),
            sum_or_zero(when(is_after_month_end, col("movements"))).alias(
                "after_month_movements"
            ),
            sum_or_zero(when(is_after_month_end, col("euros"))).alias(
                "after_month_euro"
            ),
            F.min(when(col("closable"), col("overdue"))).alias("days_to_close"),
        )
    )


def run_charge_material_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`charge_material_costs` on the tables in ``data_dir``."""
    return charge_material_costs(open_tables(spark, data_dir))


def run_month_close_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`month_close_delays` on the tables in ``data_dir``."""
    return month_close_delays(open_tables(spark, data_dir))
