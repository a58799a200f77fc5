"""Backtest of the reorder points against a past year's daily demand."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    datediff,
    greatest,
    isnotnull,
    lit,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
)

from stockflow.functions import exact
from stockflow.functions.rules import ISSUE_TYPES
from stockflow.functions.values import bind_once
from stockflow.plans.purchasing import reorder_points
from stockflow.schema import STOCK_KEY
from stockflow.sources.warehouse import Tables, open_tables


def simulate_replenishment(tables: Tables, year: int = 2020) -> DataFrame:
    """Simulate a min/max policy over one year and report the fill rate and average stock.

    Stock starts at the maximum: the reorder point plus one month of demand. Each day, due orders
    are received, demand is served from stock and unmet demand is lost. If on-hand plus on-order
    stock is then below the minimum, an order raises it to the maximum. Without a reorder point,
    only the demand is reported.
    """
    year_start = datetime.date(year, 1, 1)
    days_in_year = (datetime.date(year + 1, 1, 1) - year_start).days
    min_stock = _round_up("reorder_point")
    policy_df = reorder_points(tables).select(
        *STOCK_KEY,
        min_stock.alias("minimum_stock"),
        (min_stock + _round_up("monthly_demand")).alias("maximum_stock"),
        greatest(ceil("lead_days"), lit(1)).alias("lead"),
    )
    simulated_df = (
        policy_df.join(_daily_demand(tables["mb51"], year_start), STOCK_KEY, "left")
        .withColumn("demands", coalesce("demands", array()))
        .withColumn("end", _replay(days_in_year))
    )
    demand = exact.to_double(_sum_quantities(col("demands")))
    served = exact.to_double("end.served")
    return simulated_df.select(
        *STOCK_KEY,
        "minimum_stock",
        "maximum_stock",
        demand.alias("demand_quantity"),
        served.alias("served_quantity"),
        try_divide(served, demand).alias("fill_rate"),
        "end.short_days",
        "end.orders_placed",
        (col("end.stock_days") / days_in_year).alias("average_stock"),
    )


def _round_up(col_name: str) -> Column:
    rounded = F.round(col_name, 6)
    return rint(rounded) + (rint(rounded) < rounded).cast("double")


def _daily_demand(mb51_df: DataFrame, year_start: datetime.date) -> DataFrame:
    """Collect the year's ``demands`` per stock key as a sorted array of at most one entry per day."""
    is_issue = col("movement_type").isin(*ISSUE_TYPES) & (col("quantity") < 0)
    in_year = col("entry_date").between(
        year_start, year_start.replace(month=12, day=31)
    )
    return (
        mb51_df.filter(is_issue & in_year)
        .groupBy(*STOCK_KEY, datediff("entry_date", lit(year_start)).alias("day"))
        .agg(exact.total(exact.of(-col("quantity"))).alias("quantity"))
        .groupBy(*STOCK_KEY)
        .agg(sort_array(collect_list(struct("day", "quantity"))).alias("demands"))
    )


def _sum_quantities(entries: Column) -> Column:
    return aggregate(entries["quantity"], exact.of(lit(0.0)), exact.plus)


def _replay(days_in_year: int) -> Column:
    """Fold the daily demands into the year-end simulation state.

    Only demand triggers an order, so days without demand are skipped. ``position`` is on-hand plus
    on-order stock. ``stock_days`` is the sum of end-of-day stock over the year, accumulated by
    weighting each stock change by the number of days remaining.
    """
    min_stock = exact.of("minimum_stock")
    max_stock = exact.of("maximum_stock")

    def build_state(*values: Column) -> Column:
        names = [
            "position",
            "under_way",
            "served",
            "short_days",
            "orders_placed",
            "stock_days",
        ]
        return struct(
            *(value.alias(name) for value, name in zip(values, names, strict=True))
        )

    def apply_demand(state: Column, demand: Column) -> Column:
        day, requested = demand["day"], demand["quantity"]
        open_orders = F.filter(state["under_way"], lambda order: order["due"] > day)
        on_hand = exact.minus(state["position"], _sum_quantities(open_orders))

        def build_next_state(served: Column) -> Column:
            position = exact.minus(state["position"], served)
            due_day = day + col("lead")
            should_reorder = ~exact.less_or_equal(min_stock, position)
            order = struct(
                due_day.alias("due"), exact.minus(max_stock, position).alias("quantity")
            )
            received_in_year = when(
                should_reorder & (due_day < days_in_year),
                exact.to_double(order["quantity"]),
            )
            return build_state(
                when(should_reorder, max_stock).otherwise(position),
                when(should_reorder, array_append(open_orders, order)).otherwise(
                    open_orders
                ),
                exact.plus(state["served"], served),
                state["short_days"] + (served != requested).cast("int"),
                state["orders_placed"] + should_reorder.cast("int"),
                state["stock_days"]
                - exact.to_double(served) * (days_in_year - day)
                + received_in_year.otherwise(0.0) * (days_in_year - due_day),
            )

        served_quantity = bind_once(
            on_hand,
            lambda stock: when(
                exact.less_or_equal(requested, stock), requested
            ).otherwise(stock),
        )
        return bind_once(served_quantity, build_next_state)

    empty_orders = array().cast(
        f"array<struct<due: long, quantity: {exact.QUANTITY_TYPE}>>"
    )
    zero = exact.of(lit(0.0))
    initial_stock_days = col("maximum_stock") * days_in_year
    initial_state = build_state(
        max_stock, empty_orders, zero, lit(0), lit(0), initial_stock_days
    )
    return when(
        isnotnull("maximum_stock"), aggregate("demands", initial_state, apply_demand)
    )


def run_simulate_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`simulate_replenishment` on the tables in ``data_dir``."""
    return simulate_replenishment(open_tables(spark, data_dir))
