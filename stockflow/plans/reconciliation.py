"""Reconciliation checks for consistency within and across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, when

from stockflow.functions.calendar import is_valid_month, month_start
from stockflow.functions.rules import book_stock, is_placeholder
from stockflow.functions.values import (
    sum_inflow,
    zero_if_null,
    sum_outflow,
    plant_price,
    quantities_differ,
    sum_or_zero,
    to_euro,
    value_at_plant_price,
)
from stockflow.operators.filters import filter_valid_months, filter_latest_period
from stockflow.operators.frames import union_all
from stockflow.operators.keys import distinct_keys
from stockflow.operators.lookups import with_exchange_rate
from stockflow.operators.ordered import monthly_series_window
from stockflow.schema import STOCK_KEY, TABLES, VALUATION_KEY, order_by_selectivity
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

_BALANCE_KEY = [*STOCK_KEY, "month_of_stock"]


def find_duplicate_movements(tables: Tables) -> DataFrame:
    """Find groups of movements that differ only in their id and may have been loaded twice."""
    content_cols = [name for name in TABLES["mb51"].columns if name != "movement_id"]
    grouped = tables["mb51"].groupBy(*content_cols)
    return (
        grouped.agg(
            F.min("movement_id").alias("first_movement_id"),
            F.max("movement_id").alias("last_movement_id"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select(
            "first_movement_id",
            "last_movement_id",
            *STOCK_KEY,
            "entry_date",
            "copies",
            (col("movement_value") * (col("copies") - 1)).alias("surplus_value"),
        )
    )


def reconcile_movements_with_history(tables: Tables) -> DataFrame:
    """Find monthly movement totals that do not match the stock history's receipts and issues.

    Months with no history rows at all are outside the history's range and are not compared.
    """
    history_df = tables["mcba"]
    movements_df = (
        tables["mb51"]
        .dropna(subset=["warehouse_id", "quantity"])
        .select(*STOCK_KEY, month_start("entry_date").alias("first_day"), "quantity")
        .join(_distinct_valid_months(history_df), "first_day")
    )
    history_flows_df = history_df.select(
        *_BALANCE_KEY, "received_quantity", "issued_quantity", lit(True).alias("booked")
    )
    status = (
        when(count("booked") == 0, "no_history")
        .when(count("quantity") == 0, "no_movements")
        .otherwise("differs")
    )
    return (
        union_all([movements_df, history_flows_df])
        .groupBy(*_BALANCE_KEY)
        .agg(
            sum_inflow("quantity").alias("moved_in"),
            sum_outflow("quantity").alias("moved_out"),
            sum_or_zero("received_quantity").alias("received_quantity"),
            sum_or_zero("issued_quantity").alias("issued_quantity"),
            status.alias("status"),
        )
        .filter(
            quantities_differ("moved_in", "received_quantity")
            | quantities_differ("moved_out", "issued_quantity")
        )
    )


def _distinct_valid_months(history_df: DataFrame) -> DataFrame:
    """Return the history's distinct months with their ``first_day``, null for invalid months."""
    first_day = when(
        is_valid_month("month_of_stock"), col("month_of_stock").try_cast("date")
    )
    months_df = distinct_keys(history_df, ["month_of_stock"])
    return materialize(months_df.withColumn("first_day", first_day))


def reconcile_plant_valuation(tables: Tables) -> DataFrame:
    """Compare warehouse and plant quantities, and the two euro valuations, per plant and month.

    Only balances that can be valued by both methods are summed, so the totals are comparable.
    """
    with_rate_df = with_exchange_rate(
        tables["mcba"], tables["locations"], tables["zfi"]
    )
    quantity = col("stock_quantity")
    value_by_rate = to_euro("stock_value")
    key = order_by_selectivity(VALUATION_KEY)
    warehouse_totals_df = with_rate_df.groupBy(*key).agg(
        sum_or_zero(quantity).alias("warehouse_quantity"),
        F.sum(when(value_by_rate.isNotNull(), quantity)).alias("rated_quantity"),
        F.sum(when(quantity.isNotNull(), value_by_rate)).alias("rated_value"),
    )
    valuation_df = tables["sp99"].filter(~is_placeholder(TABLES["sp99"]))
    plant_stock_df = valuation_df.select(
        *key,
        zero_if_null("quantity").alias("plant_quantity"),
        plant_price().alias("unit_price_euro"),
    )
    in_history = col("warehouse_quantity").isNotNull()
    in_valuation = col("plant_quantity").isNotNull()
    is_mismatch = quantities_differ("warehouse_quantity", "plant_quantity")
    has_price = col("unit_price_euro").isNotNull()
    return (
        warehouse_totals_df.join(plant_stock_df, key, "full")
        .groupBy("plant_id", "month_of_stock")
        .agg(
            count_if(in_history & in_valuation).alias("materials_compared"),
            count_if(is_mismatch).alias("quantity_mismatches"),
            count_if(~in_valuation).alias("only_in_history"),
            count_if(~in_history).alias("only_in_valuation"),
            sum_or_zero(when(has_price, col("rated_value"))).alias(
                "value_by_rate_euro"
            ),
            sum_or_zero(value_at_plant_price("rated_quantity")).alias(
                "value_by_plant_price_euro"
            ),
        )
    )


def reconcile_stock_snapshot(tables: Tables) -> DataFrame:
    """Find quantity mismatches between the current snapshot and the history's latest month.

    The stock position comes from the snapshot and its value from the history, so each mismatch is
    stock that is reported but not valued, or valued but not on hand.
    """
    snapshot_df = tables["mb52"].select(*STOCK_KEY, book_stock().alias("counted"))
    closing_quantity = zero_if_null("stock_quantity").alias("closed")
    status = (
        when(count("closed") == 0, "no_history")
        .when(count("counted") == 0, "no_snapshot")
        .otherwise("differs")
    )
    return (
        union_all(
            [
                snapshot_df,
                filter_latest_period(tables["mcba"]).select(
                    *STOCK_KEY, closing_quantity
                ),
            ]
        )
        .groupBy(*STOCK_KEY)
        .agg(
            sum_or_zero("counted").alias("snapshot_quantity"),
            sum_or_zero("closed").alias("history_quantity"),
            status.alias("status"),
        )
        .filter(quantities_differ("snapshot_quantity", "history_quantity"))
    )


def stock_rollforward_breaks(tables: Tables) -> DataFrame:
    """Find monthly balances that do not equal the previous balance plus receipts minus issues."""
    window = monthly_series_window("month_number")
    opening_quantity = lag("stock_quantity").over(window)
    expected_quantity = (
        opening_quantity
        + zero_if_null("received_quantity")
        - zero_if_null("issued_quantity")
    )
    months_skipped = col("month_number") - lag("month_number").over(window) - 1
    return (
        filter_valid_months(tables["mcba"])
        .dropna(subset="stock_quantity")
        .select(
            *_BALANCE_KEY,
            lag("month_of_stock").over(window).alias("previous_month"),
            months_skipped.alias("months_skipped"),
            "stock_quantity",
            expected_quantity.alias("expected_quantity"),
        )
        .filter(quantities_differ("stock_quantity", "expected_quantity"))
    )


def reservation_fulfilment(tables: Tables) -> DataFrame:
    """Compare the withdrawn quantity per reservation and material with the posted movements."""
    key = ["reservation_id", "material_id"]
    reservations_df = (
        tables["zmb25"]
        .dropna(subset="material_id")
        .groupBy(*key)
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("required_quantity").alias("required_quantity"),
            sum_or_zero("remaining_quantity").alias("remaining_quantity"),
        )
    )
    movement_totals_df = (
        tables["mb51"]
        .groupBy(*key)
        .agg(
            count("*").alias("movements"),
            F.sum(-col("quantity")).alias("issued_quantity"),
            F.max("entry_date").alias("last_entry_date"),
        )
    )
    withdrawn_quantity = col("required_quantity") - col("remaining_quantity")
    joined_df = reservations_df.join(movement_totals_df, key, "left").fillna(
        0, ["movements", "issued_quantity"]
    )
    return joined_df.withColumn(
        "agrees", ~quantities_differ("issued_quantity", withdrawn_quantity)
    )


def run_repeated_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_duplicate_movements` on the tables in ``data_dir``."""
    return find_duplicate_movements(open_tables(spark, data_dir))


def run_reconcile_movements_with_history(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run :func:`reconcile_movements_with_history` on the tables in ``data_dir``."""
    return reconcile_movements_with_history(open_tables(spark, data_dir))


def run_reconcile_plant_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`reconcile_plant_valuation` on the tables in ``data_dir``."""
    return reconcile_plant_valuation(open_tables(spark, data_dir))


def run_stock_rollforward_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stock_rollforward_breaks` on the tables in ``data_dir``."""
    return stock_rollforward_breaks(open_tables(spark, data_dir))


def run_reservation_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`reservation_fulfilment` on the tables in ``data_dir``."""
    return reservation_fulfilment(open_tables(spark, data_dir))


def run_reconcile_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`reconcile_stock_snapshot` on the tables in ``data_dir``."""
    return reconcile_stock_snapshot(open_tables(spark, data_dir))
