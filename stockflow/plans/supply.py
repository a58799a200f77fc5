"""Demand fulfilment from available stock: allocation, substitutes and transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    last,
    lead,
    least,
    struct,
    to_json,
    when,
)

from stockflow.functions import exact
from stockflow.functions.values import NEGLIGIBLE_QUANTITY, clip_at_zero, sum_or_zero
from stockflow.operators.allocation import allocate_lines
from stockflow.operators.filters import open_lines
from stockflow.operators.frames import union_all
from stockflow.operators.kits import release_kits
from stockflow.operators.lookups import (
    POOL_KEY,
    lookup,
    with_material_category,
    with_on_hand,
)
from stockflow.operators.ordered import WindowFrame, top_n_per_group
from stockflow.operators.skew import join_summary, materialize_if_shuffled
from stockflow.plans.demand import ALLOCATION_ORDER
from stockflow.schema import LOCATION_KEY, RESERVATION_KEY, STOCK_KEY
from stockflow.sources.warehouse import Tables, open_tables


def similar_stock_pools(tables: Tables) -> DataFrame:
    """Sum usable stock of interchangeable materials per location and find the best-stocked one."""
    stock = col("unrestricted")
    stock_desc_key = when(
        stock.isNotNull(), struct((-stock).alias("less"), "material_id")
    )
    pools = with_material_category(tables["mb52"], tables["picps"]).groupBy(*POOL_KEY)
    return pools.agg(
        F.sum(stock).alias("total_similar_stock"),
        count("*").alias("materials"),
        F.min(stock_desc_key)["material_id"].alias("largest_material_id"),
    )


def _stock_and_demand(tables: Tables) -> DataFrame:
    """Return ``total_stock`` and exact open ``demand`` per location and material, defaulting to 0."""
    stock = tables["mb52"].select(*STOCK_KEY, "unrestricted")
    lines = open_lines(tables["zmb25"]).dropna(subset=STOCK_KEY)
    combined = union_all([stock, lines.select(*STOCK_KEY, "remaining_quantity")])
    return combined.groupBy(*STOCK_KEY).agg(
        sum_or_zero("unrestricted").alias("total_stock"),
        exact.total(exact.of("remaining_quantity")).alias("demand"),
    )


def _available_stock() -> Column:
    """Return the stock available for allocation, treating negative book stock as zero."""
    return exact.of(clip_at_zero("total_stock"))


def substitute_suggestions(tables: Tables, max_suggestions: int = 3) -> DataFrame:
    """For each shortage, suggest the similar materials at its location with the largest surplus.

    A material with a shortage has no surplus, so all shortages in a pool share the same top N.
    """
    pool_key = [*LOCATION_KEY, "pic_number"]
    balances = _stock_and_demand(tables).join(tables["picps"], "material_id")
    surplus = exact.subtract_to_double(exact.of("total_stock"), "demand")
    shortages = balances.filter((exact.to_double("demand") > 0) & (surplus < 0)).select(
        *pool_key, "material_id", (-surplus).alias("shortage")
    )
    candidates = balances.filter(surplus > 0).select(
        *pool_key,
        col("material_id").alias("substitute_id"),
        surplus.alias("spare_quantity"),
    )
    order_by = [desc("spare_quantity"), "substitute_id"]
    top_candidates = top_n_per_group(
        candidates, pool_key, order_by, max_suggestions, "choice"
    )
    return join_summary(shortages, top_candidates, pool_key).select(
        *STOCK_KEY,
        "choice",
        "substitute_id",
        "shortage",
        "spare_quantity",
        least("shortage", "spare_quantity").alias("usable_quantity"),
    )


def transfer_plan(tables: Tables) -> DataFrame:
    """Match shortages to surpluses in the same country, largest first, using each unit at most once.

    Shortages and surpluses are each converted to cumulative quantity ranges. The interval between
    two consecutive range endpoints maps to one source and one destination, and its length is the
    quantity to transfer. A window partition has at most one row per known location.
    """
    partition_key = ["material_id", "country_code"]
    surplus = exact.subtract_to_double(_available_stock(), "demand")
    imbalances = (
        lookup(
            _stock_and_demand(tables), tables["locations"], LOCATION_KEY, "country_code"
        )
        .filter(col("country_code").isNotNull() & (surplus != 0))
        .select(
            *partition_key,
            struct(*LOCATION_KEY).alias("location"),
            (surplus > 0).alias("gives"),
            F.abs(surplus).alias("size"),
        )
        .repartition(*partition_key)
    )
    cumulative_window = Window.partitionBy(*partition_key, "gives").orderBy(
        desc("size"), "location"
    )
    endpoints = imbalances.withColumn("end", F.sum("size").over(cumulative_window))

    endpoint_window = Window.partitionBy(*partition_key).orderBy(
        desc("end"), "size", desc("location"), "gives"
    )

    def forward_fill_location(condition: Column) -> Column:
        last_location = last(when(condition, col("location")), ignorenulls=True)
        return last_location.over(
            endpoint_window.rowsBetween(*WindowFrame.THROUGH.value)
        )

    intervals = endpoints.select(
        *partition_key,
        forward_fill_location(col("gives")).alias("from"),
        forward_fill_location(~col("gives")).alias("to"),
        (col("end") - lead("end", default=0.0).over(endpoint_window)).alias("quantity"),
    )
    route_columns = [
        col(side)[key].alias(f"{side}_{key}")
        for side in ("from", "to")
        for key in LOCATION_KEY
    ]
    transfers = intervals.dropna(subset=["from", "to"]).filter(
        col("quantity") > NEGLIGIBLE_QUANTITY
    )
    return transfers.select(*partition_key, *route_columns, "quantity")


def allocate_whole_lines(tables: Tables) -> DataFrame:
    """Allocate stock to open lines by due date, skipping any line that cannot be filled in full."""
    lines = with_on_hand(open_lines(tables["zmb25"]), tables["mb52"])
    lines_with_stock = lines.select(
        *STOCK_KEY, *ALLOCATION_ORDER, "remaining_quantity", "total_stock"
    )
    allocation_input = materialize_if_shuffled(
        lines_with_stock, tables["mb52"]
    ).withColumns(
        {"quantity": exact.of("remaining_quantity"), "stock": _available_stock()}
    )
    return allocate_lines(allocation_input, STOCK_KEY, ALLOCATION_ORDER).select(
        *RESERVATION_KEY, *STOCK_KEY, "remaining_quantity", "allocated", "stock_after"
    )


def release_complete_orders(tables: Tables) -> DataFrame:
    """Release maintenance orders by due date, but only if all their materials are available."""
    lines = open_lines(tables["zmb25"]).dropna(subset=["maintenance_order", *STOCK_KEY])
    orders = lines.groupBy("maintenance_order").agg(
        F.min("due_date").alias("due_date"), count("*").alias("open_lines")
    )
    demand = lines.groupBy("maintenance_order", *STOCK_KEY).agg(
        exact.total(exact.of("remaining_quantity")).alias("quantity")
    )
    demand_with_due_date = join_summary(demand, orders, ["maintenance_order"])
    requirements = with_on_hand(demand_with_due_date, tables["mb52"]).select(
        col("maintenance_order").alias("kit"),
        col("due_date").alias("due"),
        to_json(array(*STOCK_KEY)).alias("item"),
        "quantity",
        _available_stock().alias("stock"),
    )
    release_decisions = release_kits(requirements).withColumnRenamed(
        "kit", "maintenance_order"
    )
    return orders.join(release_decisions, "maintenance_order")


def run_similar_stock_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`similar_stock_pools` on the tables in ``data_dir``."""
    return similar_stock_pools(open_tables(spark, data_dir))


def run_substitute_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`substitute_suggestions` on the tables in ``data_dir``."""
    return substitute_suggestions(open_tables(spark, data_dir))


def run_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`transfer_plan` on the tables in ``data_dir``."""
    return transfer_plan(open_tables(spark, data_dir))


def run_allocate_whole_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`allocate_whole_lines` on the tables in ``data_dir``."""
    return allocate_whole_lines(open_tables(spark, data_dir))


def run_release_complete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`release_complete_orders` on the tables in ``data_dir``."""
    return release_complete_orders(open_tables(spark, data_dir))
