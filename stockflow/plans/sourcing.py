"""Internal sourcing: stock transfers between locations and purchases they could have replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from stockflow.functions.calendar import format_month
from stockflow.functions.rules import RECEIPT_TYPE, TRANSFER_TYPES
from stockflow.functions.values import to_euro
from stockflow.operators.filters import filter_in_stock
from stockflow.operators.lookups import lookup, with_exchange_rate
from stockflow.operators.ordered import with_running_aggregates, running_count
from stockflow.operators.skew import join_summary
from stockflow.schema import LOCATION_KEY, STOCK_KEY
from stockflow.sources.warehouse import Tables, open_tables


def internal_supply_routes(tables: Tables) -> DataFrame:
    """Aggregate transfers by source and destination, including those with only one side posted.

    Among postings with the same material, movement type, entry date and absolute quantity, the
    k-th dispatch is matched to the k-th receipt.
    """
    match_key = ["material_id", "movement_type", "entry_date", "size"]
    is_transfer = col("movement_type").isin(*TRANSFER_TYPES) & (col("quantity") != 0)
    postings = (
        tables["mb51"]
        .filter(is_transfer & isnotnull("entry_date"))
        .withColumns({"size": F.abs("quantity"), "arrives": col("quantity") > 0})
        .select("movement_id", *match_key, "arrives", *LOCATION_KEY, "movement_value")
    )
    numbered = with_running_aggregates(
        postings, [*match_key, "arrives"], ["movement_id"], {"turn": running_count()}
    )
    value_euro = (F.abs("movement_value") * col("exchange_rate")).alias("euros")

    def get_posting(is_inbound: bool) -> Column:
        return F.max(
            when(col("arrives") == is_inbound, struct(*LOCATION_KEY, value_euro))
        )

    status = when(isnull("to"), "not_received").when(isnull("from"), "not_sent")
    route_columns = [
        col(side)[key].alias(f"{side}_{key}")
        for side in ("from", "to")
        for key in LOCATION_KEY
    ]
    return (
        with_exchange_rate(numbered, tables["locations"], tables["zfi"])
        .groupBy(*match_key, "turn")
        .agg(get_posting(False).alias("from"), get_posting(True).alias("to"))
        .groupBy(status.otherwise("paired").alias("status"), *route_columns)
        .agg(
            count("*").alias("transfers"),
            count_distinct("material_id").alias("materials"),
            F.max("entry_date").alias("last_entry_date"),
            F.sum("from.euros").alias("sent_euro"),
            F.sum("to.euros").alias("received_euro"),
        )
    )


def avoidable_purchases(tables: Tables) -> DataFrame:
    """Find purchases requested while the same or a similar material was idle elsewhere in the country.

    Stock is idle if it had no receipts or issues in the month before the requisition. Purchases
    are evaluated independently, so the same stock can be counted more than once.
    """
    join_key = ["pool", "country_code", "stock_month"]
    pool_id = coalesce(concat(lit("g"), "pic_number"), concat(lit("m"), "material_id"))

    def with_join_key(df: DataFrame, month: Column) -> DataFrame:
        with_country = with_exchange_rate(
            df, tables["locations"], tables["zfi"], "country_code"
        )
        with_group = lookup(
            with_country, tables["picps"], ["material_id"], "pic_number"
        )
        return with_group.withColumns({"pool": pool_id, "stock_month": month}).dropna(
            subset=join_key
        )

    idle_stock = filter_in_stock(tables["mcba"]).filter(
        "issued_quantity = 0 AND received_quantity = 0"
    )
    stock_desc_key = struct((-col("stock_quantity")).alias("less"), *STOCK_KEY)
    # The collected array is bounded: each join key has at most one offer per known location.
    offers = (
        with_join_key(idle_stock, col("month_of_stock"))
        .groupBy(*join_key, *LOCATION_KEY)
        .agg(F.min(stock_desc_key).alias("top"), F.sum("stock_quantity").alias("all"))
        .groupBy(*join_key)
        .agg(sort_array(collect_list(struct("top", "all"))).alias("offers"))
    )

    def is_other_location(offer: Column) -> Column:
        return array(*(offer["top"][key] for key in LOCATION_KEY)) != array(
            *LOCATION_KEY
        )

    receipts = (
        tables["mb51"]
        .filter(col("movement_type") == RECEIPT_TYPE)
        .filter("quantity > 0")
    )
    purchases = with_join_key(
        receipts, format_month(add_months("requisition_date", -1))
    )
    idle_quantity = aggregate("offers.all", lit(0.0), lambda acc, x: acc + x)
    avoidable_quantity = least("quantity", idle_quantity)
    return (
        join_summary(purchases, offers, join_key)
        .withColumn("offers", F.filter("offers", is_other_location))
        .filter(size("offers") > 0)
        .select(
            "movement_id",
            "stock_month",
            idle_quantity.alias("idle_quantity"),
            *(get("offers", 0)["top"][key].alias(f"source_{key}") for key in STOCK_KEY),
            avoidable_quantity.alias("avoidable_quantity"),
            (avoidable_quantity / col("quantity") * to_euro("movement_value")).alias(
                "avoidable_euro"
            ),
        )
    )


def run_internal_supply_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`internal_supply_routes` on the tables in ``data_dir``."""
    return internal_supply_routes(open_tables(spark, data_dir))


def run_avoidable_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`avoidable_purchases` on the tables in ``data_dir``."""
    return avoidable_purchases(open_tables(spark, data_dir))
