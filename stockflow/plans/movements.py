"""Reports on the movement history: volumes, lead times, running balances and likely errors."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    desc,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    year,
)

from stockflow.functions.calendar import format_month, month_start
from stockflow.functions.rules import REVERSED_TYPES
from stockflow.functions.values import (
    sum_inflow,
    label,
    zero_if_null,
    sum_outflow,
    round_to_cents,
    to_euro,
)
from stockflow.operators.filters import real_movements, receipts_with_lead_time
from stockflow.operators.lookups import lookup, with_exchange_rate
from stockflow.operators.ordered import (
    WindowFrame,
    with_running_aggregates,
    running_max,
    running_sum,
    top_n_per_group,
)
from stockflow.operators.quantiles import exact_quantiles
from stockflow.operators.skew import join_summary
from stockflow.schema import STOCK_KEY
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

# Sort by entry date first so that late-arriving movements stay in chronological order.
POSTING_ORDER = ["entry_date", "movement_id"]


def euro_flow_aggregates() -> list[Column]:
    """Return aggregates for euro inflow, euro outflow and movements without an exchange rate."""
    value_euro = to_euro("movement_value")
    return [
        sum_inflow(value_euro).alias("inflow_euro"),
        sum_outflow(value_euro).alias("outflow_euro"),
        count_if(col("exchange_rate").isNull()).alias("unrated_movements"),
    ]


def monthly_movement_summary(tables: Tables) -> DataFrame:
    """Aggregate euro inflows and outflows by plant, month and movement type group."""
    with_rate_df = with_exchange_rate(
        tables["mb51"], tables["locations"], tables["zfi"]
    )
    return (
        lookup(
            with_rate_df,
            tables["movement_types"],
            ["movement_type"],
            "movement_type_group",
        )
        .groupBy(
            "plant_id",
            month_start("entry_date").alias("entry_month"),
            "movement_type_group",
        )
        .agg(
            count("*").alias("movements"),
            count_distinct("material_id").alias("materials"),
            *euro_flow_aggregates(),
        )
        .withColumn("entry_month", format_month("entry_month"))
    )


def top_consumed_materials(tables: Tables, top_n: int = 20) -> DataFrame:
    """Return the top materials by consumption value per project and year, net of reversals."""
    consumption_types_df = tables["movement_types"].filter("is_used_in_reservations")
    issues_df = tables["mb51"].join(consumption_types_df, "movement_type", "left_semi")
    consumption_df = (
        with_exchange_rate(issues_df, tables["locations"], tables["zfi"], "project")
        .dropna(subset=["entry_date", "project", "exchange_rate"])
        .groupBy("project", year("entry_date").alias("entry_year"), "material_id")
        .agg(
            round_to_cents(-F.sum(to_euro("movement_value"))).alias("consumed_euro"),
            count("*").alias("movements"),
        )
        .filter(col("consumed_euro") > 0)
    )
    rank_order = [desc("consumed_euro"), "material_id"]
    top_df = top_n_per_group(
        consumption_df, ["project", "entry_year"], rank_order, top_n, "value_rank"
    )
    return lookup(
        top_df, tables["zmm001"], ["material_id"], "material_description"
    ).select(
        "project",
        "entry_year",
        "value_rank",
        "material_id",
        label("material_id", "material_description").alias("material"),
        "consumed_euro",
        "movements",
    )


def receipt_lead_times(tables: Tables) -> DataFrame:
    """Summarize requisition-to-receipt days per plant and material group, with exact quantiles."""
    key = ["plant_id", "material_group"]
    receipts_df = receipts_with_lead_time(tables["mb51"])
    with_group_df = lookup(
        receipts_df, tables["zmm001"], ["material_id"], "material_group"
    )
    quantiles = {"median_days": 0.5, "p90_days": 0.9, "max_days": 1.0}
    return exact_quantiles(with_group_df, key, "lead_days", quantiles).select(
        *key,
        col("count").alias("receipts"),
        col("mean").alias("mean_days"),
        "median_days",
        "p90_days",
        col("max_days").cast("int"),
    )


def running_stock_balance(tables: Tables) -> DataFrame:
    """Compute the running balance per material and location after each movement."""
    movements_df = tables["mb51"].select(
        "movement_id", *STOCK_KEY, "entry_date", "quantity"
    )
    aggregates = {
        "balance": running_sum(zero_if_null("quantity")),
        "previous_date": running_max("entry_date", WindowFrame.BEFORE),
    }
    return with_running_aggregates(
        movements_df, STOCK_KEY, POSTING_ORDER, aggregates
    ).select(
        *movements_df.columns,
        "balance",
        datediff("entry_date", "previous_date").alias("days_since_previous"),
    )


def match_reversals(tables: Tables) -> DataFrame:
    """Match each reversal to the latest earlier posting that it exactly cancels, if any.

    Each reversal is normalized to the type and sign of the posting it would cancel. It then shares
    a window partition with its candidates, so a running maximum finds the latest one without a
    self-join.
    """
    movement_type = col("movement_type")
    is_reversal = movement_type.isin(*REVERSED_TYPES)
    original_type_map = create_map(*map(lit, itertools.chain(*REVERSED_TYPES.items())))
    sign = when(is_reversal, -1.0).otherwise(1.0)
    # Adding 0.0 normalizes the -0.0 produced by negating a zero amount.
    amounts = [
        (sign * col(name) + 0.0).alias(name) for name in ("quantity", "movement_value")
    ]
    postings_df = (
        tables["mb51"]
        .filter(is_reversal | movement_type.isin(*REVERSED_TYPES.values()))
        .select(
            *POSTING_ORDER,
            *STOCK_KEY,
            "reservation_id",
            coalesce(original_type_map[movement_type], movement_type).alias(
                "posting_type"
            ),
            *amounts,
            is_reversal.alias("is_reversal"),
        )
    )
    is_reversible = (
        ~col("is_reversal") & isnotnull("entry_date") & isnotnull("quantity")
    )
    aggregates = {"original": running_max(when(is_reversible, struct(*POSTING_ORDER)))}
    match_key = [
        *STOCK_KEY,
        "reservation_id",
        "posting_type",
        "quantity",
        "movement_value",
    ]
    # Reversals are rare, so a semi-join on their key hashes drops most postings before the sort.
    match_key_hash = xxhash64(*match_key).alias("twin_hash")
    reversal_hashes_df = (
        postings_df.filter("is_reversal").select(match_key_hash).distinct()
    )
    hashed_df = postings_df.select("*", match_key_hash)
    candidates_df = join_summary(
        hashed_df, reversal_hashes_df, ["twin_hash"], "left_semi"
    )
    return (
        with_running_aggregates(
            materialize(candidates_df), match_key, POSTING_ORDER, aggregates
        )
        .filter("is_reversal")
        .select(
            col("movement_id").alias("reversal_id"),
            col("original.movement_id").alias("original_id"),
            datediff("entry_date", "original.entry_date").alias("days_between"),
        )
    )


def price_outliers(
    tables: Tables, factor: float = 10, min_movements: int = 10
) -> DataFrame:
    """Find likely entry errors: movements priced far above or below their material's median."""
    movements_df = real_movements(tables["mb51"]).filter(col("quantity") != 0)
    unit_price = try_divide(F.abs(to_euro("movement_value")), F.abs("quantity"))
    prices_df = with_exchange_rate(
        movements_df, tables["locations"], tables["zfi"]
    ).select("movement_id", "material_id", unit_price.alias("unit_price_euro"))
    price = col("unit_price_euro")
    median = col("median_price_euro")
    quantiles = {"median_price_euro": 0.5}
    medians_df = exact_quantiles(
        prices_df, ["material_id"], "unit_price_euro", quantiles
    )
    valid_medians_df = medians_df.filter((col("count") >= min_movements) & (median > 0))
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        join_summary(
            prices_df, valid_medians_df.select("material_id", median), ["material_id"]
        )
        .select(*prices_df.columns, median, direction.alias("direction"))
        .dropna(subset="direction")
    )


def run_monthly_movement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`monthly_movement_summary` on the tables in ``data_dir``."""
    return monthly_movement_summary(open_tables(spark, data_dir))


def run_top_consumed_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`top_consumed_materials` on the tables in ``data_dir``."""
    return top_consumed_materials(open_tables(spark, data_dir))


def run_receipt_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`receipt_lead_times` on the tables in ``data_dir``."""
    return receipt_lead_times(open_tables(spark, data_dir))


def run_running_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`running_stock_balance` on the tables in ``data_dir``."""
    return running_stock_balance(open_tables(spark, data_dir))


def run_match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`match_reversals` on the tables in ``data_dir``."""
    return match_reversals(open_tables(spark, data_dir))


def run_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`price_outliers` on the tables in ``data_dir``."""
    return price_outliers(open_tables(spark, data_dir))
