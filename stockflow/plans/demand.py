"""Demand reports: stock coverage of open reservations, shortages and related reservations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
    when,
)

from stockflow.functions import exact
from stockflow.functions.calendar import format_month
from stockflow.functions.rules import is_open_line
from stockflow.functions.values import QUANTITY_TOLERANCE, default_if_null, zero_if_null
from stockflow.operators.components import with_component
from stockflow.operators.filters import open_lines
from stockflow.operators.frames import union_all
from stockflow.operators.keys import distinct_keys
from stockflow.operators.lookups import lookup, with_mrp_priority
from stockflow.operators.ordered import (
    WindowFrame,
    with_running_aggregates,
    running_total,
)
from stockflow.operators.pairs import find_frequent_pairs
from stockflow.operators.skew import join_summary
from stockflow.plans.views import with_remaining_stock
from stockflow.schema import LOCATION_KEY, PLANNING_KEY, RESERVATION_KEY, STOCK_KEY
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

# Sort order for allocating stock to open lines; null due dates sort first.
ALLOCATION_ORDER = ["due_date", *RESERVATION_KEY]


def material_shortages(tables: Tables) -> DataFrame:
    """Report where open demand exceeds stock, with the shortage and first short reservation and date."""
    lines = open_lines(tables["zmb25"]).dropna(subset=STOCK_KEY)
    lines = lines.select(*STOCK_KEY, *ALLOCATION_ORDER, "remaining_quantity")
    # Union the stock rows in: a join would shuffle a sliced hot key back into one partition.
    lines_and_stock = union_all(
        [lines, tables["mb52"].select(*STOCK_KEY, "unrestricted").dropna()]
    )
    aggregates = {
        "stock": running_total(
            exact.of(zero_if_null("unrestricted")), WindowFrame.WHOLE
        ),
        "demand": running_total(exact.of("remaining_quantity")),
    }
    return (
        with_running_aggregates(
            lines_and_stock, STOCK_KEY, ALLOCATION_ORDER, aggregates
        )
        .filter(
            isnotnull("remaining_quantity") & ~exact.less_or_equal("demand", "stock")
        )
        .groupBy(*STOCK_KEY)
        .agg(
            F.max(exact.to_double("demand")).alias("open_quantity"),
            F.max(exact.to_double("stock")).alias("total_stock"),
            F.max(exact.subtract_to_double("demand", "stock")).alias("shortage"),
            count("*").alias("short_lines"),
            F.min(struct(*ALLOCATION_ORDER)).alias("first_short"),
        )
        .select(
            *STOCK_KEY,
            "open_quantity",
            "total_stock",
            "shortage",
            "short_lines",
            col("first_short.reservation_id").alias("first_short_reservation_id"),
            col("first_short.due_date").alias("first_short_date"),
        )
    )


def _classify_line_coverage(tables: Tables, *extra_columns: str) -> DataFrame:
    """Flag each open line as exactly one of ``covered``, ``similar`` (substitutable) or ``short``."""
    required_columns = [
        *STOCK_KEY,
        *RESERVATION_KEY,
        "remaining_quantity",
        "delivery_date",
        "required_date",
    ]
    lines = open_lines(tables["zmb25"]).select(
        *required_columns, "is_deleted", "is_final_issue", *extra_columns
    )
    is_covered = col("leftover_stock") >= 0
    is_covered_by_similar = col("leftover_similar_stock") >= 0
    return with_remaining_stock(lines, tables["mb52"], tables["picps"]).withColumns(
        {
            "covered": is_covered,
            "similar": ~is_covered & is_covered_by_similar,
            "short": ~is_covered & ~is_covered_by_similar,
        }
    )


def maintenance_order_readiness(tables: Tables) -> DataFrame:
    """Classify each maintenance order as ready, needing substitutes or waiting for material."""
    is_short_without_requisition = col("short") & col("purchase_requisition").isNull()
    status = (
        when(col("short_lines") > 0, "waiting")
        .when(col("similar_lines") > 0, "substitute")
        .otherwise("ready")
    )
    return (
        _classify_line_coverage(tables, "maintenance_order", "purchase_requisition")
        .dropna(subset="maintenance_order")
        .groupBy("maintenance_order")
        .agg(
            count("*").alias("open_lines"),
            count_if("covered").alias("covered_lines"),
            count_if("similar").alias("similar_lines"),
            count_if("short").alias("short_lines"),
            count_if(is_short_without_requisition).alias("short_without_requisition"),
            F.min("delivery_date").alias("first_due_date"),
        )
        .withColumn("status", status)
    )


def coverage_by_priority(tables: Tables) -> DataFrame:
    """Compute the share of open lines covered by stock per project, MRP priority and due month."""
    lines = with_mrp_priority(_classify_line_coverage(tables), tables["zmrp"])
    short_material = when(col("short"), col("material_id"))
    return (
        lookup(lines, tables["locations"], LOCATION_KEY, "project")
        .groupBy(
            "project", "mrp_priority", format_month("delivery_date").alias("due_month")
        )
        .agg(
            count("*").alias("open_lines"),
            count_if("covered").alias("covered_lines"),
            count_if("similar").alias("similar_lines"),
            (count_if("covered") / count("*")).alias("covered_share"),
            count_distinct(short_material).alias("short_materials"),
        )
    )


def planning_proposal_gaps(tables: Tables) -> DataFrame:
    """Find open demand that exceeds on-hand stock, incoming stock and proposed purchases combined.

    The planning key has no plant, so plants that share a warehouse code are aggregated together.
    """
    lines = open_lines(tables["zmb25"]).dropna(subset=PLANNING_KEY)
    demand = lines.groupBy(*PLANNING_KEY).agg(
        F.sum("remaining_quantity").alias("open_quantity")
    )
    supply = (
        tables["mb52"]
        .groupBy(*PLANNING_KEY)
        .agg(
            F.sum("unrestricted").alias("on_hand"),
            F.sum(zero_if_null("in_transfer") + zero_if_null("in_transit")).alias(
                "incoming"
            ),
        )
    )
    supply_columns = ["on_hand", "incoming", "proposed_quantity"]
    gap = (
        col("open_quantity")
        - col("on_hand")
        - col("incoming")
        - col("proposed_quantity")
    )
    demand_with_supply = demand.join(supply, PLANNING_KEY, "left")
    return (
        lookup(
            demand_with_supply,
            tables["zmrp"],
            PLANNING_KEY,
            "mrp_priority",
            "proposed_quantity",
        )
        .fillna(0, supply_columns)
        .select(
            *PLANNING_KEY,
            "mrp_priority",
            "open_quantity",
            *supply_columns,
            gap.alias("gap"),
        )
        .filter(col("gap") > QUANTITY_TOLERANCE)
    )


def _non_deleted_lines(tables: Tables) -> DataFrame:
    return tables["zmb25"].filter(~default_if_null("is_deleted", False))


def materials_reserved_together(tables: Tables, min_support: int = 3) -> DataFrame:
    """Find pairs of materials that frequently co-occur on a reservation, as candidates for kits.

    ``lift`` is the ratio of observed co-occurrences to the number expected under independence.
    """
    lines = _non_deleted_lines(tables).dropna(subset="material_id")
    basket_items = materialize(distinct_keys(lines, ["reservation_id", "material_id"]))
    basket_items = basket_items.toDF("basket", "item")
    item_support = materialize(basket_items.groupBy("item").count())
    reservation_count = basket_items.agg(count_distinct("basket")).scalar()
    support_product = col("reservations_a").cast("double") * col("reservations_b")
    return (
        find_frequent_pairs(basket_items, min_support)
        .join(item_support.toDF("a", "reservations_a"), "a")
        .join(item_support.toDF("b", "reservations_b"), "b")
        .select(
            col("a").alias("material_a"),
            col("b").alias("material_b"),
            "together",
            "reservations_a",
            "reservations_b",
            (
                col("together").cast("double") * reservation_count / support_product
            ).alias("lift"),
        )
    )


def reservation_clusters(tables: Tables) -> DataFrame:
    """Find connected components of reservations sharing orders or requisitions, to gauge delay impact."""
    lines = _non_deleted_lines(tables)
    documents = lines.unpivot(
        "reservation_id",
        ["maintenance_order", "purchase_requisition"],
        "kind",
        "number",
    ).dropna()
    document_key = concat_ws(":", "number", "kind").alias("link")
    edges = documents.select("reservation_id", document_key).distinct()
    reservations = lines.groupBy("reservation_id").agg(
        count_if(is_open_line()).alias("open")
    )
    clustered_df = with_component(reservations, edges, "reservation_id", "cluster_id")
    cluster_totals = clustered_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_reservations"),
        F.sum("open").alias("cluster_open_lines"),
    )
    return join_summary(
        clustered_df.select("reservation_id", "cluster_id"),
        cluster_totals,
        ["cluster_id"],
    )


def run_material_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`material_shortages` on the tables in ``data_dir``."""
    return material_shortages(open_tables(spark, data_dir))


def run_maintenance_order_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`maintenance_order_readiness` on the tables in ``data_dir``."""
    return maintenance_order_readiness(open_tables(spark, data_dir))


def run_coverage_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`coverage_by_priority` on the tables in ``data_dir``."""
    return coverage_by_priority(open_tables(spark, data_dir))


def run_planning_proposal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`planning_proposal_gaps` on the tables in ``data_dir``."""
    return planning_proposal_gaps(open_tables(spark, data_dir))


def run_materials_reserved_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`materials_reserved_together` on the tables in ``data_dir``."""
    return materials_reserved_together(open_tables(spark, data_dir))


def run_reservation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`reservation_clusters` on the tables in ``data_dir``."""
    return reservation_clusters(open_tables(spark, data_dir))
