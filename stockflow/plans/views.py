"""The nine reporting views, covering stock levels, valuation and demand coverage."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, substring

from stockflow.functions import exact
from stockflow.functions.rules import due_date, open_quantity
from stockflow.functions.values import (
    label,
    location_id,
    zero_if_null,
    to_euro,
    value_at_plant_price,
)
from stockflow.operators import lookups
from stockflow.operators.filters import filter_in_stock, filter_latest_period
from stockflow.operators.frames import union_all
from stockflow.operators.keys import find_orphan_keys, union_keys
from stockflow.operators.ordered import (
    WindowFrame,
    with_running_aggregates,
    with_running_aggregates_lazy,
    running_total,
)
from stockflow.operators.skew import materialize_if_shuffled
from stockflow.schema import (
    MATERIAL_CHILD_TABLES,
    PLANNING_KEY,
    RESERVATION_KEY,
    STOCK_KEY,
    STOCK_STATES,
)
from stockflow.session import run_in_parallel
from stockflow.sources.warehouse import (
    Snapshot,
    Tables,
    open_tables,
    remove_publish_listener,
)

# Names of the dataset that stores last movement dates and of the job that maintains it.
LAST_MOVEMENTS = "last_movements"
POSITION_JOB = "stock_position"


def last_movements(tables: Tables) -> DataFrame:
    """Return each material's last effective movement date, incrementally if stored dates exist."""
    if not (isinstance(tables, Snapshot) and tables.has_seen(POSITION_JOB)):
        return lookups.last_movement(tables["mb51"])
    increment = lookups.last_movement(tables.unseen("mb51", POSITION_JOB))
    combined = increment.unionByName(tables.read(LAST_MOVEMENTS, increment.schema))
    return combined.groupBy(*PLANNING_KEY).agg(
        F.max("last_movement").alias("last_movement")
    )


def stock_position(tables: Tables) -> DataFrame:
    """Return current stock per location and material with its MRP priority and last movement."""
    stock = lookups.with_mrp_priority(tables["mb52"], tables["zmrp"])
    return lookups.with_last_movement(stock, last_movements(tables)).select(
        location_id(), "material_id", *STOCK_STATES, "mrp_priority", "last_movement"
    )


def with_euro_values(balances: DataFrame, tables: Tables) -> DataFrame:
    """Value monthly balances in euros, both at the current exchange rate and at the plant price."""
    with_rates = lookups.with_exchange_rate(
        balances, tables["locations"], tables["zfi"]
    )
    return lookups.with_plant_valuation(with_rates, tables["sp99"]).withColumns(
        {
            "stock_value_euro": to_euro("stock_value"),
            "issued_value_euro": to_euro("issued_value"),
            "stock_sp_value_euro": value_at_plant_price("stock_quantity"),
        }
    )


def current_balances(tables: Tables) -> DataFrame:
    """Return the latest month's positive balances with their euro values and last movements."""
    history, valuations = (
        (
            tables.recent(name, as_of="mcba")
            if isinstance(tables, Snapshot)
            else tables[name]
        )
        for name in ("mcba", "sp99")
    )
    lookup_tables = {
        "locations": tables["locations"],
        "zfi": tables["zfi"],
        "sp99": filter_latest_period(valuations, of=history),
    }
    valued = with_euro_values(
        filter_in_stock(filter_latest_period(history)), lookup_tables
    )
    return lookups.with_last_movement(valued, last_movements(tables))


def current_stock_valuation(tables: Tables) -> DataFrame:
    """Return the latest month's positive stock with both euro valuations and its last movement."""
    return lookups.with_mrp_priority(current_balances(tables), tables["zmrp"]).select(
        location_id(),
        "material_id",
        "stock_quantity",
        "stock_value_euro",
        "month_of_stock",
        "mrp_priority",
        "stock_sp_value_euro",
        "last_movement",
    )


def with_remaining_stock(
    lines: DataFrame, mb52: DataFrame, picps: DataFrame, deferred: bool = False
) -> DataFrame:
    """Add the stock remaining after each reservation line and all lines due before it are filled.

    ``leftover_stock`` covers the line's own material and ``leftover_similar_stock`` its whole
    category; a negative value is a shortage. ``delivery_date`` is overwritten with the due date.
    """
    demand = lines.withColumns(
        {"delivery_date": due_date(), "corrected_remaining_quantity": open_quantity()}
    )
    # Union the stock rows with the lines. Each material has one category, so a single shuffle on
    # the pool key yields stock totals and running demand at both material and pool level.
    combined = union_all([demand, mb52.select(*STOCK_KEY, "unrestricted").dropna()])
    combined = lookups.with_material_category(combined, picps)
    stock_quantity = exact.of(zero_if_null("unrestricted"))
    demand_quantity = exact.of("corrected_remaining_quantity")
    order_by = ["delivery_date", *RESERVATION_KEY]
    aggregates = {
        "pool_stock": running_total(stock_quantity, WindowFrame.WHOLE),
        "pool_demand": running_total(demand_quantity),
        "own_stock": running_total(
            stock_quantity, WindowFrame.WHOLE, per=["material_id"]
        ),
        "own_demand": running_total(demand_quantity, per=["material_id"]),
    }
    if deferred:
        bucket_key = struct(
            "delivery_date", substring("reservation_id", 1, 3).alias("leading")
        )
        with_totals = with_running_aggregates_lazy(
            combined, lookups.POOL_KEY, order_by, aggregates, bucket_key
        )
    else:
        with_totals = with_running_aggregates(
            materialize_if_shuffled(combined, picps),
            lookups.POOL_KEY,
            order_by,
            aggregates,
        )
    return with_totals.filter(col("unrestricted").isNull()).withColumns(
        {
            "total_stock": exact.to_double("own_stock"),
            "total_similar_stock": exact.to_double("pool_stock"),
            "leftover_stock": exact.subtract_to_double("own_stock", "own_demand"),
            "leftover_similar_stock": exact.subtract_to_double(
                "pool_stock", "pool_demand"
            ),
        }
    )


def reservation_coverage(tables: Tables, deferred: bool = False) -> DataFrame:
    """Return every reservation line with the remaining stock of its own and similar materials.

    By default, skewed pools are detected eagerly and split into even buckets. If ``deferred``,
    evaluation is lazy and pools are bucketed by due date and reservation ID prefix. Both modes
    return the same rows.
    """
    coverage = with_remaining_stock(
        tables["zmb25"], tables["mb52"], tables["picps"], deferred
    )
    return lookups.with_mrp_priority(coverage, tables["zmrp"]).select(
        location_id(),
        *RESERVATION_KEY,
        "material_id",
        "material_category",
        "required_quantity",
        "remaining_quantity",
        "corrected_remaining_quantity",
        "purchase_requisition",
        "maintenance_order",
        "is_deleted",
        "is_final_issue",
        "creation_date",
        "delivery_date",
        "mrp_priority",
        "leftover_stock",
        "total_stock",
        "total_similar_stock",
        "leftover_similar_stock",
    )


def to_ledger_entries(
    movements: DataFrame, tables: Tables, *leading_columns: str
) -> DataFrame:
    """Convert batch or streaming movements to the ledger schema, with ``leading_columns`` first."""
    with_rates = lookups.with_exchange_rate(
        movements, tables["locations"], tables["zfi"]
    )
    return lookups.with_mrp_priority(with_rates, tables["zmrp"]).select(
        *leading_columns,
        location_id(),
        "material_id",
        "quantity",
        "movement_type",
        "entry_date",
        "requisition_date",
        to_euro("movement_value").alias("movement_value_euro"),
        "reservation_id",
        "mrp_priority",
    )


def movement_ledger(tables: Tables) -> DataFrame:
    """Return every movement with its value in euros and its MRP priority."""
    return to_ledger_entries(tables["mb51"], tables)


def material_catalog(tables: Tables) -> DataFrame:
    """Return the material dimension, with display labels for each material and its group."""
    return tables["zmm001"].select(
        "material_id",
        label("material_id", "material_description").alias("material"),
        label("material_group", "material_group_description").alias("material_group"),
        "unit",
        "material_type",
    )


def stock_history(tables: Tables) -> DataFrame:
    """Return monthly stock and issues per location and material, valued in euros."""
    valued = with_euro_values(tables["mcba"], tables)
    return lookups.with_mrp_priority(valued, tables["zmrp"]).select(
        location_id(),
        "material_id",
        "mrp_type",
        "mrp_priority",
        "month_of_stock",
        "stock_quantity",
        "stock_value_euro",
        "issued_quantity",
        "issued_value_euro",
        "stock_sp_value_euro",
    )


def planning_priorities(tables: Tables) -> DataFrame:
    """Return MRP priorities by location, falling back to the warehouse code if no plant matches."""
    with_plant = lookups.resolve_plant(tables["zmrp"], tables["locations"])
    return with_plant.select(location_id(), "material_id", "mrp_priority")


def location_directory(tables: Tables) -> DataFrame:
    """Return the location dimension, with display labels for plants and warehouses."""
    return tables["locations"].select(
        location_id(),
        label("plant_id", "plant_name").alias("plant"),
        label("warehouse_id", "warehouse_name").alias("warehouse"),
        "country",
        "project",
    )


def missing_materials(tables: Tables) -> DataFrame:
    """Return referenced IDs not in the material master, plus null if a reservation has no material."""
    referenced_keys = union_keys(
        (tables[name] for name in MATERIAL_CHILD_TABLES), ["material_id"]
    )
    return find_orphan_keys(referenced_keys, tables["zmm001"], ["material_id"])


# View builders, keyed by the view name exposed to SQL clients.
VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    "mb52_view": stock_position,
    "mcba_current_view": current_stock_valuation,
    "zmb25_view": partial(reservation_coverage, deferred=True),
    "mb51_view": movement_ledger,
    "zmm001_view": material_catalog,
    "mcba_view": stock_history,
    "zmrp_view": planning_priorities,
    "locations_view": location_directory,
    "missing_materials": missing_materials,
}


def publish_views(tables: Tables) -> list[str]:
    """Register temporary views pinned to ``tables``, replacing any views with the same names.

    Nothing is read until a view is queried. For views that refresh after each warehouse load,
    see :func:`stockflow.jobs.serving.open_warehouse`.
    """
    spark = tables["locations"].sparkSession
    remove_publish_listener(spark)
    views = run_in_parallel(spark, lambda name: VIEWS[name](tables), VIEWS)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def describe_views(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return the row count and sorted column names of each view, as seen by a SQL client."""

    def describe(name: str) -> DataFrame:
        view = spark.table(name)
        return view.agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            lit(",".join(sorted(view.columns))).alias("column_names"),
        )

    return union_all(describe(name) for name in names)


def run_publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine views and return their row counts and column names."""
    return describe_views(spark, publish_views(open_tables(spark, data_dir)))


def run_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stock_position` on the tables in ``data_dir``."""
    return stock_position(open_tables(spark, data_dir))


def run_current_stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`current_stock_valuation` on the tables in ``data_dir``."""
    return current_stock_valuation(open_tables(spark, data_dir))


def run_reservation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`reservation_coverage` on the tables in ``data_dir``."""
    return reservation_coverage(open_tables(spark, data_dir))


def run_movement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`movement_ledger` on the tables in ``data_dir``."""
    return movement_ledger(open_tables(spark, data_dir))


def run_material_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`material_catalog` on the tables in ``data_dir``."""
    return material_catalog(open_tables(spark, data_dir))


def run_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stock_history` on the tables in ``data_dir``."""
    return stock_history(open_tables(spark, data_dir))


def run_planning_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`planning_priorities` on the tables in ``data_dir``."""
    return planning_priorities(open_tables(spark, data_dir))


def run_location_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`location_directory` on the tables in ``data_dir``."""
    return location_directory(open_tables(spark, data_dir))


def run_missing_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`missing_materials` on the tables in ``data_dir``."""
    return missing_materials(open_tables(spark, data_dir))
