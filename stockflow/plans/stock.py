"""Current stock reports: ageing, dead stock, point-in-time balances and count sampling."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
    xxhash64,
)

from stockflow.functions.rules import REPORT_DATE, book_stock
from stockflow.functions.values import (
    sum_inflow,
    location_id,
    zero_if_null,
    sum_outflow,
    sum_or_zero,
    value_at_plant_price,
)
from stockflow.operators.filters import latest_unit_prices, open_lines
from stockflow.operators.frames import union_all
from stockflow.operators.keys import distinct_keys
from stockflow.operators.lookups import with_last_movement
from stockflow.operators.ordered import (
    WindowFrame,
    with_running_aggregates,
    running_count,
)
from stockflow.plans.views import current_balances, last_movements
from stockflow.schema import LOCATION_KEY, STOCK_KEY
from stockflow.sources.warehouse import Tables, open_tables

# Default as-of date for rolling back stock: the end of the last half-year.
AUDIT_DAY = datetime.date(2020, 6, 30)


def _idle_days(report_date: datetime.date) -> Column:
    return datediff(lit(report_date), "last_movement")


def stock_ageing_bands(
    tables: Tables, report_date: datetime.date = REPORT_DATE
) -> DataFrame:
    """Aggregate each location's current stock value into bands of days since the last movement."""
    age_days = _idle_days(report_date)
    age_band = (
        when(age_days <= 90, "0-90")
        .when(age_days <= 180, "91-180")
        .when(age_days <= 365, "181-365")
        .otherwise("366+")
    )
    by_band = current_balances(tables).groupBy(
        location_id(), age_band.alias("age_band")
    )
    return by_band.agg(
        count("*").alias("materials"),
        count_if(col("stock_value_euro").isNull()).alias("unrated_materials"),
        F.sum("stock_value_euro").alias("stock_value_euro"),
        F.sum("stock_sp_value_euro").alias("stock_sp_value_euro"),
    )


def dead_stock(
    tables: Tables, report_date: datetime.date = REPORT_DATE, max_idle_days: int = 365
) -> DataFrame:
    """Return unreserved stock idle for over ``max_idle_days``, with its value and demand elsewhere."""
    stock = tables["mb52"].filter(col("unrestricted") > 0)
    lines = open_lines(tables["zmb25"])
    demand = lines.groupBy("material_id").agg(
        F.sum("remaining_quantity").alias("demand")
    )
    return (
        with_last_movement(stock, last_movements(tables))
        .withColumn("idle_days", _idle_days(report_date))
        .filter(col("idle_days") > max_idle_days)
        .join(distinct_keys(lines, STOCK_KEY), STOCK_KEY, "left_anti")
        .join(latest_unit_prices(tables["sp99"]), ["plant_id", "material_id"], "left")
        .join(demand, "material_id", "left")
        .select(
            *STOCK_KEY,
            "unrestricted",
            "last_movement",
            "idle_days",
            value_at_plant_price("unrestricted").alias("value_euro"),
            zero_if_null("demand").alias("demand_elsewhere"),
        )
    )


def stock_at_date(tables: Tables, as_of_date: datetime.date = AUDIT_DAY) -> DataFrame:
    """Reconstruct book stock at the end of ``as_of_date``, for audits between two snapshots.

    Later movements are reversed from the current snapshot, so earlier ones are never read.
    """
    current_stock = tables["mb52"].select(*STOCK_KEY, book_stock().alias("stock"))
    later_movements = (
        tables["mb51"]
        .filter(col("entry_date") > as_of_date)
        .select(*STOCK_KEY, "quantity")
    )
    stock_as_of = col("stock_now") - col("received_since") + col("issued_since")
    return (
        union_all([current_stock, later_movements])
        .groupBy(*STOCK_KEY)
        .agg(
            sum_or_zero("stock").alias("stock_now"),
            sum_inflow("quantity").alias("received_since"),
            sum_outflow("quantity").alias("issued_since"),
        )
        .withColumn("stock_then", stock_as_of)
    )


def stock_count_sample(
    tables: Tables, seed: int = 0, sampling_interval: int = 20
) -> DataFrame:
    """Sample one in ``sampling_interval`` stocked materials per location for a physical count.

    The sample size is rounded up. Rows are ranked by a hash of the seed and their key, so the
    sample does not depend on input order. ``weight`` is the number of rows a sampled row represents.
    """
    stock = tables["mb52"].filter(col("unrestricted") > 0)
    sample_hash = xxhash64(lit(seed), *STOCK_KEY)
    hashed = stock.select(*STOCK_KEY, "unrestricted", sample_hash.alias("lot"))
    aggregates = {
        "place": running_count(),
        "population_rows": running_count(WindowFrame.WHOLE),
    }
    sample_size = ceil(col("population_rows") / sampling_interval)
    weight = col("population_rows") / sample_size
    return (
        with_running_aggregates(
            hashed, LOCATION_KEY, ["lot", "material_id"], aggregates
        )
        .filter(col("place") <= sample_size)
        .select(*STOCK_KEY, "unrestricted", "population_rows", weight.alias("weight"))
    )


def run_stock_ageing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stock_ageing_bands` on the tables in ``data_dir``."""
    return stock_ageing_bands(open_tables(spark, data_dir))


def run_dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`dead_stock` on the tables in ``data_dir``."""
    return dead_stock(open_tables(spark, data_dir))


def run_stock_count_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stock_count_sample` on the tables in ``data_dir``."""
    return stock_count_sample(open_tables(spark, data_dir))


def run_stock_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stock_at_date` on the tables in ``data_dir``."""
    return stock_at_date(open_tables(spark, data_dir))
