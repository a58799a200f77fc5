"""Row filters shared by the reports."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit, max_by

from stockflow.functions import rules
from stockflow.functions.calendar import is_valid_month, month_number
from stockflow.functions.values import plant_price
from stockflow.schema import DEFAULT_WAREHOUSE, VALUATION_KEY


def real_movements(
    mb51: DataFrame, excluded_types: Sequence[str] = rules.BOOKKEEPING_TYPES
) -> DataFrame:
    """Return physical goods movements, excluding bookkeeping movement types by default."""
    return mb51.filter(rules.is_physical_movement(excluded_types))


def receipts_with_lead_time(mb51: DataFrame) -> DataFrame:
    """Return goods receipts with ``lead_days`` since requisition, dropping null or negative ones."""
    receipts = mb51.filter(col("movement_type") == rules.RECEIPT_TYPE)
    with_lead_days = receipts.withColumn(
        "lead_days", datediff("entry_date", "requisition_date")
    )
    return with_lead_days.filter(col("lead_days") >= 0)


def open_lines(zmb25: DataFrame) -> DataFrame:
    """Return open reservation lines with their ``due_date``."""
    return zmb25.filter(rules.is_open_line()).withColumn("due_date", rules.due_date())


def max_period(history: DataFrame) -> DataFrame:
    """Return the latest ``month_of_stock`` in the table as a single-row DataFrame."""
    return history.agg(F.max("month_of_stock").alias("month_of_stock"))


def filter_latest_period(history: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Keep rows in the latest month of ``of`` (default: ``history``), taken globally, not per series."""
    latest_period = max_period(history if of is None else of)
    return history.filter(col("month_of_stock") == latest_period.scalar())


def latest_months(history: DataFrame, count: int) -> list[str]:
    """Return up to ``count`` distinct months from ``history``, newest first."""
    months = history.select("month_of_stock").distinct().orderBy(desc("month_of_stock"))
    return [row.month_of_stock for row in months.take(count)]


def filter_valid_months(history: DataFrame) -> DataFrame:
    """Keep rows with a valid month and add ``month_number`` for month arithmetic."""
    valid_df = history.filter(is_valid_month("month_of_stock"))
    return valid_df.withColumn("month_number", month_number("month_of_stock"))


def filter_in_stock(mcba: DataFrame) -> DataFrame:
    """Keep monthly balances with positive closing stock."""
    return mcba.filter(col("stock_quantity") > 0)


def valid_unit_prices(sp99: DataFrame) -> DataFrame:
    """Return ``unit_price_euro`` per plant, material and month, for positive stock with a value."""
    valid_df = sp99.filter((col("quantity") > 0) & col("total_euro_value").isNotNull())
    return valid_df.select(*VALUATION_KEY, plant_price().alias("unit_price_euro"))


def latest_unit_prices(sp99: DataFrame) -> DataFrame:
    """Return the latest valid ``unit_price_euro`` for each material and plant."""
    grouped_prices = valid_unit_prices(sp99).groupBy("material_id", "plant_id")
    return grouped_prices.agg(
        max_by("unit_price_euro", "month_of_stock").alias("unit_price_euro")
    )


def filter_physical_locations(locations: DataFrame) -> DataFrame:
    """Exclude the default warehouse, a placeholder location present in every plant."""
    return locations.filter(col("warehouse_id") != DEFAULT_WAREHOUSE)


def filter_material_prefix(
    df: DataFrame, prefixes: Sequence[str] = rules.REQUESTABLE_PREFIXES
) -> DataFrame:
    """Keep rows whose ``material_id`` starts with any of the prefixes (case-sensitive)."""
    conditions = [col("material_id").startswith(prefix) for prefix in prefixes]
    return df.filter(reduce(operator.or_, conditions, lit(False)))
