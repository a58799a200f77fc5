"""Many-to-one lookups that enrich fact rows without dropping any.

No lookup forces a broadcast. Each joins a pruned table, so Spark broadcasts it if its measured size
and driver memory allow, and otherwise uses a shuffle join that splits skewed partitions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from stockflow.functions.rules import NO_MOVEMENT_DATE
from stockflow.functions.values import default_if_null, zero_if_null, plant_price
from stockflow.operators.filters import filter_physical_locations, real_movements
from stockflow.operators.skew import prepare_join_side
from stockflow.schema import (
    LOCATION_KEY,
    PLANNING_KEY,
    STOCK_KEY,
    VALUATION_KEY,
    order_by_selectivity,
)

POOL_KEY = [*LOCATION_KEY, "material_category"]


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: list[str], *columns: str
) -> DataFrame:
    """Left join ``columns`` from ``lookup_df`` on ``join_key``. Unmatched rows get nulls."""
    return df.join(prepare_join_side(lookup_df, join_key, *columns), join_key, "left")


def with_mrp_priority(df: DataFrame, zmrp: DataFrame) -> DataFrame:
    """Add the planning priority of the warehouse and material."""
    return lookup(df, zmrp, PLANNING_KEY, "mrp_priority")


def with_currency_rate(
    df: DataFrame, zfi: DataFrame, output_col: str = "exchange_rate"
) -> DataFrame:
    """Add the euro exchange rate for each row's ``currency``."""
    rates = zfi.select(
        col("from_currency").alias("currency"), col("exchange_rate").alias(output_col)
    )
    return df.join(rates, "currency", "left")


def with_exchange_rate(
    df: DataFrame, locations: DataFrame, zfi: DataFrame, *attributes: str
) -> DataFrame:
    """Add the ``exchange_rate`` of the row's location, plus any requested location attributes.

    The two dimensions are joined to the facts one at a time rather than to each other first. Spark
    knows the size of a table but overestimates that of a join, and would then shuffle the facts.
    """
    with_currency = lookup(df, locations, LOCATION_KEY, "currency", *attributes)
    return with_currency_rate(with_currency, zfi).drop("currency")


def last_movement(mb51: DataFrame) -> DataFrame:
    """Return the latest physical movement date per material and warehouse code, across plants."""
    grouped_movements = real_movements(mb51).groupBy(*PLANNING_KEY)
    return grouped_movements.agg(F.max("entry_date").alias("last_movement"))


def with_last_movement(
    df: DataFrame, last_movements: DataFrame, default: datetime.date = NO_MOVEMENT_DATE
) -> DataFrame:
    """Add the result of :func:`last_movement`. ``default`` only fills nulls; earlier dates are kept."""
    joined = lookup(df, last_movements, PLANNING_KEY, "last_movement")
    return joined.withColumn("last_movement", default_if_null("last_movement", default))


def with_plant_valuation(df: DataFrame, sp99: DataFrame) -> DataFrame:
    """Add ``unit_price_euro``, the plant's price for the material in the row's month."""
    prices = sp99.withColumn("unit_price_euro", plant_price())
    return lookup(df, prices, order_by_selectivity(VALUATION_KEY), "unit_price_euro")


def with_on_hand(df: DataFrame, mb52: DataFrame) -> DataFrame:
    """Add ``total_stock``, the material's unrestricted stock at the location, defaulting to 0."""
    joined = lookup(df, mb52, STOCK_KEY, "unrestricted")
    return joined.withColumn("total_stock", zero_if_null("unrestricted")).drop(
        "unrestricted"
    )


def with_material_category(df: DataFrame, picps: DataFrame) -> DataFrame:
    """Add ``material_category``: the group of similar materials, falling back to ``material_id``."""
    joined = lookup(df, picps, ["material_id"], "pic_number")
    category = coalesce("pic_number", "material_id")
    return joined.withColumn("material_category", category).drop("pic_number")


def resolve_plant(zmrp: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``plant_id`` by joining on warehouse code alone, producing one row per matching plant."""
    return lookup(
        zmrp, filter_physical_locations(locations), ["warehouse_id"], "plant_id"
    )
