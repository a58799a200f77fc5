"""Stock history valuation in euros: rollups, ABC classes, trends, bridges and restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from stockflow.functions.calendar import format_month_number
from stockflow.functions.values import (
    zero_if_null,
    sum_or_zero,
    round_to_cents,
    to_euro,
)
from stockflow.operators.filters import (
    filter_valid_months,
    filter_in_stock,
    latest_months,
)
from stockflow.operators.lookups import lookup, with_currency_rate, with_exchange_rate
from stockflow.operators.ordered import (
    WindowFrame,
    monthly_series_window,
    with_running_aggregates,
    running_count,
    running_sum,
)
from stockflow.plans.admission import with_categories
from stockflow.schema import DEFAULT_CATEGORY, LOCATION_KEY, UNKNOWN_GROUP
from stockflow.sources.scratch import materialize
from stockflow.sources.warehouse import Tables, open_tables

_GEOGRAPHY_COLUMNS = ["continent", "country", "plant_id", "warehouse_id"]
# Level names indexed by depth, which is the number of geography columns that a level groups by.
_ROLLUP_LEVELS = ["total", "continent", "country", "plant", "warehouse"]


def stock_value_rollup(tables: Tables) -> DataFrame:
    """Roll up monthly stock and issue values in euros at every level from warehouse to company.

    Distinct counts are not additive, so first occurrences are summed instead. With a material's
    in-stock rows sorted by geography, a row is the first occurrence at every level where its group
    differs from the previous row's. This shuffles the balances once rather than once per level.
    """
    with_rates = with_exchange_rate(
        tables["mcba"], tables["locations"], tables["zfi"], "continent", "country"
    )
    is_in_stock = col("stock_quantity") > 0
    geo_window = Window.partitionBy(
        "material_id", "month_of_stock", is_in_stock
    ).orderBy(*_GEOGRAPHY_COLUMNS)
    new_from_depth = when(row_number().over(geo_window) == 1, 0)
    for depth, column in enumerate(_GEOGRAPHY_COLUMNS, start=1):
        new_from_depth = new_from_depth.when(
            ~lag(column).over(geo_window).eqNullSafe(col(column)), depth
        )
    warehouse_totals = (
        with_rates.withColumn("new_from_depth", when(is_in_stock, new_from_depth))
        .groupBy("month_of_stock", *_GEOGRAPHY_COLUMNS, "new_from_depth")
        .agg(
            sum_or_zero(to_euro("stock_value")).alias("stock_value_euro"),
            sum_or_zero(to_euro("issued_value")).alias("issued_value_euro"),
            count_if(col("exchange_rate").isNull()).alias("unrated_rows"),
            count("*").alias("rows"),
        )
    )

    grouping_columns = [
        when(col("depth") >= depth, col(column)).alias(column)
        for depth, column in enumerate(_GEOGRAPHY_COLUMNS, start=1)
    ]
    first_occurrences = when(col("new_from_depth") <= col("depth"), col("rows"))
    additive_measures = ["stock_value_euro", "issued_value_euro", "unrated_rows"]
    return (
        warehouse_totals.select(
            "*", posexplode(lit(_ROLLUP_LEVELS)).alias("depth", "level_name")
        )
        .groupBy("month_of_stock", "level_name", *grouping_columns)
        .agg(
            *(F.sum(name).alias(name) for name in additive_measures),
            sum_or_zero(first_occurrences).alias("materials_in_stock"),
        )
    )


def abc_classes(
    tables: Tables, months: int = 12, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank materials by issued euro value over the latest ``months`` and classify them A, B or C.

    The class depends on the cumulative share of higher-ranked materials, so the first is always A.
    """
    history = tables["mcba"]
    recent_history = history.filter(
        col("month_of_stock").isin(latest_months(history, months))
    )
    issued_values = materialize(
        with_exchange_rate(recent_history, tables["locations"], tables["zfi"])
        .groupBy("material_id")
        .agg(round_to_cents(F.sum(to_euro("issued_value"))).alias("issued_value_euro"))
        .filter(col("issued_value_euro") > 0)
    )
    # Whole cents sum exactly, so floating-point error cannot misclassify a share at a threshold.
    cents = F.round(col("issued_value_euro") * 100)
    ranked = with_running_aggregates(
        issued_values,
        [],
        [desc("issued_value_euro"), "material_id"],
        {
            "value_rank": running_count(),
            "before": running_sum(cents, WindowFrame.BEFORE),
            "total": running_sum(cents, WindowFrame.WHOLE),
        },
    )
    preceding_share = zero_if_null("before") / col("total")
    abc_class = (
        when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
    )
    return ranked.select(
        "material_id",
        "issued_value_euro",
        "value_rank",
        ((zero_if_null("before") + cents) / col("total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def category_stock_trend(tables: Tables) -> DataFrame:
    """Return the monthly stock value in euros per material category and material group."""
    series_key = ["monos_category", "material_group"]
    by_material = (
        with_exchange_rate(
            filter_in_stock(tables["mcba"]), tables["locations"], tables["zfi"]
        )
        .groupBy("material_id", "month_of_stock")
        .agg(F.sum(to_euro("stock_value")).alias("euros"))
    )
    categories = with_categories(tables)["monos_categories"]
    categorised = lookup(by_material, categories, ["material_id"], "monos_category")
    month_window = Window.partitionBy(*series_key).orderBy("month_of_stock")
    return (
        lookup(categorised, tables["zmm001"], ["material_id"], "material_group")
        .fillna({"monos_category": DEFAULT_CATEGORY, "material_group": UNKNOWN_GROUP})
        .groupBy(*series_key, "month_of_stock")
        .agg(
            count("*").alias("materials"),
            sum_or_zero("euros").alias("stock_value_euro"),
        )
        .select(
            "*",
            lag("month_of_stock").over(month_window).alias("previous_month"),
            lag("stock_value_euro").over(month_window).alias("previous_value_euro"),
        )
    )


def stock_value_bridge(tables: Tables) -> DataFrame:
    """Break down the month-over-month change in each plant's stock value in euros.

    The closing value is the opening value plus four effects: balances that ``started``, balances
    that ``ended``, ``volume`` changes at the previous month's prices, and ``price`` changes.
    Balances with a null quantity or euro value are excluded. Each month's opening value equals the
    previous month's closing value.
    """
    month_window = monthly_series_window("month_number")
    month = col("month_number")
    quantity = col("stock_quantity")
    value_euro = col("euros")
    has_previous_month = lag(month).over(month_window) == month - 1
    previous_price = try_divide(
        lag(value_euro).over(month_window), lag(quantity).over(month_window)
    )
    balances = (
        with_exchange_rate(
            filter_valid_months(tables["mcba"]), tables["locations"], tables["zfi"]
        )
        .withColumn("euros", to_euro("stock_value"))
        .dropna(subset=["euros", "stock_quantity"])
        .withColumns(
            {
                "before": when(has_previous_month, lag(value_euro).over(month_window)),
                "at_old_price": when(
                    has_previous_month, coalesce(quantity * previous_price, value_euro)
                ),
                "goes_on": lead(month).over(month_window).eqNullSafe(month + 1),
            }
        )
    )
    totals = balances.groupBy("plant_id", month).agg(
        F.sum("before").alias("carried"),
        F.sum(when(col("before").isNull(), value_euro)).alias("started_euro"),
        F.sum(when(~col("goes_on"), -value_euro)).alias("ending"),
        F.sum(col("at_old_price") - col("before")).alias("volume_euro"),
        F.sum(value_euro - col("at_old_price")).alias("price_euro"),
        F.sum(value_euro).alias("closing_euro"),
    )

    def sum_same_month(measure: str) -> Column:
        return sum_or_zero(when(col("booked") == month, col(measure))).alias(measure)

    # Ended balances are booked in the following month, even if the plant has no balances then.
    ended_euro = sum_or_zero(when(col("booked") > month, col("ending")))
    latest_month = filter_valid_months(tables["mcba"]).agg(F.max(month)).scalar()
    return (
        totals.withColumn("booked", explode(array(month, month + 1)))
        .filter(col("booked") <= latest_month)
        .groupBy("plant_id", format_month_number("booked").alias("month_of_stock"))
        .agg(
            (sum_same_month("carried") - ended_euro).alias("opening_euro"),
            sum_same_month("started_euro"),
            ended_euro.alias("ended_euro"),
            *map(sum_same_month, ["volume_euro", "price_euro", "closing_euro"]),
        )
    )


def restate_history(tables: Tables, new_rates: DataFrame) -> DataFrame:
    """Value stock per currency and month at both the stored exchange rates and ``new_rates``."""
    totals = (
        lookup(tables["mcba"], tables["locations"], LOCATION_KEY, "currency")
        .groupBy("currency", "month_of_stock")
        .agg(sum_or_zero("stock_value").alias("stock_value"))
    )
    with_old_rates = with_currency_rate(totals, tables["zfi"], "old_rate")
    return with_currency_rate(with_old_rates, new_rates, "new_rate").withColumns(
        {
            "old_value_euro": to_euro("stock_value", "old_rate"),
            "new_value_euro": to_euro("stock_value", "new_rate"),
        }
    )


def run_stock_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stock_value_rollup` on the tables in ``data_dir``."""
    return stock_value_rollup(open_tables(spark, data_dir))


def run_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`abc_classes` on the tables in ``data_dir``."""
    return abc_classes(open_tables(spark, data_dir))


def run_category_stock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`category_stock_trend` on the tables in ``data_dir``."""
    return category_stock_trend(open_tables(spark, data_dir))


def run_stock_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stock_value_bridge` on the tables in ``data_dir``."""
    return stock_value_bridge(open_tables(spark, data_dir))
