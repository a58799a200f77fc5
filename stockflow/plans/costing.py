"""Stock and movement valuation by FIFO, moving average and plant price."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count,
    datediff,
    desc_nulls_last,
    greatest,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from stockflow.functions.calendar import format_month
from stockflow.functions.rules import REPORT_DATE
from stockflow.functions.values import (
    NEGLIGIBLE_QUANTITY,
    clip_at_zero,
    default_if_null,
    zero_if_null,
    to_euro,
    value_at_plant_price,
)
from stockflow.operators.filters import valid_unit_prices
from stockflow.operators.frames import union_all
from stockflow.operators.lookups import with_exchange_rate
from stockflow.operators.ordered import (
    SLICE,
    WindowFrame,
    with_running_aggregates,
    running_max,
    running_sum,
)
from stockflow.operators.skew import join_summary
from stockflow.plans.movements import POSTING_ORDER
from stockflow.schema import STOCK_KEY, order_by_selectivity
from stockflow.sources.warehouse import Tables, open_tables

# Maps an age threshold in days to the fraction of cost written down for stock older than that.
WRITE_DOWN_SHARES = {180: 0.25, 365: 0.5, 730: 1.0}

_POSTING_COLUMNS = [*STOCK_KEY, *POSTING_ORDER, "quantity", "movement_value"]


def fifo_stock_layers(tables: Tables) -> DataFrame:
    """Split current stock into FIFO layers, one per source inflow, to show its age and cost.

    Under FIFO, remaining stock comes from the latest inflows. The stock row sorts after the oldest
    inflow and has a null quantity, so its layer is uncapped and takes any unmatched remainder.
    """
    stock = (
        tables["mb52"]
        .filter(col("unrestricted") > 0)
        .select(*STOCK_KEY, "unrestricted")
    )
    inflows = tables["mb51"].filter(
        (col("quantity") > 0) & col("entry_date").isNotNull()
    )
    cumulative_df = with_running_aggregates(
        union_all([inflows.select(*_POSTING_COLUMNS), stock]),
        STOCK_KEY,
        [desc_nulls_last(name) for name in POSTING_ORDER],
        {
            "stock": running_max("unrestricted", WindowFrame.WHOLE),
            "newer": running_sum("quantity", WindowFrame.BEFORE),
        },
    )
    layer_quantity = least("quantity", zero_if_null("stock") - zero_if_null("newer"))
    return cumulative_df.filter(layer_quantity > NEGLIGIBLE_QUANTITY).select(
        *STOCK_KEY,
        "movement_id",
        "entry_date",
        layer_quantity.alias("layer_quantity"),
        (col("movement_value") * layer_quantity / col("quantity")).alias("layer_value"),
    )


def stock_write_downs(
    tables: Tables,
    report_date: datetime.date = REPORT_DATE,
    write_down_shares: Mapping[int, float] = WRITE_DOWN_SHARES,
) -> DataFrame:
    """Compute the write-down provision for each stock row that contains aged goods.

    Age is measured per FIFO layer, so a small recent receipt does not reset the age of older stock.
    Stock with no matching inflow has no age or cost.
    """
    age_days = datediff(lit(report_date), "entry_date")
    write_down_share = greatest(
        lit(0.0),
        *(when(age_days > days, share) for days, share in write_down_shares.items()),
    )
    aged_stock = (
        fifo_stock_layers(tables)
        .groupBy(*STOCK_KEY)
        .agg(
            F.min("entry_date").alias("oldest_inflow"),
            F.sum(when(write_down_share > 0, col("layer_quantity"))).alias(
                "aged_quantity"
            ),
            F.sum("layer_value").alias("cost"),
            F.sum(write_down_share * col("layer_value")).alias("write_down"),
        )
        .dropna(subset="aged_quantity")
    )
    return with_exchange_rate(aged_stock, tables["locations"], tables["zfi"]).select(
        *STOCK_KEY,
        "oldest_inflow",
        "aged_quantity",
        to_euro("cost").alias("cost_euro"),
        to_euro("write_down").alias("write_down_euro"),
    )


def movements_at_plant_price(tables: Tables) -> DataFrame:
    """Value each movement at the plant's euro price as of its entry month (point-in-time join).

    A price is valid until the next one, so each movement matches at most one validity period.
    """
    join_key = ["material_id", "plant_id"]
    next_price_month = lead("month_of_stock").over(
        Window.partitionBy(*join_key).orderBy("month_of_stock")
    )
    prices = valid_unit_prices(tables["sp99"]).withColumn(
        "superseded_in", next_price_month
    )
    entry_month = format_month("entry_date").alias("entered_in")
    movements = tables["mb51"].select(*join_key, "movement_id", "quantity", entry_month)
    in_validity_period = (col("entered_in") >= col("month_of_stock")) & default_if_null(
        col("entered_in") < col("superseded_in"), True
    )
    return join_summary(
        movements, prices, join_key, "left", where=in_validity_period
    ).select(
        "movement_id",
        col("month_of_stock").alias("price_month"),
        "unit_price_euro",
        value_at_plant_price("quantity").alias("value_euro"),
    )


def _price_transform(
    price_slope: Column, price_offset: Column, cost_slope: Column, cost_offset: Column
) -> Column:
    """Build the affine transform that a run of movements applies to an unknown opening price ``p``.

    Closing price is ``price_slope * p + price_offset``; issue cost is ``cost_slope * p + cost_offset``.
    """
    return struct(
        price_slope.alias("kept"),
        price_offset.alias("price"),
        cost_slope.alias("exposure"),
        cost_offset.alias("cost"),
    )


def _compose_transforms(first: Column, second: Column) -> Column:
    return _price_transform(
        second["kept"] * first["kept"],
        second["kept"] * first["price"] + second["price"],
        first["exposure"] + second["exposure"] * first["kept"],
        first["cost"] + second["exposure"] * first["price"] + second["cost"],
    )


def _compose_in_order(transform: Column, *order_by: str) -> Column:
    """Return an aggregate expression that composes a group's transforms in ``order_by`` order."""
    sorted_transforms = sort_array(
        collect_list(struct(*order_by, transform.alias("effect")))
    )["effect"]
    identity = _price_transform(lit(1.0), lit(0.0), lit(0.0), lit(0.0))
    return aggregate(sorted_transforms, identity, _compose_transforms)


def _compute_slice_transforms(movements: DataFrame) -> DataFrame:
    """Aggregate movements into one transform per stock key and slice. Requires ``stock_before``."""
    quantity = col("quantity")
    on_hand = clip_at_zero("stock_before")
    is_receipt = quantity > 0
    transform = _price_transform(
        when(is_receipt, on_hand / (on_hand + quantity)).otherwise(1.0),
        when(is_receipt, col("movement_value") / (on_hand + quantity)).otherwise(0.0),
        when(is_receipt, 0.0).otherwise(-quantity),
        lit(0.0),
    )
    return movements.groupBy(*order_by_selectivity(STOCK_KEY), SLICE).agg(
        count("*").alias("movements"),
        F.sum(quantity).alias("net_quantity"),
        bool_or(is_receipt).alias("received"),
        _compose_in_order(transform, *POSTING_ORDER).alias("effect"),
    )


def moving_average_cost(tables: Tables) -> DataFrame:
    """Compute the moving average price and the cost of goods issued per material and location.

    Given the prior stock, each movement is an affine transform of the prior price. Composition is
    associative, so a long history is reduced in bounded slices that are then combined in order.
    """
    movements = tables["mb51"].filter(
        (col("quantity") != 0) & col("entry_date").isNotNull()
    )
    aggregates = {"stock_before": running_sum("quantity", WindowFrame.BEFORE)}
    slice_transforms = with_running_aggregates(
        movements.select(*_POSTING_COLUMNS),
        STOCK_KEY,
        POSTING_ORDER,
        aggregates,
        _compute_slice_transforms,
    )
    stock_totals = slice_transforms.groupBy(*STOCK_KEY).agg(
        F.sum("movements").alias("movements"),
        F.sum("net_quantity").alias("closing_quantity"),
        bool_or("received").alias("received"),
        _compose_in_order(col("effect"), SLICE).alias("effect"),
    )
    return stock_totals.select(
        *STOCK_KEY,
        "movements",
        "closing_quantity",
        when(col("received"), col("effect.price")).alias("average_price"),
        col("effect.cost").alias("issued_cost"),
    )


def run_fifo_stock_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`fifo_stock_layers` on the tables in ``data_dir``."""
    return fifo_stock_layers(open_tables(spark, data_dir))


def run_movements_at_plant_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`movements_at_plant_price` on the tables in ``data_dir``."""
    return movements_at_plant_price(open_tables(spark, data_dir))


def run_moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`moving_average_cost` on the tables in ``data_dir``."""
    return moving_average_cost(open_tables(spark, data_dir))


def run_stock_write_downs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`stock_write_downs` on the tables in ``data_dir``."""
    return stock_write_downs(open_tables(spark, data_dir))
