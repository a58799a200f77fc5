"""Labels, words, defaults and money."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    split,
    transform,
    try_divide,
)

# Two quantities that are no further apart than this count as equal.
QUANTITY_TOLERANCE = 0.001
# A computed quantity up to this is rounding noise, not goods.
NEGLIGIBLE_QUANTITY = 0.000001


def as_column(column: Column | str) -> Column:
    """The column itself, or the column of that name."""
    return col(column) if isinstance(column, str) else column


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once.

    An expression named inside a lambda would otherwise be computed again at every mention.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def location_id(plant: str = "plant_id", warehouse: str = "warehouse_id") -> Column:
    """The one-column location key of the reports; a null part counts as empty."""
    return concat_ws("", plant, warehouse).alias("location_id")


def label(code: str, name: str) -> Column:
    """``code - name`` for display; the dash stays when the name is null."""
    return concat_ws("", code, lit(" - "), name)


def words(text: str, separators: str) -> Column:
    """The lower-cased, non-empty pieces of a text between any of the separator characters."""
    return array_remove(split(lower(text), f"[{re.escape(separators)}]"), "")


def default_if_null(column: Column | str, value: object) -> Column:
    """The column, or a constant where it is null."""
    return coalesce(column, lit(value))


def zero_if_null(column: Column | str) -> Column:
    """The column, or 0 where it is null."""
    return default_if_null(column, 0)


def clip_at_zero(column: Column | str) -> Column:
    """The column, or 0 where it is null or negative."""
    return greatest(column, lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate: the sum, which is 0 rather than null when there is nothing to add."""
    return zero_if_null(F.sum(column))


def sum_inflow(signed: Column | str) -> Column:
    """Aggregate: the sum of the positive amounts."""
    return F.sum(clip_at_zero(signed))


def sum_outflow(signed: Column | str) -> Column:
    """Aggregate: the sum of the negative amounts, made positive."""
    return F.abs(F.sum(least(signed, lit(0.0))))


def quantities_differ(left: Column | str, right: Column | str) -> Column:
    """Whether two quantities are further apart than rounding can explain."""
    return F.abs(as_column(left) - as_column(right)) > QUANTITY_TOLERANCE


def to_euro(value: str, rate: str = "exchange_rate") -> Column:
    """A local amount in euros, unrounded; null without a rate."""
    return col(value) * col(rate)


def round_to_cents(euros: Column) -> Column:
    """A sum rounded half up to cents, once it is rid of the noise that adding doubles leaves."""
    return F.round(F.round(euros, 9), 2)


def plant_price() -> Column:
    """The euro price per unit of a plant valuation row; null where its quantity is 0."""
    return try_divide("total_euro_value", "quantity")


def value_at_plant_price(quantity: str, price: str = "unit_price_euro") -> Column:
    """A quantity valued at the plant's price, which is in euros already."""
    return col(quantity) * col(price)
