"""Exact, order-independent quantity arithmetic for stock availability checks.

With doubles, whether 0.1 + 0.1 + 0.1 + 0.4 exceeds 0.7 depends on the order of evaluation. An exact
quantity is a struct that stores the value as written in a decimal field, ``digits``. Any part that
does not fit (from about 68 billion upwards, or beyond the 17th decimal place) is stored in a double
field, ``rest``, so no finite value is clipped, dropped or rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from stockflow.functions.values import as_column

STRUCT_FIELDS = ("digits", "rest")
# One digit below Spark's maximum decimal precision; otherwise adding two values would round.
_DECIMAL_TYPE = "decimal(37, 17)"
QUANTITY_TYPE = f"struct<digits: {_DECIMAL_TYPE}, rest: double>"


def of(quantity: Column | str) -> Column:
    """Convert a double to an exact quantity. Null input gives a struct with null fields."""
    digits = (as_column(quantity) % float(2**36)).cast(_DECIMAL_TYPE)
    return _pack_quantity(digits, as_column(quantity) - digits.cast("double"))


def to_double(quantity: Column | str) -> Column:
    """Convert an exact quantity to the nearest double, preserving the sign of even tiny values."""
    digits, remainder = _unpack_quantity(quantity)
    return digits.cast("double") + remainder


def plus(left: Column | str, right: Column | str) -> Column:
    """Add two exact quantities, ignoring nulls as SQL ``SUM`` does."""
    pairs = zip(_unpack_quantity(left), _unpack_quantity(right), strict=True)
    return _pack_quantity(*(coalesce(a + b, a, b) for a, b in pairs))


def minus(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left``."""
    return _pack_quantity(
        *(
            a - b
            for a, b in zip(
                _unpack_quantity(left), _unpack_quantity(right), strict=True
            )
        )
    )


def subtract_to_double(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right`` as a double, rounding only after the subtraction."""
    return to_double(minus(left, right))


def less_or_equal(left: Column | str, right: Column | str) -> Column:
    """Check whether ``left`` is less than or equal to ``right``."""
    return subtract_to_double(right, left) >= 0


def total(quantity: Column | str) -> Column:
    """Aggregate function: sum exact quantities, returning 0 if there are no non-null values."""
    return _pack_quantity(
        *(coalesce(F.sum(part), lit(0)) for part in _unpack_quantity(quantity))
    )


def zero_if_null(quantity: Column | str) -> Column:
    """Replace a null quantity with 0."""
    return _pack_quantity(
        *(coalesce(part, lit(0)) for part in _unpack_quantity(quantity))
    )


def _unpack_quantity(quantity: Column | str) -> tuple[Column, Column]:
    return (
        as_column(quantity)["digits"].cast(_DECIMAL_TYPE),
        as_column(quantity)["rest"],
    )


def _pack_quantity(digits: Column, remainder: Column) -> Column:
    return struct(digits.cast(_DECIMAL_TYPE).alias("digits"), remainder.alias("rest"))
