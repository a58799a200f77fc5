"""Business rules shared across reports and jobs."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from stockflow.functions.values import default_if_null, zero_if_null
from stockflow.schema import TableSpec

# Postings with no physical goods movement: opening balances, count differences and revaluations.
BOOKKEEPING_TYPES = ("561", "562", "565", "951", "952", "998", "999")
RECEIPT_TYPE = "101"
ISSUE_TYPES = ("201", "221", "261")
TRANSFER_TYPES = ("301", "311")
# Maps each reversal movement type to the type it cancels.
REVERSED_TYPES = {"102": "101", "202": "201", "222": "221", "262": "261"}
# Id prefixes for which the source system can supply a master record.
REQUESTABLE_PREFIXES = ("F", "4", "6")
# Sentinel last-movement date for stock with no physical movements.
NO_MOVEMENT_DATE = datetime.date(2018, 1, 1)
# Default as-of date for age calculations in reports.
REPORT_DATE = datetime.date(2020, 12, 31)


def is_physical_movement(excluded_types: Sequence[str] = BOOKKEEPING_TYPES) -> Column:
    """Check whether goods physically moved. A null movement type gives null, which filters drop."""
    return ~col("movement_type").isin(*excluded_types)


def book_stock() -> Column:
    """Return the book quantity: unrestricted plus blocked stock, excluding stock in transit."""
    return zero_if_null("unrestricted") + zero_if_null("blocked")


def _is_closed() -> Column:
    return default_if_null(col("is_deleted") | col("is_final_issue"), False)


def is_open_line() -> Column:
    """Check whether a reservation line has outstanding demand. Null flags are treated as false."""
    return (col("remaining_quantity") > 0) & ~_is_closed()


def open_quantity() -> Column:
    """Return a reservation line's open quantity: 0 if closed or over-issued, null if unknown."""
    remaining = col("remaining_quantity")
    return when(_is_closed() | (remaining <= 0), 0.0).otherwise(remaining)


def due_date() -> Column:
    """Return a reservation line's delivery date, falling back to its required date."""
    return coalesce("delivery_date", "required_date")


def is_placeholder(spec: TableSpec) -> Column:
    """Check whether a row is a placeholder for late-arriving data."""
    if spec.placeholder is None:
        return lit(False)
    conditions = [
        col(name).eqNullSafe(value) for name, value in spec.placeholder.items()
    ]
    return reduce(operator.and_, conditions)
