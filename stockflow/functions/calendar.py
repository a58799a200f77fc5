"""Month and week expressions. History tables store months as yyyy-MM strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_sub,
    floor,
    format_string,
    substring,
    trunc,
    weekday,
    when,
)

MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])\z"


def format_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of the month, a much cheaper grouping key than a string."""
    return trunc(date_col, "month")


def is_valid_month(month_col: str) -> Column:
    """Check whether a string is a valid yyyy-MM month."""
    return col(month_col).rlike(MONTH_PATTERN)


def month_number(month_col: str) -> Column:
    """Convert a yyyy-MM string to a sequential month index, or null if it is invalid."""
    year = substring(month_col, 1, 4)
    month_of_year = substring(month_col, 6, 2)
    return when(
        is_valid_month(month_col), year.cast("int") * 12 + month_of_year.cast("int")
    )


def format_month_number(month_number_col: str) -> Column:
    """Format a :func:`month_number` as yyyy-MM."""
    months = col(month_number_col) - 1
    return format_string("%04d-%02d", floor(months / 12), months % 12 + 1)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))
