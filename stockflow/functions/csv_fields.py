"""Strict CSV splitting and field conversion.

Spark's CSV reader tolerates malformed quoting and its casts accept values such as ``yes`` or ``1d``.
A warehouse load must reject those, so the accepted formats are defined explicitly here. Per-field
expressions are built as SQL strings, which takes one JVM call per table instead of thousands.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from stockflow.functions.calendar import MONTH_PATTERN
from stockflow.schema import Field, FieldKind

# Possessive quantifiers keep matching linear and avoid stack overflows on long descriptions.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})*+\z"

# Accepted number, date and month formats.
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}+([/.-])[0-9]{1,2}+\1(?!0000)[0-9]{4}\z"
_MONTH_FIRST_PATTERN = r"\A(?:0[1-9]|1[0-2])[.](?!0000)[0-9]{4}\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, or null if its quoting is malformed."""
    terminated_line = concat(line, lit(","))
    raw_fields = regexp_extract_all(terminated_line, lit(_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(_VALID_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def clean_field_sql(expr: str, field: Field) -> str:
    """Build SQL that right-trims codes and upper-cases a-z, so that keys compare exactly."""
    if field.kind not in (FieldKind.CODE, FieldKind.IDENTIFIER, FieldKind.MONTH):
        return expr
    upper = f"translate({expr}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    # Few codes contain lowercase letters, and checking for one is much cheaper than translate().
    return f"rtrim(IF({expr} RLIKE '[a-z]', {upper}, {expr}))"


def cast_field_sql(expr: str, field: Field) -> str:
    """Build SQL that casts a cleaned string, giving the default if empty and null if invalid."""
    match field.kind:
        case FieldKind.SERIAL:
            return "CAST(NULL AS BIGINT)"
        case FieldKind.FLAG:
            return f"CASE {expr} WHEN '1' THEN true WHEN '0' THEN false END"
        case FieldKind.INTEGER:
            return f"CAST(try_cast({_null_unless_matches_sql(expr, _INTEGER_PATTERN)} AS INT) AS BIGINT)"
        case FieldKind.NUMBER:
            number = (
                f"try_cast({_null_unless_matches_sql(expr, _NUMBER_PATTERN)} AS DOUBLE)"
            )
            overflowed = f"isnan({number} - {number})"
            return f"IF({overflowed}, NULL, {number})"
        case FieldKind.DATE:
            separator = f"substr({expr}, -5, 1)"
            day = f"substring_index({expr}, {separator}, 1)"
            month = f"substring_index(substring_index({expr}, {separator}, 2), {separator}, -1)"
            return f"try_cast({_normalize_date_sql(expr, _ISO_DATE_PATTERN, _DAY_FIRST_PATTERN, month, day)} AS DATE)"
        case FieldKind.MONTH:
            return _normalize_date_sql(
                expr, MONTH_PATTERN, _MONTH_FIRST_PATTERN, f"substr({expr}, 1, 2)"
            )
        case _:
            return _cast_bounded_sql(expr, field)


def _null_unless_matches_sql(expr: str, pattern: str) -> str:
    return f"IF({expr} RLIKE r'{pattern}', {expr}, NULL)"


def _normalize_date_sql(
    expr: str, year_first_pattern: str, year_last_pattern: str, *date_parts: str
) -> str:
    """Build SQL that passes year-first dates through and reorders year-last dates to match."""
    reordered = f"concat_ws('-', substr({expr}, -4), {', '.join(date_parts)})"
    return f"IF({expr} RLIKE r'{year_last_pattern}', {reordered}, {_null_unless_matches_sql(expr, year_first_pattern)})"


def _cast_bounded_sql(expr: str, field: Field) -> str:
    default = f"'{field.default}'" if field.default else "NULL"
    length_check = f"length({expr}) <= {field.width}" if field.width else "true"
    value = f"rpad({expr}, {field.width})" if field.kind is FieldKind.CODE else expr
    return f"CASE WHEN {expr} = '' THEN {default} WHEN {length_check} THEN {value} END"
