"""Parse raw extract lines into validated, typed rows.

Each line is validated independently, so the same expressions work for batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from stockflow.functions.csv_fields import clean_field_sql, cast_field_sql, split_fields
from stockflow.schema import EXTRACTS, Field, FieldKind, TableSpec

HEADER_LINE_NO = 1

# Validation error codes, stored in the ``fault`` column.
SHAPE = "shape"
MISSING = "missing"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
EMPTY = "empty"
FIELD_STATE_CODES = {EMPTY: "e", MISSING: "m", BAD_VALUE: "b", TOO_LONG: "t"}

LINE_KEY = ["delivery_no", "file_name", "line_no"]
QUARANTINE_COLUMNS = [*LINE_KEY, "fault", "column_name", "line_text"]
QUARANTINE_SCHEMA = (
    "delivery_no bigint, file_name string, line_no bigint, "
    "fault string, column_name string, line_text string"
)

_WELL_FORMED_COLUMN = "_well_shaped"


def data_lines(lines_df: DataFrame, *file_names: str) -> DataFrame:
    """Filter numbered lines to the given files, excluding header lines."""
    return lines_df.filter(
        col("file_name").isin(*file_names) & (col("line_no") != HEADER_LINE_NO)
    )


def coerce_types(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``line_text`` into the table's typed columns and add any error code as ``fault``.

    If any fields are invalid, the leftmost one determines the error and is named in
    ``column_name``.
    """
    cases = [(f"NOT {_WELL_FORMED_COLUMN}", SHAPE, "NULL")] + [
        (condition, fault, f"'{field.name}'")
        for field in spec.fields
        for fault, condition in _fault_conditions(field).items()
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{fault}' AS fault, {column} AS column_name)"
        for condition, fault, column in cases
    )
    validation_expr = _inline_struct_expr(f"CASE {when_clauses} END")
    return _parse_fields(lines_df, spec).selectExpr(
        *lines_df.columns, *spec.columns, validation_expr
    )


def parse_file(lines_df: DataFrame, file_name: str) -> DataFrame:
    """Filter numbered lines to one file's data lines, then parse and validate them."""
    return coerce_types(data_lines(lines_df, file_name), EXTRACTS[file_name])


def sound(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return parsed_df.filter(col("fault").isNull())


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, in the quarantine schema."""
    return parsed_df.filter(col("fault").isNotNull()).select(*QUARANTINE_COLUMNS)


def drop_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for the lines that passed validation."""
    return parsed_df.withColumn("line_text", when(isnotnull("fault"), col("line_text")))


def add_field_states(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``states``, with one :data:`FIELD_STATE_CODES` code per field; null for malformed lines.

    A valid field is ``e`` if it is empty and ``.`` otherwise.
    """

    def build_state_expr(field: Field) -> str:
        conditions = {**_fault_conditions(field), EMPTY: f"{_text(field)} = ''"}
        cases = [
            f"WHEN {condition} THEN '{FIELD_STATE_CODES[state]}'"
            for state, condition in conditions.items()
        ]
        return f"CASE {' '.join(cases)} ELSE '.' END"

    states_expr = f"IF({_WELL_FORMED_COLUMN}, concat({', '.join(map(build_state_expr, spec.fields))}), NULL) AS states"
    return _parse_fields(lines_df, spec).selectExpr(
        *lines_df.columns, _inline_struct_expr(f"struct({states_expr})")
    )


def _inline_struct_expr(struct_expr: str) -> str:
    """Return a generator expression that expands a struct's fields into columns.

    The generator acts as an optimization barrier. Without it, Spark would inline the parser into
    every filter on those columns and generate methods too large for the JVM to compile.
    """
    return f"inline_outer(array({struct_expr}))"


def _parse_fields(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a flag for well-formed lines, plus the cleaned text and typed value of each field."""
    text_exprs = [
        f"{clean_field_sql(f'get(_fields, {position})', field)} AS {_text(field)}"
        for position, field in enumerate(spec.fields)
    ]
    well_formed_expr = (
        f"array_size(_fields) <=> {len(spec.fields)} AS {_WELL_FORMED_COLUMN}"
    )
    value_exprs = [
        f"{cast_field_sql(_text(field), field)} AS {field.name}"
        for field in spec.fields
    ]
    split_df = lines_df.withColumn("_fields", split_fields(col("line_text")))
    return split_df.selectExpr(
        *lines_df.columns, well_formed_expr, *text_exprs
    ).selectExpr("*", *value_exprs)


def _text(field: Field) -> str:
    return f"_{field.name}_text"


def _fault_conditions(field: Field) -> dict[str, str]:
    """Map each error code that applies to a field to the SQL condition that detects it."""
    if field.kind is FieldKind.SERIAL:
        return {}
    is_textual = field.kind in (FieldKind.CODE, FieldKind.IDENTIFIER, FieldKind.TEXT)
    conditions = {
        (
            TOO_LONG if is_textual else BAD_VALUE
        ): f"{field.name} IS NULL AND {_text(field)} != ''"
    }
    if field.required and not field.default:
        conditions[MISSING] = f"{_text(field)} = ''"
    return conditions
